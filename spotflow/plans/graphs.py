"""Graph jobs over moves and packages: slot move chains and package/vehicle clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.operators import moves as mv
from spotflow.operators.graphs import connected_components
from spotflow.sources.tables import read_table

_SLOT_FIELDS = ("package_vehicle_id", "order_detail_week_id", "order_spot_id")


def _slot(cols: tuple[str, ...]) -> F.Column:
    return F.struct(*[F.col(c).alias(f) for c, f in zip(cols, _SLOT_FIELDS)])


def slot_move_components(spark: SparkSession, location: str) -> DataFrame:
    """Slots joined by chains of complete moves, with their component root, size and moves.

    Each distinct move whose three target ids are set links its source and
    target slot. The root is the component's smallest slot (package vehicle,
    then week, then spot).
    """
    moves = mv.complete_slot_moves(
        mv.distinct_moves(read_table(spark, location, "package_vehicle_move")), "target")
    links = moves.select("id", _slot(mv.SOURCE_SLOT).alias("src"),
                         _slot(mv.TARGET_SLOT).alias("dst"))
    components = connected_components(links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("slots"))
    move_counts = (links.join(components, links["src"] == components["node"])
                   .groupBy("component").agg(F.countDistinct("id").alias("moves")))
    out = components.join(sizes, "component").join(move_counts, "component")
    return out.select(*[F.col(f"node.{f}").alias(f) for f in _SLOT_FIELDS],
                      *[F.col(f"component.{f}").alias(f"root_{f}") for f in _SLOT_FIELDS],
                      "slots", "moves")


def package_vehicle_components(spark: SparkSession, location: str) -> DataFrame:
    """Clusters of packages that share vehicles; a cluster is named by its smallest package."""
    pv = read_table(spark, location, "package_vehicle")
    package = F.struct(F.lit(0).alias("kind"), F.col("package_id").alias("id"))
    vehicle = F.struct(F.lit(1).alias("kind"), F.col("vehicle_id").alias("id"))
    links = pv.where(F.col("package_id").isNotNull() & F.col("vehicle_id").isNotNull()).select(
        package.alias("src"), vehicle.alias("dst"))
    components = connected_components(links)
    stats = components.groupBy("component").agg(
        F.count(F.when(F.col("node.kind") == 0, 1)).alias("packages"),
        F.count(F.when(F.col("node.kind") == 1, 1)).alias("vehicles"))
    packages = components.where(F.col("node.kind") == 0)
    return packages.join(stats, "component").select(
        F.col("node.id").alias("package_id"), F.col("component.id").alias("component_id"),
        "packages", "vehicles")


SLOT_MOVE_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT id, [source_package_vehicle_id, source_order_detail_week_id,
                       source_order_spot_id] AS a,
         [target_package_vehicle_id, target_order_detail_week_id, target_order_spot_id] AS b
  FROM package_vehicle_move
  WHERE target_package_vehicle_id IS NOT NULL AND target_order_detail_week_id IS NOT NULL
    AND target_order_spot_id IS NOT NULL),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links UNION SELECT a, a FROM links
          UNION SELECT b, b FROM links),
reach(a, b) AS (SELECT a, b FROM edges
                UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b),
comp AS (SELECT a AS slot, min(b) AS root FROM reach GROUP BY a),
sizes AS (SELECT root, count(*) AS slots FROM comp GROUP BY root),
moves AS (SELECT c.root, count(DISTINCT l.id) AS moves FROM links l JOIN comp c ON c.slot = l.a
          GROUP BY c.root)
SELECT c.slot[1] AS package_vehicle_id, c.slot[2] AS order_detail_week_id,
       c.slot[3] AS order_spot_id, c.root[1] AS root_package_vehicle_id,
       c.root[2] AS root_order_detail_week_id, c.root[3] AS root_order_spot_id, s.slots, m.moves
FROM comp c JOIN sizes s USING (root) JOIN moves m USING (root)
"""

PACKAGE_VEHICLE_COMPONENTS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT [0, package_id] AS a, [1, vehicle_id] AS b FROM package_vehicle
  WHERE package_id IS NOT NULL AND vehicle_id IS NOT NULL),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links UNION SELECT a, a FROM links),
reach(a, b) AS (SELECT a, b FROM edges
                UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b),
comp AS (SELECT a AS node, min(b) AS root FROM reach GROUP BY a),
stats AS (SELECT root, count(*) FILTER (WHERE node[1] = 0) AS packages,
                 count(*) FILTER (WHERE node[1] = 1) AS vehicles FROM comp GROUP BY root)
SELECT c.node[2] AS package_id, c.root[2] AS component_id, s.packages, s.vehicles
FROM comp c JOIN stats s USING (root) WHERE c.node[1] = 0
"""
