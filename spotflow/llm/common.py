"""Helpers shared by the text operators: table reads, group joins and Arrow row maps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotflow.session import checkpoint_root

#: A group counts as hot when it holds at least one in so many of all grouped rows,
#: so there are never more hot groups than this.
HOT_SHARE = 1000

#: Words of 64 bits in a table of key marks, which is then a megabyte or two wherever it goes.
MARK_WORDS = 1 << 16

#: Rows in an Arrow batch of whole texts, which Spark and Python both hold.
BATCH_ROWS = 1000

#: Rows turned into Python values at a time, whatever the size of the Arrow batch.
SLICE_ROWS = 256


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The stored table ``<location>/<name>.parquet``."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def keep(rows: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder, so that later steps reread them."""
    checkpoint_root(rows.sparkSession)
    limit_batches(rows.sparkSession)
    return rows.checkpoint()


def limit_batches(spark: SparkSession) -> None:
    """Hold the session's Arrow batches to :data:`BATCH_ROWS`, as a row may be a long text."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` to ``groups`` (one row a key) where a few keys may hold most rows.

    ``size`` names the column of ``groups`` with the rows of each key. Groups
    holding a thousandth of the total or more number at most a thousand; they
    are broadcast, so their rows stay where they are. Only the rest shuffles.
    ``groups`` is read several times and should be stored. Null keys match nothing.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_SHARE >= total
    hot, others = groups.where(is_hot), groups.where(~is_hot)
    beside = rows.join(F.broadcast(hot), keys)
    return beside.unionByName(
        rows.join(F.broadcast(hot.select(*keys)), keys, "left_anti").join(others, keys))


def key_marks(keys: DataFrame, key: Column) -> DataFrame:
    """A table of fixed size that marks which keys occur, for :func:`with_mark`."""
    placed = keys.select(F.pmod(F.xxhash64(key), F.lit(MARK_WORDS * 64)).alias("_place"))
    return (placed.groupBy(F.shiftright("_place", 6).alias("_word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")).alias("_marks")))


def with_mark(rows: DataFrame, marks: DataFrame, key: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: false where the key is surely not among the marked ones.

    The marks are broadcast, so rows stay where they are. A few unmarked keys
    share a bit with a marked one; the more keys are marked, the more do.
    """
    placed = (rows.withColumn("_place", F.pmod(F.xxhash64(key), F.lit(MARK_WORDS * 64)))
              .withColumn("_word", F.shiftright("_place", 6)))
    is_set = F.expr("coalesce(_marks, 0L) & shiftleft(1L, CAST(_place % 64 AS INT))") != 0
    return (placed.join(F.broadcast(marks), "_word", "left").withColumn(name, is_set)
            .drop("_word", "_place", "_marks"))


def any_columns(*used: str) -> Callable[[Callable], Callable]:
    """For functions that return rows of their first argument: it may have columns of any name.

    While the function works, columns other than those ``used`` have plain numbered names, so
    none clashes with a column that it adds.
    """
    def decorate(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(function)
        def renamed(docs: DataFrame, *args, **kwargs) -> DataFrame:
            plain = {name: f"column{i}" for i, name in enumerate(docs.columns) if name not in used}
            found = function(docs.toDF(*(plain.get(name, name) for name in docs.columns)),
                             *args, **kwargs)
            return found.toDF(*docs.columns)
        return renamed
    return decorate


@any_columns("doc_id")
def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``; most rows stay where they are."""
    doc_id = F.col("doc_id")
    marked = with_mark(docs, key_marks(ids, doc_id), doc_id, "_marked")
    return (marked.where("NOT _marked").unionByName(
        marked.where("_marked").join(ids.select("doc_id"), "doc_id", "left_anti"))
        .select(*docs.columns))


def running_total(rows: DataFrame, group: list[str], slot: str, order: list[str | Column],
                  value: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` up to and with each row, in its group.

    Rows go by ``slot`` first, then by ``order``. The caller picks slots that
    hold a bounded number of rows each, so no task ever sorts a whole group:
    slot sums are added up first, then each slot adds its own rows.
    """
    before = (Window.partitionBy(*group).orderBy(slot)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy(*group, slot).agg(F.sum(value).alias("_slot_sum"))
               .select(*group, slot, F.coalesce(F.sum("_slot_sum").over(before), F.lit(0))
                       .alias("_before")))
    inside = (Window.partitionBy(*group, slot).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(offsets, [*group, slot])
            .withColumn(name, F.col("_before") + F.sum(value).over(inside)).drop("_before"))


def map_rows(rows: DataFrame, schema: StructType, setup: Callable[[], Callable]) -> DataFrame:
    """Each row through a Python function, in Arrow batches, without a shuffle.

    ``setup`` runs once a task and returns the function, which takes the
    row's values in order and returns a tuple that fits ``schema``.
    """
    limit_batches(rows.sparkSession)
    return rows.mapInArrow(partial(_each_row, setup, to_arrow_schema(schema)), schema)


def _each_row(setup: Callable[[], Callable], schema: pa.Schema,
              batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    function = setup()
    return to_batches((function(*row) for row in python_rows(batches)), schema)


def python_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def to_batches(rows: Iterable[tuple], schema: pa.Schema,
               size: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type)
         for values, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
