"""Mix sources to target weights by weighted fair queueing.

Every source sends its shuffled documents, and if need be sends them again.
A document's virtual finish time is the words its source has sent with it,
divided by the source's target. Documents leave in order of that time until
the mix holds its total budget, so at any moment each source has had its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotflow.llm.common import any_columns, join_groups, keep, running_total

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of the input.
BUDGET = 1.5
#: A source's words are taken at most so often.
MOST_REPEATS = 2
#: Rows that are sorted together.
SLOT_ROWS = 5_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Each source's target in words: ``source_key, documents, source_size, target``.

    Sources share ``budget`` times all words by weight. A target stops at
    ``most_repeats`` times its source's words, and the other sources share the
    excess by weight until none is above. With sources sorted by the level at
    which they fill up, the level that the rest reach follows from running sums.
    There is one row a source here, so one task sorts them.
    """
    sources = sizes.groupBy("source_key").agg(F.count(F.lit(1)).alias("documents"),
                                              F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (number % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * most_repeats)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    everyone = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(
        F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn(
        "level", (F.sum("source_size").over(everyone) * F.lit(float(budget)) - filled)
        / open_weight)
    is_open = F.col("most") > F.col("level") * F.col("weight")
    reached = F.first(F.when(is_open, F.col("level")), ignorenulls=True).over(everyone)
    return levels.withColumn("reached", reached).select(
        "source_key", "documents", "source_size",
        F.least(F.col("most").cast("double"),
                F.coalesce(F.col("reached") * F.col("weight"), F.col("most").cast("double")))
        .alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                most_repeats: int = MOST_REPEATS) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``size`` is the document's number of words (null text: 0), ``target`` the
    words its source should give, ``taken`` the words the mix takes from the
    document, which is its size times 0 to ``most_repeats``. A null source is a
    source of its own and comes last. The shuffle is a hash of the id, so
    reruns agree. Repeated rows are one document; an empty table gives no rows. Rows
    without an id are one document if they share source and text, with the words of all.
    """
    return _mix(docs, weights, budget, most_repeats).drop("digest")


def _source_key() -> Column:
    # "0" before a named source and "1" for none keep the order and need no null keys.
    return F.when(F.col("source").isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), "source"))


def _digest() -> Column:
    """Names a document without an id by its source and text; null for the others."""
    content = F.to_json(F.struct(_source_key(), F.coalesce("text", F.lit(""))))
    return F.when(F.col("doc_id").isNull(), F.sha2(content, 256))


def _mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
         most_repeats: int = MOST_REPEATS) -> DataFrame:
    """:func:`mix_sources` with the ``digest`` of documents without an id."""
    words_of = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows_of = F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(1)
    sizes = keep(docs.select("doc_id", _digest().alias("digest"), _source_key().alias("source_key"),
                             words_of.alias("size"))
                 .groupBy("doc_id", "digest").agg(
                     F.max(F.struct("source_key", "size")).alias("document"),
                     F.count(F.lit(1)).alias("rows"))
                 .select("doc_id", "digest", "document.source_key",
                         (F.col("document.size") * rows_of).alias("size")))
    sources = keep(source_targets(sizes, weights, budget, most_repeats))
    total, rows = sources.agg(F.sum("source_size"), F.sum("documents")).first()
    words = float(budget) * (total or 0)

    known = join_groups(sizes, sources, ["source_key"], "documents")
    # Documents without a word take no place in the queue, where they would all come at once.
    silent = known.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    sent = known.where("size > 0").withColumn(
        "round", F.explode(F.array(*map(F.lit, range(most_repeats)))))
    shuffled = sent.withColumn("shuffle", F.xxhash64("doc_id", "digest", "round")).withColumn(
        "slot", F.pmod("shuffle", F.ceil(F.col("documents") / SLOT_ROWS)))
    queued = running_total(shuffled, ["source_key", "round"], "slot",
                           ["shuffle", "doc_id", "digest"], "size", "sent")
    finish = (F.col("sent") + F.col("round") * F.col("source_size")) / F.col("target")
    slots = max(1, (rows or 0) * most_repeats // SLOT_ROWS)
    timed = (queued.withColumn("finish", F.when(F.col("target") > 0, finish).otherwise(0.0))
             .withColumn("range", F.floor(F.col("finish") * slots)))
    ordered = running_total(timed, [], "range", ["finish", "source_key", "round", "doc_id", "digest"],
                            "size", "mixed")
    taken = F.sum(F.when(F.col("mixed") <= words, F.col("size")).otherwise(0))
    mixed = ordered.groupBy("doc_id", "digest").agg(
        F.first("size").alias("size"), F.first("source_size").alias("source_size"),
        F.first("target").alias("target"), taken.alias("taken"))
    return mixed.unionByName(silent.select(*mixed.columns))


@any_columns("doc_id", "text", "source")
def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`mix_sources` takes, each as often as it takes them."""
    taken = _mix(docs).where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_taken_digest"),
        (F.col("taken") / F.col("size")).cast("int").alias("_times"))
    return (docs.withColumn("_digest", _digest())
            .join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))
                  & F.col("_digest").eqNullSafe(F.col("_taken_digest")))
            .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*docs.columns))
