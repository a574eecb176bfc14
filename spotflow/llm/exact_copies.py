"""Exact copies by progressive refinement: length, then a hash of the start, then the whole text.

Each level looks only at rows that the level before left with company. The
groups that survive the first two levels are marked in a bit table of fixed
size, which every task gets; a text is hashed as a whole only where its bit is
set. So texts are never shuffled, and most texts without a copy are never
hashed. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.common import (any_columns, join_groups, keep, key_marks, with_mark,
                                 without_ids)

#: Characters of a text that the second level hashes.
START_CHARS = 512


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept``.

    Texts are copies when they are identical, without any normalisation; null
    counts as the empty text. The row with the largest id of a group stays
    (of repeated rows with that same id, all count as staying). A row without an id
    stays only if no row of its group has one; ``keep_id`` is null then. An empty table
    gives no rows. Other columns of ``docs`` are ignored.
    """
    return _copies(docs, id_col, text_col).drop("text_sha256")


def _copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            every_digest: bool = False) -> DataFrame:
    """:func:`exact_copies` with ``text_sha256``, by default only of texts that needed it."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, START_CHARS)).alias("start_hash"))
    start = F.struct("length", "start_hash")
    with_company = (rows.groupBy("length", "start_hash").agg(F.count(F.lit(1)).alias("n"))
                    .where("n > 1"))
    marked = with_mark(rows, key_marks(with_company, start), start, "has_company")
    digest = F.sha2("text", 256)
    hashed = keep(marked.select("doc_id", "length", "has_company", (
        digest if every_digest else F.when(F.col("has_company"), digest)).alias("text_sha256")))

    groups = keep(hashed.where("has_company").groupBy("length", "text_sha256")
                  .agg(F.count(F.lit(1)).alias("group_size"), F.max("doc_id").alias("keep_id")))
    copies = join_groups(hashed.where("has_company"), groups, ["length", "text_sha256"],
                         "group_size").select("doc_id", "keep_id", "group_size", "text_sha256")
    alone = hashed.where("NOT has_company").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        "text_sha256")
    return copies.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id"))
        .alias("kept"), "text_sha256")


def copies_with_digests(docs: DataFrame) -> DataFrame:
    """:func:`exact_copies` with ``text_sha256`` of every text, for joins with other stores."""
    return _copies(docs, every_digest=True)


@any_columns("doc_id", "text")
def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text stays: of identical texts, the one with the largest id.

    A document that the table holds twice stays once. A row without an id stays if no row
    with its text has one; of several such rows one stays.
    """
    copies = _copies(docs)
    doc_id = F.col("doc_id")
    repeated = (copies.where("kept AND group_size > 1 AND doc_id IS NOT NULL").groupBy("doc_id")
                .agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    gone = copies.where("NOT kept AND doc_id IS NOT NULL")
    left = with_mark(without_ids(docs.where("doc_id IS NOT NULL"), gone),
                     key_marks(repeated, doc_id), doc_id, "_repeated")
    unnamed = docs.where("doc_id IS NULL").withColumn(
        "_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    named_too = copies.where("NOT kept AND doc_id IS NULL").select(
        F.col("text_sha256").alias("_digest"))
    return (left.where("NOT _repeated").unionByName(
        left.where("_repeated").dropDuplicates(["doc_id", "text"])).select(*docs.columns)
        .unionByName(unnamed.join(named_too, "_digest", "left_anti").dropDuplicates(["_digest"])
                     .select(*docs.columns)))
