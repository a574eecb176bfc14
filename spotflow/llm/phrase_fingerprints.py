"""Document fingerprints from Lempel-Ziv phrases.

A text is cut into phrases as a dictionary compressor would: each phrase is the
shortest string at its place that is not in the dictionary yet, and joins it.
Texts that would compress well together share phrases, so the likeness of two
texts is the likeness of their phrase sets, estimated from minimum hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)
from xxhash import xxh3_64_intdigest

from spotflow.llm.common import keep, python_rows, to_batches

#: Minimum hashes of a fingerprint, each held in 16 bits.
HASHES = 64
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, HASHES, dtype=np.uint64) * 2 + 1
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)

EDITED = StructType([
    StructField("doc_id", LongType()), StructField("n_chars", LongType()),
    StructField("edited_sha256", StringType()), StructField("fingerprint", BinaryType()),
    StructField("edited_fingerprint", BinaryType()), StructField("near_edited", DoubleType()),
    StructField("near_next", DoubleType())])
#: A row of one end of a partition: ``first`` or ``last`` document, its text, and where it is.
WITH_ENDS = StructType([*EDITED.fields, StructField("end", StringType()),
                        StructField("part", IntegerType()), StructField("text", StringType())])


def add_phrases(text: str, phrases: set[str], start: int = 0, stop: int | None = None) -> int:
    """Cut ``text[start:stop]`` into phrases new to ``phrases``; returns where it stopped.

    The rest after the last whole phrase is left for a later call. Every start
    of a phrase is a phrase too, so the search for a new phrase's length may
    begin at the length of the one before and go either way.
    """
    stop = len(text) if stop is None else stop
    length = 1
    while start < stop:
        if text[start:start + length] in phrases:
            length += 1
            while text[start:start + length] in phrases and start + length <= stop:
                length += 1
        else:
            while length > 1 and text[start:start + length - 1] not in phrases:
                length -= 1
        if start + length > stop:
            break
        phrases.add(text[start:start + length])
        start += length
    return start


def least_hashes(phrases: Iterable[str], rest: str = "") -> np.ndarray:
    """The minimum of each hash function over the phrases, and over a last unfinished one."""
    values = [xxh3_64_intdigest(phrase) for phrase in phrases]
    if rest:
        values.append(xxh3_64_intdigest(rest))
    least = np.full(HASHES, _NONE)
    for at in range(0, len(values), 4096):
        part = np.array(values[at:at + 4096], dtype=np.uint64)
        mixed = part[None, :] * _FACTORS[:, None]
        np.minimum(least, (mixed ^ (mixed >> np.uint64(29))).min(axis=1), out=least)
    return least


def pack(least: np.ndarray) -> bytes:
    """A fingerprint: the low 16 bits that vary most of every minimum."""
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(">u2").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """The share of equal minimum hashes, 0 to 1."""
    return float(np.mean(np.frombuffer(one, ">u2") == np.frombuffer(other, ">u2")))


def fingerprint(text: str) -> bytes:
    """The fingerprint of one text; all empty texts share one."""
    phrases: set[str] = set()
    end = add_phrases(text, phrases)
    return pack(least_hashes(phrases, text[end:]))


def edited(text: str, following: str) -> tuple[str, bytes, bytes]:
    """The text with its last third replaced from ``following``, and both fingerprints.

    Both texts share their first two thirds, which are cut into phrases once.
    """
    third = len(text) // 3
    head = len(text) - third
    changed = text[:head] + following[:third]
    phrases: set[str] = set()
    at = add_phrases(text, phrases, 0, head)
    shared = least_hashes(phrases)
    out = []
    for whole in (text, changed):
        own = _Layer(phrases)
        end = add_phrases(whole, own, at)
        out.append(pack(np.minimum(shared, least_hashes(own.new, whole[end:]))))
    return changed, *out


class _Layer:
    """A phrase set over another that stays as it is."""

    def __init__(self, below: set[str]):
        self.below, self.new = below, set()

    def __contains__(self, phrase: str) -> bool:
        return phrase in self.new or phrase in self.below

    def add(self, phrase: str) -> None:
        self.new.add(phrase)


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Each text's fingerprint beside that of an edited text and of the next document.

    The next document has the next smaller ``doc_id``; after the last comes the
    first. The edited text ends in the start of the next document instead of its
    own last third. Columns: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. A null text counts as empty; a
    lone document follows itself; of repeated ids any order may hold.

    Texts are range-partitioned once by id. Inside a partition each document
    meets the next one as rows stream by; only the two documents at the
    ends of every partition are joined afterwards.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .repartitionByRange(parts, F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id")))
    done = keep(ranged.mapInArrow(_neighbours, WITH_ENDS))

    ends = done.where("end IS NOT NULL")
    firsts = ends.where("end = 'first'").select("part", F.col("text").alias("next_text"))
    in_order = Window.orderBy("part")  # one number a partition
    everyone = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = firsts.select("part").select("part", F.coalesce(
        F.lead("part").over(in_order), F.first("part").over(everyone)).alias("next_part"))
    pairs = (ends.where("end = 'last'").select("doc_id", "text", "part").join(following, "part")
             .join(firsts.withColumnRenamed("part", "next_part"), "next_part")
             .select("doc_id", "text", "next_text"))
    rows = done.where("end IS NULL").select(*EDITED.names).unionByName(
        pairs.mapInArrow(_pairs, EDITED))
    return rows.withColumns({name: F.lower(F.hex(name))
                             for name in ("fingerprint", "edited_fingerprint")})


def _result(doc_id: int, text: str, following: str, next_print: bytes | None = None) -> tuple:
    changed, own, new = edited(text, following)
    next_print = fingerprint(following) if next_print is None else next_print
    return (doc_id, len(text), hashlib.sha256(changed.encode()).hexdigest(), own, new,
            likeness(own, new), likeness(own, next_print))


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_batches(_with_ends(python_rows(batches)), to_arrow_schema(WITH_ENDS))


def _with_ends(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Results of all documents but the last; the first and last as rows of their own.

    A document's likeness to the next needs the next one's fingerprint, which
    comes with its result, so results leave one document later.
    """
    part = TaskContext.get().partitionId()
    none = (None,) * (len(EDITED) - 1)
    last = held = None
    for doc_id, text in rows:
        if last is None:
            yield (doc_id, *none, "first", part, text)
        else:
            result = _result(*last, text, b"\0" * 2 * HASHES)
            if held is not None:
                yield (*held[:-1], likeness(held[3], result[3]), None, None, None)
            held = result
        last = doc_id, text
    if last is not None:
        if held is not None:
            yield (*held[:-1], likeness(held[3], fingerprint(last[1])), None, None, None)
        yield (last[0], *none, "last", part, last[1])


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_batches((_result(*row) for row in python_rows(batches)), to_arrow_schema(EDITED))
