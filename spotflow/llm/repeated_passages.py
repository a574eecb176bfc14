"""Removal of long passages that occur more than once, by sharded suffix arrays.

Every string of 400 bytes goes to one shard, named by the smallest hash among the shorter
strings inside it, so equal strings always meet. Neighbouring strings with one name
travel as one run of text. Runs that are copies of each other are settled by their
digests; only runs that share a name but differ are searched, by the suffix array and
common prefixes of their shard. A name that very many different runs share would
make a shard too large; its strings travel as pairs of 64-bit hashes, dealt out by their value.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BinaryType, IntegerType, LongType, StringType,
                               StructField, StructType)
from xxhash import xxh3_64_intdigest

from spotflow.llm.common import (join_groups, keep, key_marks, map_rows, python_rows, to_batches,
                                 with_mark)
from spotflow.llm.suffix_arrays import repeated_starts

#: Bytes of a string that may not occur twice.
LENGTH = 400
#: Bytes of the strings inside it that can name its shard.
NAMING = 160
#: Bytes of text in one suffix array, and of different runs with one name before they are hashed.
SHARD_BYTES = 2_000_000

RUNS = StructType([StructField("doc_id", LongType()), StructField("name", LongType()),
                   StructField("digest", LongType()), StructField("start", IntegerType()),
                   StructField("stop", IntegerType()), StructField("namings", IntegerType())])
PIECES = StructType([StructField("name", LongType()), StructField("part", IntegerType()),
                     StructField("doc_id", LongType()), StructField("start", IntegerType()),
                     StructField("data", BinaryType())])
SPAN = StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())])
SPANS = StructType([StructField("doc_id", LongType()), StructField("spans", ArrayType(SPAN))])
KEPT = StructType([StructField("doc_id", LongType()), StructField("n_bytes", LongType()),
                   StructField("n_removed", LongType()), StructField("n_spans", LongType()),
                   StructField("kept_sha256", StringType())])

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
#: A second hash has a base of its own and hashes other values in place of the bytes.
_SECOND_BASE = 0xC2B2AE3D27D4EB4F
_FIRST_VALUES = np.arange(1, 257, dtype=np.uint64)
_SECOND_VALUES = np.random.default_rng(400).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _powers_to(n: int, base: int) -> np.ndarray:
    """Powers of ``base`` modulo two to the 64th."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, 2 * (0 if held is None else len(held)), 1 << 16), base,
                        dtype=np.uint64)
        steps[0] = 1
        held = _powers[base] = np.multiply.accumulate(steps)
    return held[:n]


def rolling_hashes(data: bytes, length: int, second: bool = False) -> np.ndarray:
    """A hash of every string of ``length`` bytes in ``data``; ``second`` gives another one."""
    base = _SECOND_BASE if second else _BASE
    values = (_SECOND_VALUES if second else _FIRST_VALUES)[np.frombuffer(data, np.uint8)]
    up, down = _powers_to(len(values), base), _powers_to(len(values), pow(base, -1, 1 << 64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values * up)])
    found = (sums[length:] - sums[:-length]) * down[:len(values) - length + 1]
    found = (found ^ (found >> np.uint64(32))) * _MIX
    return found ^ (found >> np.uint64(29))


def named_runs(data: bytes, length: int = LENGTH, naming: int = NAMING) -> tuple[np.ndarray, ...]:
    """Runs of strings with one name: the name, the bytes that the strings cover from start to
    stop, and how often the naming string occurs there (more than once only in periodic text).
    """
    if len(data) < length:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    hashes = rolling_hashes(data, naming)
    least, width, wanted = hashes, 1, length - naming + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    names, stops = least[starts], np.append(starts[1:], len(least)) - 1 + length
    namings = [np.count_nonzero(hashes[start:stop] == name) for name, start, stop in
               zip(names, starts.tolist(), (stops - naming + 1).tolist(), strict=True)]
    return names, starts, stops, np.array(namings)


def repeated_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, spans``: the bytes of each text covered by strings that occur twice.

    Texts are UTF-8; strings of 400 bytes count as repeated when they start anywhere
    else too, in the same text or another. Spans may touch, overlap and come in any
    order. Texts without a repeated string have no row.
    """
    texts = docs.select("doc_id", "text").where(F.octet_length("text") >= LENGTH)
    runs = keep(texts.mapInArrow(_runs, RUNS))
    name = F.col("name")
    shared = runs.groupBy("name").agg(F.sum("namings").alias("namings")).where("namings > 1")
    likely = with_mark(runs, key_marks(shared, name), name, "likely").where("likely").drop("likely")
    variants = keep(likely.groupBy("name", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.max("namings").alias("namings"), F.min(F.struct("doc_id", "start", "stop"))
        .alias("first")))
    copied = join_groups(likely, variants.where("copies > 1").select("name", "digest", "copies"),
                         ["name", "digest"], "copies").select("doc_id", F.array(F.struct("start", "stop"))
                                          .alias("spans"))

    names = keep(variants.groupBy("name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum(F.col("first.stop") - F.col("first.start")).alias("bytes"),
        F.max("namings").alias("namings")).where("variants > 1 OR namings > 1"))
    parts = F.ceil(F.col("bytes") / shard_bytes).cast("int")
    searched = keep(join_groups(variants.select("name", "first.*"), names.select(
        "name", "variants", parts.alias("parts")), ["name"], "variants")
                    .groupBy("doc_id").agg(F.collect_list(F.struct("name", "parts", "start", "stop"))
                                           .alias("runs")))
    doc_id = F.col("doc_id")
    pieces = (with_mark(texts, key_marks(searched, doc_id), doc_id, "wanted").where("wanted")
              .join(searched, "doc_id").select("doc_id", "text", "runs")
              .mapInArrow(_cut, PIECES))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (pieces.repartition(tasks, "name", "part").sortWithinPartitions("name", "part")
             .mapInArrow(partial(_search, shard_bytes), SPANS))
    return copied.unionByName(found)


def without_repeats(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """What is left of each text without its repeated passages.

    Columns: ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and
    ``kept_sha256`` of the other bytes together. A null text counts as empty; texts
    shorter than 400 bytes stay whole. Every copy of a passage goes. Expects one row an id.
    """
    spans = keep(repeated_passages(docs, shard_bytes).groupBy("doc_id").agg(
        F.flatten(F.collect_list("spans")).alias("spans")))
    doc_id = F.col("doc_id")
    marked = with_mark(docs.select("doc_id", "text"), key_marks(spans, doc_id), doc_id, "has_spans")
    untouched = marked.where("NOT has_spans").select(
        "doc_id", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    touched = marked.where("has_spans").join(spans, "doc_id", "left").select(
        "doc_id", "text", "spans")
    return map_rows(untouched.unionByName(touched), KEPT, _strip)


def merged_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Spans in order, those that touch or overlap as one."""
    merged: list[list[int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _strip():
    def strip(doc_id, text, spans):
        data = (text or "").encode()
        removed = merged_spans((span["start"], span["stop"]) for span in spans or ())
        left, at = hashlib.sha256(), 0
        for start, stop in removed:
            left.update(data[at:start])
            at = stop
        left.update(data[at:])
        return (doc_id, len(data), sum(stop - start for start, stop in removed), len(removed),
                left.hexdigest())
    return strip


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The named runs of each text with their digests."""
    def batch(found):
        columns = [np.concatenate(column) for column in zip(*found, strict=True)]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)),
                                          schema=to_arrow_schema(RUNS))
    found, rows = [], 0
    for doc_id, text in python_rows(batches):
        data = text.encode()
        names, starts, stops, namings = named_runs(data)
        digests = np.array([xxh3_64_intdigest(data[a:b]) for a, b in
                            zip(starts.tolist(), stops.tolist(), strict=True)], dtype=np.uint64)
        found.append((np.full(len(names), doc_id), names.view(np.int64), digests.view(np.int64),
                      *(a.astype(np.int32) for a in (starts, stops, namings))))
        rows += len(names)
        if rows >= 20_000:
            yield batch(found)
            found, rows = [], 0
    if found:
        yield batch(found)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_batches(_pieces(python_rows(batches)), to_arrow_schema(PIECES))


def _pieces(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The text of each run; of a name with many parts, its strings' hashes and places by part."""
    for doc_id, text, runs in rows:
        data = text.encode()
        for run in runs:
            name, parts, start = run["name"], run["parts"], run["start"]
            piece = data[start:run["stop"]]
            if parts == 1:
                yield name, -1, doc_id, start, piece
                continue
            hashes, others = (rolling_hashes(piece, LENGTH, second) for second in (False, True))
            part = (hashes >> np.uint64(20)) % np.uint64(parts)
            for one in np.unique(part):
                places = np.flatnonzero(part == one)
                packed = np.concatenate([hashes[places], others[places],
                                         places.astype(np.uint64)])
                yield name, int(one), doc_id, start, packed.tobytes()


def _search(shard_bytes: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_batches(_found(shard_bytes, python_rows(batches)), to_arrow_schema(SPANS))


def _found(shard_bytes: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Spans of repeated strings, from shards of several names each."""
    shard, size = [], 0
    for (_, part), group in groupby(rows, key=lambda row: row[:2]):
        pieces = [row[2:] for row in group]
        if part >= 0:
            yield from _repeated_hashes(pieces)
            continue
        shard += pieces
        size += sum(len(data) for *_, data in pieces)
        if size >= shard_bytes:
            yield from _repeated_strings(shard)
            shard, size = [], 0
    if shard:
        yield from _repeated_strings(shard)


def _repeated_strings(pieces: list[tuple]) -> Iterator[tuple]:
    starts = repeated_starts([data for *_, data in pieces], LENGTH)
    for (doc_id, start, _), places in zip(pieces, starts, strict=True):
        if len(places):
            yield doc_id, _spans(start + places)


def _repeated_hashes(pieces: list[tuple]) -> Iterator[tuple]:
    """Spans of the strings whose two hashes both occur twice in a part."""
    packed = [np.frombuffer(data, np.uint64).reshape(3, -1) for *_, data in pieces]
    hashes = np.concatenate([pair[:2] for pair in packed], axis=1)
    order = np.lexsort(hashes)
    same = (hashes[:, order[1:]] == hashes[:, order[:-1]]).all(axis=0)
    twice = np.zeros(len(order), dtype=bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    repeated = np.split(twice, np.cumsum([pair.shape[1] for pair in packed])[:-1])
    for (doc_id, start, _), (*_, places), again in zip(pieces, packed, repeated, strict=True):
        if again.any():
            yield doc_id, _spans(start + places[again].astype(np.int64))


def _spans(places: np.ndarray) -> list[dict[str, int]]:
    """The bytes covered by strings that start at ``places``, in order."""
    breaks = np.flatnonzero(np.diff(places) > LENGTH) + 1
    firsts, lasts = places[np.append(0, breaks)], places[np.append(breaks, len(places)) - 1]
    return [{"start": int(a), "stop": int(b) + LENGTH}
            for a, b in zip(firsts, lasts, strict=True)]
