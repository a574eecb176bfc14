"""Near copies by an LSH forest of minimum-hash signatures, with every link verified.

A text is the set of its runs of five words, and a signature of minimum hashes. The
signature is cut into paths, one for each tree of the forest; sorted paths form a prefix
trie, and texts under one node share the start of a path. The search begins with long
prefixes. It compares all texts under each node exactly, estimates from the
similarities found how many links the forest has missed, and shortens the
prefixes until the estimate reaches the target recall.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, LongType, StructField,
                               StructType)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from spotflow.llm.common import (join_groups, keep, key_marks, map_rows, python_rows, to_batches,
                                 with_mark)
from spotflow.operators.graphs import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 12
#: Hashes in a path; the search begins at this depth.
DEPTH = 4
#: The estimated share of links to find.
RECALL = 0.999
HASH_BYTES = 4
#: Texts and shingles under a node that one task compares at once; larger nodes go in blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 2000, 2_000_000
#: Word hashes that a task remembers.
MEMORY = 100_000

_ODD = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * 2 + 1
_FACTORS = np.random.default_rng(6).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * 2 + 1

SIGNED = StructType([StructField("doc_id", LongType()), StructField("set_digest", BinaryType()),
                     StructField("shingles", LongType()), StructField("paths", BinaryType())])
LINKED = StructType([StructField("doc_id", LongType()), StructField("root", LongType()),
                     StructField("links", LongType()),
                     StructField("missed", ArrayType(DoubleType()))])


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= MEMORY:
            self.clear()
        self[word] = value = xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: dict[str, int]) -> np.ndarray:
    """Sorted 64-bit hashes of all runs of five words; of a shorter text, of all its words."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    found = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * _ODD[i] + found[i:len(mixed) + i]
    return np.unique(mixed)


def signature_paths(shingles: np.ndarray) -> bytes:
    """The minimum hashes of a set, big-endian, tree after tree."""
    least = np.full(len(_FACTORS), np.uint64(0xFFFFFFFFFFFFFFFF))
    for at in range(0, len(shingles), 4096):
        mixed = shingles[None, at:at + 4096] * _FACTORS[:, None]
        mixed ^= mixed >> np.uint64(32)
        np.minimum(least, (mixed * _FACTORS[0]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(">u4").tobytes()


def _sign():
    hashes = _WordHashes()

    def sign(doc_id, text):
        shingles = shingle_set(text, hashes)
        if not len(shingles):
            return doc_id, None, 0, None
        return (doc_id, xxh3_128_digest(shingles.tobytes()), len(shingles),
                signature_paths(shingles))
    return sign


def chance_to_meet(similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
    """How likely two texts share a prefix of ``depth`` in some tree."""
    return 1 - (1 - similarity ** depth) ** TREES


def near_copies(docs: DataFrame, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, n_links, copies``.

    Two texts are linked when they share at least 0.8 of their five-word runs
    (Jaccard). ``n_links`` counts the different texts that a document is linked to;
    texts with the same runs are ``copies`` of one text. A class is everything that
    links and copies join, named by its smallest ``doc_id``. Texts without a word,
    null included, are classes of their own. Repeated rows count as copies.
    """
    signed = keep(map_rows(docs.select("doc_id", "text"), SIGNED, _sign))
    texts = keep(signed.where("set_digest IS NOT NULL").groupBy("set_digest").agg(
        F.min("doc_id").alias("text_id"), F.count(F.lit(1)).alias("copies"),
        F.first("shingles").alias("shingles"), F.first("paths").alias("paths")))

    found: DataFrame | None = None
    for depth in range(DEPTH, 0, -1):
        level = keep(_linked_at(docs, texts, depth))
        found = level if found is None else found.unionByName(level)
        links, missed = found.agg(F.sum("links"), F.sum(F.element_at("missed", depth))).first()
        if not links or links >= recall * (links + missed):
            break
    linked = keep(found.groupBy("doc_id").agg(F.sum("links").alias("n_links")))
    classes = connected_components(found.select("doc_id", "root"), "doc_id", "root")
    named = (texts.join(linked, texts["text_id"] == linked["doc_id"], "left").drop("doc_id")
             .join(classes, F.col("text_id") == classes["node"], "left"))
    groups = keep(named.select("set_digest", "copies", F.coalesce("n_links", F.lit(0))
                               .alias("n_links"),
                               F.coalesce("component", "text_id").alias("class_id")))
    columns = ["doc_id", "class_id", "n_links", "copies"]
    rows = join_groups(signed.select("doc_id", "set_digest"), groups, ["set_digest"], "copies")
    wordless = signed.where("set_digest IS NULL").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"),
        F.lit(1).cast("long").alias("copies"))
    return rows.select(*columns).unionByName(wordless)


def _linked_at(docs: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Links between texts whose longest common prefix in any tree has length ``depth``."""
    width, path = depth * HASH_BYTES, DEPTH * HASH_BYTES
    under = texts.select("text_id", "shingles", F.explode(F.sequence(
        F.lit(0), F.lit(TREES - 1))).alias("tree"), "paths").select(
            "text_id", "shingles", "tree",
            F.expr(f"substring(paths, tree * {path} + 1, {width})").alias("prefix"),
            F.expr(f"substring(paths, tree * {path} + 1, {width + HASH_BYTES})").alias("longer"))
    nodes = under.groupBy("tree", "prefix").agg(
        F.count(F.lit(1)).alias("texts"), F.sum("shingles").alias("weight"),
        F.min("longer").alias("first"), F.max("longer").alias("last")).where("texts > 1")
    if depth < DEPTH:  # texts under the same child have met already
        nodes = nodes.where("first != last")
    blocks = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS),
                        F.ceil(F.col("weight") / BLOCK_SHINGLES)).cast("int")
    nodes = keep(nodes.select("tree", "prefix", "texts", blocks.alias("blocks")))
    members = keep(join_groups(under.select("text_id", "tree", "prefix"), nodes,
                               ["tree", "prefix"], "texts")
                   .groupBy("text_id").agg(F.collect_list(F.struct("tree", "prefix", "blocks"))
                                           .alias("nodes")))  # one for each tree at most

    # Only texts with company leave their place, once for each node and pair of blocks.
    wanted = with_mark(docs.select(F.col("doc_id").alias("text_id"), "text"),
                       key_marks(members, F.col("text_id")), F.col("text_id"), "wanted")
    sent = (wanted.where("wanted").drop("wanted").join(members, "text_id")
            .join(texts.select("text_id", "paths"), "text_id")
            .select("text_id", "text", "paths", F.explode("nodes").alias("node"))
            .select("text_id", "text", "paths", "node.*")
            .withColumn("block", F.expr("CAST(pmod(xxhash64(text_id), blocks) AS INT)"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("tree", "prefix", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), "block", "text_id", "paths",
                    "text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["tree", "prefix", "low", "high"]
    return (sent.repartition(parts, *place).sortWithinPartitions(*place, "text_id")
            .mapInArrow(partial(_compare, depth), LINKED))


def _compare(depth: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_batches(_node_links(depth, python_rows(batches)), to_arrow_schema(LINKED))


def _node_links(depth: int, rows: Iterable[tuple]) -> Iterator[tuple]:
    """Per text under a node, its new links and the smallest text that they lead to."""
    hashes = _WordHashes()
    for (tree, _, low, high), group in groupby(rows, key=lambda row: row[:4]):
        blocks, ids, paths, sets = [], [], [], []
        for *_, block, text_id, path, text in group:
            if ids and ids[-1] == text_id:
                continue  # the table holds the document twice
            blocks.append(block)
            ids.append(text_id)
            paths.append(path)
            sets.append(shingle_set(text, hashes))
        new = first_meetings(np.frombuffer(b"".join(paths), ">u4").reshape(-1, TREES, DEPTH),
                             tree, depth)
        if low != high:
            side = np.array(blocks)
            new &= side[:, None] != side[None, :]
        if not new.any():
            continue
        alike = similarities(sets)
        links = new & (alike >= SIMILARITY)
        # A link that is found with chance p stands for 1 / p - 1 that are not, at each depth.
        missed = [np.where(links, 1 / chance_to_meet(np.where(links, alike, 1), d) - 1, 0)
                  .sum(axis=1) for d in range(1, DEPTH + 1)]
        roots = smallest_joined(links)
        for i in np.flatnonzero(links.any(axis=1)):
            yield ids[i], ids[roots[i]], int(links[i].sum()), [float(m[i]) for m in missed]


def first_meetings(paths: np.ndarray, tree: int, depth: int) -> np.ndarray:
    """Which pairs share a prefix of ``depth`` in ``tree``, in no tree before, and nowhere more."""
    new = ~np.eye(len(paths), dtype=bool)
    for other in range(TREES):
        same = np.ones_like(new)
        for level in range(min(depth + 1, DEPTH)):
            hashes = paths[:, other, level]
            same &= hashes[:, None] == hashes[None, :]
            if level == depth or level == depth - 1 and other < tree:
                new &= ~same
    return new


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of every pair of sets of hashes."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(n), sizes)
    shared = counts[columns] > 1
    numbers = np.cumsum(counts > 1) - 1
    columns, owners = numbers[columns[shared]], owners[shared]
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((n, n), dtype=np.float32)
    wide = max(1, 4_000_000 // n)
    for start in range(0, int(numbers[-1]) + 1, wide):
        low, high = np.searchsorted(columns, [start, start + wide])
        held = np.zeros((n, min(wide, int(numbers[-1]) + 1 - start)), dtype=np.float32)
        held[owners[low:high], columns[low:high] - start] = 1
        common += held @ held.T
    common = common.astype(np.float64)
    return common / (sizes[:, None] + sizes[None, :] - common)


def smallest_joined(links: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix, the first row that links lead to."""
    roots = np.full(len(links), -1)
    for start in range(len(links)):
        if roots[start] < 0:
            front = np.array([start])
            while len(front):
                roots[front] = start
                front = np.flatnonzero(links[front].any(axis=0) & (roots < 0))
    return roots
