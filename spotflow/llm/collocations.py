"""Phrases whose words belong together, counted over pairs of units ranked by frequency.

A task gives the words of its texts numbers by their frequency, so pairs of common
words fall into few square tiles of the table of all pairs. A tile that holds many
pairs is counted directly by address, the others as sorted coordinates. Pairs that are
frequent in the whole corpus become units themselves, are ranked again, and two that
overlap are a phrase of one more word. Which phrases are frequent is known from the
summed counts of the step before; tasks get it as a table of marks.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spotflow.llm.common import keep, limit_batches, python_rows, to_batches

#: Phrases have at most so many words, and occur at least so often in their language.
MOST_WORDS, LEAST_COUNT = 4, 30
#: Rows of a language's report.
TOP = 2000
#: Phrases do not reach across these signs and line ends; words lie between spaces and tabs.
SIGNS = b".,;:!?\n\v\f\r"
WORDS_AND_SIGNS = re.compile(rb"[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]")
#: A tile is so many units wide and high, and is counted by address if its pairs number at
#: least this share of its cells.
TILE, DENSE_SHARE = 256, 1 / 8
#: Words in a stored block of texts, which holds a few megabytes.
BLOCK_WORDS = 1_000_000
#: Bits in the table of marks: so many a frequent phrase, within these bounds. With more
#: phrases than the table can tell apart, tasks hand on more rare ones; the result is the same.
BITS_EACH, LEAST_BITS, MOST_BITS = 16, 1 << 16, 1 << 28

BLOCKS = pa.schema([("lang", pa.string()), ("n", pa.int64()), ("words", pa.binary()),
                    ("numbers", pa.binary())])
#: Odd factors that spread hashes over 64 bits.
STEP, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])


class _Numbers(dict):
    """New words get the next number; signs are all number 0."""

    def __init__(self):
        super().__init__((SIGNS[at:at + 1], 0) for at in range(len(SIGNS)))
        self.words = [b"."]

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self.words)
        self.words.append(word)
        return self[word]


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as blocks of word numbers, and the words that they stand for."""
    held: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    size = 0

    def blocks():
        for lang, (numbers, texts) in held.items():
            found = np.concatenate(texts)
            planes = found.view(np.uint8).reshape(-1, 4).T  # the last are mostly zeros
            yield (lang, int(np.count_nonzero(found)), zlib.compress(b" ".join(numbers.words), 1),
                   zlib.compress(planes.tobytes(), 1))

    for lang, text in python_rows(batches):
        if lang not in held:
            held[lang] = _Numbers(), []
        numbers, texts = held[lang]
        words = WORDS_AND_SIGNS.findall((text or "").encode().lower() + b"\n")
        texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        size += len(words)
        if size >= BLOCK_WORDS:
            yield from to_batches(blocks(), BLOCKS, 1)
            held.clear()
            size = 0
    yield from to_batches(blocks(), BLOCKS, 1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            lang, _, words, numbers = (column[row].as_py() for column in batch.columns)
            planes = np.frombuffer(zlib.decompress(numbers), np.uint8).reshape(4, -1)
            yield (lang, zlib.decompress(words).split(b" "),
                   np.ascontiguousarray(planes.T).view(np.int32)[:, 0])


def tally(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count pairs of ranks: ``left, right, n`` of each different pair, and each pair's place there.
    """
    if not len(left):
        return left, right, np.zeros(0, int), np.zeros(0, int)
    width = int(right.max()) // TILE + 1
    tile = left.astype(np.int64) // TILE * width + right // TILE
    is_dense = np.bincount(tile) >= DENSE_SHARE * TILE * TILE
    beside = is_dense[tile]
    place = np.empty(len(left), np.int64)

    numbers = np.cumsum(is_dense) - 1
    cell = (numbers[tile[beside]] * TILE + left[beside] % TILE) * TILE + right[beside] % TILE
    dense = np.bincount(cell)
    cells = np.flatnonzero(dense)
    at_cell = np.zeros(len(dense), np.int64)
    at_cell[cells] = np.arange(len(cells))
    place[beside] = at_cell[cell]
    tiles = np.flatnonzero(is_dense)[cells // TILE ** 2]

    codes, at, sparse = np.unique(left[~beside].astype(np.int64) << 32 | right[~beside],
                                  return_inverse=True, return_counts=True)
    place[~beside] = at + len(cells)
    return (np.concatenate([tiles // width * TILE + cells // TILE % TILE, codes >> 32]),
            np.concatenate([tiles % width * TILE + cells % TILE, codes & (1 << 32) - 1]),
            np.concatenate([dense[cells], sparse]), place)


def marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the table of marks has each hash; few others than those put in share a mark."""
    at = hashes >> np.uint64(64 - int(len(marks) * 64).bit_length() + 1)
    return marks[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) != 0


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * SPREAD


def block_phrases(words: list[bytes], numbers: np.ndarray, marks: list[np.ndarray],
                  most_words: int, named: bool) -> Iterator[tuple]:
    """Hashes, counts and (if ``named``) texts of a block's phrases, by their length.

    Each round pairs neighbouring units: words first, then phrases that overlap in all
    words but one. Where marks are known for a length, the others are passed over.
    """
    hashes = ends = word_hashes(words)
    counts = np.bincount(numbers, minlength=len(words))
    counts[0] = 0  # signs
    places = np.flatnonzero(numbers)
    at, phrases, tails = numbers[places], words, words
    for size in range(1, most_words + 1):
        keep_all = size > len(marks)
        found = np.flatnonzero(counts if keep_all else counts * marked(hashes, marks[size - 1]))
        order = found[np.argsort(-counts[found], kind="stable")]
        if named and size == 1:
            phrases = tails = [words[i] for i in order.tolist()]
        elif named:
            phrases = [phrases[i] + b" " + tails[j]
                       for i, j in zip(left[order].tolist(), right[order].tolist())]
            tails = [tails[j] for j in right[order].tolist()]
        yield hashes[order], counts[order], phrases
        if size == most_words:
            return
        ranks = np.full(len(hashes), -1, np.int64)
        ranks[order] = np.arange(len(order))
        units = np.full(len(numbers) + 1, -1, np.int64)
        units[places] = ranks[at]
        places = np.flatnonzero((units[:-1] >= 0) & (units[1:] >= 0))
        left, right, counts, at = tally(units[places], units[places + 1])
        hashes, ends = hashes[order], ends[order]
        hashes, ends = (hashes[left] * STEP + ends[right]) * SPREAD, ends[right]


def _hash_phrases(known, bits: int,
                  batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of phrases by the first bits of their hash, for the first length without marks."""
    marks = known.value
    for _, words, numbers in _blocks(batches):
        *_, (hashes, counts, _) = block_phrases(words, numbers, marks, len(marks) + 1, named=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array((hashes >> np.uint64(64 - bits)).astype(np.int64)),
             pa.array(counts.astype(np.int64))], names=["place", "f"])


def _count_phrases(known, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return to_batches(((lang, phrase.decode(), n) for lang, words, numbers in _blocks(batches)
                       for _, counts, phrases in block_phrases(words, numbers, known.value,
                                                               MOST_WORDS, named=True)
                       for phrase, n in zip(phrases, counts.tolist())), COUNTS, 5000)


def _marks(places: DataFrame, bits: int) -> np.ndarray:
    """A table of bits, as 64-bit words, that marks the first bits of the hashes given."""
    size = LEAST_BITS
    while size < min(MOST_BITS, 1 << bits, places.count() * BITS_EACH):
        size *= 2
    placed = places.select(F.shiftright("place", bits + 1 - size.bit_length()).alias("bit"))
    rows = (placed.groupBy(F.shiftright("bit", 6).alias("at"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")).alias("word"))).toArrow()
    marks = np.zeros(size // 64, np.uint64)
    marks[rows["at"].to_numpy()] = rows["word"].to_numpy().astype(np.uint64)
    return marks


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lang, n``: all words of a language; and ``lang, phrase, f`` of its frequent phrases.

    Texts are turned into numbers once and stored. Most phrases are rare, so the phrases of
    each length are first counted by a short hash, among those that the frequent ones of one
    word less make up. Only phrases whose hash is frequent are then counted by their text.
    """
    limit_batches(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast
    blocks = keep(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
                  .mapInArrow(_encode, "lang string, n long, words binary, numbers binary"))
    totals = keep(blocks.groupBy("lang").agg(F.sum("n").alias("n")))
    size = totals.agg(F.sum("n")).first()[0] or 0
    bits = min(max(LEAST_BITS, size * BITS_EACH).bit_length(), 62)
    marks: list[np.ndarray] = []
    for _ in range(MOST_WORDS):
        hashed = blocks.mapInArrow(partial(_hash_phrases, broadcast(marks), bits),
                                   "place long, f long")
        marks = [*marks, _marks(keep(hashed.groupBy("place").agg(F.sum("f").alias("f"))
                                     .where(F.col("f") >= LEAST_COUNT).select("place")), bits)]
    phrases = blocks.mapInArrow(partial(_count_phrases, broadcast(marks)),
                                "lang string, phrase string, f long")
    return totals, keep(phrases.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
                        .where(F.col("f") >= LEAST_COUNT))


def collocations(docs: DataFrame) -> DataFrame:
    """The phrases of each language that occur most often for how often their parts do.

    Columns: ``lang`` (null: ``und``), ``rank``, ``phrase``, ``a`` (its occurrences), ``l``
    and ``r`` (those of its two parts at the cut that scores lowest), ``n`` (all words of the
    language) and ``score`` = 2,000,000 a / (l + r), rounded down. Phrases have 2 to 4 words,
    A-Z in small letters. One that a longer phrase holds at least 80 % of the time is left
    out. Null and empty texts hold no phrase; repeated rows count again.
    """
    totals, parts = frequent_phrases(docs)
    words = (parts.withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
             .where("size(words) > 1"))

    cuts = words.select("lang", "phrase", "a", F.explode(F.expr(
        "transform(sequence(1, size(words) - 1), k -> struct(k, array_join(slice(words, 1, k), ' ')"
        " AS first, array_join(slice(words, k + 1, size(words)), ' ') AS rest))")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut.*")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)),
                         ["lang", part])
    score = F.expr("CAST(a AS DECIMAL(20)) * 2000000 div (CAST(l AS DECIMAL(20)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = words.where("size(words) > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), k -> transform("
        "sequence(1, size(words) - k + 1), i -> array_join(slice(words, i, k), ' '))))"))
        .alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = (scored.join(longer, ["lang", "phrase"], "left")
             .where("longer IS NULL OR 5 * longer < 4 * a")
             .select("lang", "phrase", "a", "cut.*"))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
