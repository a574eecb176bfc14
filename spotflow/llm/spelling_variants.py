"""Spelling variants among the words of a corpus, found by grams of different lengths.

A gram that occurs in many words says little, so it is read on until it is rarer or
three letters long: the common grams are the inner nodes of a dictionary whose leaves
cut every word into grams, once read from its start and once from its end. One edit
affects only the grams that touch its place. For each place in a word the grams before
it (read from the start) and after it (read from the end) are thus shared with any word
that differs there alone. The lists of all these grams are merged by one join on them
together, and each pair that meets is compared letter by letter.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow.llm.common import keep, limit_batches, python_rows, to_batches

#: Words have at least so many letters, and occur at least so often.
SHORTEST_WORD, LEAST_COUNT = 7, 2
#: The letters of words: ASCII and Latin-1.
WORDS = re.compile(rf"[A-Za-zÀ-ÿ]{{{SHORTEST_WORD},}}")
#: A gram is read on while over this share of all words hold it, up to so many letters.
COMMON_SHARE, LONGEST_GRAM = 0.1, 3
#: Words from this length on are cut into two halves instead.
LONG_WORD = 64
#: A word is a variant of a near word that occurs at least so many times as often.
TIMES_COMMONER = 10
#: Different words that a task counts before it hands its counts on.
HELD_WORDS = 200_000

COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
KEYS = pa.schema([("shared", pa.int64()), ("word", pa.string()), ("n", pa.int64())])


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the words of all texts with A-Z in small letters, and how often they occur."""
    limit_batches(docs.sparkSession)
    return (docs.select("text").mapInArrow(_count_words, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()
    for text, in python_rows(batches):
        held.update(WORDS.findall((text or "").encode().lower().decode()))
        if len(held) >= HELD_WORDS:
            yield from to_batches(held.items(), COUNTS, HELD_WORDS)
            held.clear()
    yield from to_batches(held.items(), COUNTS, HELD_WORDS)


def common_grams(words: DataFrame) -> set[str]:
    """Grams below the full length that over :data:`COMMON_SHARE` of the words hold.

    The alphabet has 126 letters, so there are never more than some 16,000.
    """
    found = words.select("word").mapInArrow(_count_grams, "word string, n long")
    least = words.count() * COMMON_SHARE
    return {row.word for row in found.groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") > least).collect()}


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: Counter[str] = Counter()
    for word, in python_rows(batches):
        held.update({word[at:at + size] for size in range(1, LONGEST_GRAM)
                     for at in range(len(word) - size + 1)})
    yield from to_batches(held.items(), COUNTS)


def gram_ends(word: str, common: set[str]) -> list[int]:
    """Where grams read from the start end. One that the word's end cuts short is left out."""
    ends, start = [0], 0
    for end in range(1, len(word) + 1):
        if end - start == LONGEST_GRAM or word[start:end] not in common:
            ends.append(end)
            start = end
    return ends


def shared_grams(word: str, common: set[str], common_backwards: set[str]) -> set[tuple[int, int]]:
    """How many letters at the start and at the end belong to grams that an edit spares.

    One pair for each different outcome over all places of an edit: before, between and
    after letters, where a letter may be added, and at letters, which may go or change.
    """
    size = len(word)
    ends = gram_ends(word, common)
    starts = [size - end for end in reversed(gram_ends(word[::-1], common_backwards))]
    out = set()
    for place in range(size + 1):
        before = ends[bisect_right(ends, place) - 1]
        for after in range(place, min(place + 1, size) + 1):
            out.add((before, size - starts[bisect_left(starts, after)]))
    return out


def _gram_keys(common: set[str], batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    backwards = {gram[::-1] for gram in common}

    def rows():
        for word, n in python_rows(batches):
            size = len(word)
            parts = set() if size > LONG_WORD else {
                (word[:before], word[size - after:])
                for before, after in shared_grams(word, common, backwards)}
            if size >= LONG_WORD:
                for shorter in (size - 1, size):  # the length of the shorter word of a pair
                    half = shorter // 2
                    parts |= {(word[:half], f"{shorter}<"), (f"{shorter}>", word[half - shorter:])}
            for start, end in parts:
                yield zlib.crc32(start.encode()) << 31 ^ zlib.crc32(end.encode()), word, n

    return to_batches(rows(), KEYS, 5000)


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, n, other_n``: pairs of words that one added, lost or changed letter parts.

    Each pair comes once, with ``word < other``. ``words`` holds ``word, n``.
    """
    keys = keep(words.select("word", "n").mapInArrow(
        partial(_gram_keys, common_grams(words)), "shared long, word string, n long"))
    others = keys.select("shared", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return (keys.join(others, "shared")
            .where("word < other AND abs(length(word) - length(other)) <= 1"
                   " AND levenshtein(word, other, 1) = 1")
            .select("word", "other", "n", "other_n").distinct())


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each word of the texts with the commoner spelling that it is a variant of.

    Columns: ``word``; ``n``, how often it occurs; ``n_near``, how many words are one
    edit away; ``form``, the commonest of these (ties: the smallest), if it occurs at
    least :data:`TIMES_COMMONER` times as often, and its count ``form_n``; ``root``, where
    following the forms ends, or the word itself. Null texts hold no words; repeated rows
    count again; other columns of ``docs`` are ignored.
    """
    words = keep(count_words(docs))
    pair = F.explode(F.array(F.struct("word", F.col("other").alias("near"), F.col("other_n")),
                             F.struct(F.col("other").alias("word"), F.col("word").alias("near"),
                                      F.col("n").alias("other_n")))).alias("pair")
    best = (near_words(words).select(pair).select("pair.*").groupBy("word")
            .agg(F.count("*").alias("n_near"),
                 F.min(F.struct((-F.col("other_n")).alias("order"), "near")).alias("best")))
    is_form = -F.col("best.order") >= TIMES_COMMONER * F.col("n")
    forms = keep(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.order")).alias("form_n")))
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of all words with a form, each join doubling how far forms are followed."""
    links = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("form_n")).first()[0] or 0
    for _ in range(len(str(most)).bit_length()):  # counts grow tenfold with every step
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = keep(links.join(further, "root", "left")
                     .select("word", F.coalesce("further", "root").alias("root")))
    return links
