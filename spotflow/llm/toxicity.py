"""Toxicity scores by weak supervision.

Many voters look at a text: each knows one word, one word stem or one
pattern. A generative label model estimates how often every voter speaks up on
toxic and on clean texts, and which voters repeat each other, and turns their
votes into the chance that a text is toxic. A linear classifier learns from
these chances, and scores every text.

Most words come from labelled texts: those that are common among toxic ones and
next to unknown among clean ones. A short list of English insults starts it off.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StructField, StructType)

from spotflow.llm.common import keep, map_rows, python_rows

#: Plain insults that vote from the start.
INSULTS = """idiot idiots moron morons stupid dumb loser losers trash garbage scum worthless
pathetic disgusting clown imbecile bastard jerk creep vermin filth""".split()
#: Patterns over the whole text; each is one voter.
PATTERNS = {
    "you are a": re.compile(r"\byou(?: are|'re) (?:such )?an? ", re.I),
    "shut up": re.compile(r"\b(?:shut up|go away|get lost|drop dead)\b", re.I),
    "hate": re.compile(r"\bi hate (?:you|them|these|those)\b", re.I),
    "exclamation": re.compile(r"!{3}"),
}
WORDS = re.compile(r"[^\W\d_]+")
#: Letters of a word stem.
STEMS = (4, 5, 6)

#: At most about so many labelled texts of each kind are learned from.
MOST_TOXIC, MOST_CLEAN = 4000, 8000
#: A term becomes a voter if its share among toxic texts is so many times its share among clean
#: ones, and if it is in too many toxic texts for chance: of all terms that are spread at
#: random, about so many would pass.
LEAST_RATIO, BY_CHANCE = 30, 0.05
#: How far a given label is trusted next to the voters.
LABEL_TRUST = 0.95
ROUNDS = 20


@dataclass
class Model:
    """Voters by name, and the linear classifier over their votes."""

    voters: dict[str, int]
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The chance that a text is toxic."""
        spoken = votes(text, self.voters)
        return float(_chance(self.bias + self.weights[spoken].sum()))


def terms(text: str | None) -> set[str]:
    """The words of a text, and their stems marked by a star."""
    words = set(WORDS.findall((text or "").lower()))
    return words.union(*({f"{word[:n]}*" for word in words if len(word) > n} for n in STEMS))


def votes(text: str | None, voters: dict[str, int]) -> list[int]:
    """The voters that speak up on a text."""
    text = text or ""
    spoken = [voters[term] for term in terms(text) if term in voters]
    return sorted(spoken + [voters[name] for name, pattern in PATTERNS.items()
                            if name in voters and pattern.search(text)])


def _chance(log_odds):
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def telling_terms(sample: DataFrame) -> list[str]:
    """Terms of ``sample`` (``text, toxic``) that set toxic texts apart, the best first.

    All terms that pass are returned; the bounded sample bounds their number.
    """
    counted = sample.select("text", "toxic").mapInArrow(
        _term_counts, "term string, toxic long, clean long")
    sizes = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (size or 0 for size in sizes)
    ratio = ((F.col("toxic") + 0.1) / (toxic + 1)) / ((F.col("clean") + 0.1) / (clean + 1))
    every = keep(counted.groupBy("term").agg(F.sum("toxic").alias("toxic"),
                                             F.sum("clean").alias("clean")))
    share = (toxic + 1) / (toxic + clean + 2)
    least = np.log(max(1, every.count()) / BY_CHANCE) / -np.log(share)
    found = (every.where((F.col("toxic") >= float(least)) & (ratio >= LEAST_RATIO))
             .orderBy(F.desc(F.col("toxic") * F.log(ratio)), "term"))
    return [row.term for row in found.collect()]


def _term_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter(), Counter()
    for text, toxic in python_rows(batches):
        counts[toxic].update(terms(text))
    clean, toxic = counts
    found = list(toxic.keys() | clean.keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(found, pa.string()), pa.array([toxic[t] for t in found], pa.int64()),
         pa.array([clean[t] for t in found], pa.int64())], ["term", "toxic", "clean"])


def label_model(spoken: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The chance that each text is toxic, from its votes and its given label (-1 for none).

    Expectation and maximisation over how often each voter speaks up on toxic and
    on clean texts. Voters that speak up together more than the texts' kinds
    explain are correlated; each counts only for its own part. A silent voter says
    nothing, as its word may belong to another language; that all are silent does.
    """
    chances = np.select([labels == 1, labels == 0], [LABEL_TRUST, 1 - LABEL_TRUST], 0.5)
    given = np.log(chances / (1 - chances))
    nobody = spoken.sum(axis=1) == 0
    for _ in range(ROUNDS):
        toxic = chances.sum()
        clean = len(chances) - toxic
        on_toxic = (chances @ spoken + 0.5) / (toxic + 1)
        on_clean = ((1 - chances) @ spoken + 0.5) / (clean + 1)
        left = spoken - np.outer(chances, on_toxic) - np.outer(1 - chances, on_clean)
        shared = left.T @ left
        spread = np.sqrt(np.diag(shared)) + 1e-9
        own = 1 / np.maximum(1, np.maximum(shared / np.outer(spread, spread), 0.05).sum(axis=1)
                             - 0.05 * spoken.shape[1])
        mute = np.log((chances @ nobody + 0.5) / (toxic + 1)
                      / (((1 - chances) @ nobody + 0.5) / (clean + 1)))
        updated = _chance(given + spoken @ (own * np.log(on_toxic / on_clean)) + nobody * mute
                          + np.log((toxic + 1) / (clean + 1)))
        if np.abs(updated - chances).max() < 1e-4:
            break
        chances = updated
    return chances


def linear_classifier(spoken: np.ndarray, chances: np.ndarray, steps: int = 25,
                      ridge: float = 5e-6) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method: a weight a voter, and a bias.

    Both kinds of texts weigh the same together, so that rare toxic ones count.
    """
    inputs = np.column_stack([spoken, np.ones(len(spoken), dtype=spoken.dtype)])
    held = np.append(np.full(spoken.shape[1], ridge), ridge / 100)
    kind = chances > 0.5
    balance = np.where(kind, 0.5 / max(1, kind.sum()), 0.5 / max(1, (~kind).sum()))
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        now = _chance(inputs @ weights)
        slope = inputs.T @ (balance * (now - chances)) + held * weights
        bend = inputs.T @ (inputs * (balance * now * (1 - now))[:, None]) + np.diag(held)
        move = np.linalg.solve(bend, slope)
        weights = weights - move * min(1, 4 / max(1e-9, np.abs(move).max()))
        if np.abs(move).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = MOST_TOXIC,
          most_clean: int = MOST_CLEAN) -> Model:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id, toxic``) covers.

    At most about ``most_toxic`` and ``most_clean`` texts are used, picked by a
    hash of the id. Without labels, only the listed insults count.
    """
    labels = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = dict(labels.groupBy("toxic").count().collect())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    picked = labels.where(draw < F.when(F.col("toxic") == 1, most_toxic / counts.get(1, 1))
                          .otherwise(most_clean / counts.get(0, 1)))
    sample = keep(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                  .select("text", F.col("toxic").cast("int").alias("toxic")))
    names = list(dict.fromkeys([*telling_terms(sample), *INSULTS, *PATTERNS]))
    voters = {name: i for i, name in enumerate(names)}
    schema = StructType([StructField("votes", ArrayType(IntegerType())),
                         StructField("toxic", IntegerType())])
    rows = map_rows(sample, schema, partial(_votes, voters)).collect()  # a bounded sample
    if not rows:
        return Model(voters, np.isin(names, INSULTS) * 8.0, -4.0)
    # Each term also stands as a text of its own, since toxic texts may hold only one.
    alone = [votes(name.rstrip("*"), voters) or [i] for name, i in voters.items()]
    heard = [row.votes for row in rows] + alone
    spoken = np.zeros((len(heard), len(voters)), dtype=np.float32)
    for i, places in enumerate(heard):
        spoken[i, places] = 1
    given = np.array([row.toxic for row in rows] + [-1] * len(alone))
    return Model(voters, *linear_classifier(spoken, label_model(spoken, given)))


def _votes(voters: dict[str, int]):
    return lambda text, toxic: (votes(text, voters), toxic)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted`` for every whole text; null counts as empty."""
    schema = StructType([StructField("doc_id", LongType()), StructField("score", DoubleType()),
                         StructField("predicted", IntegerType())])
    return map_rows(docs.select("doc_id", "text"), schema, partial(_score, model))


def _score(model: Model):
    def score_text(doc_id, text):
        chance = model.score(text)
        return doc_id, chance, int(chance >= 0.5)
    return score_text


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a model of ``docs`` and ``labels`` scores below one half."""
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    @F.pandas_udf(BooleanType())
    def is_toxic(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shared.value.score(text) >= 0.5).astype(bool)

    return docs.where(~is_toxic("text"))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every document by a model that one fold had no part in.

    Columns: ``doc_id, held_out, score, predicted``. Labels of rows whose CRC-32 of
    the id as text is divisible by ``folds`` are never seen. Empty and null texts
    get the score of a text on which no voter speaks up.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    model = train(docs, labels.where(fold != 0))
    return score(docs, model).select("doc_id", (fold == 0).alias("held_out"), "score", "predicted")
