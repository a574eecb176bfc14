"""Language identification from character n-grams.

A sparse multinomial logistic regression over TF-IDF weights of hashed character
n-grams. It learns with the follow-the-regularised-leader rule, whose L1 part
keeps most weights at zero and whose L2 part keeps the rest small. Several
learners each see their share of a bounded sample and their weights are
averaged. A temperature, fitted on rows that no learner saw, then turns scores
into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType)

from spotflow.llm.common import keep, map_rows, python_rows

#: Hashed features.
FEATURES = 1 << 15
#: Letters in an n-gram.
SIZES = (1, 2, 3)
#: At most about so many documents of each language are learned from.
MOST_PER_LANGUAGE = 2000
#: Learners whose weights are averaged; one more share of the sample sets the temperature.
LEARNERS = 4
PASSES = 3
STEP, SMOOTHING, L1, L2 = 0.5, 1.0, 0.02, 0.1
TEMPERATURES = tuple(np.geomspace(0.02, 4, 40))
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Model:
    """What a prediction needs; a few megabytes at most."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, text: str) -> np.ndarray:
        """One score per language, before the temperature."""
        places, values = weighed(text, self.rarity)
        return self.bias + values @ self.weights[places]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter."""
        if not self.languages or not text or not letters(text).any():
            return UNKNOWN, 0.0
        chances = softmax(self.scores(text) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


@cache
def _letter_table() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4")


def letters(text: str) -> np.ndarray:
    """Which characters are letters."""
    return _letter_table()[_codes(text)]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places of the n-grams of a text among the features, and how often each occurs.

    Runs of anything but letters count as one space.
    """
    codes = _codes(" " + text + " ")
    is_letter = _letter_table()[codes]
    wanted = is_letter.copy()
    wanted[1:] |= is_letter[:-1]
    wanted[0] = True
    codes = np.where(is_letter, codes, 32)[wanted].astype(np.uint64)
    counts = np.zeros(FEATURES, dtype=np.int64)
    mixed = np.zeros_like(codes)
    for size in range(1, max(SIZES) + 1):
        mixed = (mixed[:len(codes) - size + 1] + codes[size - 1:] + np.uint64(1)) * _MIX
        if size in SIZES:
            counts += np.bincount((mixed >> np.uint64(49)).astype(np.int64), minlength=FEATURES)
    places = np.flatnonzero(counts)
    return places, counts[places]


def weighed(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF weights of a text's n-grams, of length one together."""
    places, counts = gram_counts(text)
    values = (1 + np.log(counts)) * rarity[places]
    return places, values / max(np.linalg.norm(values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max())
    return grown / grown.sum()


def gram_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every feature, over all texts of ``docs``."""
    counted = docs.select("text").mapInArrow(_document_frequencies, "place long, documents long")
    found = counted.groupBy("place").agg(F.sum("documents").alias("documents")).collect()
    documents = np.zeros(FEATURES + 1)
    for place, n in found:  # one row a feature, and one for the number of texts
        documents[place] = n
    return np.log((1 + documents[FEATURES]) / (1 + documents[:FEATURES])) + 1


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(FEATURES + 1, dtype=np.int64)
    for (text,) in python_rows(batches):
        found[gram_counts(text or "")[0]] += 1
        found[FEATURES] += 1
    places = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(found[places])],
                                     ["place", "documents"])


def train(labelled: DataFrame, most_per_language: int = MOST_PER_LANGUAGE) -> Model:
    """Learn from ``text`` and ``lang`` of ``labelled`` (``doc_id, text, lang``).

    Rarity comes from all rows. Weights come from a sample of at most about
    ``most_per_language`` documents of each language, picked by a hash of the id.
    Without rows the model knows no language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {row.lang: row.n for row in
              labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(counts)
    rarity = gram_rarity(labelled)
    model = Model(languages, rarity, np.zeros((FEATURES, len(languages))),
                  np.zeros(len(languages)))
    if not languages:
        return model
    chance = F.lit(0.0)
    for lang, n in counts.items():
        chance = F.when(F.col("lang") == lang, min(1.0, most_per_language / n)).otherwise(chance)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    sample = keep(labelled.where(draw < chance * 1_000_003).select(
        "doc_id", "text", "lang", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(LEARNERS + 1))
        .alias("share")))

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        return _learn(languages, rarity, rows)

    learned = sample.where(F.col("share") < LEARNERS).groupBy("share").applyInPandas(
        learn, "place long, language int, weight double")
    for place, language, weight in learned.groupBy("place", "language").agg(
            F.sum("weight")).collect():  # at most features times languages
        if place == FEATURES:
            model.bias[language] = weight / LEARNERS
        else:
            model.weights[place, language] = weight / LEARNERS
    losses = map_rows(sample.where(F.col("share") == LEARNERS).select("text", "lang"),
                      StructType([StructField(f"t{i}", DoubleType())
                                  for i in range(len(TEMPERATURES))]), partial(_losses, model))
    totals = losses.agg(*(F.sum(name) for name in losses.columns)).first()
    if totals[0] is not None:
        model.temperature = float(TEMPERATURES[int(np.argmin(totals))])
    return model


def _learn(languages: list[str], rarity: np.ndarray, rows: pd.DataFrame) -> pd.DataFrame:
    """Follow the regularised leader over one share of the sample."""
    rows = rows.sort_values("doc_id")
    examples = [(*weighed(text, rarity), languages.index(lang))
                for text, lang in zip(rows["text"], rows["lang"], strict=True)]
    sums = np.zeros((FEATURES + 1, len(languages)))
    squares = np.zeros_like(sums)

    def weights(at):
        z = sums[at]
        strength = L1 * (np.asarray(at) < FEATURES)[:, None]  # the bias is not held back
        return -np.sign(z) * np.maximum(np.abs(z) - strength, 0) / (
            (SMOOTHING + np.sqrt(squares[at])) / STEP + L2)

    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            places, values, truth = examples[i]
            at, x = np.append(places, FEATURES), np.append(values, 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[truth] -= 1
            slope = x[:, None] * error
            grown = squares[at] + slope ** 2
            sums[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / STEP * w
            squares[at] = grown
    final = weights(np.arange(FEATURES + 1))
    places, found = np.nonzero(final)
    return pd.DataFrame({"place": places, "language": found.astype("int32"),
                         "weight": final[places, found]})


def _losses(model: Model):
    def losses(text, lang):
        scores, truth = model.scores(text), model.languages.index(lang)
        return tuple(-float(np.log(max(softmax(scores / t)[truth], 1e-12)))
                     for t in TEMPERATURES)
    return losses


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text of ``docs``."""
    schema = StructType([StructField("doc_id", LongType()), StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_rows(docs.select("doc_id", "text"), schema, partial(_predict, shared))


def _predict(shared):
    model = shared.value
    return lambda doc_id, text: (doc_id, *model.predict(text))


def identify_languages(docs: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Predict the language of every document by a model that one fold had no part in.

    Columns: ``doc_id, held_out, lang_pred, score``. Folds go by CRC-32 of the id
    as text. Null texts and texts without a letter are ``und`` with score 0; rows
    without ``lang`` are predicted but not learned from.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    model = train(docs.where(fold != held_out_fold).select("doc_id", "text", "lang"))
    scored = predict(docs, model)
    return scored.select("doc_id", (fold == held_out_fold).alias("held_out"), "lang_pred", "score")
