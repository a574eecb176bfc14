"""Text queries over the stored tables: each reads whole tables and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from spotflow.llm import (byte_pairs, collocations, exact_copies, language_id, main_text, mixing,
                          near_copies, phrase_fingerprints, repeated_passages, toxicity,
                          web_archive, word_pieces)
from spotflow.llm.common import read_table


def near_copy_classes(spark: SparkSession, location: str) -> DataFrame:
    """Each document's class of near copies, and how many different texts it is linked to."""
    return near_copies.near_copies(read_table(spark, location, "documents"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from the ``lang`` of three quarters of them."""
    return language_id.identify_languages(read_table(spark, location, "documents"))


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labels."""
    return toxicity.toxicity_scores(read_table(spark, location, "documents"),
                                    read_table(spark, location, "labels"))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every stored page."""
    return main_text.extract_main_text(read_table(spark, location, "pages"))


def texts_without_repeats(spark: SparkSession, location: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere too."""
    return repeated_passages.without_repeats(read_table(spark, location, "documents"))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document go into a mix of all sources at their target weights."""
    return mixing.mix_sources(read_table(spark, location, "documents"))


def exact_copy_groups(spark: SparkSession, location: str) -> DataFrame:
    """Each document's group of identical texts, and the document of the group that stays."""
    return exact_copies.copies_with_digests(read_table(spark, location, "documents"))


def archive_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive every page with payloads stored once, and report the records read back."""
    return web_archive.archived_pages(spark, read_table(spark, location, "pages"))


def token_digests(spark: SparkSession, location: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document with a byte-level vocabulary.

    ``ranks_path`` defaults to the multilingual rank file in ``$TOKENIZER_DIR``.
    """
    return byte_pairs.encoding_digests(read_table(spark, location, "documents"),
                                       ranks_path or default_ranks())


def default_ranks() -> str:
    """The multilingual rank file of the folder that ``$TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def edited_text_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document, of an edited text of it, and their likeness."""
    return phrase_fingerprints.edited_fingerprints(read_table(spark, location, "documents"))


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, location, "documents"))


def word_token_digests(spark: SparkSession, location: str,
                       definition_path: str | None = None) -> DataFrame:
    """Encode and decode every document with a vocabulary of words and word parts.

    ``definition_path`` defaults to the file of that vocabulary in ``$TOKENIZER_DIR``.
    """
    path = definition_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return word_pieces.word_digests(read_table(spark, location, "documents"), path)
