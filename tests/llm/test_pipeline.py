"""Learned models on held-out rows, the whole pipeline, and every operator on empty tables."""

import os
import zlib

import pytest

import corpus_pipeline
from spotflow.llm import (byte_pairs, language_id, main_text, mixing, near_copies,
                          phrase_fingerprints, queries, repeated_passages, toxicity, web_archive)
from spotflow.llm.common import read_table
from spotflow.llm.exact_copies import copies_with_digests


def test_languages_of_held_out_documents(spark, sf001):
    languages = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").collect()}
    rows = queries.document_languages(spark, sf001).collect()
    held_out = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held_out} == {i for i in languages
                                            if zlib.crc32(str(i).encode()) % 4 == 2}
    right = sum(r.lang_pred == languages[r.doc_id] for r in held_out)
    assert right >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(odd_documents):
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd_documents).collect()}
    assert [got[i] for i in (1, 2, 3)] == ["und"] * 3 and got[4] == "en"


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    rows = [r for r in queries.document_toxicity(spark, folder).collect()
            if r.held_out and r.doc_id in labels]
    toxic = [r for r in rows if labels[r.doc_id] == 1]
    clean = [r for r in rows if labels[r.doc_id] == 0]
    assert sum(r.predicted for r in toxic) >= 0.8 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.01 * len(clean)


def test_toxicity_without_labels(odd_documents, spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    docs = odd_documents.unionByName(odd_documents.limit(1).selectExpr(
        "99L AS doc_id", "'you stupid moron' AS text", "lang", "source", "n_chars", "size", "word"))
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, none).collect()}
    assert got.pop(99) == 1 and not any(got.values())


def test_pipeline(spark, sf001, fresh_output):
    docs = read_table(spark, sf001, "documents")
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == ["doc_id", "n_tokens", "ids"]
    assert 0 < result.count() and result.join(docs, "doc_id", "left_anti").count() == 0
    clean = corpus_pipeline.drop_toxic(spark, docs, sf001)
    once = corpus_pipeline.drop_exact_copies(spark, clean, sf001)
    assert clean.columns == once.columns == docs.columns
    assert once.count() == once.select("text").distinct().count() == clean.select(
        "text").distinct().count()


@pytest.mark.parametrize("operator", [
    copies_with_digests, near_copies.near_copies, repeated_passages.without_repeats,
    mixing.mix_sources, mixing.mixed_documents, phrase_fingerprints.edited_fingerprints,
    language_id.identify_languages,
    lambda docs: byte_pairs.encoding_digests(docs, queries.default_ranks()),
    lambda docs: toxicity.toxicity_scores(docs, docs.selectExpr("doc_id", "1 AS toxic")),
    lambda docs: main_text.extract_main_text(docs.selectExpr("doc_id page_id", "text url",
                                                             "text html")),
    lambda docs: web_archive.archived_pages(docs.sparkSession, docs.selectExpr(
        "doc_id page_id", "text url", "text html"))])
def test_empty_tables(documents, fresh_output, operator):
    assert operator(documents([(1, "x")]).where("doc_id > 1")).count() == 0
