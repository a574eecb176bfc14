"""Merges by key: which buckets they rewrite, what a stopped one leaves, and late files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from spotflow.operators.records import record_states, record_versions
from spotflow.sources import keyed_store as K
from spotflow.sources import record_parsers as RP


def latest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="spotflow-keyed-")


def table(spark, rows):
    return spark.createDataFrame(rows, "id long, value string")


def stored_files(path):
    return {os.path.join(where, name) for where, _, names in os.walk(path) for name in names
            if name.endswith(".parquet") and "_merges" not in where}


def test_one_key_rewrites_one_bucket(spark, folder):
    schema = table(spark, []).schema
    assert len(K.merge_by_key(table(spark, [(i, "a") for i in range(500)]), folder, "id",
                              latest)) == K.BUCKETS
    before = stored_files(folder)
    assert len(K.merge_by_key(table(spark, [(7, "b")]), folder, "id", latest)) == 1
    assert len(stored_files(folder) - before) == 1
    rows = dict(map(tuple, K.read_keyed(spark, folder, schema).collect()))
    assert rows == {i: "b" if i == 7 else "a" for i in range(500)}
    assert K.merge_by_key(table(spark, []), folder, "id", latest) == []


def test_a_stopped_merge_changes_nothing(spark, folder, monkeypatch):
    schema = table(spark, []).schema
    K.merge_by_key(table(spark, [(1, "a"), (2, "a")]), folder, "id", latest)
    create = type(spark).createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda self, data, *rest: 1 / 0 if data
                        else create(self, data, *rest))  # stops when the mark is written
    more = spark.range(3).select("id", F.lit("z").alias("value"))
    with pytest.raises(ZeroDivisionError):
        K.merge_by_key(more, folder, "id", latest)
    monkeypatch.undo()
    assert dict(map(tuple, K.read_keyed(spark, folder, schema).collect())) == {1: "a", 2: "a"}
    K.merge_by_key(more, folder, "id", latest)
    assert set(dict(map(tuple, K.read_keyed(spark, folder, schema).collect())).values()) == {"z"}


def text_file(spark, name, day, *plans):
    """A made-up record file with one row a plan, all of patient 1."""
    rows = "".join(f"1\tAnn\t{plan}\t[]\t[]\r\n" for plan in plans)
    content = f"patient_id\tname\tplan\tlabs\tclaims\r\n{rows}".encode()
    return [(f"/drop/{name}.txt", "txt", len(content), dt.datetime(2026, 1, day), bytearray(content))]


def load(spark, folder, files, parsed):
    def read(new):
        parsed.append(new.select("path"))
        return RP.typed_records(RP.parse_files(new))

    frame = spark.createDataFrame(
        files, "path string, kind string, length long, modification_time timestamp, content binary")
    states = K.merge_new_files(frame, folder, "patient_id", read, record_states)
    return [(row.valid_from.day, row.valid_to and row.valid_to.day, row.plan)
            for row in record_versions(states).orderBy("valid_from").collect()]


def test_late_files_and_returning_versions(spark, folder):
    parsed = []
    files = text_file(spark, "a", 1, "gold") + text_file(spark, "c", 20, "gold")
    assert load(spark, folder, files, parsed) == [(1, None, "gold")]
    files += text_file(spark, "b", 10, "silver")  # lands late, between the two
    want = [(1, 10, "gold"), (10, 20, "silver"), (20, None, "gold")]
    assert load(spark, folder, files, parsed) == want
    assert [row.path for row in parsed[1].collect()] == ["/drop/b.txt"]


def test_a_second_load_parses_no_file(spark, folder, monkeypatch):
    files = text_file(spark, "a", 1, "gold")
    first = load(spark, folder, files, [])
    monkeypatch.setattr(K, "merge_by_key", lambda *_: pytest.fail("files were merged again"))
    assert load(spark, folder, files, []) == first


def test_files_without_records_are_loaded_once(spark, folder):
    files = [("/drop/empty.txt", "txt", 0, dt.datetime(2026, 1, 1), bytearray())]
    assert load(spark, folder, files, []) == [] and load(spark, folder, files, []) == []
