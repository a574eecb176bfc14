"""Large record files: several tasks a text file, and flat memory for every format.

All patients here are made up for the tests.
"""

import tracemalloc

import pytest

from record_fixtures import text_file, text_row, xlsx_file, xml_file
from spotflow.sources import record_files as RF
from spotflow.sources import record_parsers as RP
from spotflow.sources.split_text import parse_large_text


def test_split_files_give_the_rows_of_whole_files(spark, tmp_path):
    rows = [text_row(i, f"Åsa {i}" * (i % 7), "Gold", [(i, "a\tb")], []) for i in range(3000)]
    rows[500] = ["too", "short"]
    (tmp_path / "big [1], a+b%20.txt").write_bytes(text_file(rows, bom=True, crlf=True))
    (tmp_path / "small.txt").write_bytes(text_file(rows[:3]) + b"9\t\xff\xc3\tP\t[]\t[]")
    (tmp_path / "header.txt").write_bytes(text_file([]))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, 20_000)
    try:
        split = parse_large_text(spark, [str(p) for p in tmp_path.iterdir()]).cache()
        got = split.collect()
    finally:
        spark.conf.set(key, before)
    whole = RP.parse_files(RF.discover_record_files(RF.list_folder(spark, str(tmp_path)), True))

    def by_name(rows):
        return sorted(((r.path.rsplit("/", 1)[1], r.record_no or 0, *r[1:]) for r in rows), key=str)
    assert by_name(got) == by_name(whole.collect())
    assert len(got) == 3000 - 1 + 4 + 3
    assert RP.typed_records(split).where("patient_id = 2999").first().record_no == 3000


def test_large_file_is_read_in_many_ranges(spark, tmp_path):
    path = tmp_path / "a.txt"
    path.write_bytes(text_file([text_row(i, "Ann", "Gold", [], []) for i in range(2000)]))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, 10_000)
    try:
        assert spark.read.text(str(path)).rdd.getNumPartitions() > 3
        assert parse_large_text(spark, [str(path)]).where("record_no > 0").count() == 2000
    finally:
        spark.conf.set(key, before)


def _peak(kind, content):
    tracemalloc.start()
    outcome, records = RP.parse_file(kind, len(content), content)
    count = sum(1 for _ in records)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return outcome, count, peak


@pytest.mark.parametrize("kind", ["xml", "txt", "xlsx"])
def test_memory_stays_flat_as_records_grow(kind, monkeypatch):
    monkeypatch.setattr(RP, "OUTPUT_BATCH_ROWS", 100)
    build = {
        "xml": lambda n: xml_file([{"patient_id": i, "name": "Ann", "labs": [(1, "x")] * 9}
                                   for i in range(n)]),
        "txt": lambda n: text_file([text_row(i, "Ann", "Gold", [(1, "x")] * 9, [])
                                    for i in range(n)]),
        "xlsx": lambda n: xlsx_file([[i, "Ann", "Gold", "[]", "[]"] for i in range(n)],
                                    shared=False)}[kind]
    small, large = _peak(kind, build(500)), _peak(kind, build(5000))
    assert small[:2] == ("loaded", 500) and large[:2] == ("loaded", 5000)
    assert large[2] < 1.5 * small[2] + 100_000


def test_a_long_file_cut_off_gives_no_record(monkeypatch):
    monkeypatch.setattr(RP, "OUTPUT_BATCH_ROWS", 10)
    content = xml_file([{"patient_id": i} for i in range(50)])
    assert RP.parse_file("xml", 1, content[:-20]) == ("malformed", [])
