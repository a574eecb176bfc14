"""One damaged or odd record file never stops the others; expected rows are typed in by hand.

All patients and files here are made up for the test.
"""

import io
import re
import zipfile

import pytest

from record_fixtures import listing, text_file, text_row, xlsx_file
from spotflow.sources import record_files as RF
from spotflow.sources import record_parsers as RP

LONG = "x" * 200_000


def _damaged_workbook():
    """A workbook whose compressed sheet has a flipped byte."""
    content = bytearray(xlsx_file([["1", "A", "P", "[]", "[]"]] * 50))
    with zipfile.ZipFile(io.BytesIO(bytes(content))) as book:
        sheet = next(i for i in book.infolist() if "worksheets" in i.filename)
    start = sheet.header_offset + 30 + len(sheet.filename) + 2
    content[start] ^= 0xFF
    return bytes(content)


def _unnumbered_workbook():
    """A valid workbook whose rows and cells carry no references."""
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(xlsx_file([["7", "Ann", "Gold", "[]", "[]"]]))) as book:
        with zipfile.ZipFile(out, "w") as copy:
            for item in book.infolist():
                data = book.read(item).decode()
                if "worksheets" in item.filename:
                    data = re.sub(r' r="[A-Z]*\d+"', "", data)
                copy.writestr(item.filename, data)
    return out.getvalue()


PATIENT = "<patients><patient site='1'><patient_id>{}</patient_id><name>{}</name></patient></patients>"


def test_good_records_survive_bad_files(spark):
    files = {
        "/d/long.txt": text_file([text_row(1, LONG, "Gold", [], [])]),
        "/d/return.txt": text_file([["2", "Bo\rb", "Gold", "[]", "[]"]]),
        "/d/japanese.xml": ("<?xml version='1.0' encoding='Shift_JIS'?>"
                            + PATIENT.format(3, "山田")).encode("shift_jis"),
        "/d/unknown.xml": ("<?xml version='1.0' encoding='no-such-code'?>"
                           + PATIENT.format(4, "D")).encode(),
        "/d/cut.xml": b"<patients><patient>",
        "/d/damaged.xlsx": _damaged_workbook(),
        "/d/rows.xlsx": _unnumbered_workbook(),
        "/d/empty.txt": b"",
    }
    raw = RP.parse_files(RF.discover_record_files(listing(spark, files), with_content=True))
    got = {(r.path, r.record_no, r.patient_id, r.name) for r in RP.typed_records(raw).collect()}
    assert got == {("/d/long.txt", 1, 1, LONG), ("/d/return.txt", 1, 2, "Bo\rb"),
                   ("/d/japanese.xml", 1, 3, "山田"), ("/d/rows.xlsx", 1, 7, "Ann")}
    bad = {r.path: r.outcome for r in RP.file_outcomes(raw).collect() if r.outcome != "loaded"}
    assert bad == {"/d/unknown.xml": "malformed", "/d/cut.xml": "malformed",
                   "/d/damaged.xlsx": "malformed", "/d/empty.txt": "empty"}


@pytest.mark.parametrize("line,fields", [
    ('a\tb', ["a", "b"]), ('"a\tb"\tc', ["a\tb", "c"]), ('"say ""hi"""\t', ['say "hi"', ""]),
    ('x"y\tz', ['x"y', "z"]), ('"open\tend', ["open\tend"]), ("", [""]), ('""\t""', ["", ""]),
    ('"a"b\tc', ["ab", "c"])])
def test_fields_of_a_line(line, fields):
    assert RP._split_fields(line) == fields
