"""Parsing patient records out of XML, tab-separated text and workbook files.

Files are parsed where they lie: :func:`parse_files` runs one Arrow-batched
``mapInArrow`` task per input partition, with no shuffle, and each file is
handled by a small helper over ``xml.etree`` and ``zipfile``. The helpers only split files into raw text fields; typing
(integers, JSON lists) happens afterwards in Spark expressions.

Besides one row per record, every file yields one *outcome* row
(``record_no`` NULL) saying whether it was empty, malformed, had no records or
loaded, so no file is silently skipped.
"""

from __future__ import annotations

import io
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotflow import schemas

EMPTY, MALFORMED, NO_RECORDS, LOADED = "empty", "malformed", "no_records", "loaded"

#: Columns of the text and workbook layouts, in order.
RECORD_FIELDS = ("patient_id", "name", "plan", "labs", "claims")

_RAW_LAB = pa.struct([("lab_id", pa.string()), ("test", pa.string())])
_RAW_CLAIM = pa.struct([("claim_id", pa.string()), ("cents", pa.string())])

RAW_DDL = ("path string, kind string, modification_time timestamp, length bigint, "
           "outcome string, "
           "record_no int, patient_id string, site string, name string, plan string, "
           "labs_json string, claims_json string, "
           "labs_xml array<struct<lab_id:string,test:string>>, "
           "claims_xml array<struct<claim_id:string,cents:string>>")

_RECORD_ARROW = [("record_no", pa.int32()), ("patient_id", pa.string()), ("site", pa.string()),
                 ("name", pa.string()), ("plan", pa.string()), ("labs_json", pa.string()),
                 ("claims_json", pa.string()), ("labs_xml", pa.list_(_RAW_LAB)),
                 ("claims_xml", pa.list_(_RAW_CLAIM))]


def _text(element) -> str | None:
    if element is None:
        return None
    return element.text or ""


_XML_DECLARATION = re.compile(rb"""^\s*<\?xml[^>]*?encoding=["']([A-Za-z0-9._-]+)["'][^>]*\?>""")


def _xml_stream(content: bytes) -> io.BytesIO:
    """The file as a stream for the parser, from any encoding that it declares and Python knows."""
    declared = _XML_DECLARATION.match(content)
    if declared and declared[1].lower() not in (b"utf-8", b"utf-16"):
        content = content[declared.end():].decode(declared[1].decode("ascii")).encode("utf-8")
    return io.BytesIO(content)


def _closed_elements(stream, tag: str) -> Iterator[tuple[int, ET.Element]]:
    """Each ``tag`` element once it closes, with its number in document order.

    Elements leave the tree as they close, so it never holds more than one of them.
    """
    above: list[ET.Element] = []
    numbers: list[int] = []
    found = 0
    for event, element in ET.iterparse(stream, ("start", "end")):
        if event == "start":
            above.append(element)
            if element.tag == tag:
                found += 1
                numbers.append(found)
            continue
        above.pop()
        if element.tag == tag:
            yield numbers.pop(), element
        if above and not numbers:
            above[-1].remove(element)


def parse_xml(content: bytes) -> Iterator[dict]:
    """Records of an XML file: one per ``patient`` element, numbered in document order."""
    for number, patient in _closed_elements(_xml_stream(content), "patient"):
        yield {
            "record_no": number,
            "patient_id": _text(patient.find("patient_id")),
            "site": patient.get("site"),
            "name": _text(patient.find("name")),
            "plan": _text(patient.find("plan")),
            "labs_xml": [{"lab_id": _text(lab.find("lab_id")), "test": _text(lab.find("test"))}
                         for lab in patient.findall("labs")],
            "claims_xml": [{"claim_id": _text(c.find("claim_id")), "cents": _text(c.find("cents"))}
                           for c in patient.findall("claims")],
        }


def _fields_record(number: int, fields: list[str | None]) -> dict:
    values = [None if v is None or v == "" else v for v in fields[:5]]
    values += [None] * (5 - len(values))
    pid, name, plan, labs, claims = values
    return {"record_no": number, "patient_id": pid, "name": name, "plan": plan,
            "labs_json": labs, "claims_json": claims}


def _split_fields(line: str) -> list[str]:
    """The tab-separated fields of a line; a field that starts with a quote ends at its own."""
    fields, at = [], 0
    while True:
        if line.startswith('"', at):
            parts, at = [], at + 1
            while True:
                end = line.find('"', at)
                end = len(line) if end < 0 else end
                parts.append(line[at:end])
                at = end + 1
                if not line.startswith('"', at):
                    break
                parts.append('"')
                at += 1
            quoted = "".join(parts)
        else:
            quoted = ""
        end = line.find("\t", min(at, len(line)))
        if end < 0:
            return [*fields, quoted + line[at:]]
        fields.append(quoted + line[at:end])
        at = end + 1


def line_record(number: int, line: bytes) -> dict | None:
    """The record of line ``number`` of a tab-separated file; None for a short line.

    CR before LF is not data, and a field that starts with a double quote runs to its
    closing quote (tabs allowed, doubled quotes meaning one).
    """
    text = line.decode("utf-8", errors="replace").removesuffix("\n").removesuffix("\r")
    fields = _split_fields(text)
    return _fields_record(number, fields) if len(fields) >= len(RECORD_FIELDS) else None


def parse_text(content: bytes) -> Iterator[dict]:
    """Records of a tab-separated file, line by line; the first line is the header."""
    for number, line in enumerate(io.BytesIO(content)):
        record = line_record(number, line) if number else None
        if record:
            yield record


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    index = 0
    for ch in letters.upper():
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _all_text(element) -> str:
    return "".join(t.text or "" for t in element.iter(f"{{{_NS['m']}}}t"))


def _numeric_text(value: str) -> str:
    """A numeric cell as written; integral values lose any exponent or '.0'."""
    try:
        number = float(value)
    except ValueError:
        return value
    if number.is_integer() and ("e" in value.lower() or "." in value):
        return str(int(number))
    return value


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    first = workbook.find("m:sheets/m:sheet", _NS)
    rel_id = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    raise KeyError(rel_id)


def _row_cells(row: ET.Element, shared: list[str]) -> dict[int, str | None]:
    """The values of a sheet row by column; shared strings, inline strings and numbers are read."""
    cells: dict[int, str | None] = {}
    for position, cell in enumerate(row.findall("m:c", _NS)):
        ref = cell.get("r")
        col = _column_index(ref) if ref else position
        kind = cell.get("t")
        value = cell.find("m:v", _NS)
        if kind == "inlineStr":
            inline = cell.find("m:is", _NS)
            cells[col] = _all_text(inline) if inline is not None else None
        elif kind == "s":
            cells[col] = shared[int(value.text)] if value is not None else None
        elif value is not None and value.text is not None:
            cells[col] = value.text if kind in ("str", "b", "e") else _numeric_text(value.text)
        else:
            cells[col] = None
    return cells


def parse_xlsx(content: bytes) -> Iterator[dict]:
    """Records of the first sheet of a workbook, row by row; row 1 is the header.

    A missing cell is NULL. Only the workbook's shared strings are held as a whole. A sheet
    whose row numbers don't rise is damaged.
    """
    book = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in book.namelist():
        with book.open("xl/sharedStrings.xml") as strings:
            shared = [_all_text(item) for _, item in _closed_elements(strings, f"{{{_NS['m']}}}si")]
    positions = {name: i for i, name in enumerate(RECORD_FIELDS)}
    row_no = 0
    with book.open(_first_sheet_path(book)) as sheet:
        for _, row in _closed_elements(sheet, f"{{{_NS['m']}}}row"):
            before = row_no
            row_no = int(row.get("r") or before + 1)  # a row without a number follows the last
            if row_no <= before:
                raise ValueError(f"row {row_no} follows row {before}")
            cells = _row_cells(row, shared)
            if row_no == 1:
                named = {name: col for col, name in cells.items() if name in RECORD_FIELDS}
                positions = named if len(named) == len(RECORD_FIELDS) else positions
                continue
            values = {name: cells.get(col) for name, col in positions.items()}
            yield {"record_no": row_no - 1, "patient_id": values["patient_id"],
                   "name": values["name"], "plan": values["plan"],
                   "labs_json": values["labs"], "claims_json": values["claims"]}


PARSERS = {"xml": parse_xml, "txt": parse_text, "xlsx": parse_xlsx}


#: Output rows that a task gathers before it hands them back.
OUTPUT_BATCH_ROWS = 8192


def parse_file(kind: str, length: int | None, content: bytes | None
               ) -> tuple[str, Iterable[dict]]:
    """Outcome and records of one file; whatever is wrong inside it makes only it malformed.

    A damaged file gives no record at all, so a file of more records than one output batch is
    read to its end first and then once more for its records. Memory stays flat either way.
    """
    if not length or not content:
        return EMPTY, []
    try:
        records = PARSERS[kind](content)
        first = list(islice(records, OUTPUT_BATCH_ROWS))
        is_long = sum(1 for _ in records) > 0
    except Exception:  # damaged archives and markup fail in many ways, none of which ends the load
        return MALFORMED, []
    if is_long:
        return LOADED, PARSERS[kind](content)
    return (LOADED if first else NO_RECORDS), first


_CARRIED = ("path", "kind", "modification_time", "length")


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out_fields = [pa.field("outcome", pa.string())] + [pa.field(n, t) for n, t in _RECORD_ARROW]
    names = [*_CARRIED, *(f.name for f in out_fields)]

    def emit(batch: pa.RecordBatch, take: list[int], columns: dict[str, list]) -> pa.RecordBatch:
        indices = pa.array(take, pa.int64())
        arrays = [batch.column(name).take(indices) for name in _CARRIED]
        arrays += [pa.array(columns[f.name], f.type) for f in out_fields]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    for batch in batches:
        kinds = batch.column("kind").to_pylist()
        lengths = batch.column("length").to_pylist()
        contents = batch.column("content")
        take: list[int] = []
        columns: dict[str, list] = {f.name: [] for f in out_fields}
        for i, kind in enumerate(kinds):
            outcome, records = parse_file(kind, lengths[i], contents[i].as_py())
            for rec in chain([{}], records):
                take.append(i)
                columns["outcome"].append(outcome)
                for name, _ in _RECORD_ARROW:
                    columns[name].append(rec.get(name))
                if len(take) >= OUTPUT_BATCH_ROWS:
                    yield emit(batch, take, columns)
                    take, columns = [], {f.name: [] for f in out_fields}
        if take:
            yield emit(batch, take, columns)


def parse_files(files: DataFrame) -> DataFrame:
    """Raw parse of discovered files (path, kind, modification_time, length, content).

    One outcome row per file (``record_no`` NULL) plus one raw row per record,
    with every field still text. Input batches are bounded in bytes by the
    session's ``spark.sql.execution.arrow.maxBytesPerBatch`` (set by
    :func:`spotflow.session.build_session`), so a task holds a few files'
    contents at a time, not thousands.
    """
    cols = files.select("path", "kind", "modification_time", "length", "content")
    return cols.mapInArrow(_parse_batches, RAW_DDL)


_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def as_integer(text: F.Column) -> F.Column:
    """A text field as a bigint, NULL unless it is a plain integer."""
    return F.when(text.rlike(_INTEGER), F.trim(text).try_cast("bigint"))


def typed_records(raw: DataFrame) -> DataFrame:
    """Record rows of a raw parse, typed as patient records.

    Integer fields that are not plain integers become NULL; JSON lists become
    arrays of structs (an empty array an empty list). XML lists are typed
    field by field.
    """
    records = raw.where(F.col("record_no").isNotNull())
    labs_from_xml = F.transform("labs_xml", lambda x: F.struct(
        as_integer(x["lab_id"]).alias("lab_id"), x["test"].alias("test")))
    claims_from_xml = F.transform("claims_xml", lambda x: F.struct(
        as_integer(x["claim_id"]).alias("claim_id"), as_integer(x["cents"]).alias("cents")))
    labs = F.when(F.col("kind") == "xml", labs_from_xml).otherwise(
        F.from_json("labs_json", schemas.PATIENT_RECORD["labs"].dataType))
    claims = F.when(F.col("kind") == "xml", claims_from_xml).otherwise(
        F.from_json("claims_json", schemas.PATIENT_RECORD["claims"].dataType))
    return records.select(
        "path", "record_no", "kind", "modification_time",
        as_integer(F.col("patient_id")).alias("patient_id"),
        as_integer(F.col("site")).try_cast("int").alias("site"),
        "name", "plan", labs.alias("labs"), claims.alias("claims"))


def file_outcomes(raw: DataFrame) -> DataFrame:
    """One row per parsed file: path, kind, length, modification time and outcome."""
    return raw.where(F.col("record_no").isNull()).select(
        "path", "kind", "length", "modification_time", "outcome")
