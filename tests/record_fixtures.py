"""Builders of small record files in the three drop-folder formats.

All names, plans, tests and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile
from xml.sax.saxutils import escape, quoteattr

from spotflow import schemas

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def xml_file(patients: list[dict]) -> bytes:
    """An XML file: root ``patients``, one ``patient`` element per dict.

    Keys: site (attribute text), patient_id, name, plan (element text or None to
    omit), labs [(lab_id, test)], claims [(claim_id, cents)].
    """
    parts = ['<?xml version="1.0" encoding="UTF-8"?>\n<patients>']
    for p in patients:
        attr = f" site={quoteattr(str(p['site']))}" if p.get("site") is not None else ""
        parts.append(f"  <patient{attr}>")
        for field in ("patient_id", "name", "plan"):
            if p.get(field) is not None:
                parts.append(f"    <{field}>{escape(str(p[field]))}</{field}>")
        for lab_id, test in p.get("labs", []):
            parts.append(f"    <labs><lab_id>{escape(str(lab_id))}</lab_id>"
                         f"<test>{escape(test)}</test></labs>")
        for claim_id, cents in p.get("claims", []):
            parts.append(f"    <claims><claim_id>{escape(str(claim_id))}</claim_id>"
                         f"<cents>{escape(str(cents))}</cents></claims>")
        parts.append("  </patient>")
    parts.append("</patients>\n")
    return "\n".join(parts).encode("utf-8")


def _json_list(items, names) -> str:
    return json.dumps([dict(zip(names, item)) for item in items])


def _tsv_field(value: str) -> str:
    if any(ch in value for ch in '\t"'):
        return '"' + value.replace('"', '""') + '"'
    return value


def text_file(rows: list[list[str]], bom: bool = False, crlf: bool = False) -> bytes:
    """A tab-separated file with the standard header; each row is a list of raw fields."""
    lines = ["\t".join(schemas_header())]
    lines += ["\t".join(_tsv_field(f) for f in row) for row in rows]
    text = ("\r\n" if crlf else "\n").join(lines) + ("\r\n" if crlf else "\n")
    return (b"\xef\xbb\xbf" if bom else b"") + text.encode("utf-8")


def text_row(patient_id, name, plan, labs, claims) -> list[str]:
    return [str(patient_id), name, plan, _json_list(labs, ("lab_id", "test")),
            _json_list(claims, ("claim_id", "cents"))]


def schemas_header() -> list[str]:
    return ["patient_id", "name", "plan", "labs", "claims"]


def xlsx_file(rows: list[list], shared: bool = True, notes_sheet: bool = True) -> bytes:
    """A workbook whose first sheet ``records`` holds the header and ``rows``.

    A row value of None leaves the cell out; numbers are written as numeric
    cells; strings as shared strings (``shared``) or inline strings.
    """
    strings: list[str] = []

    def cell(ref: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, (int, float)):
            return f'<c r="{ref}"><v>{value}</v></c>'
        if shared:
            strings.append(value)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'

    body = []
    for r, values in enumerate([schemas_header(), *rows], start=1):
        cells = "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(values))
        body.append(f'<row r="{r}">{cells}</row>')
    sheet1 = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN_NS}">'
              f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    sheet2 = (f'<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="{MAIN_NS}"><sheetData>'
              '<row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row>'
              '<row r="2"><c r="A2"><v>99</v></c></row></sheetData></worksheet>')
    sheets = '<sheet name="records" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/'
            '2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>')
    if notes_sheet:
        sheets += '<sheet name="notes" sheetId="2" r:id="rId2"/>'
        rels += ('<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/'
                 '2006/relationships/worksheet" Target="worksheets/sheet2.xml"/>')
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as book:
        book.writestr("xl/workbook.xml",
                      f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN_NS}" '
                      f'xmlns:r="{REL_NS}"><sheets>{sheets}</sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels",
                      '<?xml version="1.0" encoding="UTF-8"?><Relationships xmlns="http://schemas.'
                      f'openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", sheet1)
        if notes_sheet:
            book.writestr("xl/worksheets/sheet2.xml", sheet2)
        if shared:
            sis = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
            book.writestr("xl/sharedStrings.xml",
                          f'<?xml version="1.0" encoding="UTF-8"?><sst xmlns="{MAIN_NS}">{sis}</sst>')
    return buffer.getvalue()


def listing(spark, files: dict[str, bytes], when: dt.datetime | None = None):
    """A drop-folder listing DataFrame over ``files`` (path -> content)."""
    when = when or dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(path, when + dt.timedelta(minutes=i), len(content), bytearray(content))
            for i, (path, content) in enumerate(files.items())]
    return spark.createDataFrame(rows, schemas.RECORD_FILE)
