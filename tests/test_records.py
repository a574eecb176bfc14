"""Record-file discovery, parsing, derived columns and reports.

Parsers are checked by round trips over small made-up files with the odd
cases of each format; the Spark plumbing and reports are checked against a
brute-force Python computation over the stored listing.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import re
import tempfile

import duckdb
import pytest

import record_fixtures as fx
from oracle_check import assert_same_rows, duck_connection
from spotflow.operators import records as R
from spotflow.plans import records as P
from spotflow.sources import record_parsers as RP

# ---------------------------------------------------------------------------
# Round trips over made-up files
# ---------------------------------------------------------------------------

EMOJI = "\U0001F600"


@pytest.fixture(scope="module")
def made_up_folder(spark):
    """A listing with one file of every odd kind, stored as a record_file table."""
    xml_ok = fx.xml_file([
        {"site": 3, "patient_id": 11, "name": "  Ada &amp Co ", "plan": "gold  plan",
         "labs": [(5, "tsh"), (2, "  CBC   with diff")], "claims": [(9, 120), (8, "n/a")]},
        {"site": "site-3", "patient_id": "x12", "name": "Bo", "plan": None},
        {"site": 3, "patient_id": 13, "name": "Cy", "plan": "Gold Plan", "labs": [(7, "TSH")]},
    ])
    txt_rows = [
        fx.text_row(21, 'Dee "D"\tDoe', "silver", [(1, "PSA")], [(4, 10), (3, 20)]),
        ["22", "Eve", "silver"],
        fx.text_row(23, "", " Silver ", [], []),
    ]
    xlsx_rows = [
        [31, "Fay", "bronze", json.dumps([{"lab_id": 3, "test": "Lipase"}]),
         json.dumps([{"claim_id": 1, "cents": 5}])],
        [32, "Gus", None, "[]", "[]"],
        [33, "Hal", "bronze"],
    ]
    files = {
        "/drop/site_03/a.xml": xml_ok,
        "/drop/site_03/cut.xml": xml_ok[:60],
        "/drop/site_04/b c, d.TXT": fx.text_file(txt_rows, bom=True, crlf=True),
        "/drop/site_04/_incoming/e[1].txt": fx.text_file([fx.text_row(21, "Dee", "silver",
                                                                      [(6, "psa")], [])]),
        "/drop/site_05/_u.xlsx": fx.xlsx_file(xlsx_rows, shared=True),
        "/drop/site_05/inline.XLSX": fx.xlsx_file(xlsx_rows[:1], shared=False,
                                                  notes_sheet=False),
        "/drop/site_05/broken.xlsx": b"PK\x03\x04 not really a workbook",
        "/drop/site_06/.hidden.xml": b"",
        "/drop/site_06/notes.csv": b"a,b\n1,2\n",
        "/drop/site_06/only_header.txt": fx.text_file([]),
    }
    folder = tempfile.mkdtemp(prefix="records-")
    fx.listing(spark, files).write.parquet(os.path.join(folder, "record_file.parquet"))
    return folder


def test_discovery_keeps_odd_names_and_drops_other_kinds(spark, made_up_folder):
    rows = {r.path: r.kind for r in P.discover_record_files(spark, made_up_folder).collect()}
    assert rows == {
        "/drop/site_03/a.xml": "xml", "/drop/site_03/cut.xml": "xml",
        "/drop/site_04/b c, d.TXT": "txt", "/drop/site_04/_incoming/e[1].txt": "txt",
        "/drop/site_05/_u.xlsx": "xlsx", "/drop/site_05/inline.XLSX": "xlsx",
        "/drop/site_05/broken.xlsx": "xlsx", "/drop/site_06/.hidden.xml": "xml",
        "/drop/site_06/only_header.txt": "txt"}


def test_manifest_round_trip(spark, made_up_folder):
    found = {r.path for r in P.discover_record_files(spark, made_up_folder).collect()}
    back = [r.FullName for r in P.write_file_manifest(spark, made_up_folder).collect()]
    assert sorted(back) == sorted(found)


def test_xml_records(spark, made_up_folder):
    rows = sorted(P.read_xml_records(spark, made_up_folder).collect(), key=lambda r: r.record_no)
    assert [r.record_no for r in rows] == [1, 2, 3]
    first, second, third = rows
    assert (first.patient_id, first.site, first.name, first.plan) == (11, 3, "  Ada &amp Co ",
                                                                      "gold  plan")
    assert [(x.lab_id, x.test) for x in first.labs] == [(5, "tsh"), (2, "  CBC   with diff")]
    assert [(x.claim_id, x.cents) for x in first.claims] == [(9, 120), (8, None)]
    assert (second.patient_id, second.site, second.plan, second.labs) == (None, None, None, [])
    assert third.claims == []


def test_text_records(spark, made_up_folder):
    rows = {(r.path, r.record_no): r for r in P.read_text_records(spark, made_up_folder).collect()}
    key = "/drop/site_04/b c, d.TXT"
    assert sorted(n for p, n in rows if p == key) == [1, 3]
    dee = rows[(key, 1)]
    assert (dee.patient_id, dee.name, dee.plan) == (21, 'Dee "D"\tDoe', "silver")
    assert [(c.claim_id, c.cents) for c in dee.claims] == [(4, 10), (3, 20)]
    empty_name = rows[(key, 3)]
    assert (empty_name.name, empty_name.plan, empty_name.labs) == (None, " Silver ", [])


def test_xlsx_records(spark, made_up_folder):
    rows = {(r.path, r.record_no): r for r in P.read_xlsx_records(spark, made_up_folder).collect()}
    fay = rows[("/drop/site_05/_u.xlsx", 1)]
    assert (fay.patient_id, fay.name, fay.plan) == (31, "Fay", "bronze")
    assert [(x.lab_id, x.test) for x in fay.labs] == [(3, "Lipase")]
    gus = rows[("/drop/site_05/_u.xlsx", 2)]
    assert (gus.plan, gus.labs, gus.claims) == (None, [], [])
    hal = rows[("/drop/site_05/_u.xlsx", 3)]
    assert (hal.labs, hal.claims) == (None, None)
    assert rows[("/drop/site_05/inline.XLSX", 1)].name == "Fay"


def test_failures_and_audit(spark, made_up_folder):
    failures = {r.path: r.reason for r in P.record_file_failures(spark, made_up_folder).collect()}
    assert failures == {"/drop/site_03/cut.xml": "malformed",
                        "/drop/site_05/broken.xlsx": "malformed",
                        "/drop/site_06/.hidden.xml": "empty",
                        "/drop/site_06/only_header.txt": "no_records"}
    audit = {r.kind: r for r in P.emr_load_audit(spark, made_up_folder).collect()}
    for row in audit.values():
        assert (row.loaded_files + row.empty_files + row.malformed_files
                + row.no_record_files) == row.files
    assert (audit["xml"].files, audit["xml"].records) == (3, 3)


def test_derived_columns_order_and_nulls(spark, made_up_folder):
    rows = {(r.path, r.record_no): r for r in P.emr_columns(spark, made_up_folder).collect()}
    ada = rows[("/drop/site_03/a.xml", 1)]
    assert ada.patient_biography == "11;   Ada &amp Co ; gold  plan"
    assert ada.laboratory_tests == "2:  CBC   with diff; 5:tsh"
    assert ada.claims_records == "8:; 9:120"
    bo = rows[("/drop/site_03/a.xml", 2)]
    assert (bo.patient_biography, bo.laboratory_tests, bo.claims_records) == ("Bo", None, None)


@pytest.mark.parametrize("length", [499, 500, 501])
def test_width_cut_counts_code_points(spark, length):
    name = "x" * (length - 1 - len("1; ")) + EMOJI
    records = spark.createDataFrame(
        [("/f.xml", 1, 1, name, None, [], [])],
        "path string, record_no int, patient_id bigint, name string, plan string, "
        "labs array<struct<lab_id:bigint,test:string>>, "
        "claims array<struct<claim_id:bigint,cents:bigint>>")
    row = R.derive_emr_columns(records).first()
    full = "1; " + name
    assert len(full) == length
    assert row.patient_biography == full[:500]
    violations = R.width_violations(records).collect()
    assert [(v.column_name, v.full_length) for v in violations] == (
        [("patient_biography", length)] if length > 500 else [])


def test_upsert_keeps_newest_and_rerun_is_a_no_op(spark, made_up_folder, fresh_output):
    first = sorted(map(tuple, P.upsert_emr_records(spark, made_up_folder).collect()))
    second = sorted(map(tuple, P.upsert_emr_records(spark, made_up_folder).collect()))
    assert first == second
    dee = [r for r in first if r[0] == 21]
    assert len(dee) == 1 and dee[0][1] == "/drop/site_04/_incoming/e[1].txt"


# ---------------------------------------------------------------------------
# Brute force over the stored listing
# ---------------------------------------------------------------------------

KIND = re.compile(r"\.(xml|txt|xlsx)$")


def _as_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", text):
        return None
    return int(text)


def _json_list(text, key, value):
    if text is None:
        return None
    return [(item.get(key), item.get(value)) for item in json.loads(text)]


def brute_force_records(location: str):
    """Typed records and file outcomes of the listing, computed without Spark."""
    files = duckdb.sql(f"SELECT path, length, content, modification_time FROM "
                       f"'{location}/record_file.parquet'").fetchall()
    records, outcomes = [], []
    for path, length, content, mtime in files:
        match = KIND.search(path.rsplit("/", 1)[-1].lower())
        if not match:
            continue
        kind = match.group(1)
        outcome, recs = RP.parse_file(kind, length, content)
        outcomes.append((path, kind, length, outcome))
        for r in recs:
            if kind == "xml":
                labs = [(_as_int(x["lab_id"]), x["test"]) for x in r["labs_xml"]]
                claims = [(_as_int(x["claim_id"]), _as_int(x["cents"])) for x in r["claims_xml"]]
            else:
                labs = _json_list(r["labs_json"], "lab_id", "test")
                claims = _json_list(r["claims_json"], "claim_id", "cents")
            site = _as_int(r.get("site"))
            records.append(dict(path=path, record_no=r["record_no"], kind=kind,
                                modification_time=mtime.replace(tzinfo=None),
                                patient_id=_as_int(r["patient_id"]), site=site,
                                name=r["name"], plan=r["plan"], labs=labs, claims=claims))
    return records, outcomes


@pytest.fixture(scope="module")
def expected(sf001):
    return brute_force_records(sf001)


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_parse_and_columns_match_brute_force_elsewhere(spark, request, folder):
    location = request.getfixturevalue(folder)
    records, outcomes = brute_force_records(location)
    got = collections.Counter(
        (r.path, r.record_no, r.patient_id, r.name, r.plan,
         None if r.labs is None else tuple((x.lab_id, x.test) for x in r.labs),
         None if r.claims is None else tuple((x.claim_id, x.cents) for x in r.claims))
        for r in P.parse_record_files(spark, location).collect())
    want = collections.Counter(
        (r["path"], r["record_no"], r["patient_id"], r["name"], r["plan"],
         None if r["labs"] is None else tuple(r["labs"]),
         None if r["claims"] is None else tuple(r["claims"])) for r in records)
    assert got == want and want
    failures = {(p, k, o) for p, k, _, o in outcomes if o != "loaded"}
    assert {(r.path, r.kind, r.reason)
            for r in P.record_file_failures(spark, location).collect()} == failures


def _norm(s):
    return re.sub(r"\s+", " ", s.strip()).upper() if s is not None else None


def test_parse_matches_brute_force(spark, sf001, expected):
    records, _ = expected
    got = collections.Counter(
        (r.path, r.record_no, r.kind, r.modification_time, r.patient_id, r.site, r.name, r.plan,
         None if r.labs is None else tuple((x.lab_id, x.test) for x in r.labs),
         None if r.claims is None else tuple((x.claim_id, x.cents) for x in r.claims))
        for r in P.parse_record_files(spark, sf001).collect())
    want = collections.Counter(
        (r["path"], r["record_no"], r["kind"], r["modification_time"], r["patient_id"],
         r["site"], r["name"], r["plan"],
         None if r["labs"] is None else tuple(r["labs"]),
         None if r["claims"] is None else tuple(r["claims"])) for r in records)
    assert got == want and len(want) > 0


def _items(pairs):
    if not pairs:
        return None
    ordered = sorted(enumerate(pairs), key=lambda e: (e[1][0] is None, e[1][0] or 0, e[0]))
    return "; ".join(f"{'' if k is None else k}:{'' if v is None else v}" for _, (k, v) in ordered)


def test_emr_columns_match_brute_force(spark, sf001, expected):
    records, _ = expected
    want = {}
    for r in records:
        bio = "; ".join(str(x) for x in (r["patient_id"], r["name"], r["plan"]) if x is not None)
        texts = [bio, _items(r["labs"]), _items(r["claims"])]
        want[(r["path"], r["record_no"])] = (r["patient_id"],
                                             *[None if t is None else t[:500] for t in texts])
    got = {(r.path, r.record_no): (r.patient_id, r.patient_biography, r.laboratory_tests,
                                   r.claims_records)
           for r in P.emr_columns(spark, sf001).collect()}
    assert got == want
    loaded = {(r.path, r.record_no): (r.patient_id, r.patient_biography, r.laboratory_tests,
                                      r.claims_records)
              for r in P.load_emr_files(spark, sf001).collect()}
    assert loaded == want
    again = P.load_emr_files(spark, sf001).count()
    assert again == len(want)


def test_reports_match_brute_force(spark, sf001, expected):
    records, outcomes = expected
    with_id = [r for r in records if r["patient_id"] is not None]

    claims = collections.defaultdict(dict)
    for r in with_id:
        claims[r["patient_id"]]
        for cid, cents in r["claims"] or []:
            if cid is None:
                continue
            old = claims[r["patient_id"]].get(cid, "absent")
            if old == "absent" or (cents is not None and (old is None or cents > old)):
                claims[r["patient_id"]][cid] = cents
    want = {p: (len(c), sum(v for v in c.values() if v is not None)) for p, c in claims.items()}
    got = {r.patient_id: (r.claims, r.total_cents)
           for r in P.patient_claim_totals(spark, sf001).collect()}
    assert got == want

    labs, lab_patients = collections.defaultdict(set), collections.defaultdict(set)
    tests = collections.defaultdict(set)
    patient_labs = collections.defaultdict(set)
    for r in records:
        for lab_id, test in r["labs"] or []:
            t = _norm(test)
            if not t:
                continue
            if lab_id is not None:
                labs[t].add(lab_id)
            if r["patient_id"] is not None:
                lab_patients[t].add(r["patient_id"])
                tests[r["patient_id"]].add(t)
                if lab_id is not None:
                    patient_labs[r["patient_id"]].add(lab_id)
    got = {r.test: (r.labs, r.patients) for r in P.lab_test_counts(spark, sf001).collect()}
    assert got == {t: (len(labs[t]), len(lab_patients[t])) for t in set(labs) | set(lab_patients)}
    got = {r.patient_id: (tuple(r.tests), r.test_count, r.labs)
           for r in P.patient_test_sets(spark, sf001).collect()}
    assert got == {p: (tuple(sorted(t)), len(t), len(patient_labs[p])) for p, t in tests.items()}

    plans = collections.defaultdict(list)
    for r in with_id:
        if r["plan"] is not None:
            plans[_norm(r["plan"])].append(r["patient_id"])
    got = {r.plan: (r.patients, r.records) for r in P.plan_membership(spark, sf001).collect()}
    assert got == {p: (len(set(v)), len(v)) for p, v in plans.items()}

    by_patient = collections.defaultdict(list)
    for r in with_id:
        by_patient[r["patient_id"]].append(r)
    want = {p: (len({r["path"] for r in rs}), len(rs), min(r["modification_time"] for r in rs),
                max(r["modification_time"] for r in rs))
            for p, rs in by_patient.items() if len({r["path"] for r in rs}) > 1}
    got = {r.patient_id: (r.files, r.records, r.first_modified, r.last_modified)
           for r in P.resent_patients(spark, sf001).collect()}
    assert got == want

    month_rows = collections.defaultdict(lambda: [0, 0, set()])
    for r in records:
        key = (_norm(r["plan"]), r["modification_time"].date().replace(day=1))
        for _, cents in r["claims"] or []:
            acc = month_rows[key]
            acc[0] += 1
            acc[1] += cents or 0
            if r["patient_id"] is not None:
                acc[2].add(r["patient_id"])
    got = {(r.plan, r.month): (r.claims, r.claimed_cents, r.patients)
           for r in P.claims_by_plan_month(spark, sf001).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in month_rows.items()}

    def site(path):
        m = re.search(r"(?:^|/)(site_[^/]*)/", path)
        return m.group(1) if m else None

    sites = collections.defaultdict(lambda: [0, 0, 0, set()])
    for path, kind, length, outcome in outcomes:
        sites[site(path)][0] += 1
        sites[site(path)][1] += outcome == "loaded"
    for r in records:
        sites[site(r["path"])][2] += 1
        if r["patient_id"] is not None:
            sites[site(r["path"])][3].add(r["patient_id"])
    got = {r.site: (r.files, r.files_with_records, r.records, r.patients)
           for r in P.records_by_site(spark, sf001).collect()}
    assert got == {s: (a, b, c, len(d)) for s, (a, b, c, d) in sites.items()}
    estimates = {r.site: r.patients_estimate
                 for r in P.approx_distinct_patients_by_site(spark, sf001).collect()}
    for s, (_, _, _, patients) in sites.items():
        if patients:
            assert abs(estimates[s] - len(patients)) <= 0.05 * len(patients)


def test_upsert_matches_latest_record(spark, sf001, expected, fresh_output):
    records, _ = expected
    best = {}
    for r in records:
        if r["patient_id"] is None:
            continue
        key = (r["modification_time"], r["path"], r["record_no"])
        if r["patient_id"] not in best or key > best[r["patient_id"]]:
            best[r["patient_id"]] = key
    got = {r.patient_id: (r.modification_time, r.path, r.record_no)
           for r in P.upsert_emr_records(spark, sf001).collect()}
    assert got == best


def test_width_violations_are_the_long_texts(spark, sf001, expected):
    records, _ = expected
    want = set()
    for r in records:
        bio = "; ".join(str(x) for x in (r["patient_id"], r["name"], r["plan"]) if x is not None)
        for name, text in (("patient_biography", bio), ("laboratory_tests", _items(r["labs"])),
                           ("claims_records", _items(r["claims"]))):
            if text is not None and len(text) > 500:
                want.add((r["path"], r["record_no"], name, len(text)))
    got = {(r.path, r.record_no, r.column_name, r.full_length)
           for r in P.emr_width_violations(spark, sf001).collect()}
    assert got == want and want
    assert dt is not None


def test_complete_listing_sees_hidden_and_empty_files(spark):
    from spotflow.sources import record_files as RF
    root = tempfile.mkdtemp(prefix="drop-")
    layout = {"site_01/a.xml": b"<patients/>", "site_01/_incoming/b.TXT": b"x",
              "site_01/.c.xlsx": b"", "site_02/d e, [1].txt": b"y", "site_02/notes.csv": b"z",
              "_u.txt": b"u"}
    for rel, content in layout.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "wb") as handle:
            handle.write(content)
    listing = RF.list_folder_complete(spark, root)
    got = {r.path[len(root) + 1:]: (r.length, bytes(r.content)) for r in listing.collect()}
    assert got == {rel: (len(c), c) for rel, c in layout.items()}
    kinds = {r.path[len(root) + 1:]: r.kind
             for r in RF.discover_record_files(listing).collect()}
    assert kinds == {"site_01/a.xml": "xml", "site_01/_incoming/b.TXT": "txt",
                     "site_01/.c.xlsx": "xlsx", "site_02/d e, [1].txt": "txt", "_u.txt": "txt"}


def test_overflow_modes(spark):
    df = spark.createDataFrame([("a" * 3,), ("b" * 6,)], "t string")
    assert [r.t for r in R.bounded_columns(df, ["t"], 4, "truncate").collect()] == ["aaa", "bbbb"]
    assert [r.t for r in R.bounded_columns(df, ["t"], 4, "reject").collect()] == ["aaa"]
    with pytest.raises(Exception):
        R.bounded_columns(df, ["t"], 4, "error").collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duplicate_files_match_reference_sql(spark, request, folder):
    location = request.getfixturevalue(folder)
    assert_same_rows(P.record_file_duplicates(spark, location), duck_connection(location),
                     P.RECORD_FILE_DUPLICATES_SQL)


def test_duplicate_files_point_at_the_first_copy(spark):
    from spotflow.sources import record_files as RF
    # made-up drop folder: one batch sent three times (once under another kind of name),
    # two empty files, a listing row repeated exactly, and a file seen only once.
    batch = fx.text_file([])
    files = {
        "/drop/site_01/a.txt": batch,
        "/drop/site_01/b.txt": b"other",
        "/drop/site_02/a again.TXT": batch,
        "/drop/site_03/_incoming/a.txt": batch,
        "/drop/site_04/empty1.xml": b"",
        "/drop/site_04/empty2.xml": b"",
        "/drop/site_05/not_records.csv": batch,
    }
    listing = fx.listing(spark, files)
    listing = listing.unionByName(listing.where("path = '/drop/site_03/_incoming/a.txt'"))
    rows = R.duplicate_files(RF.discover_record_files(listing, with_content=True)).collect()
    got = sorted((r.path, r.first_path, r.copies) for r in rows)
    assert got == [("/drop/site_02/a again.TXT", "/drop/site_01/a.txt", 3),
                   ("/drop/site_03/_incoming/a.txt", "/drop/site_01/a.txt", 3)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_arrivals_by_day_match_brute_force(spark, request, folder):
    location = request.getfixturevalue(folder)
    records, outcomes = brute_force_records(location)
    times = dict(duckdb.sql(f"SELECT path, modification_time FROM "
                            f"'{location}/record_file.parquet'").fetchall())

    def site(path):
        found = re.search(r"(?:^|/)(site_[^/]*)/", path)
        return found.group(1) if found else None

    def day(path):
        t = times[path]
        return None if t is None else t.astimezone(dt.timezone.utc).date()

    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for path, _, length, outcome in outcomes:
        row = want[(site(path), day(path))]
        row[0] += 1
        row[1] += length or 0
        row[2 if outcome == "loaded" else 3] += 1
    for r in records:
        want[(site(r["path"]), day(r["path"]))][4] += 1
    got = {(r.site, r.arrival_day): [r.files, r.bytes, r.loaded_files, r.failed_files, r.records]
           for r in P.record_arrivals_by_day(spark, location).collect()}
    assert got == dict(want) and got



@pytest.mark.parametrize("batch_bytes", [None, 1])
def test_large_files_parse_whole_across_output_batches(spark, batch_bytes):
    from spotflow.sources import record_files as RF
    # made-up drop folder: two text files of 20,000 and 9,000 patients, more records per
    # file than one output batch holds, and an empty file between them
    big = fx.text_file([fx.text_row(i, f"name {i}", "gold", [(i, "a1c")], [])
                        for i in range(20_000)])
    other = fx.text_file([fx.text_row(i, f"other {i}", "silver", [], [(i, 5)])
                          for i in range(9_000)])
    files = {"/drop/site_01/big.txt": big, "/drop/site_01/empty.txt": b"",
             "/drop/site_02/other.txt": other}
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous = spark.conf.get(key)
    if batch_bytes is not None:
        spark.conf.set(key, str(batch_bytes))
    try:
        raw = RP.parse_files(RF.discover_record_files(fx.listing(spark, files), with_content=True))
        rows = raw.select("path", "record_no", "patient_id", "outcome").collect()
    finally:
        spark.conf.set(key, previous)
    numbers = collections.defaultdict(list)
    for r in rows:
        numbers[r.path].append(r.record_no)
    assert sorted(n for n in numbers["/drop/site_01/big.txt"] if n) == list(range(1, 20_001))
    assert sorted(n for n in numbers["/drop/site_02/other.txt"] if n) == list(range(1, 9_001))
    outcomes = {r.path: r.outcome for r in rows if r.record_no is None}
    assert outcomes == {"/drop/site_01/big.txt": "loaded", "/drop/site_01/empty.txt": "empty",
                        "/drop/site_02/other.txt": "loaded"}
    assert len(rows) == 20_000 + 9_000 + 3
