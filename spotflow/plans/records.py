"""Record-file jobs as runnable queries over a folder of stored tables.

Each public function takes ``(spark, location)``; ``location`` holds the
``record_file`` listing table (one row per file in the drop folder, with its
content). Parsing happens once per query, in parallel per file; jobs that
leave stored results (the manifest, the record table, the patient table)
write under :func:`spotflow.session.output_root`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotflow.operators import deidentify
from spotflow.operators import records as R
from spotflow.session import checkpoint_root, source_key, table_path
from spotflow.sources import record_files as RF
from spotflow.sources import record_parsers as RP
from spotflow.sources.keyed_store import merge_new_files
from spotflow.sources.sinks import write_database, write_snapshot
from spotflow.sources.tables import read_record_files

#: Session setting with a JDBC URL for the record table; when unset the
#: record table is stored as Parquet under the output root.
RECORD_DB_URL_KEY = "spark.spotflow.records.jdbc.url"
RECORD_DB_TABLE_KEY = "spark.spotflow.records.jdbc.table"

LOAD_COLUMNS = ["path", "record_no", "patient_id", *R.DERIVED_COLUMNS]


def _discovered(spark: SparkSession, location: str, with_content: bool = False) -> DataFrame:
    return RF.discover_record_files(read_record_files(spark, location), with_content)


def _raw(spark: SparkSession, location: str, kind: str | None = None) -> DataFrame:
    files = _discovered(spark, location, with_content=True)
    if kind:
        files = files.where(F.col("kind") == kind)
    return RP.parse_files(files)


def _records(spark: SparkSession, location: str, kind: str | None = None) -> DataFrame:
    return RP.typed_records(_raw(spark, location, kind))


def discover_record_files(spark: SparkSession, location: str) -> DataFrame:
    """Every xml, txt or xlsx file of the drop folder at any depth, with its kind."""
    return _discovered(spark, location)


def write_file_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Write the found files as a one-column CSV manifest and return it as read back."""
    path = table_path(spark, "record_manifest", source_key(location))
    RF.write_manifest(_discovered(spark, location), path)
    return RF.read_manifest(spark, path)


def read_xml_records(spark: SparkSession, location: str) -> DataFrame:
    """Patient records of the XML files."""
    return _records(spark, location, "xml").select(
        "path", "record_no", "patient_id", "site", "name", "plan", "labs", "claims")


def read_text_records(spark: SparkSession, location: str) -> DataFrame:
    """Patient records of the tab-separated text files."""
    return _records(spark, location, "txt").select(
        "path", "record_no", "patient_id", "name", "plan", "labs", "claims")


def read_xlsx_records(spark: SparkSession, location: str) -> DataFrame:
    """Patient records of the workbook files, many workbooks in parallel."""
    return _records(spark, location, "xlsx").select(
        "path", "record_no", "patient_id", "name", "plan", "labs", "claims")


def parse_record_files(spark: SparkSession, location: str) -> DataFrame:
    """All patient records from the three formats in one flow, keeping the source file."""
    return _records(spark, location)


def emr_columns(spark: SparkSession, location: str) -> DataFrame:
    """The biography, laboratory and claims columns of each record, at most 500 characters."""
    return R.derive_emr_columns(_records(spark, location))


def emr_width_violations(spark: SparkSession, location: str) -> DataFrame:
    """Derived texts longer than the 500-character column width, with their full length."""
    return R.width_violations(_records(spark, location))


def record_file_failures(spark: SparkSession, location: str) -> DataFrame:
    """Found files that gave no patient record, with the reason."""
    return R.record_file_failures(RP.file_outcomes(_raw(spark, location)))


def load_emr_files(spark: SparkSession, location: str) -> DataFrame:
    """The whole record-file job: discover, manifest, read, derive and load.

    1. discover xml, txt and xlsx files at any depth and write the manifest;
    2. read the manifest back and parse exactly the listed files (the parse
       is checkpointed, so records and failures come from one parse);
    3. derive the three text columns held to 500 characters;
    4. replace the record table with the new rows (JDBC when
       ``spark.spotflow.records.jdbc.url`` is set, else Parquet) and store the
       failure report beside it.

    A rerun over the same files leaves the same table. Returns the loaded rows.
    """
    listing = read_record_files(spark, location)
    found = RF.discover_record_files(listing)
    manifest_path = table_path(spark, "record_manifest", source_key(location))
    RF.write_manifest(found, manifest_path)
    manifest = RF.read_manifest(spark, manifest_path)
    # The parsed rows, not the files' contents, meet the manifest.
    checkpoint_root(spark)
    raw = RP.parse_files(RF.discover_record_files(listing, with_content=True)).join(
        manifest, F.col("path") == F.col(RF.MANIFEST_COLUMN), "left_semi").checkpoint()
    rows = R.derive_emr_columns(RP.typed_records(raw)).select(*LOAD_COLUMNS)
    write_snapshot(R.record_file_failures(RP.file_outcomes(raw)),
                   table_path(spark, "record_file_failures", source_key(location)))
    url = spark.conf.get(RECORD_DB_URL_KEY, None)
    if url:
        table = spark.conf.get(RECORD_DB_TABLE_KEY, "emr_record")
        write_database(rows, url, table, mode="overwrite")
        return spark.read.jdbc(url, table)
    return write_snapshot(rows, table_path(spark, "emr_record", source_key(location)))


def upsert_emr_records(spark: SparkSession, location: str) -> DataFrame:
    """Merge the newest record per patient into the stored patient table.

    Only files that no earlier run has loaded are parsed, and only the buckets of their
    patients are rewritten. Stored and new rows compete per patient: the latest file
    modification time wins, then the larger path, then the larger record number, so an
    older record never replaces a newer one.
    """
    def read(files: DataFrame) -> DataFrame:
        records = RP.typed_records(RP.parse_files(files))
        return R.derive_emr_columns(records, carried=("modification_time",)).select(
            "patient_id", "path", "record_no", "modification_time", *R.DERIVED_COLUMNS)

    stored = merge_new_files(_discovered(spark, location, with_content=True),
                             table_path(spark, "emr_patient", source_key(location)),
                             "patient_id", read, R.latest_record_per_patient)
    return stored.select("patient_id", "path", "record_no", "modification_time",
                         *R.DERIVED_COLUMNS)


def patient_record_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of each patient's record with the time it held.

    The records of all files seen so far are stored, one per patient and file time. Only
    new files are parsed and merged into them, so a late file takes its place in time and
    a rerun with the same files reads none of them again.
    """
    stored = merge_new_files(_discovered(spark, location, with_content=True),
                             table_path(spark, "patient_record_states", source_key(location)),
                             "patient_id", lambda files: RP.typed_records(RP.parse_files(files)),
                             R.record_states)
    return R.record_versions(stored)


def patient_claim_totals(spark: SparkSession, location: str) -> DataFrame:
    """Distinct claims and total claimed cents per patient across all files."""
    return R.patient_claim_totals(_records(spark, location))


def lab_test_counts(spark: SparkSession, location: str) -> DataFrame:
    """How often each normalized laboratory test occurs: distinct labs and patients."""
    return R.lab_test_counts(_records(spark, location))


def plan_membership(spark: SparkSession, location: str) -> DataFrame:
    """Patients and records per normalized insurance plan."""
    return R.plan_membership(_records(spark, location))


def resent_patients(spark: SparkSession, location: str) -> DataFrame:
    """Patients whose records arrive in more than one file."""
    return R.resent_patients(_records(spark, location))


def records_by_site(spark: SparkSession, location: str) -> DataFrame:
    """Files, files with records, records and patients per site folder."""
    raw = _raw(spark, location).withColumn("patient_id_typed",
                                           RP.as_integer(F.col("patient_id")))
    return R.records_by_site(raw)


def approx_distinct_patients_by_site(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct patients per site folder (HyperLogLog++, about 1% error)."""
    return R.approx_distinct_patients_by_site(_records(spark, location))


def emr_load_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per file kind: files found, loaded, empty or broken, and the records they gave."""
    return R.load_audit(_raw(spark, location))


def claims_by_plan_month(spark: SparkSession, location: str) -> DataFrame:
    """Claimed cents per normalized plan and month of file arrival."""
    return R.claims_by_plan_month(_records(spark, location))


def patient_test_sets(spark: SparkSession, location: str) -> DataFrame:
    """The sorted set of distinct laboratory tests each patient has had."""
    return R.patient_test_sets(_records(spark, location))


def deidentified_patients(spark: SparkSession, location: str) -> DataFrame:
    """One row per patient for research, without names or ids and with rare combinations blurred.

    The secret behind the patient keys is stored under the output root on first use.
    """
    checkpoint_root(spark)
    return deidentify.deidentified_patients(
        _records(spark, location).select("patient_id", "modification_time", "path", "record_no",
                                         "plan", "labs", "claims").checkpoint(),
        deidentify.stored_secret(spark, table_path(spark, "patient_key_secret")))


def record_arrivals_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Files, bytes, loaded and failed files, and records per site and arrival day."""
    return R.arrivals_by_day(_raw(spark, location))


def record_file_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Record files whose content repeats an earlier file byte for byte."""
    return R.duplicate_files(_discovered(spark, location, with_content=True))


DISCOVER_RECORD_FILES_SQL = """
SELECT path, lower(regexp_extract(path, '\\.([A-Za-z]+)$', 1)) AS kind, length, modification_time
FROM record_file
WHERE regexp_matches(lower(regexp_extract(path, '([^/]*)$', 1)), '\\.(xml|txt|xlsx)$')
"""

WRITE_FILE_MANIFEST_SQL = """
SELECT path AS "FullName" FROM record_file
WHERE regexp_matches(lower(regexp_extract(path, '([^/]*)$', 1)), '\\.(xml|txt|xlsx)$')
"""

RECORD_FILE_DUPLICATES_SQL = """
WITH f AS (
  SELECT DISTINCT path, lower(regexp_extract(path, '\\.([A-Za-z]+)$', 1)) AS kind, length,
         modification_time, sha256(content) AS content_sha256
  FROM record_file
  WHERE regexp_matches(lower(regexp_extract(path, '([^/]*)$', 1)), '\\.(xml|txt|xlsx)$')
    AND length > 0 AND content IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY content_sha256, length) AS copies,
         first_value(path) OVER w AS first_path,
         first_value(modification_time) OVER w AS first_modification_time
  FROM f
  WINDOW w AS (PARTITION BY content_sha256, length ORDER BY modification_time NULLS FIRST, path))
SELECT path, kind, length, modification_time, content_sha256, first_path, first_modification_time,
       copies
FROM ranked WHERE rn > 1
"""
