"""Patient-record columns and reports, over typed records from the record files.

The three load columns are built with array higher-order functions
(``transform``, ``array_sort``, ``array_join``), so they run inside
whole-stage code generation without Python. Reports explode record lists
and aggregate with partial aggregation before each shuffle, so a patient
re-sent in many files, or a very common test, costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotflow.functions.columns import code_point_length, normalized_label, normalized_text, utc_day
from spotflow.sources.record_files import site_folder

#: Width of each derived text column in the record table, in code points.
TEXT_WIDTH = 500
DERIVED_COLUMNS = ("patient_biography", "laboratory_tests", "claims_records")


def _joined_items(items: Column, key: str, value: str) -> Column:
    """'key:value' items ordered by key (NULL keys last, then list order), joined by '; '.

    NULL when the list is empty or NULL; a NULL part is written as nothing.
    """
    keyed = F.transform(items, lambda x, i: F.struct(
        x[key].isNull().alias("null_key"), x[key].alias("key"), i.alias("position"),
        F.concat(F.coalesce(x[key].cast("string"), F.lit("")), F.lit(":"),
                 F.coalesce(x[value].cast("string"), F.lit(""))).alias("item")))
    text = F.array_join(F.transform(F.array_sort(keyed), lambda s: s["item"]), "; ")
    return F.when(F.size(items) > 0, text)


def default_expressions() -> dict[str, Column]:
    """The standard derived columns.

    ``patient_biography``: id, name and plan joined by '; ' (NULL parts skipped);
    ``laboratory_tests`` and ``claims_records``: 'id:value' items ordered by id
    (NULL ids last, then list order) joined by '; ', NULL for an empty list.
    """
    return {
        "patient_biography": F.concat_ws("; ", F.col("patient_id").cast("string"), F.col("name"),
                                         F.col("plan")),
        "laboratory_tests": _joined_items(F.col("labs"), "lab_id", "test"),
        "claims_records": _joined_items(F.col("claims"), "claim_id", "cents"),
    }


def full_record_texts(records: DataFrame, exprs: dict[str, Column] | None = None,
                      carried: tuple[str, ...] = ()) -> DataFrame:
    """The derived texts at full length, with the record's path, number and ``carried`` columns.

    ``exprs`` replaces any of the standard expressions (any Spark ``Column``
    over the record columns), keyed by the derived column's name.
    """
    chosen = {**default_expressions(), **(exprs or {})}
    return records.select("path", "record_no", "patient_id", *carried,
                          *[chosen[c].alias(c) for c in DERIVED_COLUMNS])


def bounded_text(text: Column, width: int = TEXT_WIDTH) -> Column:
    """The first ``width`` code points of a text; shorter texts are unchanged."""
    return F.when(code_point_length(text) > width, F.substring(text, 1, width)).otherwise(text)


def bounded_columns(df: DataFrame, cols: tuple[str, ...] | list[str], width: int = TEXT_WIDTH,
                    on_overflow: str = "truncate") -> DataFrame:
    """Hold text columns to ``width`` code points.

    ``truncate`` cuts longer values; ``reject`` drops rows with any longer
    value; ``error`` fails the job on the first longer value.
    """
    too_long = [code_point_length(F.col(c)) > width for c in cols]
    if on_overflow == "truncate":
        return df.select(*[bounded_text(F.col(c), width).alias(c) if c in cols else F.col(c)
                           for c in df.columns])
    if on_overflow == "reject":
        keep = F.lit(True)
        for cond in too_long:
            keep = keep & ~F.coalesce(cond, F.lit(False))
        return df.where(keep)
    if on_overflow == "error":
        checked = [F.when(cond, F.raise_error(F.lit(f"{c} is longer than {width} characters")))
                   .otherwise(F.col(c)).alias(c) for c, cond in zip(cols, too_long)]
        return df.select(*[c for c in df.columns if c not in cols], *checked).select(*df.columns)
    raise ValueError(f"on_overflow must be 'truncate', 'reject' or 'error', not {on_overflow!r}")


def derive_emr_columns(records: DataFrame, width: int = TEXT_WIDTH,
                       exprs: dict[str, Column] | None = None,
                       on_overflow: str = "truncate", carried: tuple[str, ...] = ()) -> DataFrame:
    """Records with the biography, laboratory and claims columns held to ``width``.

    ``carried`` names further columns of ``records`` to keep.
    """
    return bounded_columns(full_record_texts(records, exprs, carried), DERIVED_COLUMNS, width,
                           on_overflow)


def width_violations(records: DataFrame, width: int = TEXT_WIDTH) -> DataFrame:
    """One row per record and derived column whose full value exceeds ``width``."""
    full = full_record_texts(records)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), code_point_length(F.col(c)).alias("full_length"))
        for c in DERIVED_COLUMNS])).alias("cell")
    return (full.select("path", "record_no", "patient_id", cells)
            .select("path", "record_no", "patient_id", "cell.column_name",
                    F.col("cell.full_length").cast("int").alias("full_length"))
            .where(F.col("full_length") > width))


def record_file_failures(outcomes: DataFrame) -> DataFrame:
    """Files that gave no record, with the reason: empty, malformed or no_records."""
    return outcomes.where(F.col("outcome") != "loaded").select(
        "path", "kind", F.col("outcome").alias("reason"))


def _labs(records: DataFrame) -> DataFrame:
    return records.select("patient_id", F.explode("labs").alias("lab")).select(
        "patient_id", F.col("lab.lab_id").alias("lab_id"),
        normalized_label(F.col("lab.test")).alias("test"))


def lab_test_counts(records: DataFrame) -> DataFrame:
    """Distinct labs and patients per normalized test name."""
    labs = _labs(records).where(F.col("test").isNotNull() & (F.col("test") != ""))
    return labs.groupBy("test").agg(F.countDistinct("lab_id").alias("labs"),
                                    F.countDistinct("patient_id").alias("patients"))


def patient_test_sets(records: DataFrame) -> DataFrame:
    """The sorted set of distinct normalized tests each patient has had."""
    labs = (_labs(records.where(F.col("patient_id").isNotNull()))
            .where(F.col("test").isNotNull() & (F.col("test") != "")))
    sets = labs.groupBy("patient_id").agg(
        F.array_sort(F.collect_set("test")).alias("tests"),
        F.countDistinct("lab_id").alias("labs"))
    return sets.select("patient_id", "tests", F.size("tests").cast("int").alias("test_count"),
                       "labs")


def patient_claim_totals(records: DataFrame) -> DataFrame:
    """Distinct claims and their total cents per patient; a repeated claim keeps its largest cents."""
    claims = (records.where(F.col("patient_id").isNotNull())
              .select("patient_id", F.explode_outer("claims").alias("claim"))
              .select("patient_id", "claim.claim_id", F.when(
                  F.col("claim.claim_id").isNotNull(), F.col("claim.cents")).alias("cents")))
    return (claims.groupBy("patient_id", "claim_id").agg(F.max("cents").alias("cents"))
            .groupBy("patient_id").agg(
                F.count("claim_id").alias("claims"),
                F.coalesce(F.sum("cents"), F.lit(0)).cast("bigint").alias("total_cents")))


def plan_membership(records: DataFrame) -> DataFrame:
    """Distinct patients and records per normalized plan name."""
    rows = records.where(F.col("patient_id").isNotNull() & F.col("plan").isNotNull())
    return rows.groupBy(normalized_text(F.col("plan")).alias("plan")).agg(
        F.countDistinct("patient_id").alias("patients"), F.count(F.lit(1)).alias("records"))


def resent_patients(records: DataFrame) -> DataFrame:
    """Patients whose records arrive in two or more files."""
    return (records.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id")
            .agg(F.countDistinct("path").alias("files"), F.count(F.lit(1)).alias("records"),
                 F.min("modification_time").alias("first_modified"),
                 F.max("modification_time").alias("last_modified"))
            .where(F.col("files") >= 2))


def claims_by_plan_month(records: DataFrame) -> DataFrame:
    """Claim entries, claimed cents and patients per normalized plan and arrival month."""
    plan = normalized_text(F.col("plan"))
    month = F.trunc(utc_day("modification_time"), "month")
    claims = records.select(plan.alias("plan"), month.alias("month"), "patient_id",
                            F.explode("claims").alias("claim"))
    return claims.groupBy("plan", "month").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum("claim.cents"), F.lit(0)).cast("bigint").alias("claimed_cents"),
        F.countDistinct("patient_id").alias("patients"))


def records_by_site(raw: DataFrame) -> DataFrame:
    """Files, files with records, records and distinct patients per site folder.

    Works on the raw parse (one outcome row per file plus one row per record),
    so files, outcomes and records are counted in a single aggregation.
    """
    is_file = F.col("record_no").isNull()
    patient = F.when(~is_file, F.col("patient_id_typed"))
    return (raw.withColumn("site", site_folder(F.col("path")))
            .groupBy("site")
            .agg(F.count(F.when(is_file, 1)).alias("files"),
                 F.count(F.when(is_file & (F.col("outcome") == "loaded"), 1))
                  .alias("files_with_records"),
                 F.count(F.when(~is_file, 1)).alias("records"),
                 F.countDistinct(patient).alias("patients")))


def approx_distinct_patients_by_site(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per site folder."""
    return (records.where(F.col("patient_id").isNotNull())
            .groupBy(site_folder(F.col("path")).alias("site"))
            .agg(F.approx_count_distinct("patient_id", rsd).alias("patients_estimate")))


def load_audit(raw: DataFrame) -> DataFrame:
    """Per file kind: files found, bytes, loaded, empty, malformed, no-record files, records."""
    is_file = F.col("record_no").isNull()

    def files_with(outcome: str) -> Column:
        return F.count(F.when(is_file & (F.col("outcome") == outcome), 1))

    return raw.groupBy("kind").agg(
        F.count(F.when(is_file, 1)).alias("files"),
        F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).cast("bigint").alias("bytes"),
        files_with("loaded").alias("loaded_files"),
        files_with("empty").alias("empty_files"),
        files_with("malformed").alias("malformed_files"),
        files_with("no_records").alias("no_record_files"),
        F.count(F.when(~is_file, 1)).alias("records"))


def arrivals_by_day(raw: DataFrame) -> DataFrame:
    """Per site folder and UTC day a file was last changed: files, bytes, loaded and failed
    files, and records.

    The daily feed volume each site sends, with the share that could not be
    loaded. Works on the raw parse like :func:`load_audit`, so file outcomes
    and records are counted in one partially aggregated grouping; a file
    outside any ``site_`` folder counts under a NULL site.
    """
    is_file = F.col("record_no").isNull()
    return (raw.groupBy(site_folder(F.col("path")).alias("site"),
                        utc_day("modification_time").alias("arrival_day"))
            .agg(F.count(F.when(is_file, 1)).alias("files"),
                 F.coalesce(F.sum(F.when(is_file, F.col("length"))), F.lit(0)).cast("bigint")
                  .alias("bytes"),
                 F.count(F.when(is_file & (F.col("outcome") == "loaded"), 1)).alias("loaded_files"),
                 F.count(F.when(is_file & (F.col("outcome") != "loaded"), 1)).alias("failed_files"),
                 F.count(F.when(~is_file, 1)).alias("records")))


def record_states(records: DataFrame) -> DataFrame:
    """One record per patient and file time: that of the largest path, then record number."""
    values = ("path", "record_no", "name", "plan", "labs", "claims")
    return (records.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id", "modification_time")
            .agg(F.max(F.struct(*values)).alias("record"))
            .select("patient_id", "modification_time", "record.*"))


def record_versions(states: DataFrame) -> DataFrame:
    """The versions of each patient's record over time, from :func:`record_states`.

    A version starts where name, plan, labs or claims differ from the record before
    (a missing list equals an empty one) and holds until the next version starts.
    """
    in_time = Window.partitionBy("patient_id").orderBy("modification_time")
    content = F.struct("name", "plan", *(F.coalesce(c, F.array()).alias(c)
                                         for c in ("labs", "claims")))
    starts = (states.withColumn("_content", content)
              .withColumn("_before", F.lag("_content").over(in_time))
              .where(F.col("_before").isNull() | ~F.col("_content").eqNullSafe(F.col("_before"))))
    return starts.select(
        "patient_id", F.col("modification_time").alias("valid_from"),
        F.lead("modification_time").over(in_time).alias("valid_to"),
        "path", "record_no", "name", "plan", "labs", "claims")


def latest_record_per_patient(rows: DataFrame) -> DataFrame:
    """One row per patient: the record with the latest file time, then larger path, record number.

    A max over a struct whose leading fields are the ordering keys, so each
    task sends one partial winner per patient.
    """
    payload = [c for c in rows.columns if c not in ("patient_id",)]
    best = F.max(F.struct("modification_time", "path", "record_no",
                          *[c for c in payload if c not in ("modification_time", "path",
                                                            "record_no")])).alias("best")
    return (rows.where(F.col("patient_id").isNotNull())
            .groupBy("patient_id").agg(best)
            .select("patient_id", "best.*"))


def duplicate_files(files: DataFrame) -> DataFrame:
    """Non-empty files whose bytes equal those of an earlier file, so a re-sent batch can be skipped.

    ``files`` holds ``path``, ``kind``, ``length``, ``modification_time`` and
    ``content``. Files are matched on length and SHA-256 digest; only the digest
    crosses a shuffle, never the content. The first file of a content (by
    modification time, then path) comes from a partially aggregated group-by,
    so a content sent many thousands of times costs one partial row per task,
    and the join back on the digest is split by the adaptive skew join. Empty
    files hold no records and are left out; listing rows repeated exactly are
    counted once.
    """
    digested = (files.where((F.col("length") > 0) & F.col("content").isNotNull())
                .select("path", "kind", "length", "modification_time",
                        F.sha2(F.col("content"), 256).alias("content_sha256"))
                .dropDuplicates())
    first = F.struct("modification_time", "path")
    groups = (digested.groupBy("content_sha256", "length")
              .agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return (digested.join(groups, ["content_sha256", "length"])
            .where(~first.eqNullSafe(F.col("first")))
            .select("path", "kind", "length", "modification_time", "content_sha256",
                    F.col("first.path").alias("first_path"),
                    F.col("first.modification_time").alias("first_modification_time"),
                    "copies"))
