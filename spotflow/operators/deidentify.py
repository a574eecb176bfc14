"""Patient rows for research, without names or ids and with rare combinations blurred."""

from __future__ import annotations

import secrets
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spotflow.functions.columns import normalized_text, utc_day
from spotflow.operators import records as R
from spotflow.sources.record_files import site_folder
from spotflow.sources.sinks import read_current, write_version

#: A combination of site, month and plan that fewer patients share is blurred.
FEWEST = 5
BLOCK_BYTES = 64
SECRET = T.StructType([T.StructField("secret", T.BinaryType())])


def stored_secret(spark: SparkSession, path: str) -> DataFrame:
    """The one-row table of the secret behind patient keys, drawn at random on first use.

    Keys stay the same as long as this table is kept. Whoever can read it can compute them,
    so it belongs where readers of the released rows have no access.
    """
    stored = read_current(spark, path, SECRET)
    if stored is None:
        drawn = spark.createDataFrame([(secrets.token_bytes(BLOCK_BYTES),)], SECRET)
        stored = write_version(drawn, path, 1)
    return stored


def keyed_digest(text: Column, secret: DataFrame) -> Column:
    """HMAC-SHA256 of a text in lower-case hex, under a one-row table with a secret of 64 bytes.

    The secret is read while the query runs, so it shows in no plan.
    """
    def pad(byte: int) -> Column:
        digits = F.hex("secret")
        mixed = [F.lpad(F.hex(F.conv(F.substring(digits, 2 * i + 1, 2), 16, 10).cast("int")
                              .bitwiseXOR(F.lit(byte))), 2, "0") for i in range(BLOCK_BYTES)]
        return secret.select(F.unhex(F.concat(*mixed))).scalar()

    inner = F.sha2(F.concat(pad(0x36), text.cast("binary")), 256)
    return F.sha2(F.concat(pad(0x5C), F.unhex(inner)), 256)


def blurred(people: DataFrame, columns: list[str], fewest: int = FEWEST) -> DataFrame:
    """``people`` with rare values of ``columns`` set to NULL, the first column first.

    Rows whose combination fewer than ``fewest`` share lose the first column. Those of them
    that are still too few by the other columns lose the next one too, and so on. NULL counts
    as a value. Only combinations are compared with each other, not people.
    """
    kinds = people.groupBy(*columns).agg(F.count(F.lit(1)).alias("people")).withColumn(
        "rare", F.lit(True))
    for i, column in enumerate(columns):
        alike = Window.partitionBy("rare", *columns[i:])
        kinds = (kinds.withColumn("rare", F.col("rare") & (F.sum("people").over(alike) < fewest))
                 .withColumn(f"new_{column}", F.when(~F.col("rare"), F.col(column))))
    kinds = kinds.select(*(F.col(c).alias(f"old_{c}") for c in columns),
                         *(f"new_{c}" for c in columns))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in columns))
    return people.join(kinds, same).select(*(
        F.col(f"new_{c}").alias(c) if c in columns else F.col(c) for c in people.columns))


def deidentified_patients(records: DataFrame, secret: DataFrame) -> DataFrame:
    """One row per patient: a keyed digest for the id, and site, month and plan of the newest record.

    ``tests`` and ``claimed_cents`` cover all records of the patient. ``records`` is read
    three times and should be stored.
    """
    newest = R.latest_record_per_patient(
        records.select("patient_id", "modification_time", "path", "record_no", "plan"))
    people = newest.select("patient_id", site_folder(F.col("path")).alias("site"),
                           F.trunc(utc_day("modification_time"), "month").alias("month"),
                           normalized_text(F.col("plan")).alias("plan"))
    return (blurred(people, ["site", "month", "plan"])
            .join(R.patient_test_sets(records).select("patient_id", "tests"), "patient_id", "left")
            .join(R.patient_claim_totals(records), "patient_id", "left")
            .select(keyed_digest(F.col("patient_id").cast("string"), secret).alias("patient_key"),
                    "site", "month", "plan", F.coalesce("tests", F.array().cast("array<string>"))
                    .alias("tests"), F.col("total_cents").alias("claimed_cents")))
