"""Released patient rows against plain Python: keys, blurring and totals."""

from __future__ import annotations

import hmac
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spotflow.operators.deidentify import SECRET, blurred, keyed_digest
from spotflow.plans import records as P


def test_keyed_digest_is_a_standard_one(spark):
    secret = bytes(range(190, 254))  # made up for the test
    table = spark.createDataFrame([(secret,)], SECRET)
    rows = spark.createDataFrame([("1",), ("",), ("ü 2",)], "id string")
    found = rows.select("id", keyed_digest(F.col("id"), table).alias("key")).collect()
    assert {row.id: row.key for row in found} == {
        text: hmac.digest(secret, text.encode(), "sha256").hex() for text in ("1", "", "ü 2")}


def blur(rows: list[tuple], fewest: int) -> list[tuple]:
    """Site, month and plan go one after another while too few rows share what is left."""
    rare, out = list(range(len(rows))), [list(row) for row in rows]
    for i in range(3):
        shared = Counter(rows[n][i:] for n in rare)
        rare = [n for n in rare if shared[rows[n][i:]] < fewest]
        for n in rare:
            out[n][i] = None
    return [tuple(row) for row in out]


def test_blurring_of_rare_combinations(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([1, 2, 3, 4, None]),
             rng.choice(["x", "x", "x", "y", "z", None])) for _ in range(160)]
    rows += [("d", 9, "rare"), ("d", 9, "rare")]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "id int, site string, month int, plan string")
    found = blurred(table, ["site", "month", "plan"]).orderBy("id").collect()
    assert [tuple(row)[1:] for row in found] == blur(rows, 5)
    assert tuple(found[-1])[1:] == (None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_released_rows(spark, data_root, folder, fresh_output):
    location = f"{data_root}/{folder}"
    rows = P.deidentified_patients(spark, location).collect()
    patients = {row.patient_id for row in P.upsert_emr_records(spark, location).collect()}
    assert len(rows) == len(patients) == len({row.patient_key for row in rows})
    assert Counter(row.claimed_cents for row in rows) == Counter(
        row.total_cents for row in P.patient_claim_totals(spark, location).collect())
    tests = [tuple(row.tests) for row in P.patient_test_sets(spark, location).collect()]
    assert Counter(tuple(row.tests) for row in rows if row.tests) == Counter(tests)
    again = P.deidentified_patients(spark, location).collect()
    assert {row.patient_key: row for row in again} == {row.patient_key: row for row in rows}
