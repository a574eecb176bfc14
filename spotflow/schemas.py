"""Explicit schemas of the raw inventory and record-file tables and of the results.

Keys are ``bigint``; measures and codes are ``int``; flags are ``boolean``.
Times of day arrive as microseconds since midnight in a ``bigint`` and leave as
whole seconds in an ``int``. Parquet readers ignore ``nullable=False``, so the
NOT NULL rules of the inventory schema live in :data:`NULLABLE_COLUMNS` and are
checked by the audits, not by the reader.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, B, D, S, TS = (T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType(),
                     T.StringType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

ORDER_HEADER = _struct(("id", L), ("company_type_id", I), ("scheduler_type_id", I),
                       ("order_status_id", I), ("is_flex", B))
ORDER_DETAIL = _struct(("id", L), ("order_header_id", L), ("package_id", L), ("length", I),
                       ("non_spot", S))
ORDER_DETAIL_WEEK = _struct(("id", L), ("order_detail_id", L), ("start_date", D), ("end_date", D))
ORDER_SPOT = _struct(("id", L), ("order_detail_week_id", L), ("run_date", D))
AD_PACKAGE = _struct(("id", L), ("package_type_id", I))
PACKAGE_VEHICLE = _struct(("id", L), ("package_id", L), ("start_time", L), ("end_time", L),
                          *[(day, B) for day in WEEKDAYS],
                          ("start_date", D), ("end_date", D), ("spot_multiplier", I),
                          ("vehicle_id", L), ("spot_type_id", L))
VEHICLE = _struct(("id", L))
SPOT_TYPE = _struct(("id", L), ("include_in_avails_report", B))
PACKAGE_VEHICLE_MOVE = _struct(("id", L), ("source_package_vehicle_id", L),
                               ("target_package_vehicle_id", L),
                               ("source_order_detail_week_id", L),
                               ("target_order_detail_week_id", L), ("source_order_spot_id", L),
                               ("target_order_spot_id", L), ("target_week", D), ("spots", I),
                               ("is_inventory_processed", B), ("moved_at", TS),
                               ("loaded_at", TS))
RECORD_FILE = _struct(("path", S), ("modification_time", TS), ("length", L),
                      ("content", T.BinaryType()))

#: The nine inventory tables, by their stored names.
VEHICLE_CAPACITY = _struct(("id", L), ("vehicle_id", L), ("weekday", I), ("start_time", L),
                           ("end_time", L), ("available_spots", I), ("start_date", D),
                           ("end_date", D))

INVENTORY_TABLES: dict[str, T.StructType] = {
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
    "order_detail_week": ORDER_DETAIL_WEEK,
    "order_spot": ORDER_SPOT,
    "ad_package": AD_PACKAGE,
    "package_vehicle": PACKAGE_VEHICLE,
    "vehicle": VEHICLE,
    "spot_type": SPOT_TYPE,
    "package_vehicle_move": PACKAGE_VEHICLE_MOVE,
}

ALL_TABLES: dict[str, T.StructType] = {**INVENTORY_TABLES, "record_file": RECORD_FILE,
                                      "vehicle_capacity": VEHICLE_CAPACITY}

#: Columns the inventory schema allows to be NULL; every other column is NOT NULL.
NULLABLE_COLUMNS: dict[str, frozenset[str]] = {
    "package_vehicle": frozenset({"end_date"}),
    "package_vehicle_move": frozenset({"target_package_vehicle_id", "target_order_detail_week_id",
                                       "target_order_spot_id", "target_week"}),
}

#: Columns meant to hold exactly one character.
ONE_CHARACTER_COLUMNS: dict[str, tuple[str, ...]] = {"order_detail": ("non_spot",)}

#: One usage row: a spot counted against one package vehicle.
USAGE = _struct(("order_spot_id", L), ("package_vehicle_id", L), ("start_time", I),
                ("end_time", I), *[(day, B) for day in WEEKDAYS], ("start_date", D),
                ("end_date", D), ("spot_multiplier", L), ("vehicle_id", L),
                ("spot_type_id", L), ("spot_length", I), ("week_start_date", D),
                ("company_type_id", I), ("scheduler_type_id", I), ("order_status_id", I),
                ("non_spot", S), ("order_header_id", L), ("order_detail_week_id", L))
USAGE_COLUMNS = tuple(USAGE.fieldNames())

#: One signed ledger entry of a pending move.
LEDGER = _struct(("package_vehicle_id", L), ("order_detail_week_id", L), ("order_spot_id", L),
                 ("week_start", D), ("spots", L))
LEDGER_COLUMNS = tuple(LEDGER.fieldNames())

LAB = T.StructType([T.StructField("lab_id", L), T.StructField("test", S)])
CLAIM = T.StructType([T.StructField("claim_id", L), T.StructField("cents", L)])

#: One patient record as parsed from any record file.
PATIENT_RECORD = _struct(("path", S), ("record_no", I), ("kind", S), ("modification_time", TS),
                         ("patient_id", L), ("site", I), ("name", S), ("plan", S),
                         ("labs", T.ArrayType(LAB)), ("claims", T.ArrayType(CLAIM)))
