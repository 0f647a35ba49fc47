"""Shared helpers for the warehouse tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from crashstar.plans.warehouse import TABLES, Warehouse
from crashstar.schemas import RAW_FIELDS

STAR = ["fact_incidents", "dim_date", "dim_location", "dim_vehicle", "dim_contributing_factor"]


def landed_records(spark: SparkSession, n: int = 40) -> DataFrame:
    """Made-up collision records, each of another incident, minute and street."""
    values = {
        "collision_id": "CAST(id AS STRING)", "crash_date": "'2024-03-01T00:00:00.000'", "crash_time": "concat('7:', CAST(id + 10 AS STRING))",
        "borough": "'QUEENS'", "on_street_name": "concat('STREET ', id)", "vehicle_type_code1": "if(id % 3 = 0, 'SEDAN', 'Sedan')",
    }
    fields = [f"{values.get(f, 'CAST(NULL AS STRING)')} AS {f}" for f in RAW_FIELDS]
    return spark.range(n).selectExpr(*fields, "id AS poll_id", "TIMESTAMP_NTZ '2024-03-02 00:00:00' AS fetched_at")


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def snapshot(wh: Warehouse, names=STAR) -> dict[str, Counter]:
    return {n: rows(wh.read(n)) for n in names}


def assert_keys_unique(wh: Warehouse, names=STAR) -> None:
    for n in names:
        key = list(TABLES[n].key)
        df = wh.read(n)
        assert df.count() == df.select(*key).distinct().count(), f"{n} repeats a key"
