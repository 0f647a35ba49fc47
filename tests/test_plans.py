"""Physical plans stay JVM-side, avoid cartesian products and push work to the scan."""

import pytest

from crashstar import jobs
from crashstar.operators import star, views
from crashstar.plans import loading
from crashstar.plans.warehouse import Warehouse
from crashstar.sources import tables


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "name",
    [
        "normalize_incidents",
        "validate_strict",
        "build_fact_incidents",
        "build_dim_location",
        "vehicle_factor_pairs",
        "read_feed_pages",
        "decode_incident_messages",
        "repolled_collisions",
        "check_column_limits",
    ],
)
def test_no_python_or_cartesian_operators(spark, small, name):
    text = plan_text(getattr(jobs, name)(spark, small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, f"{name} plans {banned}"


def test_filters_and_columns_reach_the_scan(spark, small):
    # Only the referenced columns are read.
    records = tables.read_table(spark, small, "collision_records")
    increment = records.where("poll_id BETWEEN 100 AND 200").select("poll_id", "crash_date")
    text = plan_text(increment)
    assert "PushedFilters: [IsNotNull(poll_id), GreaterThanOrEqual(poll_id,100), LessThanOrEqual(poll_id,200)]" in text
    assert "ReadSchema: struct<crash_date:string,poll_id:bigint>" in text
    # A scan that is spread pushes the filter below its repartition.
    spread = tables.read_table(spark, small, "collision_records", partitions=8).where("poll_id BETWEEN 100 AND 200")
    assert "GreaterThanOrEqual(poll_id,100)" in plan_text(spread)


def test_views_read_only_needed_columns(spark, small):
    wh = jobs.load_warehouse(spark, small)
    d = wh.dims()
    text = plan_text(views.incidents_by_borough_month(wh.fact(), d["dim_date"], d["dim_location"]))
    assert "ReadSchema: struct<date_id:timestamp_ntz,location_id:string,number_of_persons_injured:int,number_of_persons_killed:int>" in text
    assert "ReadSchema: struct<location_id:string,borough:string>" in text


def test_dedup_combines_before_the_shuffle(spark, small):
    text = plan_text(star.incidents_from_records(tables.collision_records(spark, small)))
    assert "partial_min" in text


def test_small_append_does_not_shuffle_the_target(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    held = spark.range(200_000).selectExpr("CAST(id AS STRING) AS vehicle_id", "'Sedan' AS vehicle_type", "1 AS vehicle_position", "'i' AS incident_id")
    warehouse.append_new("dim_vehicle", held)
    batch = held.where("vehicle_id IN ('5', '7')")
    plan = plan_text(warehouse._without_held("dim_vehicle", batch, ["vehicle_id"]))
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan
