"""Filling in missing boroughs by zip code, so that fewer casualties are reported under 'UNKNOWN'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.functions import sql_expressions as _q
from crashstar.functions.keys import key_sql
from crashstar.operators.star import INCIDENTS_CTE
from crashstar.plans.loading import refresh_views
from crashstar.plans.warehouse import Warehouse
from crashstar.schemas import LOCATION_FIELDS

_MISSING = r"(borough = 'UNKNOWN' OR borough rlike r'^[\x20\x09-\x0D]*\z')"
_ZIP = r"zip_code rlike r'^[0-9]{5}\z'"


def zip_boroughs(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """(zip_code, filled): the borough that more than half of a zip code's incidents with a known borough have.

    Incidents are counted per location before the join, so a street with very many of them is one row there.
    """
    known = locations.where(f"{_ZIP} AND NOT {_MISSING}").select("location_id", "zip_code", "borough")
    counted = fact.groupBy("location_id").agg(F.count("*").alias("n")).join(known, "location_id")
    shares = counted.groupBy("zip_code", "borough").agg(F.sum("n").alias("n")).groupBy("zip_code")
    return shares.agg(F.max_by("borough", "n").alias("filled"), F.expr("2 * max(n) > sum(n)").alias("most")).where("most").drop("most")


def fill_missing_boroughs(warehouse: Warehouse) -> DataFrame:
    """Point incidents without a borough to the same location in the borough of its zip code; returns those incidents.

    New locations are added before the fact changes. The view of casualties per
    borough and month is refreshed in every run, so a repeated run completes one that crashed.
    """
    fact, locations = warehouse.fact(), warehouse.read("dim_location")
    filled_fields = ["filled" if f == "borough" else f for f in LOCATION_FIELDS]
    moves, path = warehouse.stage(
        locations.where(f"{_MISSING} AND {_ZIP}").join(zip_boroughs(fact, locations), "zip_code").selectExpr(
            "location_id AS old_id", f"{key_sql('location', *filled_fields)} AS new_id", "filled AS borough", *[f for f in LOCATION_FIELDS if f != "borough"]
        ),
        "filled-locations",
    )
    moved = fact.join(moves.withColumnRenamed("old_id", "location_id"), "location_id")
    filled, _ = warehouse.stage(moved.selectExpr("incident_id", "zip_code", "borough", "new_id AS location_id"), "filled-incidents")
    if not filled.isEmpty():
        warehouse.append_new("dim_location", moves.selectExpr("new_id AS location_id", *LOCATION_FIELDS).distinct())
        ids = moves.selectExpr("old_id AS location_id", "new_id")
        warehouse.replace({"fact_incidents": fact.join(ids, "location_id", "left").withColumn("location_id", F.coalesce("new_id", "location_id"))})
    refresh_views(warehouse, ["mv_incidents_by_borough_month"])
    warehouse.release(path)
    return filled


# Reference SQL (DuckDB) -----------------------------------------------------------------

_KNOWN = r"NOT (borough = 'UNKNOWN' OR regexp_full_match(borough, '[\x20\x09-\x0D]*'))"

FILLED_BOROUGHS_SQL = f"""
WITH {INCIDENTS_CTE},
k AS (SELECT zip_code, borough, count(*) AS n FROM inc WHERE {_KNOWN} AND regexp_full_match(zip_code, '[0-9]{{5}}') GROUP BY ALL),
o AS (SELECT zip_code, arg_max(borough, n) AS filled FROM k GROUP BY zip_code HAVING 2 * max(n) > sum(n))
SELECT incident_id, zip_code, filled AS borough,
    {_q.key('location', 'filled', 'zip_code', 'on_street_name', 'cross_street_name', 'off_street_name')} AS location_id
FROM inc JOIN o USING (zip_code) WHERE NOT ({_KNOWN})
"""
