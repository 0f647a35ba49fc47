"""The warehouse's reports: star joins and the three stored views.

Join strategy is left to Catalyst and adaptive execution: a dimension is
broadcast only when its measured size at run time is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise the join is a sort-merge
join (with AQE splitting skewed partitions, e.g. the all-'UNKNOWN' location).
No broadcast is forced, because every dimension grows with the data.

Where the grouping allows it, the fact is aggregated on its foreign key before
the join, which shrinks the join input from one row per incident to one row per
key value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.functions.arrays import pair_by_position
from crashstar.operators.star import INCIDENTS_CTE


def star_view(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each fact row with its location's borough and street and its date's parts."""
    f = fact.select("incident_id", "date_id", "location_id", "number_of_persons_injured", "number_of_persons_killed")
    d = dim_date.select("date_id", "crash_date", "month", "year")
    loc = dim_location.select("location_id", "borough", "on_street_name")
    return f.join(d, "date_id").join(loc, "location_id").select(
        "incident_id",
        "borough",
        "on_street_name",
        "crash_date",
        "month",
        "year",
        "number_of_persons_injured",
        "number_of_persons_killed",
    )


def incidents_by_borough_month(fact: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Persons injured and killed per borough and calendar month.

    The fact is joined to the date dimension, reduced to one row per
    (location, month, year), and only then joined to the location dimension.
    Sums skip nulls and are null for an all-null group.
    """
    f = fact.select("date_id", "location_id", "number_of_persons_injured", "number_of_persons_killed")
    d = dim_date.select("date_id", "month", "year")
    by_location = (
        f.join(d, "date_id")
        .groupBy("location_id", "month", "year")
        .agg(
            F.sum("number_of_persons_injured").alias("injured"),
            F.sum("number_of_persons_killed").alias("killed"),
        )
    )
    loc = dim_location.select("location_id", "borough")
    return (
        by_location.join(loc, "location_id")
        .groupBy("borough", "month", "year")
        .agg(F.sum("injured").alias("total_injured"), F.sum("killed").alias("total_killed"))
        .select("borough", "month", "year", "total_injured", "total_killed")
    )


def street_totals(fact: DataFrame, dim_location: DataFrame, nulls_as_zero: bool = False) -> DataFrame:
    """Persons injured per on_street_name over all boroughs.

    The fact is first summed per location_id (one row per location), so the
    join with the location dimension and the regrouping by street work on
    location-sized data, not incident-sized data.
    """
    injured = F.col("number_of_persons_injured")
    if nulls_as_zero:
        injured = F.coalesce(injured, F.lit(0))
    per_location = fact.groupBy("location_id").agg(F.sum(injured).alias("injured"))
    loc = dim_location.select("location_id", "on_street_name")
    return (
        per_location.join(loc, "location_id").groupBy("on_street_name").agg(F.sum("injured").alias("total_injured"))
    )


def top_streets_by_injuries(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    """The k streets with the most persons injured; null totals rank first, ties by name."""
    totals = street_totals(fact, dim_location)
    return totals.orderBy(F.col("total_injured").desc_nulls_first(), F.col("on_street_name").asc_nulls_first()).limit(
        k
    )


def approx_top_streets(fact: DataFrame, dim_location: DataFrame, k: int = 10) -> DataFrame:
    """Top-k streets by persons injured, nulls counted as 0, for very large warehouses.

    The answer may be approximate, but the exact one is already a single pass
    with bounded memory here: the map-side combine reduces the fact to one row
    per location before anything is shuffled, and the hash aggregate spills
    when a task's distinct locations outgrow memory. So the totals returned are
    exact, which meets any error allowance; ranking is by total descending, then
    street name ascending.
    """
    totals = street_totals(fact, dim_location, nulls_as_zero=True)
    return totals.orderBy(F.col("total_injured").desc(), F.col("on_street_name").asc_nulls_first()).limit(k)


def vehicle_type_incidents(fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Incidents and deaths per vehicle type and position through the fact's single vehicle key."""
    f = fact.select("incident_id", "vehicle_id", "number_of_persons_killed")
    v = dim_vehicle.select("vehicle_id", "vehicle_type", "vehicle_position")
    return (
        f.join(v, "vehicle_id")
        .groupBy("vehicle_type", "vehicle_position")
        .agg(F.count("incident_id").alias("total_incidents"), F.sum("number_of_persons_killed").alias("total_killed"))
    )


def vehicle_type_incidents_all(fact: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """As ``vehicle_type_incidents`` but over every vehicle row of every incident.

    Deaths repeat once per vehicle position and must not be added across
    positions.
    """
    f = fact.select("incident_id", "number_of_persons_killed")
    v = dim_vehicle.select("incident_id", "vehicle_type", "vehicle_position")
    return (
        v.join(f, "incident_id")
        .groupBy("vehicle_type", "vehicle_position")
        .agg(F.count("incident_id").alias("total_incidents"), F.sum("number_of_persons_killed").alias("total_killed"))
    )


def vehicle_factor_pairs(incidents: DataFrame) -> DataFrame:
    """Each incident's vehicles paired with its factors by compacted position."""
    return pair_by_position(
        incidents, "vehicle_types", "contributing_factors", "vehicle_type", "factor_description", "incident_id"
    )


DASHBOARD_ATTRIBUTES = ["crash_month", "borough", "vehicle_type", "factor_description"]


def dashboard_totals(fact: DataFrame, dim_location: DataFrame, dim_vehicle: DataFrame, dim_factor: DataFrame) -> DataFrame:
    """Incidents and casualties for every combination of month, borough, first vehicle's type and first factor.

    ``grouped_by`` names the attributes that a row is grouped by; the others are
    null in it. Totals are first taken per combination of all four, so the 16
    groupings work on these few rows and not on the fact.
    """

    def total(incidents: str):
        return [
            F.expr(f"{incidents} AS incidents"),
            F.sum("total_injured").alias("total_injured"),
            F.sum("total_killed").alias("total_killed"),
        ]

    f = fact.selectExpr(
        "trunc(to_date(date_id), 'MM') AS crash_month",
        "location_id",
        "vehicle_id",
        "contributing_factor_id AS factor_id",
        "number_of_persons_injured AS total_injured",
        "number_of_persons_killed AS total_killed",
    )
    # The fact points to first vehicles only.
    first_vehicles = dim_vehicle.where("vehicle_position = 1").select("vehicle_id", "vehicle_type")
    by_key = f.join(first_vehicles, "vehicle_id", "left").groupBy("crash_month", "location_id", "vehicle_type", "factor_id").agg(*total("count(*)"))
    named = by_key.join(dim_location.select("location_id", "borough"), "location_id", "left").join(
        dim_factor.select("factor_id", "factor_description"), "factor_id", "left"
    )
    finest = named.groupBy(*DASHBOARD_ATTRIBUTES).agg(*total("sum(incidents)"))
    grouped_by = ", ".join(f"CASE WHEN grouping({a}) = 0 THEN '{a}' END" for a in DASHBOARD_ATTRIBUTES)
    cube = finest.cube(*DASHBOARD_ATTRIBUTES).agg(F.expr(f"concat_ws(',', {grouped_by})").alias("grouped_by"), *total("sum(incidents)"))
    return cube.select("grouped_by", *DASHBOARD_ATTRIBUTES, "incidents", "total_injured", "total_killed")


# Reference SQL (DuckDB) -----------------------------------------------------------
# The reports aggregate the normalised incidents directly, without the star's
# keys and joins, so they also check that the joins lose and duplicate nothing.

INCIDENT_STAR_VIEW_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT incident_id, borough, on_street_name, CAST(crash_ts AS DATE) AS crash_date,
    CAST(month(crash_ts) AS INTEGER) AS month, CAST(year(crash_ts) AS INTEGER) AS year,
    number_of_persons_injured, number_of_persons_killed
FROM inc
"""

INCIDENTS_BY_BOROUGH_MONTH_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT borough, CAST(month(crash_ts) AS INTEGER) AS month, CAST(year(crash_ts) AS INTEGER) AS year,
    CAST(sum(number_of_persons_injured) AS BIGINT) AS total_injured,
    CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed
FROM inc GROUP BY ALL
"""

TOP_STREETS_BY_INJURIES_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT on_street_name, CAST(sum(number_of_persons_injured) AS BIGINT) AS total_injured
FROM inc GROUP BY on_street_name
ORDER BY total_injured DESC NULLS FIRST, on_street_name ASC NULLS FIRST LIMIT 10
"""

APPROX_TOP_STREETS_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT on_street_name, CAST(sum(coalesce(number_of_persons_injured, 0)) AS BIGINT) AS total_injured
FROM inc GROUP BY on_street_name
ORDER BY total_injured DESC, on_street_name ASC NULLS FIRST LIMIT 10
"""

VEHICLE_TYPE_INCIDENTS_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT vehicle_types[1] AS vehicle_type, 1 AS vehicle_position, count(*) AS total_incidents,
    CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed
FROM inc WHERE len(vehicle_types) > 0 GROUP BY 1, 2
"""

VEHICLE_TYPE_INCIDENTS_ALL_SQL = f"""
WITH {INCIDENTS_CTE},
v AS (SELECT unnest(vehicle_types) AS vehicle_type,
             CAST(generate_subscripts(vehicle_types, 1) AS INTEGER) AS vehicle_position,
             number_of_persons_killed FROM inc)
SELECT vehicle_type, vehicle_position, count(*) AS total_incidents,
    CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed
FROM v GROUP BY 1, 2
"""

VEHICLE_FACTOR_PAIRS_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT incident_id, CAST(i AS INTEGER) AS position, vehicle_types[i] AS vehicle_type,
    contributing_factors[i] AS factor_description
FROM inc, range(1, least(len(vehicle_types), len(contributing_factors)) + 1) AS t(i)
"""

DASHBOARD_TOTALS_SQL = f"""
WITH {INCIDENTS_CTE},
a AS (SELECT CAST(date_trunc('month', crash_ts) AS DATE) AS crash_month, borough, vehicle_types[1] AS vehicle_type,
             CASE WHEN len(contributing_factors) > 0 THEN contributing_factors[1] ELSE 'UNKNOWN' END AS factor_description,
             number_of_persons_injured, number_of_persons_killed FROM inc)
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({a}) = 0 THEN '{a}' END" for a in DASHBOARD_ATTRIBUTES)}) AS grouped_by,
    {", ".join(DASHBOARD_ATTRIBUTES)}, count(*) AS incidents,
    CAST(sum(number_of_persons_injured) AS BIGINT) AS total_injured,
    CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed
FROM a GROUP BY CUBE ({", ".join(DASHBOARD_ATTRIBUTES)})
"""
