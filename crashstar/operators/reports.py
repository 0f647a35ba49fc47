"""Reports over the first-landed copy of every incident: late arrivals, hotspots and secondary crashes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.operators.normalize import normalize
from crashstar.operators.star import INCIDENTS_CTE, first_landed_records


def _with_casualties(grouped, counted: str) -> DataFrame:
    """Number of incidents per group, and their persons injured and killed (null if none is known)."""
    return grouped.agg(
        F.count("*").alias(counted),
        F.expr("CAST(sum(number_of_persons_injured) AS BIGINT) AS total_injured"),
        F.expr("CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed"),
    )


def late_crash_report(records: DataFrame) -> DataFrame:
    """Incidents that landed more than 24 hours after the crash, by borough, landing month and crash month.

    Totals already reported for a crash month grow by these when they land.
    """
    incidents = normalize(first_landed_records(records), keep=["fetched_at"])
    late = incidents.where("fetched_at > crash_ts + INTERVAL '24' HOUR").selectExpr(
        "borough",
        "trunc(to_date(fetched_at), 'MM') AS landed_month",
        "trunc(to_date(crash_ts), 'MM') AS crash_month",
        "number_of_persons_injured",
        "number_of_persons_killed",
    )
    return _with_casualties(late.groupBy("borough", "landed_month", "crash_month"), "late_incidents")


def degrees_sql(c: str, limit: int) -> str:
    """Plain decimal text as degrees with 3 decimals, null beyond ``limit``.

    Digits after the second decimal become a single 5 unless all are 0. So the
    value has the same cell and the same side of the limit as the full text,
    however long that is.
    """
    plain = f"{c} rlike r'^[+-]?[0-9]+(\\.[0-9]+)?\\z'"
    short = f"regexp_replace({c}, r'(?<=\\.[0-9][0-9])[0-9]*[1-9][0-9]*\\z', '5')"
    value = f"try_cast({short} AS DECIMAL(12,3))"
    return f"CASE WHEN {plain} AND abs({value}) <= {limit} THEN {value} END"


_PLACED = "_lat IS NOT NULL AND _lon IS NOT NULL AND NOT (_lat = 0 AND _lon = 0)"


def crash_hotspots(records: DataFrame) -> DataFrame:
    """Incidents, injured and killed per cell of 0.01 by 0.01 degrees, named by its south-west corner.

    Incidents without usable coordinates, or at latitude and longitude 0, are left out.
    """
    incidents = normalize(first_landed_records(records), keep=[f"{degrees_sql('latitude', 90)} AS _lat", f"{degrees_sql('longitude', 180)} AS _lon"])
    placed = incidents.where(_PLACED).selectExpr(
        "CAST(floor(_lat, 2) AS DECIMAL(5,2)) AS cell_latitude",
        "CAST(floor(_lon, 2) AS DECIMAL(5,2)) AS cell_longitude",
        "number_of_persons_injured",
        "number_of_persons_killed",
    )
    return _with_casualties(placed.groupBy("cell_latitude", "cell_longitude"), "incidents")


def placed_crashes(records: DataFrame) -> DataFrame:
    """(incident_id, minute, latitude, longitude) of every incident that ``crash_hotspots`` counts.

    ``minute`` counts from 1970. Coordinates keep 25 decimals.
    """
    rough = f"{degrees_sql('latitude', 90)} AS _lat", f"{degrees_sql('longitude', 180)} AS _lon"
    return first_landed_records(records).selectExpr("*", *rough).where(_PLACED).selectExpr(
        "incident_id",
        "unix_date(to_date(crash_ts)) * 1440L + hour(crash_ts) * 60 + minute(crash_ts) AS minute",
        *[f"CAST({c} AS DECIMAL(30,25)) AS {c}" for c in ("latitude", "longitude")],
    )


_PLACE = ["minute", "latitude", "longitude"]


def meeting_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(later, earlier) points in cells ``_y``, ``_x``, ``_t`` of 0.02 by 0.02 degrees and two hours, where each close pair meets once.

    An earlier point is sent to the (at most four) places around it at its own
    time, a later one to its own place at the (at most two) times before it. Later
    points are the narrower ones, so they bear the copies in time.
    """
    cells = lambda low, high: f"explode(sequence(CAST(floor({low}) AS BIGINT), CAST(floor({high}) AS BIGINT)))"
    cell = lambda name, value: f"CAST(floor({value}) AS BIGINT) AS {name}"
    later = points.selectExpr(
        *_PLACE, cell("_y", "latitude * 50"), cell("_x", "longitude * 50"), f"{cells('(minute - 120) / 120', '(minute - 1) / 120')} AS _t"
    )
    earlier = points.selectExpr("minute AS _minute", "latitude AS _latitude", "longitude AS _longitude", "n", "id", cell("_t", "minute / 120"))
    for name, at in [("_y", "_latitude"), ("_x", "_longitude")]:
        earlier = earlier.selectExpr("*", f"{cells(f'{at} * 50 - 0.5', f'{at} * 50 + 0.5')} AS {name}")
    return later, earlier


def secondary_crashes(placed: DataFrame) -> DataFrame:
    """Incidents within two hours after another one and 0.01 degrees of it in both directions, with the latest such one.

    Crashes of one minute and place are compared as one point.
    """
    later, earlier = meeting_points(placed.groupBy(*_PLACE).agg(F.count("*").alias("n"), F.min("incident_id").alias("id")))
    near = "minute - _minute BETWEEN 1 AND 120 AND abs(latitude - _latitude) <= 0.01 AND abs(longitude - _longitude) <= 0.01"
    found = later.join(earlier, ["_y", "_x", "_t"]).where(near).groupBy(*_PLACE).agg(
        F.expr("min(struct(minute - _minute AS after, id))").alias("primary"), F.sum("n").alias("earlier_crashes")
    )
    return placed.join(found, _PLACE).selectExpr(
        "incident_id", "primary.id AS primary_incident_id", "CAST(primary.after AS INT) AS minutes_after", "earlier_crashes"
    )


# Reference SQL (DuckDB) -----------------------------------------------------------

_CASUALTIES_SQL = """CAST(sum(number_of_persons_injured) AS BIGINT) AS total_injured,
    CAST(sum(number_of_persons_killed) AS BIGINT) AS total_killed"""

LATE_CRASH_REPORT_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT borough, CAST(date_trunc('month', fetched_at) AS DATE) AS landed_month,
    CAST(date_trunc('month', ts) AS DATE) AS crash_month, count(*) AS late_incidents, {_CASUALTIES_SQL}
FROM inc JOIN (SELECT iid, fetched_at, ts FROM inc_f) ON iid = incident_id
WHERE fetched_at > ts + INTERVAL 24 HOUR
GROUP BY ALL
"""


def _degrees(c: str, limit: int) -> str:
    value = f"try_cast({c} AS DECIMAL(18,9))"
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]+)?') AND abs({value}) <= {limit} THEN {value} END"


CRASH_HOTSPOTS_SQL = f"""
WITH {INCIDENTS_CTE},
placed AS (SELECT iid, {_degrees('latitude', 90)} AS lat, {_degrees('longitude', 180)} AS lon FROM inc_f)
SELECT CAST(floor(lat * 100) / 100 AS DECIMAL(5,2)) AS cell_latitude,
    CAST(floor(lon * 100) / 100 AS DECIMAL(5,2)) AS cell_longitude, count(*) AS incidents, {_CASUALTIES_SQL}
FROM inc JOIN placed ON iid = incident_id
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
GROUP BY ALL
"""

SECONDARY_CRASHES_SQL = f"""
WITH {INCIDENTS_CTE},
placed AS (SELECT iid, ts, {_degrees('latitude', 90)} AS lat, {_degrees('longitude', 180)} AS lon FROM inc_f),
p AS (SELECT * FROM placed WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0))
SELECT b.iid AS incident_id, arg_min(a.iid, (date_diff('minute', a.ts, b.ts), a.iid)) AS primary_incident_id,
    CAST(min(date_diff('minute', a.ts, b.ts)) AS INTEGER) AS minutes_after, count(*) AS earlier_crashes
FROM p b JOIN p a ON a.ts < b.ts AND a.ts >= b.ts - INTERVAL 120 MINUTE AND abs(a.lat - b.lat) <= 0.01 AND abs(a.lon - b.lon) <= 0.01
GROUP BY b.iid
"""
