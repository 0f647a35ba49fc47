"""Star-schema builders: fact and dimension rows from one row per incident.

Input everywhere is an incidents frame as ``normalize`` (or
``incidents_from_messages``) produces it, already reduced to one row per
``incident_id``. Keys are digests of content (see ``functions.keys``), so no
builder needs a lookup join to find a key, and the same row built twice gets the
same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from crashstar.functions import sql_expressions as _q
from crashstar.functions.arrays import explode_positions
from crashstar.functions.frames import literal_rows
from crashstar.functions.keys import key_sql
from crashstar.operators.dedup import keep_first, keep_last_of_changed
from crashstar.operators.normalize import UNKNOWN, incident_id_sql, message_select_sql, normalize
from crashstar.operators.validate import check
from crashstar.schemas import FACT_COUNT_FIELDS, RAW_FIELDS

FACTOR_PAIR_SCHEMA = T.StructType(
    [T.StructField("factor_description", T.StringType()), T.StructField("factor_position", T.IntegerType())]
)

# Order that decides which landed copy of a collision counts as the first.
LANDING_ORDER = ["fetched_at", "poll_id", *RAW_FIELDS]


def accepted_records(records: DataFrame, mode: str = "lenient") -> DataFrame:
    """The raw fields, poll_id, fetched_at and incident_id of every record that passes the check."""
    checked = check(records.selectExpr(*RAW_FIELDS, "poll_id", "fetched_at"), mode)
    return checked.where("reason IS NULL").selectExpr(*RAW_FIELDS, "poll_id", "fetched_at", f"{incident_id_sql()} AS incident_id")


def first_landed_records(records: DataFrame, mode: str = "lenient") -> DataFrame:
    """Accepted records, one per incident: the earliest landed copy.

    Earliest ``fetched_at``, then lowest ``poll_id``, then lowest raw fields in
    table order. Rejected copies play no part. Adds ``incident_id``, ``crash_ts``.
    """
    first = keep_first(accepted_records(records, mode), ["incident_id"], LANDING_ORDER)
    # crash_ts is a function of the raw fields, so it is recomputed after the
    # shuffle instead of being carried through it.
    return check(first, "lenient").drop("reason")


def corrected_incidents(records: DataFrame) -> DataFrame:
    """Incidents that were delivered with different contents, normalised from the copy that landed last."""
    last = keep_last_of_changed(accepted_records(records), ["incident_id"], LANDING_ORDER, RAW_FIELDS)
    return normalize(check(last, "lenient").drop("reason"))


def dedup_collisions(records: DataFrame) -> DataFrame:
    """incident_id and the first-landed copy's collision_id, poll_id, fetched_at, crash_ts."""
    return first_landed_records(records).selectExpr("incident_id", "collision_id", "poll_id", "fetched_at", "crash_ts")


def incidents_from_records(records: DataFrame, mode: str = "lenient") -> DataFrame:
    """One normalised incident per incident_id, the first landed copy winning."""
    return normalize(first_landed_records(records, mode))


# Builders ----------------------------------------------------------------------

VEHICLE_ID_SQL = f"CASE WHEN size(vehicle_types) > 0 THEN {key_sql('vehicle', 'incident_id', "'1'")} END"
FIRST_FACTOR_SQL = f"CASE WHEN size(contributing_factors) > 0 THEN contributing_factors[0] ELSE '{UNKNOWN}' END"
FACTOR_ID_SQL = key_sql("factor", FIRST_FACTOR_SQL, "'1'")


def fact_incidents(incidents: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One fact row per incident with its four dimension keys and eight counts.

    Columns named in ``keep`` are passed through in front.
    """
    return incidents.selectExpr(
        *keep,
        "incident_id",
        "crash_ts AS date_id",
        "location_id",
        f"{VEHICLE_ID_SQL} AS vehicle_id",
        f"{FACTOR_ID_SQL} AS contributing_factor_id",
        *[f"CAST({c} AS INT) AS {c}" for c in FACT_COUNT_FIELDS],
        "1 AS number_of_incidents",
    )


def date_rows(date_ids: DataFrame) -> DataFrame:
    """Date-dimension columns for a frame holding ``date_id``."""
    return date_ids.selectExpr(
        "date_id",
        "to_date(date_id) AS crash_date",
        "dayofweek(to_date(date_id)) AS day_of_week",
        "month(to_date(date_id)) AS month",
        "year(to_date(date_id)) AS year",
    )


def dim_date(incidents: DataFrame) -> DataFrame:
    """One row per distinct crash minute; the other columns derive from it."""
    return date_rows(incidents.selectExpr("crash_ts AS date_id").where("date_id IS NOT NULL").distinct())


def dim_location(incidents: DataFrame) -> DataFrame:
    """One row per distinct defaulted location; rows missing borough or street are dropped."""
    cols = ["borough", "zip_code", "on_street_name", "cross_street_name", "off_street_name"]
    locs = incidents.selectExpr(*cols).where("borough IS NOT NULL AND on_street_name IS NOT NULL").distinct()
    return locs.selectExpr(f"{key_sql('location', *cols)} AS location_id", *cols)


def dim_vehicle(incidents: DataFrame) -> DataFrame:
    """One row per vehicle of each incident, keyed by incident and 1-based position."""
    rows = explode_positions(incidents, "vehicle_types", "vehicle_type", "vehicle_position", "incident_id")
    return rows.selectExpr(
        f"{key_sql('vehicle', 'incident_id', 'vehicle_position')} AS vehicle_id",
        "vehicle_type",
        "vehicle_position",
        "incident_id",
    )


def factor_rows(pairs: DataFrame) -> DataFrame:
    """Factor-dimension columns for distinct (factor_description, factor_position) pairs."""
    return pairs.selectExpr(
        f"{key_sql('factor', 'factor_description', 'factor_position')} AS factor_id",
        "factor_description",
        "CAST(factor_position AS INT) AS factor_position",
    )


def factor_pairs(incidents: DataFrame) -> DataFrame:
    """Distinct non-null (description, position) pairs over all factor lists."""
    rows = explode_positions(incidents, "contributing_factors", "factor_description", "factor_position")
    return rows.where("factor_description IS NOT NULL").distinct()


def dim_contributing_factor(incidents: DataFrame, with_unknown: bool = True) -> DataFrame:
    """Distinct factors by position, plus the ('UNKNOWN', 1) member facts without factors use."""
    pairs = factor_pairs(incidents)
    if with_unknown:
        pairs = pairs.unionByName(literal_rows(incidents.sparkSession, [(UNKNOWN, 1)], FACTOR_PAIR_SCHEMA)).distinct()
    return factor_rows(pairs)


def unknown_factor(spark) -> DataFrame:
    """The single ('UNKNOWN', 1) factor member."""
    return factor_rows(literal_rows(spark, [(UNKNOWN, 1)], FACTOR_PAIR_SCHEMA))


# Reference SQL (DuckDB) -----------------------------------------------------------
# ``INCIDENTS_CTE`` is the first-landed accepted copy of each incident, normalised,
# as relation ``inc``; the builders' statements read it.

def incidents_cte(source: str = "collision_records", name: str = "inc", order: str | None = None) -> str:
    """CTEs ending in relation ``name``: first accepted incidents of ``source`` by ``order``.

    ``order`` defaults to the landing order of collision records.
    """
    order = order or _q.landing_order()
    return f"""
{name}_r AS (SELECT *, {_q.crash_ts()} AS ts FROM {source}),
{name}_a AS (SELECT *, {_q.incident_id()} AS iid FROM {name}_r WHERE {_q.lenient_reason()} IS NULL),
{name}_f AS (SELECT * FROM {name}_a QUALIFY row_number() OVER (PARTITION BY iid ORDER BY {order}) = 1),
{name} AS ({message_select_sql(name + '_f')})
"""


def fact_select_sql(incidents: str) -> str:
    """Fact columns over a relation of normalised incidents."""
    first_factor = "CASE WHEN len(contributing_factors) > 0 THEN contributing_factors[1] ELSE 'UNKNOWN' END"
    return f"""
SELECT incident_id, crash_ts AS date_id, location_id,
    CASE WHEN len(vehicle_types) > 0 THEN {_q.key('vehicle', 'incident_id', "'1'")} END AS vehicle_id,
    {_q.key('factor', first_factor, "'1'")} AS contributing_factor_id,
    {", ".join(FACT_COUNT_FIELDS)}, 1 AS number_of_incidents
FROM {incidents}
"""


INCIDENTS_CTE = incidents_cte()

DEDUP_COLLISIONS_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT iid AS incident_id, collision_id, poll_id, fetched_at, ts AS crash_ts FROM inc_f
"""

FACT_INCIDENTS_SQL = f"WITH {INCIDENTS_CTE} {fact_select_sql('inc')}"

DIM_DATE_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT DISTINCT crash_ts AS date_id, CAST(crash_ts AS DATE) AS crash_date,
    CAST(dayofweek(crash_ts) + 1 AS INTEGER) AS day_of_week, CAST(month(crash_ts) AS INTEGER) AS month,
    CAST(year(crash_ts) AS INTEGER) AS year
FROM inc
"""

DIM_LOCATION_SQL = f"""
WITH {INCIDENTS_CTE}
SELECT DISTINCT location_id, borough, zip_code, on_street_name, cross_street_name, off_street_name FROM inc
"""

DIM_VEHICLE_SQL = f"""
WITH {INCIDENTS_CTE},
v AS (SELECT incident_id, unnest(vehicle_types) AS vehicle_type,
             CAST(generate_subscripts(vehicle_types, 1) AS INTEGER) AS vehicle_position FROM inc)
SELECT {_q.key('vehicle', 'incident_id', 'CAST(vehicle_position AS VARCHAR)')} AS vehicle_id,
    vehicle_type, vehicle_position, incident_id
FROM v
"""

DIM_CONTRIBUTING_FACTOR_SQL = f"""
WITH {INCIDENTS_CTE},
p AS (SELECT unnest(contributing_factors) AS factor_description,
             CAST(generate_subscripts(contributing_factors, 1) AS INTEGER) AS factor_position FROM inc
      UNION SELECT 'UNKNOWN', 1)
SELECT DISTINCT {_q.key('factor', 'factor_description', 'CAST(factor_position AS VARCHAR)')} AS factor_id,
    factor_description, factor_position
FROM p
"""
