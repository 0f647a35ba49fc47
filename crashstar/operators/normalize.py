"""Normalisation of accepted raw records into the canonical incident message.

One ``select`` per record: defaults for blank location text, compacted vehicle
and factor arrays, parsed counts and deterministic ids. It is a narrow
transformation, so it runs in the scan's stage whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashstar.functions import sql_expressions as _q
from crashstar.functions.arrays import compact_sql
from crashstar.functions.keys import key_sql
from crashstar.functions.parsing import count_or_zero_sql, default_if_blank_sql, message_timestamp_sql
from crashstar.operators.validate import require_date_time
from crashstar.schemas import FACTOR_SLOTS, FEED_FIELD_ORDER, INCIDENT_FIELDS, MESSAGE_COUNT_FIELDS, VEHICLE_SLOTS

UNKNOWN = "UNKNOWN"

# Location columns in key order, each with the value a blank defaults to.
LOCATION_DEFAULTS = {
    "borough": UNKNOWN,
    "zip_code": None,
    "on_street_name": UNKNOWN,
    "cross_street_name": UNKNOWN,
    "off_street_name": UNKNOWN,
}


def incident_id_sql() -> str:
    """Key of the collision id, or of all 28 raw fields when the id is blank."""
    by_fields = key_sql("incident", *FEED_FIELD_ORDER)
    by_id = key_sql("incident", "collision_id")
    return f"CASE WHEN nullif(collision_id, '') IS NULL THEN {by_fields} ELSE {by_id} END"


def defaulted_location_sql() -> list[str]:
    """The five location columns after defaulting, as ``_<name>`` columns."""
    return [f"{default_if_blank_sql(c, d)} AS _{c}" for c, d in LOCATION_DEFAULTS.items()]


def location_id_sql(prefix: str = "_") -> str:
    """Key of the five (already defaulted) location columns."""
    return key_sql("location", *[f"{prefix}{c}" for c in LOCATION_DEFAULTS])


def incident_keys(records: DataFrame) -> DataFrame:
    """collision_id, poll_id, fetched_at and the incident and location keys of every record."""
    step = records.selectExpr("collision_id", "poll_id", "fetched_at", f"{incident_id_sql()} AS incident_id", "*")
    step = step.selectExpr("collision_id", "poll_id", "fetched_at", "incident_id", *defaulted_location_sql())
    return step.selectExpr("collision_id", "poll_id", "fetched_at", "incident_id", f"{location_id_sql()} AS location_id")


def _message_columns(keep: list[str] | tuple[str, ...]) -> list[str]:
    counts = [f"{count_or_zero_sql(c)} AS {c}" for c in MESSAGE_COUNT_FIELDS]
    return [
        *keep,
        "incident_id",
        f"{message_timestamp_sql('crash_date', 'crash_ts')} AS `timestamp`",
        "crash_date",
        "crash_time",
        f"{location_id_sql()} AS location_id",
        "_borough AS borough",
        "_zip_code AS zip_code",
        "_on_street_name AS on_street_name",
        "_off_street_name AS off_street_name",
        "_cross_street_name AS cross_street_name",
        f"{key_sql('vehicles', 'incident_id')} AS vehicle_type_id",
        f"{compact_sql(*VEHICLE_SLOTS)} AS vehicle_types",
        f"{key_sql('factors', 'incident_id')} AS cont_factors_id",
        f"{compact_sql(*FACTOR_SLOTS)} AS contributing_factors",
        *counts,
        "crash_ts",
    ]


def normalize(accepted: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The 22 message fields plus ``crash_ts`` for records that passed the lenient check.

    ``accepted`` must carry the raw fields and ``crash_ts``; an existing
    ``incident_id`` column is reused. ``keep`` lists SQL expressions (usually
    column names) passed through in front.
    """
    iid = "incident_id" if "incident_id" in accepted.columns else f"{incident_id_sql()} AS incident_id"
    others = [f"`{c}`" for c in accepted.columns if c != "incident_id"]
    step = accepted.selectExpr(*others, iid, *defaulted_location_sql())
    return step.selectExpr(*_message_columns(keep))


def normalize_incidents(records: DataFrame) -> DataFrame:
    """Every accepted record (repeats kept) as its 22-field incident message."""
    checked = require_date_time(records)
    return normalize(checked.where("reason IS NULL")).selectExpr(*[f"`{c}`" for c in INCIDENT_FIELDS])


def incidents_from_messages(messages: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Incidents from decoded topic messages, in the same shape ``normalize`` gives.

    The message's own location id is ignored and recomputed from its location
    fields after the usual defaulting, so messages that arrive with random ids
    still join the location dimension. ``crash_ts`` must already be present.
    """
    step = messages.selectExpr("*", *defaulted_location_sql())
    return step.selectExpr(
        *keep,
        "incident_id",
        "`timestamp`",
        "crash_date",
        "crash_time",
        f"{location_id_sql()} AS location_id",
        "_borough AS borough",
        "_zip_code AS zip_code",
        "_on_street_name AS on_street_name",
        "_off_street_name AS off_street_name",
        "_cross_street_name AS cross_street_name",
        "vehicle_type_id",
        "coalesce(vehicle_types, CAST(array() AS ARRAY<STRING>)) AS vehicle_types",
        "cont_factors_id",
        "coalesce(contributing_factors, CAST(array() AS ARRAY<STRING>)) AS contributing_factors",
        *MESSAGE_COUNT_FIELDS,
        "crash_ts",
    )


# Reference SQL (DuckDB) -----------------------------------------------------------

DEFAULTED_LOCATION_SQL = f"""{_q.blank_default('borough', UNKNOWN)} AS d_borough, {_q.blank_default('zip_code', None)} AS d_zip,
    {_q.blank_default('on_street_name', UNKNOWN)} AS d_on, {_q.blank_default('off_street_name', UNKNOWN)} AS d_off,
    {_q.blank_default('cross_street_name', UNKNOWN)} AS d_cross"""
LOCATION_KEY_SQL = _q.key("location", "d_borough", "d_zip", "d_on", "d_cross", "d_off")

INCIDENT_KEYS_SQL = f"""
WITH d AS (SELECT *, {DEFAULTED_LOCATION_SQL} FROM collision_records)
SELECT collision_id, poll_id, fetched_at, {_q.incident_id()} AS incident_id, {LOCATION_KEY_SQL} AS location_id FROM d
"""


def message_select_sql(source: str) -> str:
    """The 22 message columns (plus crash_ts) over a relation with raw fields, ts and iid."""
    counts = ", ".join(f"{_q.count_or_zero(c)} AS {c}" for c in MESSAGE_COUNT_FIELDS)
    return f"""
SELECT iid AS incident_id, substr(crash_date, 1, 10) || 'T' || strftime(ts, '%H:%M') || ':00Z' AS timestamp,
    crash_date, crash_time, {LOCATION_KEY_SQL} AS location_id, d_borough AS borough, d_zip AS zip_code,
    d_on AS on_street_name, d_off AS off_street_name, d_cross AS cross_street_name,
    {_q.key('vehicles', 'iid')} AS vehicle_type_id, {_q.VEHICLES} AS vehicle_types,
    {_q.key('factors', 'iid')} AS cont_factors_id, {_q.FACTORS} AS contributing_factors,
    {counts}, ts AS crash_ts
FROM (SELECT *, {DEFAULTED_LOCATION_SQL} FROM {source})
"""


NORMALIZE_INCIDENTS_SQL = f"""
WITH r AS (SELECT *, {_q.crash_ts()} AS ts FROM collision_records),
a AS (SELECT *, {_q.incident_id()} AS iid FROM r WHERE {_q.lenient_reason()} IS NULL)
SELECT * EXCLUDE (crash_ts) FROM ({message_select_sql('a')})
"""
