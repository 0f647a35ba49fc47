"""The poller's flat ten-field payload and the typed ``traffic_incidents`` table.

The poller defaults only *absent* keys ('' survives), reads the coordinates as
floats and the persons counts as integers, and the table limits text lengths
and coordinate precision. Here a value that cannot be read rejects its own row
with a reason instead of aborting the whole poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashstar.functions import sql_expressions as _q
from crashstar.functions.parsing import (
    any_script_int_sql,
    coordinate_sql,
    crash_ts_sql,
    decimal_digit_table,
    plain_decimal_sql,
    plain_double_sql,
    python_whitespace_class,
)
from crashstar.operators.dedup import keep_first
from crashstar.schemas import RAW_FIELDS

# Column limits of the flat table: characters per text column.
TEXT_LIMITS = {"borough": 50, "street_name": 100, "vehicle_type": 50}
# DECIMAL(9,6) holds at most three integer digits.
COORDINATE_COLUMNS = ["latitude", "longitude"]

# The poller's defaults, applied to absent (null) keys only; '' survives.
FLAT_TEXT = {
    "crash_date": "coalesce(crash_date, '')",
    "crash_time": "coalesce(crash_time, '00:00')",
    "borough": "coalesce(borough, 'UNKNOWN')",
    "street_name": "coalesce(on_street_name, 'UNKNOWN')",
    "vehicle_type": "coalesce(vehicle_type_code1, 'UNKNOWN')",
}


def persons_sql(name: str) -> str:
    """A persons count as ``int()`` reads it; absent is 0."""
    return f"CASE WHEN {name} IS NULL THEN 0 ELSE {any_script_int_sql(name)} END"


def numbers_ok_sql() -> str:
    """True when both persons counts and both coordinates can be read."""
    return (
        f"({persons_sql('number_of_persons_injured')}) IS NOT NULL "
        f"AND ({persons_sql('number_of_persons_killed')}) IS NOT NULL "
        f"AND (latitude IS NULL OR {plain_decimal_sql('latitude')}) "
        f"AND (longitude IS NULL OR {plain_decimal_sql('longitude')})"
    )


def flatten_incidents(records: DataFrame) -> DataFrame:
    """The ten-field flat payload of every record whose numbers parse."""
    t = FLAT_TEXT
    return records.where(numbers_ok_sql()).selectExpr(
        f"{t['crash_date']} || 'T' || {t['crash_time']} || ':00Z' AS `timestamp`",
        f"{t['crash_date']} AS crash_date",
        f"{t['crash_time']} AS crash_time",
        f"{t['borough']} AS borough",
        f"{plain_double_sql('latitude')} AS latitude",
        f"{plain_double_sql('longitude')} AS longitude",
        f"{t['street_name']} AS street_name",
        f"{persons_sql('number_of_persons_injured')} AS injured_persons",
        f"{persons_sql('number_of_persons_killed')} AS killed_persons",
        f"{t['vehicle_type']} AS vehicle_type",
    )


def column_limits_reason_sql() -> str:
    """First failure in order bad_number, bad_timestamp, too_long:<col>, out_of_range:<col>."""
    t = FLAT_TEXT
    whens = [
        f"WHEN NOT ({numbers_ok_sql()}) THEN 'bad_number'",
        f"WHEN ({crash_ts_sql(t['crash_date'], t['crash_time'])}) IS NULL THEN 'bad_timestamp'",
    ]
    whens += [f"WHEN length({t[col]}) > {limit} THEN 'too_long:{col}'" for col, limit in TEXT_LIMITS.items()]
    whens += [
        f"WHEN {col} IS NOT NULL AND ({coordinate_sql(col)}) IS NULL THEN 'out_of_range:{col}'"
        for col in COORDINATE_COLUMNS
    ]
    return "CASE " + " ".join(whens) + " END"


def check_column_limits(records: DataFrame) -> DataFrame:
    """collision_id, poll_id, fetched_at and the first column-limit failure (null if none)."""
    return records.selectExpr("collision_id", "poll_id", "fetched_at", f"{column_limits_reason_sql()} AS reason")


def traffic_id_sql() -> str:
    """collision_id as BIGINT; a non-numeric id gets a 64-bit digest of the raw fields."""
    digest = "xxhash64(" + ", ".join(f"coalesce('v' || {c}, '~')" for c in RAW_FIELDS) + ")"
    return f"coalesce(try_cast(collision_id AS BIGINT), {digest})"


LANDING_ORDER = ["fetched_at", "poll_id", *RAW_FIELDS]


def traffic_incidents(records: DataFrame, load_time: str = "localtimestamp()") -> tuple[DataFrame, DataFrame]:
    """(table rows, rejects): one typed row per id, the first-landed accepted copy winning.

    Rejects carry every input column and ``reason``.
    """
    checked = records.selectExpr("*", f"{column_limits_reason_sql()} AS reason")
    rejects = checked.where("reason IS NOT NULL")
    accepted = checked.where("reason IS NULL").selectExpr(f"{traffic_id_sql()} AS id", *RAW_FIELDS, "poll_id", "fetched_at")
    first = keep_first(accepted, ["id"], LANDING_ORDER)
    t = FLAT_TEXT
    rows = first.selectExpr(
        "id",
        f"{crash_ts_sql(t['crash_date'], t['crash_time'])} AS incident_timestamp",
        f"{t['borough']} AS borough",
        f"{coordinate_sql('latitude')} AS latitude",
        f"{coordinate_sql('longitude')} AS longitude",
        f"{t['street_name']} AS street_name",
        f"{persons_sql('number_of_persons_injured')} AS injured_persons",
        f"{persons_sql('number_of_persons_killed')} AS killed_persons",
        f"{t['vehicle_type']} AS vehicle_type",
        f"{load_time} AS created_at",
    )
    return rows, rejects


# Reference SQL (DuckDB) -----------------------------------------------------------


def _duck_trim(c: str) -> str:
    ws = python_whitespace_class()
    return f"regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g')"


def _duck_persons(c: str) -> str:
    src, dst = decimal_digit_table()
    ws = python_whitespace_class()
    ok = f"regexp_full_match({c}, '{ws}*[+-]?\\p{{Nd}}+{ws}*')"
    value = f"try_cast({_duck_trim(f'translate({c}, {chr(39)}{src}{chr(39)}, {chr(39)}{dst}{chr(39)})')} AS INTEGER)"
    return f"(CASE WHEN {c} IS NULL THEN 0 WHEN {ok} THEN {value} END)"


def _duck_plain(c: str) -> str:
    ws = python_whitespace_class()
    return f"regexp_full_match({c}, '{ws}*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+){ws}*')"


_DUCK_NUMBERS_OK = (
    f"{_duck_persons('number_of_persons_injured')} IS NOT NULL AND {_duck_persons('number_of_persons_killed')} IS NOT NULL "
    f"AND (latitude IS NULL OR {_duck_plain('latitude')}) AND (longitude IS NULL OR {_duck_plain('longitude')})"
)


def _duck_coordinate(c: str) -> str:
    wide = f"try_cast({_duck_trim(c)} AS DECIMAL(38,20))"
    return f"try_cast(round(CASE WHEN {_duck_plain(c)} THEN {wide} END, 6) AS DECIMAL(9,6))"


FLATTEN_INCIDENTS_SQL = f"""
SELECT coalesce(crash_date, '') || 'T' || coalesce(crash_time, '00:00') || ':00Z' AS timestamp,
    coalesce(crash_date, '') AS crash_date, coalesce(crash_time, '00:00') AS crash_time,
    coalesce(borough, 'UNKNOWN') AS borough,
    CASE WHEN {_duck_plain('latitude')} THEN try_cast({_duck_trim('latitude')} AS DOUBLE) END AS latitude,
    CASE WHEN {_duck_plain('longitude')} THEN try_cast({_duck_trim('longitude')} AS DOUBLE) END AS longitude,
    coalesce(on_street_name, 'UNKNOWN') AS street_name,
    {_duck_persons('number_of_persons_injured')} AS injured_persons,
    {_duck_persons('number_of_persons_killed')} AS killed_persons,
    coalesce(vehicle_type_code1, 'UNKNOWN') AS vehicle_type
FROM collision_records WHERE {_DUCK_NUMBERS_OK}
"""

_DUCK_TS = _q.crash_ts("coalesce(crash_date, '')", "coalesce(crash_time, '00:00')")

CHECK_COLUMN_LIMITS_SQL = f"""
SELECT collision_id, poll_id, fetched_at,
    CASE WHEN NOT ({_DUCK_NUMBERS_OK}) THEN 'bad_number'
         WHEN {_DUCK_TS} IS NULL THEN 'bad_timestamp'
         WHEN length(coalesce(borough, 'UNKNOWN')) > 50 THEN 'too_long:borough'
         WHEN length(coalesce(on_street_name, 'UNKNOWN')) > 100 THEN 'too_long:street_name'
         WHEN length(coalesce(vehicle_type_code1, 'UNKNOWN')) > 50 THEN 'too_long:vehicle_type'
         WHEN latitude IS NOT NULL AND {_duck_coordinate('latitude')} IS NULL THEN 'out_of_range:latitude'
         WHEN longitude IS NOT NULL AND {_duck_coordinate('longitude')} IS NULL THEN 'out_of_range:longitude'
    END AS reason
FROM collision_records
"""
