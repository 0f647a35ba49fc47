"""Record validation: the lenient check every load uses and the five strict rules.

Each check adds a nullable ``reason`` column (null = passes) and never fails a
job: bad records are routed to quarantine, not raised. All checks are column
expressions over one row, so they run in the scan's stage with no shuffle and
a row's verdict never depends on other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashstar.functions import sql_expressions as _q
from crashstar.functions.parsing import crash_ts_sql, leading_int_sql, lenient_reason_sql
from crashstar.schemas import COUNT_FIELDS, REQUIRED_FIELDS

LENIENT = "lenient"
STRICT = "strict"


def _with_reason(df: DataFrame, reason_sql: str, date_col: str, time_col: str) -> DataFrame:
    """Add ``reason`` and ``crash_ts`` (accepted rows only); the minute is computed once."""
    step = df.selectExpr("*", f"{crash_ts_sql(date_col, time_col)} AS _ts")
    return step.selectExpr(
        *[f"`{c}`" for c in df.columns],
        f"{reason_sql} AS reason",
        f"CASE WHEN ({reason_sql}) IS NULL THEN _ts END AS crash_ts",
    )


def require_date_time(df: DataFrame, date_col: str = "crash_date", time_col: str = "crash_time") -> DataFrame:
    """Add ``crash_ts`` (accepted rows) and the lenient ``reason`` (rejected rows)."""
    return _with_reason(df, lenient_reason_sql(date_col, time_col, "_ts"), date_col, time_col)


# Strict rules ------------------------------------------------------------------


def required_fields_sql() -> str:
    """'missing_field:<name>' for the first required field that is null."""
    return "CASE " + " ".join(f"WHEN {c} IS NULL THEN 'missing_field:{c}'" for c in REQUIRED_FIELDS) + " END"


def date_format_sql() -> str:
    """'bad_date_format' unless crash_date starts with an ISO date and 'T'."""
    ok = "coalesce(crash_date rlike r'^[0-9]{4}-[0-9]{2}-[0-9]{2}T', false)"
    return f"CASE WHEN NOT {ok} THEN 'bad_date_format' END"


def time_format_sql() -> str:
    """'bad_time_format' unless crash_time is exactly H:MM or HH:MM (no range check)."""
    ok = "coalesce(crash_time rlike r'^[0-9]{1,2}:[0-9]{2}\\z', false)"
    return f"CASE WHEN NOT {ok} THEN 'bad_time_format' END"


def numeric_counts_sql() -> str:
    """'not_a_number:<name>' for the first count without a leading 32-bit integer."""
    whens = " ".join(f"WHEN {leading_int_sql(c)} IS NULL THEN 'not_a_number:{c}'" for c in COUNT_FIELDS)
    return f"CASE {whens} END"


def injury_total_sql() -> str:
    """'injury_mismatch' unless persons injured = pedestrians + cyclists + motorists."""
    li = {c: f"CAST({leading_int_sql(c)} AS BIGINT)" for c in COUNT_FIELDS}
    total = (
        f"{li['number_of_pedestrians_injured']} + {li['number_of_cyclist_injured']} + "
        f"{li['number_of_motorist_injured']}"
    )
    ok = f"coalesce({li['number_of_persons_injured']} = {total}, false)"
    return f"CASE WHEN NOT {ok} THEN 'injury_mismatch' END"


STRICT_RULES = {
    "check_required_fields": required_fields_sql,
    "check_date_format": date_format_sql,
    "check_time_format": time_format_sql,
    "check_numeric_counts": numeric_counts_sql,
    "check_injury_total": injury_total_sql,
}


def strict_reason_sql(ts: str = "_ts") -> str:
    """The first failing strict rule, then 'bad_timestamp'; null when valid."""
    lenient = lenient_reason_sql("crash_date", "crash_time", ts)
    rules = ", ".join(rule() for rule in STRICT_RULES.values())
    return f"coalesce({rules}, CASE WHEN ({lenient}) = 'bad_timestamp' THEN 'bad_timestamp' END)"


def validate_strict(df: DataFrame) -> DataFrame:
    """Add the strict ``reason`` and, for valid rows, ``crash_ts``."""
    return _with_reason(df, strict_reason_sql("_ts"), "crash_date", "crash_time")


def check(df: DataFrame, mode: str = LENIENT) -> DataFrame:
    """Run the validator of ``mode`` ('lenient' or 'strict')."""
    if mode == LENIENT:
        return require_date_time(df)
    if mode == STRICT:
        return validate_strict(df)
    raise ValueError(f"unknown validation mode {mode!r}")


def quarantine_rejects(df: DataFrame, mode: str = LENIENT) -> DataFrame:
    """The rejected rows with every input column unchanged plus ``reason``."""
    checked = check(df, mode)
    return checked.where("reason IS NOT NULL").drop("crash_ts")


def outcome_sql(reason: str = "reason") -> str:
    """'accepted' for a null reason, else the reason."""
    return f"coalesce({reason}, 'accepted')"


# Reference SQL (DuckDB) -----------------------------------------------------------
# The same rules as independent SQL over the landed ``collision_records`` table;
# the tests compare each with its Spark counterpart.

_ID = "collision_id, poll_id, fetched_at"
_REQUIRED = " ".join(f"WHEN {c} IS NULL THEN 'missing_field:{c}'" for c in REQUIRED_FIELDS)
_NUMERIC = " ".join(f"WHEN {_q.leading_int(c)} IS NULL THEN 'not_a_number:{c}'" for c in COUNT_FIELDS)
_INJURY_OK = (
    f"coalesce(CAST({_q.leading_int('number_of_persons_injured')} AS BIGINT) = "
    f"CAST({_q.leading_int('number_of_pedestrians_injured')} AS BIGINT) + "
    f"CAST({_q.leading_int('number_of_cyclist_injured')} AS BIGINT) + "
    f"CAST({_q.leading_int('number_of_motorist_injured')} AS BIGINT), false)"
)
_RULE_SQL = {
    "check_required_fields": f"CASE {_REQUIRED} END",
    "check_date_format": "CASE WHEN coalesce(regexp_matches(crash_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T'), false) "
    "THEN NULL ELSE 'bad_date_format' END",
    "check_time_format": "CASE WHEN coalesce(regexp_full_match(crash_time, '[0-9]{1,2}:[0-9]{2}'), false) "
    "THEN NULL ELSE 'bad_time_format' END",
    "check_numeric_counts": f"CASE {_NUMERIC} END",
    "check_injury_total": f"CASE WHEN {_INJURY_OK} THEN NULL ELSE 'injury_mismatch' END",
}

REQUIRE_DATE_TIME_SQL = f"""
WITH r AS (SELECT *, {_q.crash_ts()} AS ts FROM collision_records)
SELECT {_ID}, {_q.lenient_reason()} AS reason,
       CASE WHEN {_q.lenient_reason()} IS NULL THEN ts END AS crash_ts
FROM r
"""

CHECK_REQUIRED_FIELDS_SQL = f"SELECT {_ID}, {_RULE_SQL['check_required_fields']} AS reason FROM collision_records"
CHECK_DATE_FORMAT_SQL = f"SELECT {_ID}, {_RULE_SQL['check_date_format']} AS reason FROM collision_records"
CHECK_TIME_FORMAT_SQL = f"SELECT {_ID}, {_RULE_SQL['check_time_format']} AS reason FROM collision_records"
CHECK_NUMERIC_COUNTS_SQL = f"SELECT {_ID}, {_RULE_SQL['check_numeric_counts']} AS reason FROM collision_records"
CHECK_INJURY_TOTAL_SQL = f"SELECT {_ID}, {_RULE_SQL['check_injury_total']} AS reason FROM collision_records"

STRICT_REASON_SQL = (
    "coalesce("
    + ", ".join(_RULE_SQL[n] for n in STRICT_RULES)
    + ", CASE WHEN lenient = 'bad_timestamp' THEN 'bad_timestamp' END)"
)

VALIDATE_STRICT_SQL = f"""
WITH r AS (SELECT *, {_q.crash_ts()} AS ts FROM collision_records),
l AS (SELECT *, {_q.lenient_reason()} AS lenient FROM r)
SELECT {_ID}, {STRICT_REASON_SQL} AS reason FROM l
"""

QUARANTINE_REJECTS_SQL = f"""
WITH r AS (SELECT *, {_q.crash_ts()} AS ts FROM collision_records)
SELECT * EXCLUDE (ts, reason), reason FROM (SELECT *, {_q.lenient_reason()} AS reason FROM r)
WHERE reason IS NOT NULL
"""
