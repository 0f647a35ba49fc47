"""The same column rules written as DuckDB SQL text, for reference queries.

Each operator module keeps a reference SQL statement for the reports whose
result can be stated exactly; the tests run it in DuckDB over the same landed
tables and compare it with the Spark result. These helpers render the shared
pieces (key digest, crash minute, leading integer) so the statements stay
readable. They are SQL text only: nothing here runs on Spark.
"""

from __future__ import annotations

from crashstar.schemas import FACTOR_SLOTS, FEED_FIELD_ORDER, RAW_FIELDS, VEHICLE_SLOTS

WS_CLASS = r"[\t\n\x0B\f\r ]"


def key(tag: str, *parts: str) -> str:
    """md5 of the tag and length-prefixed parts, laid out 8-4-4-4-12."""
    pieces = [f"'{tag}'"] + [f"coalesce(cast(length({p}) AS VARCHAR) || ':' || {p}, '~')" for p in parts]
    h = f"md5({' || '.join(pieces)})"
    return (
        f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
        f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))"
    )


def crash_ts(d: str = "crash_date", t: str = "crash_time") -> str:
    """Crash minute from a date text and a time text, or NULL."""
    day = f"try_strptime(substr({d}, 1, 10), '%Y-%m-%d')"
    hour = f"try_cast(split_part({t}, ':', 1) AS INTEGER)"
    minute = f"try_cast(split_part({t}, ':', 2) AS INTEGER)"
    ok = (
        f"regexp_full_match(substr({d}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{2}}') AND {day} IS NOT NULL "
        f"AND {hour} <= 23 AND {minute} <= 59"
    )
    return f"(CASE WHEN {ok} THEN {day} + to_hours({hour}) + to_minutes({minute}) END)"


def lenient_reason(d: str = "crash_date", t: str = "crash_time", ts: str = "ts") -> str:
    return (
        f"(CASE WHEN coalesce({d}, '') = '' OR coalesce({t}, '') = '' THEN 'missing_date_or_time' "
        f"WHEN {ts} IS NULL THEN 'bad_timestamp' END)"
    )


def leading_int(c: str) -> str:
    return f"try_cast(nullif(regexp_extract({c}, '^{WS_CLASS}*([+-]?[0-9]+)', 1), '') AS INTEGER)"


def count_or_zero(c: str) -> str:
    return leading_int(f"coalesce(nullif({c}, ''), '0')")


def blank_default(c: str, default: str | None) -> str:
    if default is None:
        return f"nullif({c}, '')"
    return f"coalesce(nullif({c}, ''), '{default}')"


def incident_id() -> str:
    by_fields = key("incident", *FEED_FIELD_ORDER)
    return f"(CASE WHEN coalesce(collision_id, '') = '' THEN {by_fields} ELSE {key('incident', 'collision_id')} END)"


def compact(slots: list[str]) -> str:
    return f"list_filter([{', '.join(slots)}], lambda x: x IS NOT NULL AND x <> '')"


def landing_order() -> str:
    return ", ".join(["fetched_at", "poll_id"] + [f"{c} ASC NULLS FIRST" for c in RAW_FIELDS])


VEHICLES = compact(VEHICLE_SLOTS)
FACTORS = compact(FACTOR_SLOTS)
