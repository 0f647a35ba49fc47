"""Data-quality reports: referential checks, re-polled collisions and validator outcomes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.functions import sql_expressions as _q
from crashstar.functions.keys import key_sql
from crashstar.functions.parsing import crash_ts_sql, lenient_reason_sql
from crashstar.operators.flat import CHECK_COLUMN_LIMITS_SQL, column_limits_reason_sql
from crashstar.operators.validate import (
    REQUIRE_DATE_TIME_SQL,
    STRICT_REASON_SQL,
    VALIDATE_STRICT_SQL,
    outcome_sql,
    require_date_time,
    strict_reason_sql,
)
from crashstar.schemas import RAW_FIELDS


def find_orphans(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_location: DataFrame,
    dim_vehicle: DataFrame,
    dim_factor: DataFrame,
) -> DataFrame:
    """Fact rows whose non-null foreign key is missing from its dimension.

    One left-anti join per key on the key column alone; null keys are allowed
    and never reported. Returns incident_id, key_column and key_value as text.
    """
    checks = [
        ("date_id", dim_date, "date_id", "CAST(date_id AS STRING)"),
        ("location_id", dim_location, "location_id", "location_id"),
        ("vehicle_id", dim_vehicle, "vehicle_id", "vehicle_id"),
        ("contributing_factor_id", dim_factor, "factor_id", "contributing_factor_id"),
    ]
    parts = []
    for fk, dim, pk, text in checks:
        keys = dim.selectExpr(f"{pk} AS {fk}").where(f"{fk} IS NOT NULL")
        missing = fact.selectExpr("incident_id", fk).where(f"{fk} IS NOT NULL").join(keys, fk, "left_anti")
        parts.append(missing.selectExpr("incident_id", f"'{fk}' AS key_column", f"{text} AS key_value"))
    return reduce(DataFrame.unionByName, parts)


def repolled_collisions(records: DataFrame) -> DataFrame:
    """Collisions delivered more than once, and how many distinct versions arrived.

    Versions are distinct combinations of the 28 raw fields (nulls equal, exact
    text), told apart by a digest. One pass: repeats within a poll collapse before
    they are shuffled, so a hot collision sends one row per poll and version.
    """
    ids = records.where("collision_id IS NOT NULL AND collision_id <> ''")
    versions = ids.selectExpr("collision_id", "poll_id", "fetched_at", f"{key_sql('version', *RAW_FIELDS)} AS _version")
    per_poll = versions.groupBy("collision_id", "poll_id", "_version").agg(
        F.expr("count(1) AS _n"), F.expr("min(fetched_at) AS _first"), F.expr("max(fetched_at) AS _last")
    )
    return per_poll.groupBy("collision_id").agg(
        F.expr("CAST(sum(_n) AS BIGINT) AS deliveries"),
        F.expr("count(DISTINCT poll_id) AS polls"),
        F.expr("count(DISTINCT _version) AS versions"),
        F.expr("min(_first) AS first_fetched_at"),
        F.expr("max(_last) AS last_fetched_at"),
    ).where("deliveries > 1")


def validator_agreement(records: DataFrame) -> DataFrame:
    """Cross-tabulation of strict against lenient outcomes with row counts."""
    checked = require_date_time(records)
    step = checked.selectExpr("*", f"{crash_ts_sql()} AS _ts")
    outcomes = step.selectExpr(
        f"coalesce(regexp_replace({strict_reason_sql('_ts')}, ':.*$', ''), 'valid') AS strict",
        f"{outcome_sql('reason')} AS lenient",
    )
    return outcomes.groupBy("strict", "lenient").agg(F.count(F.lit(1)).alias("n"))


def ingest_counts(records: DataFrame) -> DataFrame:
    """Rows per poll and lenient outcome ('accepted', 'missing_date_or_time', 'bad_timestamp')."""
    checked = require_date_time(records).selectExpr("poll_id", f"{outcome_sql('reason')} AS outcome")
    return checked.groupBy("poll_id", "outcome").agg(F.count(F.lit(1)).alias("n"))


def quarantine_reason_trend(records: DataFrame) -> DataFrame:
    """Rejects per validator, reason and month of landing, with all records of that month and the share.

    A reason that occurs in any month has a row for every month in which records
    landed, so a fall to 0 shows. Only grouped counts are joined.
    """
    timed = records.selectExpr("*", f"{crash_ts_sql()} AS _ts")
    reasons = f"""map('lenient', {lenient_reason_sql()}, 'strict', {strict_reason_sql('_ts')}, 'flat', {column_limits_reason_sql()})"""
    judged = timed.selectExpr("trunc(to_date(fetched_at), 'MM') AS month", f"explode({reasons}) AS (validator, reason)")
    counts = judged.groupBy("validator", "reason", "month").agg(F.count("*").alias("n"))
    fetched = counts.groupBy("validator", "month").agg(F.sum("n").alias("fetched"))
    occurring = counts.where("reason IS NOT NULL").select("validator", "reason").distinct()
    return occurring.join(fetched, "validator").join(counts, ["validator", "reason", "month"], "left").selectExpr(
        "validator", "reason", "month", "coalesce(n, 0) AS rejected", "fetched", "coalesce(n, 0) / fetched AS share"
    )


# Reference SQL (DuckDB) -----------------------------------------------------------

QUARANTINE_REASON_TREND_SQL = f"""
WITH judged AS (
    SELECT 'lenient' AS validator, reason, fetched_at FROM ({REQUIRE_DATE_TIME_SQL})
    UNION ALL SELECT 'strict', reason, fetched_at FROM ({VALIDATE_STRICT_SQL})
    UNION ALL SELECT 'flat', reason, fetched_at FROM ({CHECK_COLUMN_LIMITS_SQL})),
monthly AS (SELECT validator, reason, CAST(date_trunc('month', fetched_at) AS DATE) AS month FROM judged),
pairs AS (SELECT DISTINCT validator, reason FROM monthly WHERE reason IS NOT NULL),
totals AS (SELECT validator, month, count(*) AS fetched FROM monthly GROUP BY ALL)
SELECT p.validator, p.reason, t.month, count(m.reason) AS rejected, t.fetched, count(m.reason) / t.fetched AS share
FROM pairs p JOIN totals t ON t.validator = p.validator
LEFT JOIN monthly m ON m.validator = p.validator AND m.reason = p.reason AND m.month = t.month
GROUP BY p.validator, p.reason, t.month, t.fetched
"""

INGEST_COUNTS_SQL = f"""
WITH r AS (SELECT *, {_q.crash_ts()} AS ts FROM collision_records)
SELECT poll_id, coalesce({_q.lenient_reason()}, 'accepted') AS outcome, count(*) AS n FROM r GROUP BY ALL
"""

VALIDATOR_AGREEMENT_SQL = f"""
WITH r AS (SELECT *, {_q.crash_ts()} AS ts FROM collision_records),
l AS (SELECT *, {_q.lenient_reason()} AS lenient FROM r)
SELECT coalesce(regexp_replace({STRICT_REASON_SQL}, ':.*$', ''), 'valid') AS strict,
    coalesce(lenient, 'accepted') AS lenient, count(*) AS n
FROM l GROUP BY ALL
"""

REPOLLED_COLLISIONS_SQL = f"""
SELECT collision_id, count(*) AS deliveries, count(DISTINCT poll_id) AS polls,
    count(DISTINCT ({", ".join(f"coalesce('v' || {c}, '~')" for c in RAW_FIELDS)})) AS versions,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM collision_records
WHERE collision_id IS NOT NULL AND collision_id <> ''
GROUP BY collision_id HAVING count(*) > 1
"""
