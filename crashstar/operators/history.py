"""Reports on how deliveries follow each other: an incident's versions, and gaps between feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashstar.functions import sql_expressions as _q
from crashstar.functions.parsing import count_or_zero_sql
from crashstar.operators.normalize import incident_id_sql
from crashstar.operators.star import LANDING_ORDER, accepted_records
from crashstar.schemas import RAW_FIELDS
from crashstar.sources.feed import READ_FEED_PAGES_SQL


def incident_history(records: DataFrame) -> DataFrame:
    """The versions of every incident, with validity times and the fields that changed.

    Accepted copies of an incident are taken in landing order. Neighbours that
    agree in all raw fields are one version, so a value that changes and changes
    back gives three. Copies that are equal in everything are counted before they
    are sorted, so that a record landed very often doesn't fill its task.
    """
    copies = accepted_records(records).groupBy("incident_id", *LANDING_ORDER).agg(F.count("*").alias("copies"))
    landed = Window.partitionBy("incident_id").orderBy(*LANDING_ORDER)
    fields = f"struct({', '.join(RAW_FIELDS)})"
    before = copies.withColumn("_now", F.expr(fields)).withColumns(
        {"_before": F.lag("_now").over(landed), "_seen": F.sum("copies").over(landed.rowsBetween(Window.unboundedPreceding, -1))}
    )
    own = Window.partitionBy("incident_id").orderBy("version")
    changed = ", ".join(f"CASE WHEN NOT _now.{f} <=> _before.{f} THEN '{f}' END" for f in RAW_FIELDS)
    numbered = (
        before.withColumn("_all", F.sum("copies").over(Window.partitionBy("incident_id"))).where("_before IS NULL OR NOT _now <=> _before")
        .withColumn("version", F.row_number().over(landed))
    )
    return numbered.withColumns({"_next": F.lead("_seen").over(own), "valid_to": F.lead("fetched_at").over(own)}).selectExpr(
        "incident_id",
        "version",
        "fetched_at AS valid_from",
        "valid_to",
        "coalesce(_next, _all) - coalesce(_seen, 0) AS deliveries",
        f"CASE WHEN version = 1 THEN CAST(array() AS ARRAY<STRING>) ELSE array_compact(array({changed})) END AS changed_fields",
        f"{count_or_zero_sql('number_of_persons_injured')} AS number_of_persons_injured",
        f"{count_or_zero_sql('number_of_persons_killed')} AS number_of_persons_killed",
    )


def page_incidents(records: DataFrame) -> DataFrame:
    """(page_id, poll_id, requested_at, incident_id, n): how often each page has each incident, rejected records included."""
    keyed = records.selectExpr("page_id", "poll_id", "requested_at", f"{incident_id_sql()} AS incident_id")
    return keyed.groupBy("page_id", "poll_id", "requested_at", "incident_id").agg(F.count("*").alias("n"))


def feed_gaps(found: DataFrame) -> DataFrame:
    """Per page how many of its records the page before it had too, and how many incidents are new.

    ``found`` comes from :func:`page_incidents`. A page that shares nothing with
    the one before may follow a gap. Pages are put in order day by day, and only
    each day's last page is compared across days, so no task sorts all of them.
    """
    pages = found.groupBy("page_id", "poll_id", "requested_at").agg(F.sum("n").alias("records")).withColumn("_day", F.to_date("requested_at"))
    within = Window.partitionBy("_day").orderBy("requested_at", "page_id")
    last = pages.groupBy("_day").agg(F.expr("max(struct(requested_at, page_id)).page_id").alias("_last"))
    days = last.select("_day", F.lag("_last").over(Window.orderBy("_day")).alias("_day_before"))
    ordered = pages.withColumn("_lag", F.lag("page_id").over(within)).join(days, "_day").withColumn("_before", F.coalesce("_lag", "_day_before"))

    earlier = found.select(F.col("page_id").alias("_before"), "incident_id")
    repeated = (
        found.select("page_id", "incident_id", "n").join(ordered.select("page_id", "_before"), "page_id")
        .join(earlier, ["_before", "incident_id"], "left_semi").groupBy("page_id").agg(F.sum("n").alias("repeated"))
    )
    firsts = found.groupBy("incident_id").agg(F.expr("min(struct(requested_at, page_id)).page_id").alias("page_id"))
    new = firsts.groupBy("page_id").agg(F.count("*").alias("new_incidents"))
    return ordered.join(repeated, "page_id", "left").join(new, "page_id", "left").selectExpr(
        "page_id", "poll_id", "requested_at", "records", "coalesce(repeated, 0) AS repeated", "coalesce(new_incidents, 0) AS new_incidents",
        "_before IS NOT NULL AND repeated IS NULL AS possible_gap",
    )


# Reference SQL (DuckDB) -----------------------------------------------------------------

_SAME = " AND ".join(f"{f} IS NOT DISTINCT FROM lag({f}) OVER w" for f in RAW_FIELDS)
_CHANGED = ", ".join(f"CASE WHEN {f} IS DISTINCT FROM lag({f}) OVER w THEN '{f}' END" for f in RAW_FIELDS)

INCIDENT_HISTORY_SQL = f"""
WITH r AS (SELECT *, {_q.crash_ts()} AS ts, {_q.incident_id()} AS iid FROM collision_records),
s AS (SELECT *, row_number() OVER w AS place, row_number() OVER w = 1 OR NOT ({_SAME}) AS starts,
             list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
      FROM r WHERE {_q.lenient_reason()} IS NULL WINDOW w AS (PARTITION BY iid ORDER BY {_q.landing_order()})),
v AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY iid ORDER BY place) AS INTEGER) AS version FROM s),
g AS (SELECT iid, version, arg_min(fetched_at, place) AS valid_from, count(*) AS deliveries, arg_min(changed, place) AS changed,
             arg_min({_q.count_or_zero('number_of_persons_injured')}, place) AS injured,
             arg_min({_q.count_or_zero('number_of_persons_killed')}, place) AS killed
      FROM v GROUP BY iid, version)
SELECT iid AS incident_id, version, valid_from, lead(valid_from) OVER (PARTITION BY iid ORDER BY version) AS valid_to, deliveries,
    CASE WHEN version = 1 THEN [] ELSE changed END AS changed_fields,
    injured AS number_of_persons_injured, killed AS number_of_persons_killed
FROM g
"""

FEED_GAPS_SQL = f"""
WITH r AS (SELECT r.page_id, p.poll_id, p.requested_at, {_q.incident_id()} AS iid
           FROM ({READ_FEED_PAGES_SQL}) AS r JOIN feed_pages AS p USING (page_id)),
o AS (SELECT *, lag(page_id) OVER (ORDER BY requested_at, page_id) AS before
      FROM (SELECT page_id, poll_id, requested_at, count(*) AS records FROM r GROUP BY ALL)),
f AS (SELECT page_id FROM r QUALIFY row_number() OVER (PARTITION BY iid ORDER BY requested_at, page_id) = 1),
c AS (SELECT o.*, (SELECT count(*) FROM r WHERE r.page_id = o.page_id AND r.iid IN (SELECT iid FROM r AS b WHERE b.page_id = o.before)) AS repeated
      FROM o)
SELECT page_id, poll_id, requested_at, records, repeated, (SELECT count(*) FROM f WHERE f.page_id = c.page_id) AS new_incidents,
    repeated = 0 AND before IS NOT NULL AS possible_gap
FROM c
"""
