"""The scheduled load of feed pages into a lasting warehouse.

Each run takes the pages that no run before it took, loads them and logs what it
did. What a run works on is frozen below the warehouse's ``_runs`` folder before
anything is loaded. So a run that is repeated after a crash finishes the same
work, its log row included, and one that is repeated after its end does nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.plans.loading import FEED_ORDER, feed_incidents, feed_records, refresh_views
from crashstar.plans.warehouse import Warehouse
from crashstar.sources.feed import FAILED_FEED_PAGES_SQL, READ_FEED_PAGES_SQL, failed_feed_pages
from crashstar.functions import sql_expressions as _q


def load_new_pages(warehouse: Warehouse, pages: DataFrame, quarter_start: dt.date) -> None:
    """One run, named after the quarter it is for: load the ``pages`` that no earlier run processed.

    Later runs must be given later pages, since the first copy of an incident stays.
    The stored views are refreshed before the run is logged.
    """
    warehouse.create()
    if not warehouse.read("load_log").where(F.col("quarter_start") == F.lit(quarter_start)).isEmpty():
        return
    run = f"{warehouse.root}/_runs/{quarter_start}"
    done = warehouse.read("processed_pages").select("page_id")
    ids = warehouse.stage_once(pages.select("page_id").join(done, "page_id", "left_anti"), f"{run}/pages")
    own = pages.join(ids, "page_id", "left_semi")
    records = warehouse.stage_once(feed_records(own), f"{run}/records")
    fresh = warehouse.freeze_new(feed_incidents(records), f"{run}/incidents")
    failed = warehouse.stage_once(failed_feed_pages(own), f"{run}/failed")

    warehouse.append_new("failed_pages", failed)
    warehouse.append_new("feed_quarantine", records.where("reason IS NOT NULL"))
    warehouse.load_staged(fresh)
    refresh_views(warehouse)

    named = F.lit(quarter_start).alias("quarter_start")
    warehouse.append_new("processed_pages", ids.select("page_id", named))
    counts = {
        "pages": ids.agg(F.count("*").alias("pages")),
        "failed_pages": failed.agg(F.count("*").alias("failed_pages")),
        "records": records.agg(F.count("*").alias("records"), F.count("reason").alias("rejected")),
        "new_incidents": fresh.agg(F.count("*").alias("new_incidents")),
    }
    row = {name: n for one in counts.values() for name, n in one.first().asDict().items()}
    logged = warehouse.spark.range(1).select(named, *[F.lit(n).cast("long").alias(name) for name, n in row.items()])
    warehouse.append_new("load_log", logged)
    warehouse.release(run)


def quarters(pages: DataFrame) -> list[dt.date]:
    """First days of the quarters in which ``pages`` were requested, in order."""
    found = pages.select(F.to_date(F.date_trunc("quarter", "requested_at")).alias("quarter")).distinct().orderBy("quarter")
    return [r.quarter for r in found.collect()]


# Reference SQL (DuckDB) -----------------------------------------------------------------

LOAD_LOG_SQL = f"""
WITH p AS (SELECT page_id, requested_at, CAST(date_trunc('quarter', requested_at) AS DATE) AS quarter_start FROM feed_pages),
r AS (SELECT r.*, p.requested_at, p.quarter_start, {_q.crash_ts()} AS ts, {_q.incident_id()} AS iid
      FROM ({READ_FEED_PAGES_SQL}) AS r JOIN p USING (page_id)),
f AS (SELECT quarter_start FROM r WHERE {_q.lenient_reason()} IS NULL
      QUALIFY row_number() OVER (PARTITION BY iid ORDER BY {", ".join(FEED_ORDER)}) = 1)
SELECT quarter_start, count(*) AS pages,
    (SELECT count(*) FROM ({FAILED_FEED_PAGES_SQL}) AS x JOIN p AS y USING (page_id) WHERE y.quarter_start = p.quarter_start) AS failed_pages,
    (SELECT count(*) FROM r WHERE r.quarter_start = p.quarter_start) AS records,
    (SELECT count(*) FROM r WHERE r.quarter_start = p.quarter_start AND {_q.lenient_reason()} IS NOT NULL) AS rejected,
    (SELECT count(*) FROM f WHERE f.quarter_start = p.quarter_start) AS new_incidents
FROM p GROUP BY quarter_start
"""
