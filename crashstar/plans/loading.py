"""Batch jobs that load the warehouse from landed inputs.

Every job has the same shape: check each input row (a narrow projection in the
scan stage), quarantine the rejects, keep the first accepted copy of each
incident (one shuffle on ``incident_id`` with map-side combine), normalise, and
hand the incidents to ``Warehouse.load_incidents``, which writes dimensions
before the fact and skips keys already loaded. Re-running any job on the same
input therefore adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashstar.operators import flat, star, views
from crashstar.operators.dedup import keep_first
from crashstar.operators.normalize import (
    DEFAULTED_LOCATION_SQL,
    LOCATION_KEY_SQL,
    incident_id_sql,
    incidents_from_messages,
    normalize,
)
from crashstar.functions.parsing import crash_ts_sql, lenient_reason_sql
from crashstar.operators.validate import LENIENT, check, require_date_time
from crashstar.functions import sql_expressions as _q
from crashstar.functions.frames import literal_rows
from crashstar.plans.warehouse import PROGRESS_SCHEMA, SMALL_BATCH, Warehouse
from crashstar.schemas import MESSAGE_COUNT_FIELDS, RAW_FIELDS
from crashstar.sources.feed import READ_FEED_PAGES_SQL, failed_feed_pages, page_records_sql, read_feed_pages
from crashstar.sources.live_feed import fetch_pages
from crashstar.sources.topic import decode_incidents, decoded_messages_sql, value_text_sql


def load_collision_records(warehouse: Warehouse, records: DataFrame, mode: str = LENIENT, keep: bool = False) -> DataFrame | None:
    """Load landed collision records (whole polls) into the warehouse; with ``keep`` returns the incidents added.

    Rejects go to ``quarantine`` with their reason; loading the same records
    again quarantines nothing twice.
    """
    base = records.selectExpr(*RAW_FIELDS, "poll_id", "fetched_at")
    rejects = check(base, mode).where("reason IS NOT NULL").drop("crash_ts")
    warehouse.append_rejects("quarantine", rejects)
    return warehouse.load_incidents(star.incidents_from_records(base, mode), label="records", keep=keep)


# Incremental loads ---------------------------------------------------------------


def plan_increments(records: DataFrame, after_poll: int | None, slots_per_increment: int) -> list[tuple[int, int]]:
    """Poll-id ranges of the unprocessed polls, one per block of ``slots_per_increment`` poll slots.

    Poll ids are consecutive 10-minute slots, so a block of slots is a run of
    consecutive polls (144 slots make a day). Only one (first, last) pair per
    non-empty block reaches the driver, from a map-side combined aggregate of
    the poll_id column; the records themselves never do.
    """
    polls = records.selectExpr("poll_id", f"floor(poll_id / {int(slots_per_increment)}) AS _block")
    if after_poll is not None:
        polls = polls.where(f"poll_id > {int(after_poll)}")
    bounds = polls.groupBy("_block").agg(F.expr("min(poll_id) AS lo"), F.expr("max(poll_id) AS hi"))
    return [(r["lo"], r["hi"]) for r in bounds.orderBy("_block").collect()]


def load_increments(
    warehouse: Warehouse,
    records: DataFrame,
    slots_per_increment: int,
    max_increments: int | None = None,
    mode: str = LENIENT,
) -> int:
    """Load unprocessed polls in increments of consecutive polls; returns increments loaded.

    Progress is recorded in ``load_progress`` after each increment, so a job
    stopped between increments resumes with the first unprocessed one. A crash
    inside an increment leaves no progress row for it; the next run repeats that
    increment, and the warehouse's keyed appends make the repeat add only what
    is missing.
    """
    progress = warehouse.read("load_progress")
    last = progress.agg(F.max("last_poll").alias("m"), F.max("increment").alias("n")).collect()[0]
    after, done = last["m"], last["n"] if last["n"] is not None else -1
    loaded = 0
    for lo, hi in plan_increments(records, after, slots_per_increment):
        if max_increments is not None and loaded >= max_increments:
            break
        increment = records.where(f"poll_id BETWEEN {int(lo)} AND {int(hi)}")
        load_collision_records(warehouse, increment, mode)
        done += 1
        row = literal_rows(warehouse.spark, [(done, lo, hi, None)], PROGRESS_SCHEMA).selectExpr(
            "increment", "first_poll", "last_poll", "localtimestamp() AS loaded_at"
        )
        warehouse.append_new("load_progress", row)
        loaded += 1
    return loaded


# Feed pages -------------------------------------------------------------------------

FEED_ORDER = ["requested_at", "page_id", "position"]


def feed_records(pages: DataFrame) -> DataFrame:
    """Records of good pages with the lenient check applied."""
    return require_date_time(read_feed_pages(pages, keep=["requested_at"]))


def feed_incidents(checked: DataFrame) -> DataFrame:
    """One normalised incident per incident_id; the earliest request, page and position wins."""
    cols = [f"`{c}`" for c in checked.columns if c not in ("reason", "crash_ts")]
    accepted = checked.where("reason IS NULL").selectExpr(*cols, f"{incident_id_sql()} AS incident_id")
    first = keep_first(accepted, ["incident_id"], FEED_ORDER)
    return normalize(require_date_time(first).drop("reason"))


def load_feed_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Polled pages to the warehouse; failed pages and rejected records are reported."""
    warehouse.append_new("failed_pages", failed_feed_pages(pages))
    checked, path = warehouse.stage(feed_records(pages), "feed-records")
    warehouse.append_new("feed_quarantine", checked.where("reason IS NOT NULL"))
    warehouse.load_incidents(feed_incidents(checked), label="feed")
    warehouse.release(path)


def poll_live_feed(warehouse: Warehouse, urls: DataFrame, poll_id: int, pause: float = 1) -> DataFrame:
    """Fetch the feed's pages from ``urls`` (page_id, url) and land them in ``landed_pages``, which the feed jobs read.

    Failed requests and unusable bodies are reported in ``failed_pages``. Returns
    one row per URL: whether it was fetched, its text, and the number of records
    (null unless the text is one complete array).
    """
    answers, _ = warehouse.stage(fetch_pages(urls, poll_id, pause=pause), "answers")
    warehouse.append_new("landed_pages", answers.where("status = 200"))
    warehouse.append_new("failed_pages", failed_feed_pages(answers))
    return answers.selectExpr("page_id", "coalesce(status = 200, false) AS fetched", "body", f"{page_records_sql()} AS records")


# Topic ---------------------------------------------------------------------------------

# Arrival time, then place in the topic, decides which copy of an incident wins.
TOPIC_ORDER = ["arrival", "partition", "offset"]
MISSING_ID = "missing_incident_id"


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``reason``: malformed_json, the lenient check's reason, missing_incident_id, or null.

    Keeps partition, offset, ``arrival`` (the topic timestamp), the value as
    text, and the crash minute of accepted messages.
    """
    framed = messages.selectExpr("*", "`timestamp` AS arrival", f"{value_text_sql('value')} AS value_text")
    decoded = decode_incidents(framed, keep=("partition", "offset", "arrival", "value_text"))
    step = decoded.selectExpr("*", f"{crash_ts_sql()} AS _ts")
    no_id = f"CASE WHEN incident_id IS NULL THEN '{MISSING_ID}' END"
    reason = f"coalesce(reason, {lenient_reason_sql('crash_date', 'crash_time', '_ts')}, {no_id})"
    cols = [f"`{c}`" for c in decoded.columns if c != "reason"]
    return step.selectExpr(*cols, f"{reason} AS reason", f"CASE WHEN {reason} IS NULL THEN _ts END AS crash_ts")


def topic_rejects(classified: DataFrame) -> DataFrame:
    return classified.where("reason IS NOT NULL").selectExpr("`partition`", "`offset`", "reason", "value_text AS value")


def first_messages(classified: DataFrame) -> DataFrame:
    """Accepted messages, the first per incident_id (arrival, partition, offset)."""
    accepted = classified.where("reason IS NULL AND incident_id IS NOT NULL").drop("reason", "value_text")
    return keep_first(accepted, ["incident_id"], TOPIC_ORDER)


def topic_incidents(classified: DataFrame) -> DataFrame:
    """The first accepted message of every incident_id as an incident."""
    return incidents_from_messages(first_messages(classified), keep=("arrival", "`partition`", "`offset`"))


def load_topic(warehouse: Warehouse, messages: DataFrame) -> None:
    """A landed copy of the topic to the warehouse.

    The classified messages are staged once: both the quarantine and the
    incidents read them, and staging keeps the optimizer from re-parsing each
    message's JSON inside the filters that split them.
    """
    classified, path = warehouse.stage(classify_messages(messages), "classified")
    warehouse.append_new("topic_quarantine", topic_rejects(classified))
    warehouse.load_incidents(topic_incidents(classified), label="topic")
    warehouse.release(path)


# Flat table ---------------------------------------------------------------------------


def load_traffic_incidents(warehouse: Warehouse, records: DataFrame) -> None:
    """Flat typed incidents: rejects quarantined by poll, then one row per id, first write winning."""
    rows, rejects = flat.traffic_incidents(records.selectExpr(*RAW_FIELDS, "poll_id", "fetched_at"))
    warehouse.append_rejects("traffic_quarantine", rejects)
    warehouse.append_new("traffic_incidents", rows)


# Views -----------------------------------------------------------------------------------

VIEW_TABLES = ["mv_incidents_by_borough_month", "mv_top_streets_by_injuries", "mv_vehicle_type_incidents"]


def compute_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The three stored views as lazy DataFrames over the current tables.

    Large dimensions are joined by shuffles: their compressed files look small
    enough to be sent to every worker when their rows are not.
    """
    fact = warehouse.fact()
    d = {name: df.hint("merge") if df.count() > SMALL_BATCH else df for name, df in warehouse.dims().items()}
    return {
        "mv_incidents_by_borough_month": views.incidents_by_borough_month(fact, d["dim_date"], d["dim_location"]),
        "mv_top_streets_by_injuries": views.top_streets_by_injuries(fact, d["dim_location"]),
        "mv_vehicle_type_incidents": views.vehicle_type_incidents(fact, d["dim_vehicle"]),
    }


def refresh_views(warehouse: Warehouse, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Recompute stored views (all three by default) from the current tables and replace them."""
    computed = compute_views(warehouse)
    chosen = {n: computed[n] for n in (names or VIEW_TABLES)}
    for name, df in chosen.items():
        warehouse.overwrite(name, df)
    return {name: warehouse.read_derived(name) for name in chosen}


# Reference SQL (DuckDB) -----------------------------------------------------------
# The topic-fed warehouse: accepted messages, the first per incident_id by
# arrival, partition and offset, with location keys recomputed.


def topic_incidents_cte(source: str = "incident_topic") -> str:
    """CTEs ``classified`` (every message with its outcome reason) and ``tinc`` (incidents)."""
    counts = ", ".join(MESSAGE_COUNT_FIELDS)
    return f"""
decoded AS ({decoded_messages_sql(source)}),
timed AS (SELECT *, {_q.crash_ts()} AS ts FROM decoded),
classified AS (SELECT * EXCLUDE (reason), coalesce(reason, {_q.lenient_reason()},
               CASE WHEN incident_id IS NULL THEN '{MISSING_ID}' END) AS reason FROM timed),
firsts AS (SELECT * FROM classified WHERE reason IS NULL AND incident_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY arrival, "partition", "offset") = 1),
tinc AS (SELECT incident_id, ts AS crash_ts, {LOCATION_KEY_SQL} AS location_id, d_borough AS borough,
                d_zip AS zip_code, d_on AS on_street_name, d_off AS off_street_name, d_cross AS cross_street_name,
                coalesce(vehicle_types, []) AS vehicle_types, coalesce(contributing_factors, []) AS contributing_factors,
                {counts}
         FROM (SELECT *, {DEFAULTED_LOCATION_SQL} FROM firsts))
"""


TOPIC_FACT_SQL = f"WITH {topic_incidents_cte()} {star.fact_select_sql('tinc')}"


FEED_FACT_SQL = f"""
WITH recs AS (SELECT r.*, p.requested_at FROM ({READ_FEED_PAGES_SQL}) AS r JOIN feed_pages AS p USING (page_id)),
{star.incidents_cte('recs', 'inc', 'requested_at, page_id, position')}
{star.fact_select_sql('inc')}
"""
