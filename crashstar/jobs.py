"""Runnable jobs and reports, each a function of (spark, folder of landed tables).

These are the entry points a scheduler or notebook calls. Pure reports return a
lazy DataFrame. Jobs that load a warehouse write it under a fresh folder of the
session's shared checkpoint folder and return the loaded table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.operators import flat, history, normalize, paging, quality, reports, star, validate, views
from crashstar.plans import boroughs, loading, maintenance, names, scheduled, topic_reports
from crashstar.plans.warehouse import Warehouse
from crashstar.session import checkpoint_dir, new_work_dir
from crashstar.sources import feed, tables, topic
from crashstar.streaming import feed_stream, topic_stream

ID_COLUMNS = ["collision_id", "poll_id", "fetched_at"]


def _ensure_shared_folder(spark: SparkSession) -> None:
    """Jobs stage data under ``spark.checkpoint.dir``; a session without it gets a folder beside its tables."""
    try:
        checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")


def new_warehouse(spark: SparkSession, label: str, root: str | None = None) -> Warehouse:
    """The warehouse at ``root``, or a new, empty one under the shared checkpoint folder."""
    _ensure_shared_folder(spark)
    # Tables are created by their first append; reads of a missing table are empty.
    return Warehouse(spark, root or new_work_dir(spark, label))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return tables.collision_records(spark, folder)


# Checks ------------------------------------------------------------------------------


def require_date_time(spark: SparkSession, folder: str) -> DataFrame:
    """Lenient check of every landed record: reason and derived crash minute."""
    return validate.require_date_time(_records(spark, folder)).selectExpr(*ID_COLUMNS, "reason", "crash_ts")


def _rule(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return _records(spark, folder).selectExpr(*ID_COLUMNS, f"{validate.STRICT_RULES[name]()} AS reason")

    run.__name__ = name
    run.__doc__ = f"Strict rule {name} for every landed record."
    return run


check_required_fields = _rule("check_required_fields")
check_date_format = _rule("check_date_format")
check_time_format = _rule("check_time_format")
check_numeric_counts = _rule("check_numeric_counts")
check_injury_total = _rule("check_injury_total")


def validate_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The first failing strict rule of every landed record (null when valid)."""
    checked = validate.validate_strict(_records(spark, folder))
    return checked.selectExpr(*ID_COLUMNS, "reason")


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records the lenient check rejects, with every column and the reason."""
    return validate.quarantine_rejects(_records(spark, folder), validate.LENIENT)


def validator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Strict against lenient outcome counts."""
    return quality.validator_agreement(_records(spark, folder))


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per poll and lenient outcome."""
    return quality.ingest_counts(_records(spark, folder))


def repolled_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Collisions delivered more than once and how many versions arrived."""
    return quality.repolled_collisions(_records(spark, folder))


def incident_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every incident across re-polls, with validity times and changed fields."""
    return history.incident_history(_records(spark, folder))


def quarantine_reason_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Rejects per validator, reason and month of landing, with their share of all records."""
    return quality.quarantine_reason_trend(_records(spark, folder))


def late_crash_report(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that landed more than a day after the crash, by the past month they change."""
    return reports.late_crash_report(_records(spark, folder))


def crash_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and casualties per cell of a hundredth of a degree."""
    return reports.crash_hotspots(_records(spark, folder))


def secondary_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that happened close to another one within the two hours after it."""
    placed, _ = new_warehouse(spark, "secondary").stage(reports.placed_crashes(_records(spark, folder)), "placed-crashes")
    return reports.secondary_crashes(placed)


# Normalisation --------------------------------------------------------------------


def incident_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic incident and location ids of every landed record."""
    return normalize.incident_keys(_records(spark, folder))


def normalize_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted record as its 22-field incident message."""
    return normalize.normalize_incidents(_records(spark, folder))


def dedup_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """The first-landed accepted copy of each incident."""
    return star.dedup_collisions(_records(spark, folder))


def flatten_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The poller's ten-field flat payload of every record whose numbers parse."""
    return flat.flatten_incidents(_records(spark, folder))


def check_column_limits(spark: SparkSession, folder: str) -> DataFrame:
    """The first flat-table column-limit failure of every record."""
    return flat.check_column_limits(_records(spark, folder))


# Star builders (no writes) -----------------------------------------------------------


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return star.incidents_from_records(_records(spark, folder))


def build_fact_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows of the first-landed accepted incidents."""
    return star.fact_incidents(_incidents(spark, folder))


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per distinct crash minute of the first-landed incidents."""
    return star.dim_date(_incidents(spark, folder))


def build_dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Location dimension: one row per distinct defaulted borough, zip and street triple."""
    return star.dim_location(_incidents(spark, folder))


def build_dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle dimension: one row per vehicle of each incident with its 1-based position."""
    return star.dim_vehicle(_incidents(spark, folder))


def build_dim_contributing_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Factor dimension: distinct descriptions by position plus the UNKNOWN member."""
    return star.dim_contributing_factor(_incidents(spark, folder))


def vehicle_factor_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles paired with factors by compacted position."""
    return views.vehicle_factor_pairs(_incidents(spark, folder))


# Warehouse loads -----------------------------------------------------------------------


def load_warehouse(spark: SparkSession, folder: str, mode: str = validate.LENIENT, root: str | None = None) -> Warehouse:
    """Batch-load the landed collision records into the warehouse at ``root`` (default: a new one) and return it."""
    wh = new_warehouse(spark, f"warehouse-{mode}", root)
    loading.load_collision_records(wh, _records(spark, folder), mode)
    return wh


def batch_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed records (lenient) into a new warehouse; return the fact table."""
    return load_warehouse(spark, folder).fact()


def batch_load_warehouse_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load landed records in strict mode; return the fact table."""
    return load_warehouse(spark, folder, validate.STRICT).fact()


# Poll slots per increment for the scheduled load: one quarter of 10-minute polls.
QUARTER_OF_POLLS = 13 * 7 * 144


def load_next_increments(spark: SparkSession, folder: str, root: str, max_increments: int | None = None) -> DataFrame:
    """Scheduled run: load the polls that the warehouse at ``root`` has not seen yet; returns its fact table."""
    wh = new_warehouse(spark, "scheduled", root)
    loading.load_increments(wh, _records(spark, folder), QUARTER_OF_POLLS, max_increments)
    return wh.fact()


def incremental_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load poll increments, stopping after two and resuming from recorded progress."""
    wh = new_warehouse(spark, "incremental")
    records = _records(spark, folder)
    loading.load_increments(wh, records, QUARTER_OF_POLLS, max_increments=2)
    loading.load_increments(wh, records, QUARTER_OF_POLLS)
    return wh.fact()


def _loaded(spark: SparkSession, folder: str) -> Warehouse:
    return load_warehouse(spark, folder)


def incident_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """The fact joined to its date and location dimensions, from a fresh load."""
    wh = _loaded(spark, folder)
    d = wh.dims()
    return views.star_view(wh.fact(), d["dim_date"], d["dim_location"])


def incidents_by_borough_month(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view: casualties per borough and month (refreshed from a fresh load)."""
    name = "mv_incidents_by_borough_month"
    return loading.refresh_views(_loaded(spark, folder), [name])[name]


def top_streets_by_injuries(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view: the ten streets with most persons injured."""
    name = "mv_top_streets_by_injuries"
    return loading.refresh_views(_loaded(spark, folder), [name])[name]


def vehicle_type_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored view: incidents and deaths per first vehicle's type and position."""
    name = "mv_vehicle_type_incidents"
    return loading.refresh_views(_loaded(spark, folder), [name])[name]


def vehicle_type_incidents_all(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and deaths per vehicle type and position over every vehicle, from a fresh load."""
    wh = _loaded(spark, folder)
    return views.vehicle_type_incidents_all(wh.fact(), wh.read("dim_vehicle"))


def approx_top_streets(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten streets by persons injured (nulls as 0) in one pass over the fact, from a fresh load."""
    wh = _loaded(spark, folder)
    return views.approx_top_streets(wh.fact(), wh.read("dim_location"))


def dashboard_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for every combination of month, borough, vehicle type and factor, from a fresh load."""
    wh = _loaded(spark, folder)
    return views.dashboard_totals(wh.fact(), *[wh.read(n) for n in ("dim_location", "dim_vehicle", "dim_contributing_factor")])


def refresh_views(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all three stored views; returns each view's name and row count."""
    refreshed = loading.refresh_views(_loaded(spark, folder))
    parts = [df.select(F.lit(name).alias("view"), F.count(F.lit(1)).alias("n_rows")) for name, df in refreshed.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_traffic_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed flat incident table; rejects are quarantined."""
    wh = new_warehouse(spark, "traffic")
    loading.load_traffic_incidents(wh, _records(spark, folder))
    return wh.read("traffic_incidents")


# Warehouse upkeep -----------------------------------------------------------------------


def correct_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed records, then bring every incident up to date with its last copy; returns the fact table."""
    wh = _loaded(spark, folder)
    maintenance.correct_incidents(wh, _records(spark, folder))
    return wh.fact()


def withdraw_polls(
    spark: SparkSession, folder: str, start: dt.datetime = dt.datetime(2024, 6, 1), end: dt.datetime = dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Load the landed records, then take back what was fetched from ``start`` up to ``end``; returns the fact table."""
    wh = _loaded(spark, folder)
    maintenance.withdraw_polls(wh, _records(spark, folder), start, end)
    return wh.fact()


def fill_missing_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed records, then give incidents without a borough that of their zip code; returns those incidents."""
    return boroughs.fill_missing_boroughs(_loaded(spark, folder))


def conform_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed records, then give all spellings of a name the same one; returns the name for each spelling."""
    wh = new_warehouse(spark, "conformed")
    return names.conform_warehouse(wh, loading.load_collision_records(wh, _records(spark, folder), keep=True))


def repair_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed records, then those rejects whose date or time is merely written in another way; returns the latter's facts."""
    return maintenance.repair_quarantine(_loaded(spark, folder))


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed records in increments, then merge the tables' small files; returns rows and files per table."""
    wh = new_warehouse(spark, "compacted")
    loading.load_increments(wh, _records(spark, folder), QUARTER_OF_POLLS)
    return maintenance.compact(wh)


# Feed pages -----------------------------------------------------------------------------


def scheduled_feed_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One scheduled run for each quarter of landed pages, on one lasting warehouse; returns the run log."""
    pages = tables.feed_pages(spark, folder)
    root = new_warehouse(spark, "scheduled-feed", root).root
    for quarter in scheduled.quarters(pages):
        landed = pages.where(F.col("requested_at") < F.add_months(F.lit(quarter), 3).cast("timestamp_ntz"))
        scheduled.load_new_pages(new_warehouse(spark, "scheduled-feed", root), landed, quarter)
    return new_warehouse(spark, "scheduled-feed", root).read("load_log")


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed page how many records it shares with the page before, and how many incidents it brings."""
    records = feed.read_feed_pages(tables.feed_pages(spark, folder), keep=["poll_id", "requested_at"])
    found, _ = new_warehouse(spark, "feed-gaps").stage(history.page_incidents(records), "page-incidents")
    return history.feed_gaps(found)


def read_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row of 28 raw fields per record of every good landed feed page."""
    return feed.read_feed_pages(tables.feed_pages(spark, folder))


def failed_feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Feed requests that failed: non-200 responses and unparsable bodies."""
    return feed.failed_feed_pages(tables.feed_pages(spark, folder))


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that feed records carry, of which kind and since when."""
    return feed.feed_schema_drift(tables.feed_pages(spark, folder))


def feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one message per accepted feed record to a topic folder; quarantine the rest."""
    wh = new_warehouse(spark, "feed-topic")
    pages = tables.feed_pages(spark, folder)
    wh.append_new("failed_pages", feed.failed_feed_pages(pages))
    checked = loading.feed_records(pages)
    wh.append_new("feed_quarantine", checked.where(F.col("reason").isNotNull()))
    accepted = checked.where("reason IS NULL").drop("reason")
    messages = topic.encode_incidents(normalize.normalize(accepted, keep=["page_id", "position"]), keep=["page_id", "position", "incident_id"])
    staged, _ = wh.stage(messages, "messages")
    topic.write_topic(staged, wh.path("topic"))
    return staged


def stream_feed_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the records of landed pages as a stream, each exactly once; returns the topic read back."""
    wh = new_warehouse(spark, "feed-stream")
    target = f"{wh.root}/topic"
    pages = feed_stream.read_page_stream(spark, tables.stream_path(folder, "feed_pages"))
    feed_stream.start_feed_to_topic(pages, wh, target, f"{wh.root}/_checkpoint").awaitTermination()
    return feed_stream.published_records(spark, target)


def feed_pages_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Polled pages to a new warehouse; returns the fact."""
    wh = new_warehouse(spark, "feed-warehouse")
    loading.load_feed_pages(wh, tables.feed_pages(spark, folder))
    return wh.fact()


# Topic ----------------------------------------------------------------------------------


def decode_incident_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages decoded into the 22 incident fields, malformed ones flagged."""
    return topic.decode_incidents(tables.incident_topic(spark, folder))


def encode_incident_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted record as the JSON text of its incident message, nulls written."""
    return topic.encode_incidents(normalize.normalize_incidents(_records(spark, folder)))


def resent_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that the topic delivered again under a new id, with their originals."""
    return topic_reports.resent_incidents(new_warehouse(spark, "resent"), tables.incident_topic(spark, folder))


def backfill_topic_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load a landed copy of the whole topic as one batch; returns the fact."""
    wh = new_warehouse(spark, "topic-backfill")
    loading.load_topic(wh, tables.incident_topic(spark, folder))
    return wh.fact()


def _topic_stream(spark: SparkSession, folder: str):
    return topic.read_topic_stream(spark, tables.stream_path(folder, "incident_topic"))


def run_topic_stream(spark: SparkSession, folder: str) -> Warehouse:
    """Run the topic → warehouse stream over the landed topic until it is caught up."""
    wh = new_warehouse(spark, "topic-stream")
    q = topic_stream.start_topic_to_warehouse(_topic_stream(spark, folder), wh, f"{wh.root}/_checkpoint")
    q.awaitTermination()
    return wh


def stream_topic_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed topic into a new warehouse; returns the fact table."""
    return run_topic_stream(spark, folder).fact()


def stream_borough_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running casualties per borough and month kept by the topic stream."""
    return topic_stream.borough_month_report(run_topic_stream(spark, folder))


def stream_ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per outcome (loaded, duplicate, malformed, rejected) kept by the topic stream."""
    return topic_stream.ingest_counts_report(run_topic_stream(spark, folder))


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every message the topic stream rejected, with its place and reason."""
    return run_topic_stream(spark, folder).read("topic_quarantine")


def _stream_dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    wh = new_warehouse(spark, f"stream-{table}")
    source = _topic_stream(spark, folder)
    topic_stream.start_dimension_stream(source, wh, f"{wh.root}/_checkpoint", table).awaitTermination()
    return wh.read(table)


def stream_dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicle rows of every incident's first message, appended per micro-batch."""
    return _stream_dimension(spark, folder, "dim_vehicle")


def stream_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Crash minutes, each emitted once across batches and restarts, without state in the stream."""
    return _stream_dimension(spark, folder, "dim_date")


def stream_dim_date_bounded_state(spark: SparkSession, folder: str) -> DataFrame:
    """Crash minutes as in ``stream_dim_date``, remembering only incidents of a window of arrival days."""
    wh = new_warehouse(spark, "stream-dates-bounded")
    source = _topic_stream(spark, folder)
    topic_stream.start_bounded_dimension_stream(source, wh, f"{wh.root}/_checkpoint", "dim_date").awaitTermination()
    return wh.read("dim_date")


def stream_dim_contributing_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Factor descriptions by position, each emitted once across batches and restarts."""
    return _stream_dimension(spark, folder, "dim_contributing_factor")


# Admin user list -----------------------------------------------------------------------


def page_users(spark: SparkSession, folder: str, number: int = 2) -> DataFrame:
    """Page ``number`` (20 users) of the admin list in id order."""
    return paging.page(tables.app_users(spark, folder), "id", number)


def count_user_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Number of admin users and of twenty-row pages."""
    return paging.page_count(tables.app_users(spark, folder))
