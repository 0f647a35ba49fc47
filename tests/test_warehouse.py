"""Laws of the warehouse loads: keyed, idempotent, complete and crash-repairable."""

import pytest

from crashstar import jobs
from crashstar.operators import quality, star, validate
from crashstar.plans import loading, warehouse
from crashstar.plans.warehouse import Warehouse
from crashstar.sources import tables
from tests.helpers import assert_keys_unique, landed_records, rows, snapshot
from tests.test_plans import plan_text


@pytest.fixture(params=["small", "odd"])
def folder(request, small, odd):
    return small if request.param == "small" else odd


def test_batch_load_laws(spark, folder):
    records = tables.collision_records(spark, folder)
    wh = jobs.new_warehouse(spark, "laws")
    loading.load_collision_records(wh, records)
    first = snapshot(wh, ["fact_incidents", "dim_date", "dim_location", "dim_vehicle", "dim_contributing_factor", "quarantine"])

    assert_keys_unique(wh)
    # Accepted plus quarantined equals the input.
    accepted = validate.require_date_time(records).where("reason IS NULL").count()
    assert accepted + wh.read("quarantine").count() == records.count()
    # Every non-null fact key resolves.
    d = wh.dims()
    orphans = quality.find_orphans(wh.fact(), d["dim_date"], d["dim_location"], d["dim_vehicle"], d["dim_contributing_factor"])
    assert orphans.count() == 0
    # The fact is exactly the builder's output.
    assert rows(wh.fact()) == rows(star.fact_incidents(star.incidents_from_records(records)))

    # Loading the same input again changes nothing.
    loading.load_collision_records(wh, records)
    assert snapshot(wh, list(first)) == first


def test_incremental_with_stop_and_crash_equals_batch(spark, small, monkeypatch):
    records = tables.collision_records(spark, small)
    batch = jobs.new_warehouse(spark, "batch")
    loading.load_collision_records(batch, records)

    wh = jobs.new_warehouse(spark, "increments")
    slots = 144 * 30
    assert loading.load_increments(wh, records, slots, max_increments=2) == 2

    # Crash inside the next increment: dimensions are written, the fact is not.
    original = Warehouse.append_new

    def failing(self, name, batch_df, key=None, returning=False):
        if name == "fact_incidents":
            raise RuntimeError("simulated crash before the fact write")
        return original(self, name, batch_df, key, returning)

    monkeypatch.setattr(Warehouse, "append_new", failing)
    with pytest.raises(RuntimeError):
        loading.load_increments(wh, records, slots, max_increments=1)
    monkeypatch.setattr(Warehouse, "append_new", original)

    # Resume: the crashed increment is re-run, then the rest.
    loading.load_increments(wh, records, slots)
    names = ["fact_incidents", "dim_date", "dim_location", "dim_vehicle", "dim_contributing_factor", "quarantine"]
    assert snapshot(wh, names) == snapshot(batch, names)
    assert_keys_unique(wh)


def test_feed_load_is_idempotent(spark, folder):
    pages = tables.feed_pages(spark, folder)
    wh = jobs.new_warehouse(spark, "feed")
    loading.load_feed_pages(wh, pages)
    names = ["fact_incidents", "dim_date", "dim_location", "dim_vehicle", "dim_contributing_factor", "feed_quarantine", "failed_pages"]
    first = snapshot(wh, names)
    loading.load_feed_pages(wh, pages)
    assert snapshot(wh, names) == first
    assert_keys_unique(wh)
    from crashstar.sources import feed

    records = feed.read_feed_pages(pages).count()
    accepted = loading.feed_records(pages).where("reason IS NULL").count()
    assert accepted + wh.read("feed_quarantine").count() == records
    assert wh.read("failed_pages").count() + pages.where("status = 200").count() - pages.where(
        "status = 200"
    ).join(wh.read("failed_pages").select("page_id"), "page_id").count() == pages.count()


def test_topic_backfill_is_idempotent(spark, folder):
    messages = tables.incident_topic(spark, folder)
    wh = jobs.new_warehouse(spark, "topic")
    loading.load_topic(wh, messages)
    names = ["fact_incidents", "dim_date", "dim_location", "dim_vehicle", "dim_contributing_factor", "topic_quarantine"]
    first = snapshot(wh, names)
    loading.load_topic(wh, messages)
    assert snapshot(wh, names) == first
    assert_keys_unique(wh)


def test_scheduled_runs_resume_on_a_lasting_warehouse(spark, small, scratch):
    root = f"{scratch}/lasting"
    first = jobs.load_next_increments(spark, small, root, max_increments=1).count()
    loaded = jobs.load_next_increments(spark, small, root)
    assert 0 < first < loaded.count()
    assert rows(loaded) == rows(jobs.batch_load_warehouse(spark, small))


def test_strict_load_is_part_of_the_lenient_one(spark, small):
    strict = jobs.load_warehouse(spark, small, "strict")
    lenient_ids = jobs.batch_load_warehouse(spark, small).select("incident_id")
    assert strict.fact().join(lenient_ids, "incident_id", "left_anti").isEmpty()
    expected = jobs.validate_strict(spark, small).where("reason IS NOT NULL").select("reason")
    assert rows(strict.read("quarantine").select("reason")) == rows(expected)


def test_flat_table_reload_adds_nothing(spark, small, scratch):
    wh = jobs.new_warehouse(spark, "flat", f"{scratch}/flat")
    records = tables.collision_records(spark, small)
    loading.load_traffic_incidents(wh, records)
    before = wh.read("traffic_incidents").count(), wh.read("traffic_quarantine").count()
    loading.load_traffic_incidents(wh, records)
    assert before == (wh.read("traffic_incidents").count(), wh.read("traffic_quarantine").count())
    assert before[0] > 0


def test_every_feed_record_is_published_or_quarantined(spark, small):
    published = jobs.feed_to_topic(spark, small).select("page_id", "position")
    rejected = loading.feed_records(tables.feed_pages(spark, small)).where("reason IS NOT NULL").select("page_id", "position")
    assert rows(published) + rows(rejected) == rows(jobs.read_feed_pages(spark, small).select("page_id", "position"))


def test_refreshed_views_follow_the_warehouse(spark, small, scratch):
    root = f"{scratch}/views"
    jobs.load_next_increments(spark, small, root, max_increments=1)
    wh = jobs.new_warehouse(spark, "views", root)
    loading.refresh_views(wh)
    jobs.load_next_increments(spark, small, root)
    refreshed = loading.refresh_views(wh)
    expected = loading.compute_views(jobs.load_warehouse(spark, small))
    for name, view in refreshed.items():
        assert rows(view) == rows(expected[name]), name


def test_large_batches_are_not_sent_to_every_worker(spark, small, monkeypatch):
    records = tables.collision_records(spark, small)
    batch = jobs.new_warehouse(spark, "batch")
    loading.load_collision_records(batch, records)
    monkeypatch.setattr(warehouse, "SMALL_BATCH", 10)
    wh, joined = jobs.new_warehouse(spark, "large"), []
    original = Warehouse.stage

    def noted(self, df, label):
        if label.startswith("held-"):
            joined.append(plan_text(df))
        return original(self, df, label)

    monkeypatch.setattr(Warehouse, "stage", noted)
    loading.load_increments(wh, records, 144 * 120)
    assert joined and all("SortMergeJoin" in p and "BroadcastHashJoin" not in p for p in joined)
    assert snapshot(wh) == snapshot(batch)


def test_many_known_keys_are_not_sent_to_every_worker(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "SMALL_BATCH", 10)
    wh = jobs.new_warehouse(spark, "known")
    loading.load_collision_records(wh, landed_records(spark))
    with wh._sized_for(wh.fact()):
        left = wh.new_incidents(wh.fact())
    assert "BroadcastHashJoin" not in plan_text(left) and left.isEmpty()


def test_large_dimensions_are_not_sent_to_every_worker(spark, monkeypatch):
    wh = jobs.new_warehouse(spark, "dimensions")
    loading.load_collision_records(wh, landed_records(spark))
    monkeypatch.setattr(loading, "SMALL_BATCH", 10)
    view = loading.compute_views(wh)["mv_incidents_by_borough_month"]
    assert "BroadcastHashJoin" not in plan_text(view)


def test_repeated_append_compares_only_keys(spark, monkeypatch):
    fact = star.fact_incidents(star.incidents_from_records(landed_records(spark)))
    wh, staged = jobs.new_warehouse(spark, "repeated"), []
    assert wh.append_first("fact_incidents", fact.unionAll(fact), ["date_id"]).count() == fact.count()
    original = Warehouse.stage

    def noted(self, df, label):
        staged.append(df.columns if "Aggregate" in plan_text(df) else [])
        return original(self, df, label)

    monkeypatch.setattr(Warehouse, "stage", noted)
    assert wh.append_first("fact_incidents", fact, ["date_id"]).isEmpty()
    assert all(columns in ([], ["incident_id"]) for columns in staged)
