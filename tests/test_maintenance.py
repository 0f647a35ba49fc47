"""Jobs that change a loaded warehouse, run twice and through crashes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashstar import jobs
from crashstar.operators import quality, star
from crashstar.plans import boroughs, loading, names, scheduled
from crashstar.plans.warehouse import Warehouse
from crashstar.sources import tables
from tests.helpers import STAR, assert_keys_unique, landed_records, rows, snapshot


def crash(*_, **__):
    raise RuntimeError("simulated crash")


@pytest.fixture()
def loaded(spark, small, scratch):
    """(warehouse, records): loaded in increments, so that its tables lie in several files."""
    records = tables.collision_records(spark, small)
    wh = Warehouse(spark, f"{scratch}/wh")
    loading.load_increments(wh, records, 144 * 60)
    return wh, records


def test_replace_is_all_or_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    progress = spark.range(3).selectExpr("id AS increment", "id AS first_poll", "id AS last_poll", "TIMESTAMP_NTZ '2024-01-01' AS loaded_at")
    pages = spark.range(3).selectExpr("id AS page_id", "DATE '2024-01-01' AS quarter_start")
    wh.append_new("load_progress", progress)
    wh.append_new("processed_pages", pages)
    broken = progress.withColumn("increment", F.raise_error(F.lit("full disk")).cast("long"))
    with pytest.raises(Exception, match="full disk"):
        wh.replace({"processed_pages": pages.limit(0), "load_progress": broken})
    assert (wh.read("processed_pages").count(), wh.read("load_progress").count()) == (3, 3)
    wh.replace({"processed_pages": wh.read("processed_pages").where("page_id > 0"), "load_progress": progress.limit(0)})
    assert (wh.read("processed_pages").count(), wh.read("load_progress").count()) == (2, 0)
    wh.replace({"processed_pages": wh.read("processed_pages").where("page_id > 1")})
    assert (Warehouse(spark, wh.root).read("processed_pages").count(), wh.read("load_progress").count()) == (1, 0)


def test_filled_boroughs_keep_totals(loaded, monkeypatch):
    wh, _ = loaded

    def view():
        return loading.compute_views(wh)["mv_incidents_by_borough_month"]

    total = view().agg(F.sum("total_injured"), F.sum("total_killed")).first()
    before = wh.fact().count()
    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "replace", crash)
        with pytest.raises(RuntimeError):
            boroughs.fill_missing_boroughs(wh)
    filled = boroughs.fill_missing_boroughs(wh)
    assert filled.count() > 0 and wh.fact().count() == before
    placed = wh.fact().join(filled.select("incident_id", "borough"), "incident_id").join(wh.read("dim_location").drop("borough"), "location_id")
    assert placed.count() == filled.count()
    assert view().agg(F.sum("total_injured"), F.sum("total_killed")).first() == total
    assert rows(wh.read_derived("mv_incidents_by_borough_month")) == rows(view())
    assert boroughs.fill_missing_boroughs(wh).count() == 0


def test_conformed_names_replace_their_spellings(loaded, monkeypatch):
    wh, records = loaded
    incidents = star.incidents_from_records(records)
    n, people = wh.fact().count(), wh.fact().agg(F.sum("number_of_persons_injured")).first()
    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "replace", crash)
        with pytest.raises(RuntimeError):
            names.conform_warehouse(wh, incidents)
    found = {(r.attribute, r.spelling): r for r in names.conform_warehouse(wh, incidents).collect()}
    assert any(r.spelling != r.conformed for r in found.values())
    for attribute, times in {"borough": 1, "street": 3}.items():
        assert sum(r.occurrences for (a, _), r in found.items() if a == attribute) == times * n
    assert (wh.fact().count(), wh.fact().agg(F.sum("number_of_persons_injured")).first()) == (n, people)
    # Every incident has the names that its own text maps to, under keys made from them.
    conformed = incidents.select("incident_id", "borough", "on_street_name", F.expr("coalesce(get(contributing_factors, 0), 'UNKNOWN')").alias("factor"))
    want = {
        (r.incident_id, found["borough", r.borough].conformed, found["street", r.on_street_name].conformed, found.get(("factor", r.factor), (r.factor,) * 3)[2])
        for r in conformed.collect()
    }
    d = wh.dims()
    factors = d["dim_contributing_factor"].withColumnRenamed("factor_id", "contributing_factor_id")
    placed = wh.fact().join(d["dim_location"], "location_id").join(factors, "contributing_factor_id")
    assert set(rows(placed.select("incident_id", "borough", "on_street_name", "factor_description"))) == want
    assert rows(d["dim_location"]) == rows(star.dim_location(d["dim_location"]).select(*d["dim_location"].columns))
    assert quality.find_orphans(wh.fact(), d["dim_date"], d["dim_location"], d["dim_vehicle"], d["dim_contributing_factor"]).isEmpty()
    assert_keys_unique(wh)
    path = wh.path("fact_incidents")
    names.conform_warehouse(wh, incidents)
    assert wh.path("fact_incidents") == path


def test_conforming_reuses_the_loaded_incidents(spark, scratch, monkeypatch):
    landed_records(spark).write.parquet(f"{scratch}/collision_records.parquet")
    original, calls = star.incidents_from_records, []
    monkeypatch.setattr(star, "incidents_from_records", lambda *a: calls.append(a) or original(*a))
    names_found = jobs.conform_warehouse(spark, scratch).where("attribute = 'vehicle_type'")
    assert {(r.spelling, r.conformed, r.occurrences) for r in names_found.collect()} == {("SEDAN", "Sedan", 14), ("Sedan", "Sedan", 26)}
    assert len(calls) == 1


def test_names_differing_in_accents_stay_apart(spark):
    spelled = [("a\u0301 b", 2), ("\u00c1\t B ", 3), ("\u00e1  b", 1), ("a b", 9), ("", 1), (" \n", 1), ("unknown", 1), ("x", 1), ("X", 1)]
    frame = spark.createDataFrame([("street", s, n) for s, n in spelled], "attribute string, spelling string, occurrences long")
    got = {r.spelling: r.conformed for r in names.conformed_names(frame).collect()}
    # "\u00c1 B" and "\u00e1 b" both occur three times; the lower one by code point wins.
    assert [got[s] for s, _ in spelled] == ["\u00c1 B"] * 3 + ["a b", "UNKNOWN", "UNKNOWN", "UNKNOWN", "X", "X"]


def test_scheduled_runs_equal_one_load(spark, small, scratch, monkeypatch):
    pages = tables.feed_pages(spark, small)
    at_once = Warehouse(spark, f"{scratch}/at-once")
    loading.load_feed_pages(at_once, pages)
    names = [*STAR, "feed_quarantine", "failed_pages"]
    original = Warehouse.append_new

    def failing(self, name, *args, **kwargs):
        if name in ("fact_incidents", "load_log") and name not in crashed:
            crashed.add(name)
            crash()
        return original(self, name, *args, **kwargs)

    crashed = set()
    monkeypatch.setattr(Warehouse, "append_new", failing)
    for _ in range(2):
        with pytest.raises(RuntimeError):
            jobs.scheduled_feed_load(spark, small, f"{scratch}/lasting")
    log = rows(jobs.scheduled_feed_load(spark, small, f"{scratch}/lasting"))
    lasting = Warehouse(spark, f"{scratch}/lasting")
    assert snapshot(lasting, names) == snapshot(at_once, names)
    assert log == rows(jobs.scheduled_feed_load(spark, small)) == rows(jobs.scheduled_feed_load(spark, small, lasting.root))
    assert sum(r[1] for r in log) == pages.count()
    assert rows(lasting.read_derived("mv_top_streets_by_injuries")) == rows(loading.compute_views(at_once)["mv_top_streets_by_injuries"])
    assert len(scheduled.quarters(pages)) == len(log)


def test_tables_are_compressed_beyond_the_default(spark, small):
    wh = jobs.load_warehouse(spark, small)
    assert all(file.endswith(".zstd.parquet") for name in ("fact_incidents", "dim_vehicle") for file in wh.read(name).inputFiles())
