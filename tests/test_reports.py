"""Reports on small rows, odd ones included, that the tests make up."""

import itertools
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from crashstar import jobs
from crashstar.operators import reports
from crashstar.sources import feed


def brute_force_secondary(crashes):
    found = set()
    for i, minute, lat, lon in crashes:
        near = [
            (minute - m, j)
            for j, m, y, x in crashes
            if 1 <= minute - m <= 120 and abs(lat - y) <= Decimal("0.01") and abs(lon - x) <= Decimal("0.01")
        ]
        if near:
            found.add((i, min(near)[1], min(near)[0], len(near)))
    return found


def test_secondary_crashes_equal_brute_force(spark):
    draw = random.Random(5)
    # Steps of 0.005 degrees and 30 minutes put many pairs exactly on the limits, on both sides of zero.
    crashes = [
        (f"i{n:03d}", draw.randrange(-10, 10) * 30 + draw.choice([0, 0, 1]), Decimal(draw.randrange(-6, 7) * 5) / 1000, Decimal(draw.randrange(-6, 7) * 5) / 1000)
        for n in range(300)
    ]
    crashes.append(("edge", 5000, Decimal("40.70000000000000000000001"), Decimal(-74)))
    crashes.append(("beyond", 5001, Decimal("40.71000000000000000000002"), Decimal(-74)))
    crashes.append(("within", 5002, Decimal("40.71000000000000000000001"), Decimal("-74.01")))
    placed = spark.createDataFrame(crashes, "incident_id string, minute long, latitude decimal(30,25), longitude decimal(30,25)")
    got = {tuple(r) for r in reports.secondary_crashes(placed).collect()}
    assert got == brute_force_secondary(crashes) and len(got) > 100


def test_crashes_are_copied_to_few_cells(spark):
    points = spark.range(500).selectExpr(
        "id * 7 AS minute", "CAST(id * 0.003 AS DECIMAL(30,25)) AS latitude", "CAST(-id * 0.007 AS DECIMAL(30,25)) AS longitude", "1L AS n", "CAST(id AS STRING) AS id"
    )
    later, earlier = reports.meeting_points(points)
    assert later.count() <= 2 * 500 and earlier.count() <= 4 * 500


def test_dashboard_groupings_add_up(spark, small):
    totals = jobs.dashboard_totals(spark, small).groupBy("grouped_by").agg(F.sum("incidents").alias("n")).collect()
    names = ["crash_month", "borough", "vehicle_type", "factor_description"]
    assert {r.grouped_by for r in totals} == {",".join(c) for k in range(5) for c in itertools.combinations(names, k)}
    assert len({r.n for r in totals}) == 1


def test_schema_drift_counts_each_kind_once_per_record(spark):
    body = """[{"borough": "x", "borough": "y", "borough": 1, "borough": {"borough": null, "deep": 1, "deep": 2}},
               {"borough": null, "new\\u0041": [{"inner": 1}], "n": 1e400, "t": true, "i": -12}, {}, 5, null, "{\\"text\\": 1}", [{"list": 1}]]"""
    long_number = "9" * 900
    pages = [(1, 1, 200, body), (2, 2, 200, json.dumps([{"borough": "z"}])), (3, 3, 500, body), (4, 4, 200, '[{"cut": 1}'), (5, 5, 200, "[]"), (6, 6, 200, f'[{{"i": {long_number}}}]'), (7, 7, 200, None)]
    frame = spark.createDataFrame(pages, "page_id long, poll_id long, status int, body string")
    landed = frame.withColumn("requested_at", F.expr("TIMESTAMP_NTZ '2024-01-01' + make_interval(0, 0, 0, CAST(page_id AS INT))"))
    got = {(r.field, r.kind): (r.expected, r.records, r.first_seen.day, r.last_seen.day) for r in feed.feed_schema_drift(landed).collect()}
    assert got == {
        ("borough", "string"): (True, 2, 2, 3), ("borough", "number"): (False, 1, 2, 2), ("borough", "object"): (False, 1, 2, 2),
        ("borough", "null"): (False, 1, 2, 2), ("newA", "array"): (False, 1, 2, 2), ("n", "number"): (False, 1, 2, 2),
        ("t", "boolean"): (False, 1, 2, 2), ("i", "number"): (False, 2, 2, 7),
    }
