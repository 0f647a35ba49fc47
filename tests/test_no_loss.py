"""Rows that earlier loads, crashes or odd input must not lose. All records here are made up."""

import json
import tempfile

import pytest

from crashstar.functions.parsing import message_timestamp_sql
from crashstar.plans import loading
from crashstar.plans.warehouse import Warehouse
from crashstar.schemas import COLLISION_RECORDS_SCHEMA, RAW_FIELDS
from crashstar.sources import feed, topic


def messages(spark, values, first_offset=0):
    rows = ", ".join(
        f"(CAST(NULL AS BINARY), CAST('{v}' AS BINARY), 'collision_events', 0, {first_offset + i}L, TIMESTAMP_NTZ'2024-05-01 00:00:00', 0)"
        for i, v in enumerate(values)
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t(key, value, topic, partition, offset, timestamp, timestamp_type)")


def incident(number, day="2024-03-01"):
    found = {"crash_date": day, "crash_time": "7:05", "borough": "QUEENS", "on_street_name": "A", "number_of_persons_injured": 1}
    return json.dumps(found | ({"incident_id": str(number)} if number is not None else {}))


def test_later_rejects_of_a_known_poll_are_kept(spark, scratch):
    def rejects(*ids):
        rows = [tuple(i if f == "collision_id" else None for f in RAW_FIELDS) + (7, None) for i in ids]
        order = [*RAW_FIELDS, "poll_id", "fetched_at"]
        kinds = {f.name: f.dataType.simpleString() for f in COLLISION_RECORDS_SCHEMA}
        return spark.createDataFrame(rows, ", ".join(f"{c} {kinds[c]}" for c in order))

    warehouse = Warehouse(spark, f"{scratch}/wh")
    for batch in (["1"], ["2", "2"], ["2", "2"]):
        loading.load_collision_records(warehouse, rejects(*batch))
    assert sorted(r.collision_id for r in warehouse.read("quarantine").collect()) == ["1", "2", "2"]


def test_message_without_id_is_quarantined(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    loading.load_topic(warehouse, messages(spark, [incident(1), incident(None)]))
    assert [r.reason for r in warehouse.read("topic_quarantine").collect()] == [loading.MISSING_ID]
    assert warehouse.fact().count() == 1


@pytest.mark.parametrize("tail", ['{"b":2}', " junk }", '"}'])
def test_text_after_the_one_value_is_malformed(spark, tail):
    assert [r.reason for r in topic.decode_incidents(messages(spark, [incident(1), incident(1) + tail])).orderBy("offset").collect()] == [None, topic.MALFORMED]
    pages = spark.createDataFrame([(1, 1, 200, '[{"a":"b"}]'), (2, 1, 200, '[{"a":"b"}]' + tail.replace("}", "]"))], "page_id long, poll_id long, status int, body string")
    assert [r.page_id for r in feed.failed_feed_pages(pages).collect()] == [2]


def test_crash_time_does_not_follow_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT '2024-03-10' AS crash_date, TIMESTAMP_NTZ'2024-03-10 02:30:00' AS crash_ts").selectExpr(f"{message_timestamp_sql()} AS t").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.t == "2024-03-10T02:30:00Z"


def test_text_of_an_object_is_not_a_record(spark):
    # Made up for the test: a record, a string that holds a record's text, and a number.
    body = r'''[{"borough":"BRONX"}, "{\"borough\":\"QUEENS\"}", 3]'''
    pages = spark.createDataFrame([(1, 1, 200, body)], "page_id long, poll_id long, status int, body string")
    assert [(r.position, r.borough) for r in feed.read_feed_pages(pages).orderBy("position").collect()] == [(1, "BRONX"), (2, None), (3, None)]
