"""Edge cases of the record rules, on small records made up for the test."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from crashstar.operators import flat, normalize, star, validate, views
from crashstar.functions.arrays import pair_by_position
from crashstar.schemas import COLLISION_RECORDS_SCHEMA, COUNT_FIELDS, RAW_FIELDS
from crashstar.sources import topic
from crashstar.operators.reports import degrees_sql


def record(**changes):
    """A complete record (made up for the test), with ``changes`` applied."""
    base = {f: "0" for f in COUNT_FIELDS}
    base.update(
        collision_id="4000001",
        crash_date="2024-03-10T00:00:00.000",
        crash_time="14:30",
        borough="BROOKLYN",
        zip_code="11201",
        latitude="40.6",
        longitude="-73.9",
        on_street_name="MAIN STREET",
        cross_street_name="FIRST AVENUE",
        off_street_name="",
        contributing_factor_vehicle_1="Unspecified",
        contributing_factor_vehicle_2="",
        contributing_factor_vehicle_3="",
        vehicle_type_code1="Sedan",
        vehicle_type_code2="",
        vehicle_type_code_3="",
    )
    base.update(changes)
    return tuple(base.get(f) for f in RAW_FIELDS) + (1, dt.datetime(2024, 3, 10, 15, 0))


def frame(spark, *recs):
    return spark.createDataFrame(list(recs), COLLISION_RECORDS_SCHEMA)


def lenient(spark, **changes):
    return validate.require_date_time(frame(spark, record(**changes))).first()


def strict(spark, **changes):
    return validate.validate_strict(frame(spark, record(**changes))).first()["reason"]


def test_valid_record_and_its_message(spark):
    row = lenient(spark)
    assert row["reason"] is None and row["crash_ts"] == dt.datetime(2024, 3, 10, 14, 30)
    assert strict(spark) is None
    msg = normalize.normalize_incidents(frame(spark, record())).first()
    assert msg["timestamp"] == "2024-03-10T14:30:00Z"
    d = star.dim_date(star.incidents_from_records(frame(spark, record()))).first()
    assert d["day_of_week"] == 1  # a Sunday


def test_unpadded_hour_in_a_daylight_saving_gap(spark):
    assert lenient(spark, crash_time="2:30")["crash_ts"] == dt.datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    "changes, strict_reason, lenient_reason",
    [
        ({"crash_date": "2024-03-10"}, "bad_date_format", None),
        ({"crash_time": "25:61"}, "bad_timestamp", "bad_timestamp"),
        ({"crash_time": "24:00"}, "bad_timestamp", "bad_timestamp"),
        ({"crash_date": "2023-02-30T00:00:00.000"}, "bad_timestamp", "bad_timestamp"),
        ({"crash_time": ""}, "bad_time_format", "missing_date_or_time"),
        ({"crash_time": "14:30\n"}, "bad_time_format", "bad_timestamp"),
        ({"crash_time": None}, "missing_field:crash_time", "missing_date_or_time"),
        ({"crash_time": "7:5"}, "bad_time_format", "bad_timestamp"),
        ({"crash_time": " 9:15"}, "bad_time_format", "bad_timestamp"),
        ({"crash_date": "03/10/2024"}, "bad_date_format", "bad_timestamp"),
        ({"borough": None}, "missing_field:borough", None),
        ({"number_of_persons_injured": "2", "number_of_motorist_injured": "2"}, None, None),
        ({"number_of_persons_injured": "3", "number_of_motorist_injured": "2"}, "injury_mismatch", None),
        ({"number_of_persons_killed": "abc"}, "not_a_number:number_of_persons_killed", None),
        ({"number_of_persons_killed": "NaN"}, "not_a_number:number_of_persons_killed", None),
        ({"number_of_cyclist_injured": "١"}, "not_a_number:number_of_cyclist_injured", None),
    ],
)
def test_strict_and_lenient_reasons(spark, changes, strict_reason, lenient_reason):
    assert strict(spark, **changes) == strict_reason
    assert lenient(spark, **changes)["reason"] == lenient_reason


def test_location_defaults(spark):
    recs = [record(collision_id=str(i), borough=b) for i, b in enumerate([None, "", " ", "brooklyn"])]
    got = [r["borough"] for r in normalize.normalize_incidents(frame(spark, *recs)).orderBy("incident_id").collect()]
    assert sorted(got) == sorted(["UNKNOWN", "UNKNOWN", " ", "brooklyn"])


@pytest.mark.parametrize("text, value", [("2.9", 2), ("2x", 2), (" 3", 3), ("-1", -1), ("", 0), (None, 0), ("n/a", None), ("99999999999", None)])
def test_lenient_counts(spark, text, value):
    msg = normalize.normalize_incidents(frame(spark, record(number_of_persons_injured=text))).first()
    assert msg["number_of_persons_injured"] == value


def test_compacted_slots_and_positions(spark):
    rec = record(
        vehicle_type_code1="",
        vehicle_type_code2="Bike",
        vehicle_type_code_3=None,
        vehicle_type_code_4="Bike",
        vehicle_type_code_5=None,
    )
    incidents = star.incidents_from_records(frame(spark, rec))
    assert incidents.first()["vehicle_types"] == ["Bike", "Bike"]
    vehicles = sorted((r["vehicle_type"], r["vehicle_position"]) for r in star.dim_vehicle(incidents).collect())
    assert vehicles == [("Bike", 1), ("Bike", 2)]


def test_incident_without_vehicles_or_factors(spark):
    rec = record(vehicle_type_code1=None, contributing_factor_vehicle_1="", contributing_factor_vehicle_2=None)
    incidents = star.incidents_from_records(frame(spark, rec))
    assert star.dim_vehicle(incidents).count() == 0
    fact = star.fact_incidents(incidents).first()
    assert fact["vehicle_id"] is None
    unknown = star.unknown_factor(spark).first()["factor_id"]
    assert fact["contributing_factor_id"] == unknown


def test_key_layout(spark):
    digest = hashlib.md5(b"factor5:Glare1:1").hexdigest()
    expected = f"{digest[:8]}-{digest[8:12]}-{digest[12:16]}-{digest[16:20]}-{digest[20:]}"
    pairs = spark.createDataFrame([("Glare", 1)], "factor_description string, factor_position int")
    assert star.factor_rows(pairs).first()["factor_id"] == expected


def test_coordinates_and_flat_numbers(spark):
    recs = [
        record(collision_id="1", latitude="40.1234565"),
        record(collision_id="2", latitude="1234.5"),
        record(collision_id="3", number_of_persons_killed="abc"),
        record(collision_id="4", number_of_persons_injured="١"),
        record(collision_id="5", number_of_persons_injured="2.0"),
        record(collision_id="6", borough="B" * 51),
    ]
    reasons = {r["collision_id"]: r["reason"] for r in flat.check_column_limits(frame(spark, *recs)).collect()}
    assert reasons == {
        "1": None,
        "2": "out_of_range:latitude",
        "3": "bad_number",
        "4": None,
        "5": "bad_number",
        "6": "too_long:borough",
    }
    rows, _ = flat.traffic_incidents(frame(spark, *recs))
    by_id = {r["id"]: r for r in rows.collect()}
    assert by_id[1]["latitude"] == Decimal("40.123457")
    assert by_id[4]["injured_persons"] == 1


def test_poison_messages(spark):
    # Message bytes made up for the test: one good object and several poison values.
    good = '{"incident_id": "a", "crash_date": "2024-01-01T00:00:00.000", "crash_time": "7:05", "number_of_persons_injured": 2, "number_of_persons_killed": "1", "vehicle_types": ["Sedan"]}'
    values = [good, "{oops", "", "null", "[]", "﻿" + good, good[:40]]
    df = spark.createDataFrame([(i, 0, v.encode("utf-8")) for i, v in enumerate(values)], "offset long, partition int, value binary")
    out = {r["offset"]: r for r in topic.decode_incidents(df).collect()}
    assert out[0]["reason"] is None and out[0]["number_of_persons_injured"] == 2
    assert out[0]["number_of_persons_killed"] is None  # a quoted number is not an integer
    assert all(out[i]["reason"] == "malformed_json" for i in range(1, len(values)))


def test_encode_then_decode_round_trip(spark):
    incidents = normalize.normalize_incidents(frame(spark, record(), record(collision_id="7", zip_code="")))
    encoded = topic.encode_incidents(incidents, keep=("incident_id",))
    messages = encoded.selectExpr("incident_id AS `offset`", "0 AS `partition`", "CAST(value AS BINARY) AS value")
    decoded = topic.decode_incidents(messages, keep=("offset",)).drop("offset", "reason")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, incidents.collect()))


def test_top_streets_null_totals_first_and_ties_by_name(spark):
    fact = spark.createDataFrame(
        [(f"i{i}", f"l{i}", inj) for i, inj in enumerate([None, 5, 5, 7])],
        "incident_id string, location_id string, number_of_persons_injured int",
    )
    locs = spark.createDataFrame(
        [("l0", "Z ST"), ("l1", "B ST"), ("l2", "A ST"), ("l3", "C ST")], "location_id string, on_street_name string"
    )
    got = [tuple(r) for r in views.top_streets_by_injuries(fact, locs, k=3).collect()]
    assert got == [("Z ST", None), ("C ST", 7), ("A ST", 5)]


def test_pairs_follow_the_shorter_list(spark):
    df = spark.createDataFrame([("i", ["Sedan", "Bus", "Van"], ["Glare", "Unspecified"])], "incident_id string, vehicle_types array<string>, contributing_factors array<string>")
    got = [tuple(r) for r in pair_by_position(df, "vehicle_types", "contributing_factors", "vehicle_type", "factor_description", "incident_id").collect()]
    assert got == [("i", 1, "Sedan", "Glare"), ("i", 2, "Bus", "Unspecified")]


def test_degrees_keep_their_cell_and_limit(spark):
    corners = {"-74.001": "-74.01", "40.70": "40.70", "+007": "7.00", "-0.00" + "0" * 40 + "1": "-0.01", "90.0000001": None, "1.": None, ".5": None, "4 ": None}
    frame = spark.createDataFrame([(c,) for c in corners], "c string")
    found = frame.selectExpr("c", f"CAST(CAST(floor({degrees_sql('c', 90)}, 2) AS DECIMAL(5,2)) AS STRING) AS corner").collect()
    assert dict(map(tuple, found)) == corners
