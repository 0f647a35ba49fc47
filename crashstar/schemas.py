"""Column lists and schemas shared by every job.

The feed delivers each collision as a sparse record of 28 text fields. The
landed table keeps them as nullable strings (null = key absent) followed by the
poll slot and landing time. Everything downstream uses explicit schemas; nothing
is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eight casualty counts, in the order the landed table stores them.
COUNT_FIELDS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
]

# Factor and vehicle slots. Note the feed's own spelling: code1, code2, code_3...
FACTOR_SLOTS = [f"contributing_factor_vehicle_{i}" for i in range(1, 6)]
VEHICLE_SLOTS = [
    "vehicle_type_code1",
    "vehicle_type_code2",
    "vehicle_type_code_3",
    "vehicle_type_code_4",
    "vehicle_type_code_5",
]

# The 28 raw fields in the column order of the landed collision table.
RAW_FIELDS = [
    "collision_id",
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "on_street_name",
    "cross_street_name",
    "off_street_name",
    *COUNT_FIELDS,
    *FACTOR_SLOTS,
    *VEHICLE_SLOTS,
]

# The 28 raw fields in the order the feed documents them. A record without a
# collision id is keyed on all of them, in exactly this order.
FEED_FIELD_ORDER = [
    "collision_id",
    "crash_date",
    "crash_time",
    "borough",
    "zip_code",
    "latitude",
    "longitude",
    "on_street_name",
    "off_street_name",
    "cross_street_name",
    "number_of_persons_injured",
    "number_of_pedestrians_injured",
    "number_of_cyclist_injured",
    "number_of_motorist_injured",
    "number_of_persons_killed",
    "number_of_pedestrians_killed",
    "number_of_cyclist_killed",
    "number_of_motorist_killed",
    *VEHICLE_SLOTS,
    *FACTOR_SLOTS,
]

# Fields the strict validator requires, in the order it reports the first one
# missing.
REQUIRED_FIELDS = [
    "crash_date",
    "crash_time",
    "borough",
    "on_street_name",
    "off_street_name",
    "cross_street_name",
    *COUNT_FIELDS,
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "contributing_factor_vehicle_3",
    "collision_id",
    "vehicle_type_code1",
    "vehicle_type_code2",
    "vehicle_type_code_3",
]

RAW_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RAW_FIELDS])

COLLISION_RECORDS_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("poll_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Counts in the order of the canonical incident message.
MESSAGE_COUNT_FIELDS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
]

LOCATION_FIELDS = ["borough", "zip_code", "on_street_name", "cross_street_name", "off_street_name"]

# The canonical 22-field incident message that the normaliser publishes.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("crash_date", T.StringType()),
        T.StructField("crash_time", T.StringType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("on_street_name", T.StringType()),
        T.StructField("off_street_name", T.StringType()),
        T.StructField("cross_street_name", T.StringType()),
        T.StructField("vehicle_type_id", T.StringType()),
        T.StructField("vehicle_types", T.ArrayType(T.StringType())),
        T.StructField("cont_factors_id", T.StringType()),
        T.StructField("contributing_factors", T.ArrayType(T.StringType())),
    ]
    + [T.StructField(c, T.IntegerType()) for c in MESSAGE_COUNT_FIELDS]
)
INCIDENT_FIELDS = INCIDENT_SCHEMA.fieldNames()

# Kafka-shaped topic rows, as a Kafka source (or a landed copy of one) gives them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

FEED_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("poll_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

APP_USERS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
    ]
)

# Warehouse tables ------------------------------------------------------------

FACT_COUNT_FIELDS = [
    "number_of_persons_injured",
    "number_of_persons_killed",
    "number_of_motorist_injured",
    "number_of_motorist_killed",
    "number_of_cyclist_injured",
    "number_of_cyclist_killed",
    "number_of_pedestrians_injured",
    "number_of_pedestrians_killed",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("incident_id", T.StringType()),
        T.StructField("date_id", T.TimestampNTZType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("contributing_factor_id", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in FACT_COUNT_FIELDS]
    + [T.StructField("number_of_incidents", T.IntegerType())]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.TimestampNTZType()),
        T.StructField("crash_date", T.DateType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

DIM_LOCATION_SCHEMA = T.StructType(
    [T.StructField("location_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in LOCATION_FIELDS]
)

DIM_VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("vehicle_position", T.IntegerType()),
        T.StructField("incident_id", T.StringType()),
    ]
)

DIM_FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("factor_id", T.StringType()),
        T.StructField("factor_description", T.StringType()),
        T.StructField("factor_position", T.IntegerType()),
    ]
)

TRAFFIC_INCIDENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("incident_timestamp", T.TimestampNTZType()),
        T.StructField("borough", T.StringType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("street_name", T.StringType()),
        T.StructField("injured_persons", T.IntegerType()),
        T.StructField("killed_persons", T.IntegerType()),
        T.StructField("vehicle_type", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

FLAT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("crash_date", T.StringType()),
        T.StructField("crash_time", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("street_name", T.StringType()),
        T.StructField("injured_persons", T.IntegerType()),
        T.StructField("killed_persons", T.IntegerType()),
        T.StructField("vehicle_type", T.StringType()),
    ]
)


def with_reason(schema: T.StructType) -> T.StructType:
    """Append the nullable ``reason`` column that quarantine tables carry."""
    return T.StructType(schema.fields + [T.StructField("reason", T.StringType())])
