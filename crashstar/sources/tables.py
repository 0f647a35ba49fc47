"""Reading the landed input tables.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder.
Reads use explicit schemas, so a scan never infers types and Catalyst can prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashstar.schemas import APP_USERS_SCHEMA, COLLISION_RECORDS_SCHEMA, FEED_PAGES_SCHEMA, TOPIC_SCHEMA

SCHEMAS = {
    "collision_records": COLLISION_RECORDS_SCHEMA,
    "feed_pages": FEED_PAGES_SCHEMA,
    "incident_topic": TOPIC_SCHEMA,
    "app_users": APP_USERS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Landed table ``name`` as the path of a file stream, be the table one file or a folder of files.

    A stream takes a single file only if a pattern finds it, so this is a pattern that fits just the table.
    """
    return f"{table_path(folder, name)[:-1]}[t]"


# Columns whose hash spreads each table's rows evenly. For landed records the
# poll and landing time are included, so a collision re-polled many times (a
# hot id) still lands in many partitions.
SPREAD_KEYS = {
    "collision_records": ["collision_id", "poll_id", "fetched_at"],
    "feed_pages": ["page_id"],
    "incident_topic": ["partition", "offset"],
    "app_users": ["id"],
}


def read_table(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema.

    ``partitions`` spreads the rows evenly over so many partitions, for files
    whose few row groups would leave most cores idle; by default the scan stays
    as the files give it.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(folder, name))
    return df.repartition(partitions, *SPREAD_KEYS[name]) if partitions else df


def collision_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "collision_records")


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")


def incident_topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "incident_topic")


def app_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_users")
