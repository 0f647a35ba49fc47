"""Publishing feed pages to the incident topic as they land.

Every accepted record becomes one message, exactly once. A batch's messages are
frozen beside the stream's checkpoint with the places they will have in the topic.
If the driver dies while they are being written, the repeated batch finds the same
messages and writes only those whose place is still empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashstar.operators.normalize import NORMALIZE_INCIDENTS_SQL, normalize
from crashstar.plans.loading import feed_records
from crashstar.plans.warehouse import Warehouse
from crashstar.schemas import FEED_PAGES_SCHEMA, INCIDENT_FIELDS, TOPIC_SCHEMA
from crashstar.sources.feed import READ_FEED_PAGES_SQL, failed_feed_pages
from crashstar.sources.topic import claim_publish, decode_incidents, encode_incidents, placed_messages

PLACE = ["page_id", "position"]
_HEADERS = "headers array<struct<key: string, value: binary>>"


def read_page_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed pages as a stream."""
    reader = spark.readStream.schema(FEED_PAGES_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_feed_to_topic(pages: DataFrame, warehouse: Warehouse, target: str, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Publish the accepted records of ``pages`` to the landed topic at ``target``.

    Failed pages and rejected records go to the warehouse's tables for them.
    Without ``interval`` the stream ends once it has caught up.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, frozen = warehouse.spark, f"{checkpoint.rstrip('/')}-messages/{batch_id:012d}"
        warehouse.append_new("failed_pages", failed_feed_pages(batch))
        records, path = warehouse.stage(feed_records(batch), "page-records")
        warehouse.append_new("feed_quarantine", records.where("reason IS NOT NULL"))
        again = warehouse.frozen(frozen)
        accepted = normalize(records.where("reason IS NULL").drop("reason"), keep=PLACE)
        publish = 0 if again else claim_publish(spark, target)
        messages = warehouse.stage_once(placed_messages(encode_incidents(accepted, keep=PLACE), publish, keep=PLACE), frozen)
        if again:
            first = messages.agg(F.min("offset")).first()[0]
            written = spark.read.schema(TOPIC_SCHEMA).parquet(target).where(F.col("offset") >= F.lit(first)) if _has_files(warehouse, target) else None
            messages = messages if written is None else messages.join(written.select("partition", "offset"), ["partition", "offset"], "left_anti")
        messages.write.mode("append").parquet(target)
        warehouse.release(path)

    writer = pages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()


def _has_files(warehouse: Warehouse, target: str) -> bool:
    fs, pattern = warehouse._fs(f"{target}/part-*")
    return bool(fs.globStatus(pattern))


def published_records(spark: SparkSession, target: str) -> DataFrame:
    """Every message of the landed topic with the page and position of its record, its place and its 22 fields."""
    schema = f"value binary, partition int, offset long, {_HEADERS}"
    traced = spark.read.schema(schema).parquet(target).selectExpr(
        "*", *[f"CAST(CAST(headers[{i}].value AS STRING) AS {kind}) AS {c}" for i, (c, kind) in enumerate(zip(PLACE, ("BIGINT", "INT")))]
    )
    decoded = decode_incidents(traced, keep=[*PLACE, "partition", "offset"])
    return decoded.select(*PLACE, "partition", "offset", *INCIDENT_FIELDS)


# Reference SQL (DuckDB): the published records without their places in the topic.

PUBLISHED_RECORDS_SQL = NORMALIZE_INCIDENTS_SQL.replace("FROM collision_records", f"FROM ({READ_FEED_PAGES_SQL})")
