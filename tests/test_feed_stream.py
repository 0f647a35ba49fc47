"""Publishing pages as a stream: every accepted record once, at a place of its own."""

import pytest
from pyspark.sql import functions as F

from crashstar import jobs
from crashstar.plans.warehouse import Warehouse
from crashstar.sources import tables, topic
from crashstar.streaming import feed_stream
from tests.compare import duck, rows_of_spark, rows_of_sql
from tests.helpers import rows


def test_two_publishes_share_no_place(spark, scratch):
    messages = spark.range(20).repartition(3).selectExpr("CAST(id AS STRING) AS value")
    for _ in range(3):
        topic.write_topic(messages, f"{scratch}/topic")
    places = spark.read.parquet(f"{scratch}/topic").select("partition", "offset")
    assert places.count() == places.distinct().count() == 60


def test_offsets_continue_after_landed_files(spark, small, scratch):
    landed = tables.incident_topic(spark, small)
    landed.withColumn("offset", F.col("offset") + (5 << 33)).write.parquet(f"{scratch}/topic")
    topic.write_topic(spark.range(1).selectExpr("'x' AS value"), f"{scratch}/topic")
    found = spark.read.parquet(f"{scratch}/topic")
    assert found.where("CAST(value AS STRING) = 'x'").first().offset > landed.agg(F.max("offset")).first()[0] + (5 << 33)


def test_published_records_equal_the_batch_job(spark, odd):
    found = jobs.stream_feed_to_topic(spark, odd)
    fields = found.drop("page_id", "position", "partition", "offset")
    assert rows_of_spark(fields) == rows_of_sql(duck(odd), feed_stream.PUBLISHED_RECORDS_SQL)
    assert rows(found.select("page_id", "position")) == rows(jobs.feed_to_topic(spark, odd).select("page_id", "position"))


def test_streams_read_tables_that_are_folders_of_files(spark, small, scratch):
    for name in ("feed_pages", "incident_topic"):
        tables.read_table(spark, small, name).repartition(3).write.parquet(tables.table_path(scratch, name))
    published = jobs.stream_feed_to_topic(spark, scratch).select("page_id", "position")
    assert rows(published) == rows(jobs.feed_to_topic(spark, small).select("page_id", "position"))
    assert rows(jobs.stream_dim_date(spark, scratch)) == rows(jobs.stream_dim_date(spark, small))


def test_crashes_publish_nothing_twice_and_lose_nothing(spark, small, scratch, monkeypatch):
    pages, source, target = tables.feed_pages(spark, small), f"{scratch}/pages", f"{scratch}/topic"
    halves = [pages.where("page_id % 2 = 0"), pages.where("page_id % 2 = 1")]

    def run():
        stream = feed_stream.read_page_stream(spark, source)
        feed_stream.start_feed_to_topic(stream, Warehouse(spark, f"{scratch}/wh"), target, f"{scratch}/ckpt").awaitTermination()

    halves[0].coalesce(1).write.mode("append").parquet(source)
    run()
    halves[1].coalesce(1).write.mode("append").parquet(source)
    # The second batch is frozen and partly written when the driver dies.
    original = Warehouse.stage_once

    def partly(self, df, path):
        frozen = original(self, df, path)
        frozen.where("offset % 3 = 0").write.mode("append").parquet(target)
        raise RuntimeError("simulated crash while publishing")

    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "stage_once", partly)
        with pytest.raises(Exception):
            run()
    run()
    run()
    found = feed_stream.published_records(spark, target)
    assert rows(found.select("page_id", "position")) == rows(jobs.feed_to_topic(spark, small).select("page_id", "position"))
    assert found.select("partition", "offset").distinct().count() == found.count()
    first = found.where("page_id % 2 = 0").groupBy("partition").agg(F.max("offset").alias("high"))
    later = found.where("page_id % 2 = 1").groupBy("partition").agg(F.min("offset").alias("low"))
    assert first.join(later, "partition").where("low <= high").isEmpty()
