"""The corpus pipeline, as a whole and on rows that its stages must cope with."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from crashstar.llm import mixing, warc


def test_pipeline_as_a_whole(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        path = corpus_pipeline.new_folder(spark, f"test-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        left = [r.doc_id for r in docs.select("doc_id").collect()]
        assert docs.columns == columns and 0 < len(set(left)) <= len(ids) and set(left) <= ids
        if name != "mixing":
            assert len(left) == len(set(left))
        ids = set(left)
    written = corpus_pipeline.run(spark, folder)
    assert written.select("slot").distinct().count() == written.count() and {r.doc_id for r in written.select("doc_id").collect()} == ids


def test_mixing_copes_with_repeated_and_missing_ids(spark):
    """Equal rows and one without an id, all of one source, so that the mix takes each once."""
    rows = spark.createDataFrame([(1, "some words here", "a")] * 2 + [(None, "other words here", "a")], "doc_id long, text string, source string")
    path = corpus_pipeline.new_folder(spark, "test-odd")
    rows.coalesce(1).write.parquet(path)
    assert sorted(map(str, mixing.mixed_documents(spark.read.parquet(path)).collect())) == sorted(map(str, rows.collect()))


def test_pages_without_id_are_archived(spark):
    pages = spark.createDataFrame([(None, "u", "same"), (4, "u", "same"), (3, None, "same"), (5, "u", None)], "page_id long, url string, html string")
    path = corpus_pipeline.new_folder(spark, "test-pages")
    warc.write_archives(pages, path)
    found = {(r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, path).collect()}
    assert found == {(None, "response", None), (4, "response", None), (3, "revisit", 4), (5, "response", None)}


def test_ranges_of_sampling_keys_are_even_for_every_quality(spark):
    for quality in (1.0, 0.3, 0.05, 0.0001):
        keys = spark.range(1, 100_000).selectExpr(f"-ln(id / 100000) / {quality} AS key").withColumn("range", mixing.key_range(F.col("key")))
        sizes = keys.groupBy("range").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("range").collect()
        assert max(r.n for r in sizes) < 100_000 * 12 / mixing.RANGES * 2
        assert all(a.high < b.low for a, b in zip(sizes, sizes[1:]))
