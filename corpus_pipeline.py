"""A training corpus from raw documents: five stages, each over all that the one before kept.

Good documents stay, one of each group of near copies stays, documents with
benchmark passages go, sources are mixed to their weights, and the result is
written as token ids in training order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crashstar.llm import decontamination, mixing, near_duplicates, quality_cnn, training_order
from crashstar.llm.lineage import new_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts, fitted on the labels that ``sf_dir`` has."""
    return quality_cnn.accepted(docs, quality_cnn.train_on_tables(spark, sf_dir))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    gone = near_duplicates.find_groups(docs).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.find_contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the token shards: slot, document, part and number of ids of every sequence."""
    return training_order.materialise(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to shared storage and read back for the next."""

    def written(docs: DataFrame, stage: tuple) -> DataFrame:
        path = new_folder(spark, f"corpus-{stage[0]}")
        stage[1](spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)

    return reduce(written, STAGES, spark.read.parquet(f"{sf_dir}/documents.parquet"))
