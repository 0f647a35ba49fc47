"""Storage that all executors share: for cutting lineage and for a job's own files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, the one that ``spark.checkpoint.dir`` names.

    Only a session without that setting gets a folder beside its tables.
    """
    if not spark.sparkContext.getCheckpointDir():
        beside = f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", beside))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Frames made here delete what they shuffled as soon as they have run."""
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in shared storage, so that lost executors cost no earlier stage."""
    shared_folder(df.sparkSession)
    with _dropping_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """As :func:`cut`, in a Parquet table: several times smaller for many narrow rows. The table stays until the folder is cleaned."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    with _dropping_shuffles(spark):
        df.select("*").write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, label: str) -> str:
    """A path in shared storage that nothing uses yet."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
