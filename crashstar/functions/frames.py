"""Small constant frames built on the JVM side.

``createDataFrame`` from Python objects ships rows through a Python worker,
which costs seconds the first time a session uses it. The few constant rows
the jobs need (an empty table, the UNKNOWN factor, a progress record) are built
from literals instead, so no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A frame holding ``rows`` (tuples in schema order)."""
    if not rows:
        return empty_frame(spark, schema)
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)]) for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame with ``schema``."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
