"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: a split that any engine repeats."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, may_train: Column, per_class: int) -> DataFrame:
    """(doc_id, label, text) of at most ``per_class`` labelled documents of class 0 and as many of class 1.

    The ids are drawn from the label table alone, in the order of a hash; only
    that bounded list meets the documents. Rows with a null label or id are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & may_train).select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = reduce(
        DataFrame.unionAll,
        [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)],
    )
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "label", "text")
