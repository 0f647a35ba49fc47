"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

Every document gets an exponential key, scaled down by its quality weight, so
that better documents tend to come first. A source that has to give more words
than it has gives all its documents as often as they fit whole, and the rest of
its budget comes from the documents with the lowest keys.

The running total of words behind that cut is taken in two steps, within narrow
ranges of the key and over the ranges, so no source is ever sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashstar.llm.lineage import cut

#: Most times that a document may be taken.
MAX_EPOCHS = 3
#: Ranges of the key into which each source is cut.
RANGES = 1024
#: Steps of quality, each a quarter of the one before, down to the lowest weight of a document.
QUALITY_STEPS = 11
WEIGHTS = (5, 2, 1)


def n_words(text: str) -> Column:
    """Runs of characters without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: str) -> Column:
    """A weight from 0.05 to 1 that falls with the share of symbols."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - 10 * symbols), F.lit(0.05))


def source_targets(totals: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): all sizes together, shared by weight.

    No target exceeds ``max_epochs`` times its source's size; what a source can't
    give is shared by weight among the others.
    """
    most, level = F.col("source_size") * max_epochs, None
    while True:
        full = F.lit(False) if level is None else most <= F.col("weight") * level
        total, given, weights = totals.agg(
            F.sum("source_size"), F.coalesce(F.sum(F.when(full, most)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0))
        ).first()
        now = float(total - given) / weights if weights else level
        if now is None or now == level:
            return totals.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(float(level or 0))))
        level = now


def key_range(key: Column) -> Column:
    """The range, from 0 to ``RANGES`` - 1, that a key lies in; higher keys never lie in lower ranges.

    Keys of one quality are spread evenly by their distribution function. The mean
    of these functions over all steps of quality leaves at most a small multiple of an
    even share in any range, whatever the qualities of a source's documents.
    """
    below = sum((1 - F.exp(-key * 4.0**-step) for step in range(QUALITY_STEPS)), F.lit(0.0))
    return F.least(F.lit(RANGES - 1), F.floor(below * (RANGES / QUALITY_STEPS))).cast("int")


def mix(documents: DataFrame, weights: DataFrame, size: Column, quality: Column, seed: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, epochs) per row: how often the mix takes each document.

    ``weights`` has a row (source, weight) for each source, null included; documents
    of other sources are not taken. Keys come from the seed and the document's id,
    so reruns agree, also with rows that repeat an id and tie. ``keep`` names more columns to return.
    """
    luck = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = cut(documents.select("doc_id", "source", size.alias("size"), quality.alias("quality"), luck.alias("luck"), *keep).select(
        "doc_id", "source", "size", *keep, (-F.log("luck") / F.greatest("quality", F.lit(1e-6))).alias("key")
    ).withColumn("range", key_range(F.col("key"))))
    weights = weights.withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    totals = ranges.groupBy("source").agg(F.sum("in_range").alias("source_size")).join(weights, same).drop("of")
    targets = source_targets(cut(totals))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("before", F.coalesce(F.sum("in_range").over(before), F.lit(0))).join(
        targets.withColumnRenamed("source", "of"), same).select("of", F.col("range").alias("of_range"), "before", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = keyed.withColumn("upto", F.sum("size").over(within)).join(offsets, same & (F.col("range") == F.col("of_range")), "left")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    # A document is in the last, partial epoch if more than half of it fits.
    partial = F.col("before") + F.col("upto") - F.col("size") / 2 < F.col("target") - whole * F.col("source_size")
    return placed.select(
        "doc_id", "source", "size", F.coalesce("source_size", F.lit(0)).alias("source_size"), F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce(whole + partial.cast("int"), F.lit(0)).cast("int").alias("epochs"), *keep,
    )


def repeating_weights(documents: DataFrame) -> DataFrame:
    """(source, weight): the sources by code point, null last, weigh 5, 2, 1, 5, 2, 1 and so on."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return documents.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank % len(WEIGHTS) + 1).cast("int")).alias("weight"))


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    mixed = mix(documents, repeating_weights(documents), n_words("text"), text_quality("text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, each as often as the mix takes it; ids may repeat or be null.

    ``documents`` is read twice and must come in the same partitions both times, as files do.
    """
    numbered = documents.withColumn("_row", F.monotonically_increasing_id())
    mixed = mix(numbered, repeating_weights(documents), n_words("text"), text_quality("text"), keep=("_row",))
    times = mixed.where("epochs > 0").select("_row", F.explode(F.sequence(F.lit(1), "epochs")).alias("_epoch"))
    return numbered.join(times.select("_row"), "_row").select(documents.columns)
