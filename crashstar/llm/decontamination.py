"""Finding benchmark passages in documents with a prefix-filtered set join, in DataFrame operations only.

A passage is WINDOW consecutive words of an item, or all words of a shorter one.
Passages and documents are compared as sets of short word shingles:

1. Only document shingles that some passage has are kept, with their positions.
2. Each passage orders its shingles by rarity over all documents. A passage that
   lies in a document lies there with every shingle, so joining its rarest one
   (the necessary prefix for full containment) finds every candidate.
3. Candidates that would start before or end after the document go.
4. The others are confirmed shingle by shingle, at their exact places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.llm.lineage import cut

WINDOW, SHINGLE = 10, 3
#: Passage shingles up to this number (16 MB) are broadcast; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything that separates words, once A-Z is in lower case.
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """The words of a text column: runs of 0-9, a-z and characters beyond ASCII, A-Z in lower case. Null has none."""
    low = F.when(F.col(text).rlike(r"[^\x00-\x7F]"), F.translate(text, _CAPITALS, _SMALL)).otherwise(F.lower(text))
    return F.filter(F.split(F.coalesce(low, F.lit("")), _BETWEEN), lambda w: w != "")


def _shingles(width: int) -> Column:
    """(place, shingle) of every ``width`` consecutive entries of the column ``words``."""
    parts = ", ".join(["w", *(f"get(words, i + {k})" for k in range(1, width))])
    return F.expr(f"transform(slice(words, 1, greatest(0, size(words) - {width - 1})), (w, i) -> xxhash64({parts}))")


def passages(benchmark: DataFrame, window: int) -> DataFrame:
    """(passage, items, length, width, shingles): each different passage with the items that have it."""
    item = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).where("size(words) > 0")
    starts = item.select("item_id", "words", F.explode(F.expr(f"sequence(0, greatest(0, size(words) - {window}))")).alias("at"))
    found = starts.select("item_id", F.slice("words", F.col("at") + 1, F.lit(window)).alias("words")).groupBy("words").agg(F.collect_set("item_id").alias("items"))
    shingles = F.coalesce(*[F.when(F.size("words") == k, _shingles(k)) for k in range(1, SHINGLE)], _shingles(SHINGLE))
    return found.select(
        F.xxhash64("words").alias("passage"), "items", F.size("words").alias("length"), F.least(F.size("words"), F.lit(SHINGLE)).alias("width"), shingles.alias("shingles")
    )


def occurrences(documents: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, at, passage): every place where a document has a passage; places count words from 0."""
    parts = known.select("passage", "length", "width", F.posexplode("shingles").alias("offset", "shingle"))
    wanted = parts.select("width", "shingle").distinct()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    widths = [r.width for r in known.select("width").distinct().collect()]
    if not widths:
        return documents.select("doc_id", F.lit(0).alias("at"), F.lit(0).cast("long").alias("passage")).limit(0)
    split = documents.where("doc_id IS NOT NULL").select("doc_id", words("text").alias("words"))
    met = None
    for width in widths:
        own = split.select("doc_id", F.size("words").alias("n_words"), F.posexplode(_shingles(width)).alias("place", "shingle")).withColumn("width", F.lit(width))
        met = own if met is None else met.unionAll(own)
    met = cut(met.join(wanted, ["width", "shingle"]))
    seen = met.groupBy("width", "shingle").agg(F.count("*").alias("n"))
    rarest = parts.join(seen, ["width", "shingle"], "left").groupBy("passage", "length", "width").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("rarest")
    ).where("rarest.n > 0").select("passage", "length", "width", "rarest.offset", "rarest.shingle")
    candidates = met.join(rarest, ["width", "shingle"]).select("doc_id", (F.col("place") - F.col("offset")).alias("at"), "passage", "length", "n_words").where(
        "at >= 0 AND at + length <= n_words"
    )
    needed = candidates.join(parts.select("passage", "width", "offset", "shingle"), "passage").withColumn("place", F.col("at") + F.col("offset"))
    confirmed = needed.join(met.select("doc_id", "width", "place", "shingle").distinct(), ["doc_id", "width", "place", "shingle"], "left_semi")
    return confirmed.groupBy("doc_id", "at", "passage", "length", "width").agg(F.countDistinct("offset").alias("n")).where("n = length - width + 1").select("doc_id", "at", "passage")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) per row: how many words lie in benchmark passages, and of which items.

    Texts without words match nothing. Items without words or id are in no list;
    passages of an item without id still count as hits. Documents without id match nothing.
    """
    known = cut(passages(benchmark, window))
    found = occurrences(documents, known).join(known.select("passage", "items", "length"), "passage")
    hits = found.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.expr("sequence(at, at + length - 1)"))))).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    counted = documents.select("doc_id", F.size(words("text")).cast("long").alias("n_words"))
    return counted.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"),
    )


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in every document, the items given by number and digest."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )
