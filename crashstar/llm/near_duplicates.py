"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

1. Each text becomes a set of word shingles and a signature (:mod:`minhash`).
   Documents with equal sets form a class, and only one of them goes on.
2. Signatures that agree in a band meet in a bucket. A bucket of n documents
   gives n - 1 pairs, each member with the bucket's leader, never all pairs.
3. Pairs are confirmed on their full sets, and links are merged to components.
   Buckets that still hold several components choose further leaders and try
   again, for documents whose only link was not to the first leader. A component
   then sends each leader only the member that shares most buckets with it.
4. Documents of buckets that hold several components even then are joined on
   their rarest shingles, which finds every link that the leaders missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashstar.llm import minhash
from crashstar.llm.lineage import cut
from crashstar.llm.text_arrays import mix, pieces

WIDTH, MIN_PERCENT = 5, 80
#: How often buckets choose leaders before the exact join, at most.
ROUNDS = 3
#: Leaders that bring less than this share of the most links found at once are the last ones; the exact join finds their links too.
WORTHWHILE = 0.1
#: Leaders that a bucket has in every round after the first.
LATER_LEADERS = 6
#: About how many texts with one shingle the exact join compares with the others at a time.
SLICE = 64
#: Parts that the copies of one text are dealt to.
PARTS = 256


def describe(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) per row; documents with equal sets share the 128-bit ``set_key``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last, texts in pieces(b.column("text")):
                owners, shingles = minhash.shingle_sets(texts.lower(), width)
                bands = minhash.band_keys(minhash.signatures(owners, shingles, texts.n))
                edges = np.searchsorted(owners, np.arange(texts.n + 1))
                keys = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])[edges]) for x in (mix(shingles), mix(~shingles))]
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column("doc_id").slice(first, last - first),
                        pa.array(np.diff(edges)),
                        pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), texts.n, [None, pa.py_buffer(np.column_stack(keys).tobytes())]).cast(pa.binary()),
                        pa.ListArray.from_arrays(pa.array(np.arange(texts.n + 1, dtype=np.int32) * minhash.BANDS), pa.array(bands.ravel())),
                    ],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def full_sets(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) with all distinct shingle hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last, texts in pieces(b.column("text")):
                owners, shingles = minhash.shingle_sets(texts.lower(), width)
                edges = np.searchsorted(owners, np.arange(texts.n + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(edges), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(first, last - first), sets], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every end of the links (a, b), the component being its smallest id.

    Each pass ties the larger neighbours of every node, then the smaller ones, to
    the smallest node in reach, until nothing changes. The links stay distributed.
    """
    smallest = lambda pairs: pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    edges, seen = cut(links.select("a", "b")), None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.where("a > b").distinct()
        tied = down.join(smallest(down), "a")
        edges = cut(
            tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(tied.select("a", F.col("least").alias("b"))).where("a > b").distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("component_id")).unionAll(
        edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct()
    )


def _labelled(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add ``component_id``; a document without links is its own component."""
    if labels is None:
        return rows.withColumn("component_id", F.col("doc_id"))
    return rows.join(labels, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _leader_pairs(buckets: DataFrame, labels: DataFrame | None, salt: int) -> DataFrame:
    """(a, b), a < b: the members of a bucket with its leaders, unless they are already in one component.

    Of a component, the member that shares most buckets with a leader stands for all;
    so the pairs follow the number of components, however large these are.
    The first leader is the smallest document, later ones are drawn at random.
    They are drawn alike in every bucket, so the buckets of one family of texts mostly
    have the same leaders, and its pairs grow with its size.
    """
    buckets = _labelled(buckets, labels)
    ranks = [F.xxhash64("doc_id", F.lit(salt), F.lit(k)) for k in range(LATER_LEADERS)] if salt else [F.col("doc_id")]
    firsts = F.array(*[F.min(F.struct(rank.alias("rank"), "doc_id", "component_id")) for rank in ranks])
    leaders = (
        buckets.groupBy("bucket").agg(firsts.alias("firsts"), F.min("component_id").alias("low"), F.max("component_id").alias("high"))
        .where("low < high").select("bucket", F.explode("firsts").alias("first"))
        .select("bucket", F.col("first.doc_id").alias("leader"), F.col("first.component_id").alias("led"))
    )
    met = buckets.join(leaders, "bucket").where("component_id <> led").groupBy("component_id", "leader", "doc_id").agg(F.count("*").alias("buckets"))
    if labels is not None:
        nearest = F.max(F.struct("buckets", "doc_id")).alias("nearest")
        met = met.groupBy("component_id", "leader").agg(nearest).select("leader", "nearest.doc_id")
    return met.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()


def _remaining_pairs(buckets: DataFrame, labels: DataFrame | None, sets: DataFrame, min_percent: int) -> DataFrame:
    """(a, b), a < b: all pairs of different components that can be similar enough, among documents of buckets with several components.

    Every set is put in one order, rarest shingle first. Two sets that are similar
    enough share a shingle so early that enough others can still follow in both;
    in the smaller set that is within a shorter stretch than in the larger one.
    """
    buckets = _labelled(buckets, labels)
    mixed = buckets.groupBy("bucket").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high")).where("low < high")
    open_ids = buckets.join(mixed.select("bucket"), "bucket").select("doc_id", "component_id").distinct()
    texts = sets.withColumn("text", F.monotonically_increasing_id())
    placed = texts.join(open_ids, "doc_id").select("doc_id", "text", "component_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    # Shingles of a single text come first in its order; no other text shares them.
    common = placed.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    own = Window.partitionBy("text")
    ranked = placed.join(common, "shingle").select(
        "*", (F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("texts", "shingle")) - 1).alias("before")
    )
    early = cut(ranked.where(f"100 * before <= {100 - min_percent} * n").select("shingle", "doc_id", "component_id", "n", "before"))
    # Most texts with a shingle are often in one component already. Only the others
    # are copied, once for each slice of all, and no two texts of that component meet.
    parts = early.groupBy("shingle", "component_id").agg(F.count("*").alias("texts"))
    mains = parts.groupBy("shingle").agg(
        F.expr("max(struct(texts, component_id)).component_id").alias("main"), F.ceil(F.sum("texts") / SLICE).cast("int").alias("slices"), F.count("*").alias("parts")
    ).where("parts > 1")
    dealt = early.join(mains.drop("parts"), "shingle")
    every = dealt.withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
    others = dealt.where("component_id <> main").select(
        "shingle", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.col("doc_id").alias("x"), F.col("component_id").alias("of_x"), F.col("n").alias("n_x"), F.col("before").alias("before_x"),
    )
    fits = f"{100 + min_percent} * least(n - before, n_x - before_x) >= {min_percent} * (n + n_x)"
    short = f"{100 + min_percent} * IF(n_x < n, before_x, before) <= {100 - min_percent} * least(n, n_x)"
    return (
        every.join(others, ["shingle", "slice"]).where("component_id <> of_x AND (component_id = main OR x < doc_id)").where(fits).where(short)
        .select(F.least("doc_id", "x").alias("a"), F.greatest("doc_id", "x").alias("b")).distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    close = pairs.join(left, "a").join(right, "b").where(f"100 * least(size(x), size(y)) >= {min_percent} * greatest(size(x), size(y))")
    return close.withColumn("both", F.size(F.array_intersect("x", "y"))).where(
        f"100 * both >= {min_percent} * (size(x) + size(y) - both)"
    ).select("a", "b")


def find_groups(documents: DataFrame, width: int = WIDTH, min_percent: int = MIN_PERCENT, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked when ``100 * |common shingles| >= min_percent * |all shingles|``;
    a component is named after the smallest id in it, whose document is kept.
    Texts without words (null ones too) are linked with nothing. Rows that repeat
    an id count as one document with several texts; rows without an id are kept alone.
    """
    described = cut(describe(documents, width))
    classes = cut(described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    firsts = classes.select(F.col("first_id").alias("doc_id")).distinct()
    all_buckets = described.join(firsts, "doc_id", "left_semi").where("n_shingles > 0").select("doc_id", F.explode("bands").alias("bucket"))
    shared = all_buckets.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    buckets = cut(all_buckets.join(shared.select("bucket"), "bucket"))
    sets = cut(full_sets(documents.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"), width))
    labels, most, salt = None, 0, 0
    while salt <= rounds:
        pairs = _leader_pairs(buckets, labels, salt) if salt < rounds else _remaining_pairs(buckets, labels, sets, min_percent)
        found = cut(_confirmed(pairs, sets, min_percent))
        links = found.count()
        most = max(most, links)
        if salt < rounds and links < WORTHWHILE * most:
            salt = rounds
            continue
        salt += 1
        if not links:
            continue
        if labels is not None:
            found = found.unionAll(labels.where("component_id < doc_id").select(F.col("component_id").alias("a"), F.col("doc_id").alias("b")))
        labels = cut(components(found))
    named = _labelled(classes.withColumnRenamed("first_id", "doc_id"), labels).drop("doc_id")
    # The copies of one text are dealt to many parts, each of which gets the class's component.
    members = described.select("doc_id", "n_shingles", "set_key", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"))
    shares = members.where("doc_id IS NOT NULL").select("set_key", "n_shingles", "part").distinct().join(named, ["set_key", "n_shingles"])
    found = members.join(shares, ["set_key", "n_shingles", "part"], "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of all documents by pairs of words."""
    return find_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=2)
