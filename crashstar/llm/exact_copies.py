"""Exact copies of texts, found by progressive refinement.

Two texts count as equal when they are identical once every run of white space
is one space. They are told apart by the cheapest means first:

1. Texts are grouped by length; one that shares its length with no other is alone.
2. The others are grouped by a hash of how they begin.
3. Only texts that still have a possible partner are hashed in full. Equal
   hashes make a group, whose smallest id stays.

The groups of step 2 are marked in a bitmap of bounded size, which goes to the
texts; the texts themselves are never shuffled. If many groups crowd the bitmap,
some texts without a partner are hashed in vain, and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.llm.lineage import cut

#: Characters of a text that the second step compares.
PREFIX = 64
#: Bits in one row of the bitmap, and most rows it may have: 64 MB in all.
ROW_BITS, MOST_ROWS = 1 << 15, 1 << 14
#: Parts that a group is dealt to, so that no task meets all copies of one text.
PARTS = 256

NORMAL_SQL = r"regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]+', ' ')"


def shared_beginnings(documents: DataFrame) -> DataFrame:
    """(n, beginning): length and prefix hash of every group of two or more texts that agree in both."""
    measured = documents.selectExpr(f"{NORMAL_SQL} AS t").selectExpr("length(t) AS n", f"xxhash64(left(t, {PREFIX})) AS beginning")
    # Groups of one length are small sums per length and beginning by now, however many texts they hold.
    pairs = cut(measured.groupBy("n", "beginning").agg(F.count("*").alias("texts")))
    lengths = pairs.groupBy("n").agg(F.sum("texts").alias("same_length")).where("same_length > 1")
    return pairs.join(lengths, "n", "left_semi").where("texts > 1").select("n", "beginning")


def _bit_sql(rows: int) -> str:
    return f"pmod(xxhash64(n, beginning), {rows * ROW_BITS}L)"


def _marked(groups: DataFrame, rows: int) -> DataFrame:
    """(row, bits): the bitmap with one bit for each group."""
    placed = groups.selectExpr(f"{_bit_sql(rows)} AS bit").selectExpr(f"bit div {ROW_BITS} AS row", f"bit % {ROW_BITS} AS at")
    return placed.groupBy("row").agg(F.expr("bitmap_construct_agg(at)").alias("bits"))


def hash_candidates(documents: DataFrame, groups: DataFrame, every: bool = False) -> DataFrame:
    """(doc_id, shared, digest) per row: the SHA-256 of texts that may have a copy, or of ``every`` text."""
    # 64 bits for each group leave one text in 64 to be hashed in vain.
    rows = min(MOST_ROWS, max(1, groups.count() * 64 // ROW_BITS))
    texts = documents.selectExpr("doc_id", f"{NORMAL_SQL} AS t").selectExpr(
        "doc_id", "t", "length(t) AS n", f"xxhash64(left(t, {PREFIX})) AS beginning"
    )
    placed = texts.selectExpr("doc_id", "t", f"{_bit_sql(rows)} AS bit").selectExpr(
        "doc_id", "t", f"bit div {ROW_BITS} AS row", f"CAST(bit % {ROW_BITS} AS INT) AS at"
    )
    octet = "CAST(conv(hex(substring(bits, at div 8 + 1, 1)), 16, 10) AS INT)"
    probed = placed.join(F.broadcast(_marked(groups, rows)), "row", "left").selectExpr(
        "doc_id", "t", f"coalesce(getbit({octet}, CAST(at % 8 AS INT)) = 1, false) AS shared"
    )
    return probed.selectExpr("doc_id", "shared", "sha2(t, 256) AS digest" if every else "CASE WHEN shared THEN sha2(t, 256) END AS digest")


def find_copies(documents: DataFrame, every_digest: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, digest) for every row of ``documents``.

    ``keep_id`` is the smallest id among equal texts; null ids come last. Null
    is the empty text. Of rows that repeat both the kept id and its text, one is
    kept. ``digest`` is the text's SHA-256 if it was needed, or always with ``every_digest``.
    """
    hashed = cut(hash_candidates(documents, cut(shared_beginnings(documents)), every_digest).withColumn("place", F.monotonically_increasing_id()))
    alone = hashed.where("NOT shared").selectExpr("doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept", "digest")
    parts = hashed.where("shared").withColumn("part", F.pmod("place", F.lit(PARTS)))
    # A null id sorts behind every other one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "place")).alias("first")
    counted = cut(parts.groupBy("digest", "part").agg(first, F.count("*").alias("n")))
    groups = counted.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))
    named = counted.select("digest", "part").join(groups, "digest")
    found = parts.join(named, ["digest", "part"]).selectExpr(
        "doc_id", "first.doc_id AS keep_id", "group_size", "place = first.place AS kept", "digest"
    )
    return alone.unionAll(found)


def mark_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays for it, the size of its group and the hash of its text."""
    found = find_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), every_digest=True)
    return found.withColumnRenamed("digest", "text_sha256")
