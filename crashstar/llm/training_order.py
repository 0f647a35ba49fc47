"""Token sequences written in training order, as binary shards that can be read from any place.

Every possible sequence of a corpus gets a number, and a keyed Feistel network
permutes these numbers; walking along its cycles keeps them below their count.
Sequences are dealt to shards by ranges of the permuted number and sorted within
them, so the shards read one after the other are the whole corpus in a random
order that the key alone decides. A sequence's slot is its place in that order.

All records have one size, so slot s of a shard starts at ``s * stride`` bytes:
document id (8 bytes), sequence number in the document (4), real ids (4), then
``length`` ids of 2 or 4 bytes, padded with the end id, and one closing byte.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.llm.lineage import new_folder
from crashstar.llm.text_arrays import mix, pieces
from crashstar.llm.token_ids import Encoder

LENGTH = 256
#: About so many bytes of text make one shard.
SHARD_BYTES = 1 << 24


def permute(numbers: np.ndarray, count: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed one-to-one map of the numbers 0 to ``count - 1`` onto themselves."""
    half = max(1, (max(1, count - 1).bit_length() + 1) // 2)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = mix(np.arange(1, rounds + 1, dtype=np.uint64) + np.uint64(key))
    out, left = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(left):
        a, b = out[left] >> shift, out[left] & low
        for k in keys:
            a, b = b, a ^ (mix(b + k) & low)
        out[left] = (a << shift) | b
        left = left[out[left] >= count]
    return out.astype(np.int64)


def record_type(length: int, wide: bool) -> np.dtype:
    return np.dtype([("doc_id", "<i8"), ("part", "<u4"), ("n_ids", "<u4"), ("ids", "<u4" if wide else "<u2", (length,)), ("end", "u1")])


def _most_sequences(octets: F.Column, length: int) -> F.Column:
    """No text has more ids than bytes; one more ends it."""
    return F.floor((F.coalesce(octets, F.lit(0)) + length) / length).cast("long")


def write_shards(documents: DataFrame, path: str, vocabulary: bytes, end_id: int, key: int = 0, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the ids of every row of ``documents`` (null text: only the end id) below ``path``, which must be new.

    ``documents`` is read twice, first for sizes, and must come in the same
    partitions both times, as files do; a task that meets other sizes fails.
    """
    spark, rows = documents.sparkSession, documents.select("doc_id", "text")
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).agg(
        F.sum(_most_sequences(F.octet_length("text"), length)).alias("n"), F.sum(F.octet_length("text")).alias("octets")
    ).orderBy("part").collect()
    first = dict(zip([r.part for r in sizes], np.cumsum([0, *(r.n for r in sizes)]).tolist()))
    expected = {r.part: r.n for r in sizes}
    count, shards = sum(expected.values()), max(1, -(-sum(r.octets or 0 for r in sizes) // shard_bytes))
    record = record_type(length, end_id >= 1 << 16)
    shared = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, own = Encoder(shared.value), TaskContext.get().partitionId()
        number = first.get(own, 0)
        for b in batches:
            ids = b.column("doc_id").fill_null(-1).to_numpy()
            for start, last, texts in pieces(b.column("text"), 1 << 22):
                found, n = encoder.encode(texts)
                made, most = (n + length) // length, (np.diff(texts.offsets) + length) // length
                owner = np.repeat(np.arange(texts.n), made)
                part = np.arange(len(owner)) - np.repeat(np.cumsum(made) - made, made)
                out = np.zeros(len(owner), record)
                padded = np.full(len(owner) * length, end_id, record["ids"].base)
                padded[np.arange(len(found)) + np.repeat((np.cumsum(made) - made) * length - (np.cumsum(n) - n), n)] = found
                out["doc_id"], out["part"], out["ids"] = ids[start:last][owner], part, padded.reshape(-1, length)
                out["n_ids"] = np.minimum(length, n[owner] + 1 - part * length)
                place = permute(number + (np.cumsum(most) - most)[owner] + part, count, key)
                number += int(most.sum())
                raw = np.ascontiguousarray(out.view(np.uint8).reshape(len(out), -1)[:, :-1])
                edges = np.arange(len(out) + 1, dtype=np.int32) * raw.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((place.astype(object) * shards // count).astype(np.int32)), pa.array(place), pa.Array.from_buffers(pa.binary(), len(out), [None, pa.py_buffer(edges), pa.py_buffer(raw)])],
                    ["shard", "place", "record"],
                )
        if number - first.get(own, 0) != expected.get(own, 0):
            raise RuntimeError("the documents came in other partitions than when they were measured")

    dealt = rows.mapInArrow(run, "shard int, place long, record binary").repartitionById(shards, "shard").sortWithinPartitions("place")
    dealt.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\n").text(path)


def read_shards(spark: SparkSession, path: str, length: int = LENGTH, wide: bool = False, with_ids: bool = True) -> DataFrame:
    """(slot, doc_id, part, n_ids, ids) of every sequence; shards follow each other in the order of their names."""
    record = record_type(length, wide)
    files = spark.read.format("binaryFile").load(path)
    sizes = files.select("path", "length").orderBy("path").collect()
    first = dict(zip([r.path for r in sizes], np.cumsum([0, *(r.length // record.itemsize for r in sizes)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column("path"), b.column("content")):
                found = np.frombuffer(content.as_buffer(), record)
                for at in range(0, len(found), 1 << 14):
                    some = found[at : at + (1 << 14)]
                    columns = [first[name.as_py()] + at + np.arange(len(some)), some["doc_id"], some["part"].astype(np.int32), some["n_ids"].astype(np.int32)]
                    columns = [pa.array(np.ascontiguousarray(c)) for c in columns]
                    if with_ids:
                        real = np.arange(length) < some["n_ids"][:, None]
                        edges = np.concatenate([[0], np.cumsum(some["n_ids"])]).astype(np.int32)
                        columns.append(pa.ListArray.from_arrays(pa.array(edges), pa.array(some["ids"][real].astype(np.int32))))
                    yield pa.RecordBatch.from_arrays(columns, ["slot", "doc_id", "part", "n_ids", "ids"][: len(columns)])

    return files.select("path", "content").mapInArrow(run, "slot long, doc_id long, part int, n_ids int" + ", ids array<int>" * with_ids)


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def materialise(documents: DataFrame) -> DataFrame:
    """Write all documents in training order to shared storage and return the index of the shards."""
    spark = documents.sparkSession
    path = new_folder(spark, "token-shards")
    write_shards(documents, path, vocabulary_file(), end_id=50256)
    return read_shards(spark, path, with_ids=False)


def write_training_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(slot, doc_id, part, n_ids): where each sequence of every document lies in the written shards."""
    return materialise(spark.read.parquet(f"{sf_dir}/documents.parquet"))
