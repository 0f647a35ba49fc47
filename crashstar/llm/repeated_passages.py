"""Removing passages that an earlier document already has, by sorted suffixes.

Suffixes are sorted only where they can matter. Of the q-grams in every window
of LENGTH bytes, the one with the lowest hash is its anchor, so equal windows
have equal anchors wherever they stand, and one window in about eighteen starts
a new one. The steps:

1. The anchors' q-grams are the initial buckets; only buckets that two documents
   share can hold a repeated window.
2. The bytes around the anchors of shared buckets meet in one task per bucket.
   Bucket-pointer refinement tells their windows apart: suffixes are sorted by
   the bucket of their first bytes and the bucket that starts where those end,
   and the refined buckets serve as pointers for the next, twice as deep sort.
3. In each final bucket the smallest document keeps its window, the others lose it.

A bucket that very many documents share (the edges of a common line) is split:
its windows travel one by one under their own hash, which tells all about them,
so their bytes stay behind. The buckets are worked off in ROUNDS shares, so that
only one share's bytes lie in shuffles at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.llm import bloom
from crashstar.llm.lineage import stored
from crashstar.llm.text_arrays import Texts, mix, pieces

#: Bytes of a window, and of the q-grams that anchor it.
LENGTH, GRAM = 50, 16
#: Most windows of one context.
LONGEST_RUN = 64
#: At most so many buckets, those that most documents share, are split. Smaller ones fit what a task holds at once anyway.
SPLIT_BUCKETS = 20_000
SPLIT_FROM = 20_000
#: Bytes of whole buckets that a task compares at once.
HELD_BYTES = 1 << 21
ROUNDS = 2

_SPREAD = np.uint64(0x9E6C63D0876A9A35)


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of the anchor's q-gram, first window, last window) for each run of windows with one anchor.

    Runs of repeating text end after LONGEST_RUN windows, so that no context is long.
    """
    n = len(texts.data) - LENGTH + 1
    sizes = np.diff(texts.offsets)
    long = np.flatnonzero(sizes >= LENGTH)
    if not len(long):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    words = np.ndarray(len(texts.data) - 7, np.uint64, np.ascontiguousarray(texts.data), strides=(1,)).copy()
    lowest = words[: -(GRAM - 8)] * _SPREAD
    lowest += words[GRAM - 8 :]
    lowest, span, goal = mix(lowest), 1, LENGTH - GRAM + 1
    while span < goal:
        step = min(span, goal - span)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span += step
    # A run starts with its text's first window, or where the lowest q-gram changes; windows across texts belong to none.
    start, end = texts.offsets[:-1][long], texts.offsets[1:][long] - LENGTH + 1
    new = np.zeros(n + 1, bool)
    new[1:n] = lowest[1:] != lowest[:-1]
    new[start] = new[end] = True
    first = np.flatnonzero(new)
    stop = np.append(first[1:], n)
    text = np.searchsorted(start, first, "right") - 1
    inside = (text >= 0) & (first < end[text])
    first, stop = first[inside], stop[inside]
    parts = -(-(stop - first) // LONGEST_RUN)
    if parts.max() > 1:
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, stop = np.repeat(first, parts) + within * LONGEST_RUN, np.repeat(stop, parts)
        stop = np.minimum(stop, first + LONGEST_RUN)
    return lowest[first], first, stop - 1


def window_buckets(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each position, a number that it shares with those whose next ``length`` bytes are equal.

    Bytes past the end count as zeros, so only windows within the data compare.
    """
    padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data) + length].copy().view(np.uint64).ravel()
    bucket, depth = np.unique(words, return_inverse=True)[1], 8
    while depth < length:
        step = min(depth, length - depth)
        later = np.concatenate([bucket[step:], np.zeros(step, np.int64)])
        bucket, depth = np.unique(bucket * (len(bucket) + 1) + later, return_inverse=True)[1], depth + step
    return bucket[: len(data)]


def repeated(keys: np.ndarray, docs: np.ndarray, firsts: np.ndarray, stops: np.ndarray, contexts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, start, end) of the stretches whose windows a smaller document has under the same key.

    ``contexts`` are the bytes of the stretches, empty where the key stands for them.
    """
    sizes = np.diff(contexts.offsets)
    same = contexts.hashes(contexts.offsets[:-1], contexts.offsets[1:])
    order = np.lexsort([docs, same, keys])
    k, s, d = keys[order], same[order], docs[order]
    new_key = np.concatenate([[True], k[1:] != k[:-1]])
    new = new_key | np.concatenate([[True], s[1:] != s[:-1]])
    lowest = d[np.flatnonzero(new)][np.cumsum(new) - 1]
    whole = order[d > lowest]
    # What is left: the first document of each different context, where a key has several.
    rest = new | (d == lowest)
    contexts_of_key = np.bincount(np.cumsum(new_key) - 1, new)
    rest = order[rest & (contexts_of_key[np.cumsum(new_key) - 1] > 1)]
    out = [(docs[whole], firsts[whole], stops[whole])]
    if len(rest):
        offsets = np.concatenate([[0], np.cumsum(sizes[rest])])
        owner = np.repeat(np.arange(len(rest)), sizes[rest])
        within = np.arange(offsets[-1]) - offsets[owner]
        bucket = window_buckets(contexts.data[contexts.offsets[rest][owner] + within])
        window = np.flatnonzero(within + LENGTH <= sizes[rest][owner])
        doc, bucket, owner, within = docs[rest][owner[window]], bucket[window], owner[window], within[window]
        order = np.lexsort([doc, bucket])
        new = np.concatenate([[True], np.diff(bucket[order]) != 0])
        lowest = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        lost = np.sort(order[doc[order] > lowest])
        run = np.concatenate([[True], (np.diff(owner[lost]) != 0) | (np.diff(within[lost]) != 1)])[: len(lost)]
        a, b = lost[np.flatnonzero(run)], lost[np.append(np.flatnonzero(run)[1:], len(lost)) - 1] if len(lost) else lost
        start = firsts[rest][owner[a]]
        out.append((doc[a], start + within[a], start + within[b] + LENGTH))
    return tuple(np.concatenate(x) for x in zip(*out))


def _bucket_rows(documents: DataFrame) -> DataFrame:
    """(bucket, doc_id) once per bucket and piece of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("doc_id").to_numpy(zero_copy_only=False)
            for start, _, texts in pieces(b.column("text"), 1 << 18):
                gram, first, _ = anchors(texts)
                yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(ids[start + texts.text_of(first)].astype(np.int64))], ["bucket", "doc_id"])

    return documents.mapInArrow(run, "bucket long, doc_id long")


def _context_rows(documents: DataFrame, known: Broadcast, share: int = 0, shares: int = 1) -> DataFrame:
    """(bucket, doc_id, first, stop, context) for the anchors that other documents may share, one share of the buckets.

    ``known`` holds the filter of shared buckets and the sorted buckets to split.
    The context of a split bucket's window is empty. Where a smaller document of
    the same piece has the same bytes, the row is settled: it goes to any bucket,
    and its context is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_, hot = bloom.BloomFilter(known.value[0]), known.value[1]
        for b in batches:
            ids = b.column("doc_id").to_numpy(zero_copy_only=False)
            for start, _, texts in pieces(b.column("text")):
                gram, first, last = anchors(texts)
                own = gram % np.uint64(shares) == share
                gram, first, last = gram[own], first[own], last[own]
                maybe = filter_.may_hold(gram)
                gram, first, last = gram[maybe], first[maybe], last[maybe]
                single = np.isin(gram, hot)
                if single.any():
                    n = (last - first + 1)[single]
                    each = np.repeat(first[single], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    gram = np.concatenate([gram[~single], texts.hashes(each, each + LENGTH)])
                    first, last = np.concatenate([first[~single], each]), np.concatenate([last[~single], each])
                    single = np.arange(len(gram)) >= len(gram) - len(each)
                stop, owner = last + LENGTH, texts.text_of(first)
                doc, whole = ids[start + owner].astype(np.int64), texts.hashes(first, stop)
                order = np.lexsort([doc, whole, gram])
                same = (np.diff(gram[order]) == 0) & (np.diff(whole[order]) == 0)
                new = np.concatenate([[True], ~same])[: len(order)]
                done = np.zeros(len(first), bool)
                done[order] = doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else False
                size = np.where(done | single, 0, stop - first)
                offsets = np.concatenate([[0], np.cumsum(size)])
                data = texts.data[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], size)]
                valid = pa.py_buffer(np.packbits(~done, bitorder="little"))
                context = pa.Array.from_buffers(pa.binary(), len(first), [valid, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
                bucket = np.where(done, mix(doc.view(np.uint64) + first.astype(np.uint64)), gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), pa.array(doc), pa.array(first - texts.offsets[owner]), pa.array(stop - texts.offsets[owner]), context],
                    ["bucket", "doc_id", "first", "stop", "context"],
                )

    return documents.mapInArrow(run, "bucket long, doc_id long, first long, stop long, context binary")


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """(doc_id, start, stop): byte stretches made of windows that a document with a smaller id has too; they may overlap."""
    rows = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    buckets = _bucket_rows(rows).groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    shared = stored(buckets.where("low < high").select("bucket", "n"), "shared-buckets")
    split = [r.bucket for r in shared.where(F.col("n") >= SPLIT_FROM).orderBy(F.desc("n"), "bucket").limit(SPLIT_BUCKETS).collect()]
    known = documents.sparkSession.sparkContext.broadcast((bloom.build(shared, "bucket").segments, np.sort(np.array(split, np.int64).view(np.uint64))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for b in _whole_buckets(batches):
            if size + b.nbytes > HELD_BYTES:
                yield from _stretches(held)
                held, size = [], 0
            held.append(b)
            size += b.nbytes
        yield from _stretches(held)

    found = []
    for share in range(ROUNDS):
        contexts = _context_rows(rows, known, share, ROUNDS).repartition("bucket").sortWithinPartitions("bucket")
        found.append(stored(contexts.mapInArrow(run, "doc_id long, start long, stop long"), "repeated-stretches"))
    return reduce(DataFrame.unionAll, found)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows again, cut only between buckets."""
    rest: list[pa.RecordBatch] = []
    for b in batches:
        if not b.num_rows:
            continue
        keys = b.column("bucket").to_numpy()
        border = int(np.searchsorted(keys, keys[-1]))
        if border or (rest and rest[-1].column("bucket")[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*rest, b.slice(0, border)])
            rest = []
        rest.append(b.slice(border))
    if rest:
        yield pa.Table.from_batches(rest)


def _stretches(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    if tables:
        t = pa.concat_tables(tables).combine_chunks()
        column = lambda name: t.column(name).to_numpy()
        done = pc.is_null(t.column("context"))
        settled = t.filter(done)
        yield pa.RecordBatch.from_arrays([settled.column(c).combine_chunks() for c in ("doc_id", "first", "stop")], ["doc_id", "start", "stop"])
        t = t.filter(pc.invert(done)).combine_chunks()
        if not t.num_rows:
            return
        whole = next(pieces(t.column("context"), 1 << 62))[2]
        doc, start, stop = repeated(column("bucket"), column("doc_id"), column("first"), column("stop"), whole)
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(stop)], ["doc_id", "start", "stop"])


def remove_stretches(documents: DataFrame, stretches: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) per row, ``kept`` being the bytes left."""
    spans = stretches.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, starts, stops in zip(b.column("text"), b.column("starts"), b.column("stops")):
                raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(raw) + 1, np.int32)
                if starts.is_valid:
                    np.add.at(change, starts.values.to_numpy(), 1)
                    np.add.at(change, stops.values.to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(raw), int(gone.sum()), int((gone & ~np.concatenate([[False], gone])[:-1]).sum()) if len(raw) else 0, raw[~gone].tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([b.column("doc_id"), *(pa.array(c) for c in zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = documents.select("doc_id", "text").join(spans, "doc_id", "left").select(
        "doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.stop").alias("stops")
    )
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages of smaller ids; null texts are empty."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_stretches(documents, repeated_stretches(documents)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
