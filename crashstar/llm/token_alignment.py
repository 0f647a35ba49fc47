"""Alignment of the tokens that two tokenizers cut the same texts into.

Every text is tokenised whole by a byte-level vocabulary (A) and by a piece
vocabulary (B). Where a token of each ends and the next ones both begin with a
space, the text is split. The short windows between these anchors repeat all the
time, so each is aligned once for its two tuples of token ids and remembered.

Two tokens are linked where their bytes overlap. Links are counted over all
texts; only then can a text's own links be compared with what is usual.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashstar.llm.lineage import stored
from crashstar.llm.text_arrays import Texts, pieces
from crashstar.llm.token_ids import Encoder, read_ranks

#: Windows that a worker remembers before it starts over.
REMEMBERED = 300_000
#: Linked id pairs whose counts are sent to all workers (about 100 MB). Longer lists are joined by shuffling.
MOST_SENT = 3_000_000

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"


class PieceEncoder:
    """The piece vocabulary: ids of texts, and the bytes that each id stands for."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.vocab_size())
        self.octets = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in zip(ids, map(self.model.id_to_piece, ids))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def align_window(a: tuple[int, ...], b: tuple[int, ...], sizes_a: list[int], sizes_b: list[int]) -> tuple[list[tuple[int, int]], list[str]]:
    """(linked ids, groups) of two token runs over the same bytes; a group ends where tokens of both do."""
    links, groups = [], []
    i = j = first_i = first_j = 0
    lead = sizes_a[a[0]] - sizes_b[b[0]]  # how far the token of a reaches beyond that of b
    while True:
        links.append((a[i], b[j]))
        if lead == 0:
            groups.append(f"{','.join(map(str, a[first_i : i + 1]))}|{','.join(map(str, b[first_j : j + 1]))}")
            first_i, first_j = i + 1, j + 1
            if first_i == len(a):
                return links, groups
        forward_a, forward_b = lead <= 0, lead >= 0
        if forward_a:
            i += 1
            lead += sizes_a[a[i]]
        if forward_b:
            j += 1
            lead -= sizes_b[b[j]]


class Aligner:
    """Aligns texts piece by piece and remembers the windows it has met."""

    def __init__(self, ranks: bytes, model: bytes):
        self.a, self.b = Encoder(ranks), PieceEncoder(model)
        self.octets_a = {i: token for token, i in read_ranks(ranks).items()}
        self.sizes_a, self.sizes_b = self.a.octets.tolist(), list(map(len, self.b.octets))
        self.width = len(self.sizes_b)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[tuple[bytes, bytes], int] = {}
        self.groups, self.n_groups = [], []
        self.links, self.ends = array("i"), array("q", [0])

    def _learn(self, window: tuple[bytes, bytes]) -> int:
        a, b = (tuple(np.frombuffer(ids, np.int32).tolist()) for ids in window)
        links, groups = align_window(a, b, self.sizes_a, self.sizes_b)
        self.links.extend(x * self.width + y for x, y in links)
        self.ends.append(len(self.links))
        self.groups.append(";".join(groups))
        self.n_groups.append(len(groups))
        self.known[window] = len(self.known)
        return len(self.known) - 1

    def _whole(self, texts: list[str | None]) -> tuple[list[int], Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts that both vocabularies give back byte by byte: (which, bytes, ids and counts of A, ids and counts of B)."""
        which = [i for i, t in enumerate(texts) if t]
        raw = [b" " + texts[i].encode() for i in which]
        ids_b = self.b.encode([texts[i] for i in which]) if which else []
        same = [b"".join(map(self.b.octets.__getitem__, ids)) == r for ids, r in zip(ids_b, raw)]
        ids, n = self.a.encode(Texts.of(raw))
        ends = np.cumsum(n)
        same = [s and b"".join(map(self.octets_a.__getitem__, ids[e - k : e].tolist())) == r for s, e, k, r in zip(same, ends, n, raw)]
        keep = np.array(same, bool)
        ids, n = ids[np.repeat(keep, n)], n[keep]
        ids_b = [x for x, s in zip(ids_b, same) if s]
        n_b = np.fromiter(map(len, ids_b), np.int64, len(ids_b))
        flat_b = np.fromiter((i for x in ids_b for i in x), np.int32, int(n_b.sum()))
        return [i for i, s in zip(which, same) if s], Texts.of([r for r, s in zip(raw, same) if s]), ids.astype(np.int32), n, flat_b, n_b

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text: tokens of A and B, groups, links, hash of the groups, and its distinct id pairs with how often they are linked."""
        which, whole, ids_a, n_a, ids_b, n_b = self._whole(texts)
        counts = np.zeros((4, len(texts)), np.int64)
        hashes, edges = np.full(len(texts), "", object), np.zeros(len(texts) + 1, np.int32)
        pairs = times = np.zeros(0, np.int32)
        if which:
            ends_a = np.cumsum(np.asarray(self.sizes_a)[ids_a])
            ends_b = np.cumsum(np.asarray(self.sizes_b)[ids_b])
            shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
            anchors = shared[(np.append(whole.data, 32)[shared] == 32) | np.isin(shared, whole.offsets)]
            last_a, last_b = np.searchsorted(ends_a, anchors) + 1, np.searchsorted(ends_b, anchors) + 1
            if len(self.known) > REMEMBERED:
                self._forget()
            known, raw_a, raw_b = self.known, ids_a.tobytes(), ids_b.tobytes()
            cuts_a, cuts_b = [0, *(4 * last_a).tolist()], [0, *(4 * last_b).tolist()]
            found = []
            for a, next_a, b, next_b in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:]):
                window = raw_a[a:next_a], raw_b[b:next_b]
                at = known.get(window)
                found.append(self._learn(window) if at is None else at)
            windows = np.array(found)
            owner = whole.text_of(anchors - 1)
            bounds = np.searchsorted(owner, np.arange(len(which) + 1)).tolist()
            ends = np.array(self.ends)
            size = np.diff(ends)[windows]
            counts[:, which] = n_a, n_b, whole.count(owner, np.array(self.n_groups)[windows].astype(float)), whole.count(owner, size.astype(float))
            groups = self.groups
            hashes[which] = [hashlib.sha256(";".join([groups[w] for w in found[x:y]]).encode()).hexdigest() for x, y in zip(bounds, bounds[1:])]
            at = np.arange(size.sum()) + np.repeat(ends[windows] - np.cumsum(size) + size, size)
            linked = np.repeat(np.array(which)[owner], size) << 32 | np.array(self.links)[at]
            linked, times = np.unique(linked, return_counts=True)
            pairs, times = (linked & 0xFFFFFFFF).astype(np.int32), times.astype(np.int32)
            edges = np.searchsorted(linked >> 32, np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(edges), pa.array(x)) for x in (pairs, times)]
        return [*map(pa.array, counts), pa.array(hashes, pa.string()), *lists]


def align_tokens(documents: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Tokens, groups and linked id pairs of every row of ``documents`` (doc_id, text).

    A pair is one number, A's id times the size of B's vocabulary plus B's id.
    Null and empty texts have no tokens, nor have those that a vocabulary doesn't
    give back exactly.
    """
    shared = documents.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for b in batches:
            for first, last, texts in pieces(b.column("text")):
                raw, cuts = texts.data.tobytes(), texts.offsets.tolist()
                columns = aligner.align([raw[x:y].decode() for x, y in zip(cuts, cuts[1:])])
                names = [c.split()[0] for c in _ALIGNED.split(", ")]
                yield pa.RecordBatch.from_arrays([b.column("doc_id").slice(first, last - first), *columns], names)

    return documents.select("doc_id", "text").mapInArrow(run, _ALIGNED)


def compare_with_corpus(aligned: DataFrame, width: int, most_sent: int = MOST_SENT) -> DataFrame:
    """Add to each text how many links are the most usual ones for their B id (``n_best``), and the sum of all its links' counts.

    ``width`` is the size of B's vocabulary. A link's count says how many links of all texts have its two ids.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    counts = links.groupBy("pairs").agg(F.sum("times").alias("count"))
    # One B id has at most as many pairs as A has ids.
    best = F.max("count").over(Window.partitionBy(F.col("pairs") % width))
    usual = stored(counts.withColumn("best", F.col("count") == best), "links")
    joined = links.join(F.broadcast(usual) if usual.count() <= most_sent else usual, "pairs")
    sums = joined.groupBy("row").agg(F.sum(F.expr("IF(best, times, 0)")).alias("n_best"), F.sum(F.expr("times * count")).alias("count_sum"))
    return aligned.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def align_vocabularies(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies meet in every document, with the vocabulary files of ``folder`` or TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            files.append(f.read())
    aligned = align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), *files)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return compare_with_corpus(aligned, sentencepiece.SentencePieceProcessor(model_proto=files[1]).vocab_size()).select(columns)
