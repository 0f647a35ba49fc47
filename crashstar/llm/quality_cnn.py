"""Text quality from a byte-level convolutional network.

The network reads a whole text as overlapping chunks of ``2 * STRIDE`` bytes.
Learned filters answer to each chunk, the strongest answer of each filter over
the text is kept (max-pooling), and a logistic layer combines these into one
probability that the text is good. It is written in NumPy: fitting runs in one
task on a bounded labelled sample, scoring in every task on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.llm.labelled import labelled_sample, remainder
from crashstar.llm.text_arrays import Texts, pieces

STRIDE, CODES, FILTERS = 8, 6, 32
#: Most labelled texts of each class that fitting uses.
SAMPLE_PER_CLASS = 1500
EPOCHS = 14
ACCEPT = 0.7


class ByteNet:
    """Parameters: byte codes (256 and one for padding), the two halves of the filters, their offsets, the output layer."""

    SHAPES = {"codes": (257, CODES), "left": (STRIDE * CODES, FILTERS), "right": (STRIDE * CODES, FILTERS), "shift": (FILTERS,), "out": (FILTERS,), "bias": (1,)}

    def __init__(self, flat: np.ndarray | None = None, seed: int = 7):
        random, self.p, at = np.random.default_rng(seed), {}, 0
        scale = {"codes": 0.5, "left": 0.15, "right": 0.15, "shift": 0.0, "out": 0.1, "bias": 0.0}
        for name, shape in self.SHAPES.items():
            n = int(np.prod(shape))
            value = random.normal(0, 1, shape) * scale[name] if flat is None else flat[at : at + n].reshape(shape)
            self.p[name] = value.astype(np.float32)
            at += n

    def flat(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()]).astype(np.float32)

    def blocks(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Bytes in rows of STRIDE, each text padded to whole rows and followed by one row of padding; first row of each text."""
        sizes = np.diff(texts.offsets)
        rows = np.maximum(1, -(-sizes // STRIDE)) + 1
        first = np.concatenate([[0], np.cumsum(rows)])
        padded = np.full(first[-1] * STRIDE, 256, np.int16)
        shift = np.repeat(first[:-1] * STRIDE - texts.offsets[:-1], sizes)
        padded[np.arange(len(texts.data)) + shift] = texts.data
        return padded.reshape(-1, STRIDE), first

    def answers(self, blocks: np.ndarray) -> np.ndarray:
        """What each filter answers to each chunk, a block and the one after it."""
        coded = self.p["codes"][blocks].reshape(len(blocks), -1)
        found = coded @ self.p["left"]
        found[:-1] += (coded @ self.p["right"])[1:]
        return found

    def pooled(self, texts: Texts) -> np.ndarray:
        blocks, first = self.blocks(texts)
        edges = np.column_stack([first[:-1], first[1:] - 1]).ravel()
        return np.maximum.reduceat(self.answers(blocks), edges, axis=0)[::2] + self.p["shift"]

    def score(self, texts: Texts) -> np.ndarray:
        """One probability for each text."""
        logit = np.tanh(self.pooled(texts)) @ self.p["out"] + self.p["bias"]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))

    def gradient(self, texts: Texts, target: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Of the weighted log loss. Only the chunk that won the pooling passes it on."""
        blocks, first = self.blocks(texts)
        answers = self.answers(blocks)
        best = np.stack([answers[a : b - 1].argmax(axis=0) + a for a, b in zip(first[:-1], first[1:])])
        level = np.tanh(answers[best, np.arange(FILTERS)] + self.p["shift"])
        miss = (1 / (1 + np.exp(-(level @ self.p["out"] + self.p["bias"]))) - target) * weight / len(target)
        back = miss[:, None] * self.p["out"] * (1 - level**2)
        out = {"out": level.T @ miss, "bias": miss.sum(keepdims=True), "shift": back.sum(axis=0), "codes": np.zeros_like(self.p["codes"])}
        for name, offset in (("left", 0), ("right", 1)):
            won = blocks[best + offset]
            out[name] = np.einsum("tf,tfk->kf", back, self.p["codes"][won].reshape(*best.shape, -1), optimize=True)
            coded = (back[:, :, None] * self.p[name].T).reshape(-1, CODES)
            flat = won.reshape(-1)
            for c in range(CODES):
                out["codes"][:, c] += np.bincount(flat, coded[:, c], 257)
        return out


def fit(texts: list[str], target: np.ndarray, epochs: int = EPOCHS, batch: int = 32, rate: float = 0.01, seed: int = 7) -> ByteNet:
    """Adam on batches in a seeded order; both classes weigh the same. With one class only, the net stays near its start."""
    net, random = ByteNet(seed=seed), np.random.default_rng(seed)
    target = np.asarray(target, np.float32)
    weight = np.where(target == 1, 0.5 / max(target.mean(), 1e-6), 0.5 / max(1 - target.mean(), 1e-6)).astype(np.float32)
    mean = {k: np.zeros_like(v) for k, v in net.p.items()}
    square = {k: np.zeros_like(v) for k, v in net.p.items()}
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            some, step = order[at : at + batch], step + 1
            now = rate * (1 - step / (steps + 1))
            for k, g in net.gradient(Texts.of([texts[i] for i in some]), target[some], weight[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                net.p[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return net


def train(sample: DataFrame) -> ByteNet:
    """Fit on (doc_id, label, text) rows in one task; only the parameters come back. An empty sample gives an unfitted net."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((r["doc_id"], r["label"], r["text"] or "") for b in batches for r in b.to_pylist())
        net = fit([r[2] for r in rows], np.array([r[1] for r in rows])) if rows else ByteNet()
        yield pa.RecordBatch.from_pydict({"net": pa.array([net.flat().tobytes()], pa.binary())})

    found = sample.select("doc_id", "label", "text").repartition(1).mapInArrow(run, "net binary").collect()
    return ByteNet(np.frombuffer(bytes(found[0].net), np.float32)) if found else ByteNet()


def score_texts(documents: DataFrame, net: ByteNet) -> DataFrame:
    """(doc_id, score) for every row of ``documents``; a null text scores as the empty one."""
    flat = net.flat()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ByteNet(flat)
        for b in batches:
            scores = [own.score(texts) for _, _, texts in pieces(b.column("text"), 1 << 18)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(np.concatenate(scores or [np.zeros(0)]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def accepted(documents: DataFrame, net: ByteNet, threshold: float = ACCEPT) -> DataFrame:
    """The rows of ``documents``, unchanged, whose text scores ``threshold`` or more."""
    flat = net.flat()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ByteNet(flat)
        for b in batches:
            scores = [own.score(texts) for _, _, texts in pieces(b.column(b.schema.get_field_index("text")), 1 << 18)]
            yield b.filter(pa.array(np.concatenate(scores or [np.zeros(0)]) >= threshold))

    return documents.mapInArrow(run, documents.schema)


def train_on_tables(spark: SparkSession, sf_dir: str) -> ByteNet:
    """Fit on the labelled documents outside the held-out quarter."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return train(labelled_sample(documents, labels, "quality", remainder("doc_id", 4) != 2, SAMPLE_PER_CLASS))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, and whether its label was held out."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), train_on_tables(spark, sf_dir)).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
