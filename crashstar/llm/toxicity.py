"""Toxicity from two class-conditional Kneser-Ney models.

One bigram model is learned from toxic texts and one from ordinary texts. Both
discount their counts and back off to the same estimates, gathered from both
classes, so that rare expressions say nearly the same in either model and the
more often a class uses an expression, the more it tells the two apart. A text's
score compares the length-normalised log-likelihoods under the two models.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashstar.llm import minhash
from crashstar.llm.labelled import labelled_sample, remainder
from crashstar.llm.text_arrays import LETTERS, Texts, mix, pieces

#: Most labelled texts of each class that the models are fitted on.
SAMPLE_PER_CLASS = 1500
DISCOUNT = 0.75
#: Observations that the shared backoff is worth for each expression, besides what discounting leaves
#: to it. They keep an expression met once from telling the classes apart as one met often does.
STRENGTH = 0.5
TOXIC = 0.7
#: Least likelihood ratio statistic of an expression that tells the classes apart: chance reaches it once
#: in a thousand times. Below it both models share one estimate, else the many rare words of the
#: labelled texts would outweigh the telling ones.
SIGNIFICANT = 10.83
_START = np.uint64(0x51ED270B)


def _ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, word before, pair) hashes of every lower-cased word; the first word of a text follows a start mark."""
    owner, starts, ends = texts.words(LETTERS)
    word = texts.hashes(starts, ends)
    before = np.concatenate([[_START], word[:-1]]).astype(np.uint64)[: len(word)]
    before[np.concatenate([[True], owner[1:] != owner[:-1]])[: len(word)]] = _START
    return owner, word, before, mix(before) + word


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(is it there, its value or 0) for each wanted key."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    there = keys[at] == wanted
    return there, np.where(there, values[at], 0.0)


@dataclass
class Models:
    """What sets the toxic log-likelihood apart from the ordinary one, by sorted hash.

    ``pairs``: of a pair seen in either class; ``words``: of a word, when its pair
    was not seen. The backoff weight after a word is shared, so it cancels out.
    """

    pairs: np.ndarray
    pair_gap: np.ndarray
    words: np.ndarray
    word_gap: np.ndarray
    line: np.ndarray

    def gaps(self, texts: Texts) -> np.ndarray:
        """Per text: toxic minus ordinary log-likelihood per word; 0 without words."""
        owner, word, before, pair = _ngrams(texts)
        seen, gap = _find(self.pairs, self.pair_gap, pair)
        return texts.count(owner, np.where(seen, gap, _find(self.words, self.word_gap, word)[1])) / np.maximum(1, texts.count(owner))

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.line[0] * self.gaps(texts) + self.line[1], -30, 30)))


def _counts(among: np.ndarray, keys: np.ndarray, owner: np.ndarray, label: np.ndarray) -> np.ndarray:
    """In how many ordinary and toxic texts each of the sorted keys ``among`` occurs."""
    found = np.unique(np.searchsorted(among, keys) * len(label) + owner)
    toxic = label[found % max(1, len(label))] == 1
    return np.stack([np.bincount(found[of] // max(1, len(label)), minlength=len(among)) for of in (~toxic, toxic)]).astype(np.float64)


def _smoothed(counts: np.ndarray, history: np.ndarray, backoff: np.ndarray, strength: float) -> np.ndarray:
    """Kneser-Ney estimate of each expression after its history; the backoff alone after a history without counts."""
    after = lambda x: np.bincount(history, x)[history]
    total, extra = after(counts), strength * after(np.ones(len(counts)))
    found = np.maximum(counts - DISCOUNT, 0) + (after(np.minimum(counts, DISCOUNT)) + extra) * backoff
    return np.where(total > 0, found / np.maximum(1, total + extra), backoff)


def families(texts: Texts) -> np.ndarray:
    """For each text the first one that it resembles, directly or through others: its near copies have the same."""
    bands = minhash.band_keys(minhash.signatures(*minhash.shingle_sets(texts, 2), texts.n))
    buckets = np.unique(bands, return_inverse=True)[1].reshape(bands.shape)
    found = np.arange(texts.n)
    while texts.n:
        first = np.full(buckets.max() + 1, texts.n)
        np.minimum.at(first, buckets, found[:, None])
        now = np.minimum(found, first[buckets].min(axis=1))
        if (now == found).all():
            break
        found = now
    return found


def _telling(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each expression's share of the ordinary and of the toxic texts differs by more than chance."""
    part = texts / max(1, texts.sum())
    held = counts.sum(axis=0)
    term = lambda found, expected: np.where(found > 0, found * np.log(np.maximum(found, 1e-9) / np.maximum(expected, 1e-9)), 0)
    ratio = sum(term(c, held * p) + term(n - c, (texts.sum() - held) * p) for c, n, p in zip(counts, texts, part))
    return 2 * ratio >= SIGNIFICANT


def fit_models(texts: Texts, label: np.ndarray, family: np.ndarray) -> Models:
    """Models of one text per family and class: near copies don't make their expressions common."""
    label = np.asarray(label)
    _, originals = np.unique(family * 2 + label, return_index=True)
    sizes = np.array([(label[originals] == k).sum() for k in (0, 1)], np.float64)
    owner, word, before, pair = _ngrams(texts)
    own = np.isin(owner, originals)
    owner, word, before, pair = owner[own], word[own], before[own], pair[own]
    words, (pairs, pair_first) = np.unique(word), np.unique(pair, return_index=True)
    last, (_, history) = np.searchsorted(words, word[pair_first]), np.unique(before[pair_first], return_inverse=True)
    none = np.zeros(len(words), np.int64)
    per_word, per_pair = _counts(words, word, owner, label), _counts(pairs, pair, owner, label)
    # After how many different words a word was met, in either class; one more for all unseen words.
    follows = np.bincount(last, minlength=len(words)) / (len(pairs) + 1)
    shared_word = _smoothed(per_word.sum(axis=0), none, follows, 0)
    p_word = np.stack([_smoothed(c, none, shared_word, STRENGTH) for c in per_word])
    shared_pair = _smoothed(per_pair.sum(axis=0), history, shared_word[last], 0)
    # A rare pair says as much about the class as its last word does.
    p_pair = np.stack([_smoothed(c, history, shared_pair * (p / shared_word)[last], STRENGTH) for c, p in zip(per_pair, p_word)])

    gap = lambda p: np.log(p[1]) - np.log(p[0])
    word_gap = np.where(_telling(per_word, sizes), gap(p_word), 0.0)
    # A pair that tells nothing itself counts for what its last word tells.
    return Models(pairs, np.where(_telling(per_pair, sizes), gap(p_pair), word_gap[last]), words, word_gap, np.array([1.0, 0.0]))


def calibrate(gaps: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Slope and offset of the logistic curve from gaps to probabilities; both classes weigh the same."""
    label = np.asarray(label, np.float64)
    if not 0 < label.mean() < 1:
        return np.array([0.0, 6.0 * label.mean() - 3.0])
    weight = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean())) / len(label)
    scale = max(gaps.std(), 1e-9)
    x, line = np.column_stack([gaps / scale, np.ones(len(gaps))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        line -= np.linalg.solve(bend, x.T @ (weight * (p - label)) + 1e-4 * line)
    return np.array([line[0] / scale, line[1]])


def fit(texts: list[str | None], label: np.ndarray) -> Models:
    """Models from all the texts; the curve is fitted on texts that a model of the others has not seen."""
    label, every = np.asarray(label), Texts.of(texts).lower()
    family = families(every)
    # Near copies share a fold, or the curve would be fitted on texts as good as seen.
    fold, gaps = np.unique(family, return_inverse=True)[1] % 4, np.zeros(len(texts))
    for k in range(4):
        rest, own = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
        if len(rest) and len(own):
            gaps[own] = fit_models(Texts.of([texts[i] for i in rest]).lower(), label[rest], family[rest]).gaps(Texts.of([texts[i] for i in own]).lower())
    models = fit_models(every, label, family)
    models.line = calibrate(gaps, label)
    return models


def train(sample: DataFrame) -> Models | None:
    """Fit on (doc_id, label, text) rows in one task; None for an empty sample. The tables hold the sample's n-grams only."""
    names = [f.name for f in fields(Models)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(((r["doc_id"], r["label"], r["text"] or "") for b in batches for r in b.to_pylist()), key=lambda r: (r[0] * 2654435761 % 2**32, r))
        if rows:
            models = fit([r[2] for r in rows], np.array([r[1] for r in rows]))
            yield pa.RecordBatch.from_pydict({n: pa.array([getattr(models, n).astype(_kind(n)).tobytes()], pa.binary()) for n in names})

    found = sample.select("doc_id", "label", "text").repartition(1).mapInArrow(run, ", ".join(f"{n} binary" for n in names)).collect()
    return Models(*(np.frombuffer(bytes(found[0][n]), _kind(n)) for n in names)) if found else None


def _kind(name: str) -> type:
    return np.uint64 if name in ("pairs", "words") else np.float64 if name == "line" else np.float32


def score_texts(documents: DataFrame, models: Models | None) -> DataFrame:
    """(doc_id, score) for every row; without models every score is 0. A null text scores as the empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [shared.value.score(t.lower()) if shared.value else np.zeros(t.n) for _, _, t in pieces(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(np.concatenate(found or [np.zeros(0)]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    models = train(labelled_sample(documents, labels, "toxic", remainder("doc_id", 3) != 1, SAMPLE_PER_CLASS))
    return score_texts(documents, models).select(
        "doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
