"""Rule-based quality filter that tries the most telling rules first.

Every text is measured for the base report. Further rules run as a cascade: on
a sample each rule's time per text and its share of rejections are estimated,
the rules are ordered by rejections per second, and each then sees only the
texts that all rules before it let through. The order decides the cost alone;
a text is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crashstar.llm.text_arrays import SPACED, Texts, first_of_each, owned, pieces, window_hashes

#: Texts on which cost and rejections are estimated.
SAMPLE_ROWS = 400
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)])
_CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80

BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Per text: words, code points in words, symbols, lines equal to an earlier one, words in repeated 3-word windows."""
    owner, starts, ends = texts.words()
    per_byte = texts.text_of(np.arange(len(texts.data)))
    at, window = window_hashes(texts.hashes(starts, ends), owner, 3)
    order, first, size = first_of_each(owned(window, owner[at]))
    repeated = at[order[np.repeat(size > 1, size)]]
    covered = np.zeros(len(owner) + 2, bool)
    for k in range(3):
        covered[repeated + k] = True
    return {
        "n_words": texts.count(owner),
        "word_chars": texts.count(per_byte[(SPACED & _CHARACTER_STARTS)[texts.data]]),
        "n_symbols": texts.count(per_byte[_SYMBOLS[texts.data]]),
        "n_dup_lines": _repeated_lines(texts, starts),
        "n_repeat_words": texts.count(owner[covered[: len(owner)]]),
    }


def _lines(texts: Texts, word_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the lines with a word."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.unique(np.concatenate([texts.offsets[1:], breaks]))
    if not len(word_starts):
        return (np.zeros(0, np.int64),) * 3
    starts = starts[np.unique(np.searchsorted(starts, word_starts, "right") - 1)]
    return texts.text_of(starts), starts, ends[np.searchsorted(ends, starts, "right")]


def _repeated_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    owner, starts, ends = _lines(texts, word_starts)
    order, first, _ = first_of_each(owned(texts.hashes(starts, ends), owner))
    again = np.ones(len(owner), bool)
    again[order[first]] = False
    return texts.count(owner[again])


def _share(texts: Texts, member: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Share of the ``among`` bytes of each text that are members."""
    sums = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[texts.data])])[texts.offsets])
    return sums(member & among) / np.maximum(1, sums(among))


def _mean_word(texts: Texts) -> np.ndarray:
    """Characters per word, in any script."""
    owner, _, _ = texts.words()
    return texts.count(texts.text_of(np.flatnonzero(SPACED[texts.data] & _CHARACTER_STARTS[texts.data]))) / np.maximum(1, texts.count(owner))


def _repeated_line_share(texts: Texts) -> np.ndarray:
    _, starts, _ = texts.words()
    return _repeated_lines(texts, starts) / np.maximum(1, texts.count(_lines(texts, starts)[0]))


#: Rule name: which texts it rejects.
RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "symbols": lambda t: _share(t, _SYMBOLS, SPACED) > 0.1,
    "capitals": lambda t: _share(t, _CAPITALS, _LETTERS) > 0.5,
    "few_letters": lambda t: _share(t, _LETTERS | ~_CHARACTER_STARTS, SPACED) < 0.6,
    "word_length": lambda t: np.abs(_mean_word(t) - 8.5) > 6.5,
    "repeated_lines": lambda t: _repeated_line_share(t) > 0.5,
}


def order_rules(texts: Texts, rules: dict[str, Callable[[Texts], np.ndarray]] = RULES) -> list[str]:
    """Rule names by rejections per second on the sample, most first; in their own order without a sample."""
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = rule(texts).mean() if texts.n else 0.0
        worth[name] = rejected / max(time.perf_counter() - began, 1e-9)
    return sorted(rules, key=lambda name: -worth[name])


def cascade(texts: Texts, alive: np.ndarray, order: list[str], rules: dict[str, Callable[[Texts], np.ndarray]] = RULES) -> np.ndarray:
    """Which of the ``alive`` texts no rule rejects."""
    left = np.flatnonzero(alive)
    for name in order:
        if not len(left):
            break
        sizes = np.diff(texts.offsets)[left]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        data = texts.data if len(left) == texts.n else texts.data[np.arange(offsets[-1]) + np.repeat(texts.offsets[left] - offsets[:-1], sizes)]
        left = left[~rules[name](Texts(data, offsets))]
    kept = np.zeros(texts.n, bool)
    kept[left] = True
    return kept


def apply_rules(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Each row's ``doc_id`` with the base report, ``base_failed`` and ``kept``. A null text has no words and fails."""
    sample = [r.text for r in documents.select("text").limit(sample_rows).collect()]
    order = order_rules(Texts.of(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, last, texts in pieces(b.column("text")):
                found = measure(texts)
                failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
                kept = cascade(texts, ~failed, order)
                columns = [b.column("doc_id").slice(first, last - first), *(pa.array(found[k]) for k in BASE), pa.array(failed), pa.array(kept)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *BASE, "base_failed", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"{c} long" for c in BASE)
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {columns}, base_failed boolean, kept boolean")


def filter_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The report and verdict for every document."""
    return apply_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
