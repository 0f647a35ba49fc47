import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from crashstar.llm import token_alignment


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def files():
    return vocabulary("byte_bpe_50k.tiktoken"), vocabulary("piece_bpe_32k.model")


def plain(texts, files):
    """Per text (n_a, n_b, n_groups, n_links, n_best, count_sum, hash) from the byte ranges of single tokens."""
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    octets_a = {i: token for token, i in token_alignment.read_ranks(files[0]).items()}
    b = token_alignment.PieceEncoder(files[1])
    found, counts = [], Counter()
    for text in texts:
        raw = f" {text}".encode()
        ids_a = whole.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = b.encode([text])[0] if text else []
        if not text or b"".join(octets_a[i] for i in ids_a) != raw or b"".join(b.octets[i] for i in ids_b) != raw:
            found.append(None)
            continue
        ranges = []
        for ids, octets in ((ids_a, octets_a), (ids_b, b.octets)):
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(octets[i]), i))
                at += len(octets[i])
            ranges.append(own)
        shared = sorted({e for _, e, _ in ranges[0]} & {e for _, e, _ in ranges[1]})
        groups = [
            "|".join(",".join(str(i) for _, e, i in own if before < e <= end) for own in ranges) for before, end in zip([0, *shared], shared)
        ]
        links = [(i, j) for x, y, i in ranges[0] for u, v, j in ranges[1] if x < v and u < y]
        counts.update(links)
        found.append((len(ids_a), len(ids_b), groups, links))
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    return [
        (0,) * 6 + ("",) if f is None else
        (f[0], f[1], len(f[2]), len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), hashlib.sha256(";".join(f[2]).encode()).hexdigest())
        for f in found
    ]


ODD = [
    None, "", " ", "a", "two  spaces and\ttabs\n\n new line", "<|endoftext|> and </s> are plain text", "▁ a mark that stands for a space",
    "naïve café 東京 🙂🙂 ﬁ", "unbelievable counterrevolutionaries' don't", "the the the the", "\x00 zero", "x" * 300, "tail   ",
]


@pytest.mark.parametrize("most_sent", [10**6, 0])
def test_alignment_of_odd_texts(spark, files, most_sent):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)]
    aligned = token_alignment.align_tokens(spark.createDataFrame(rows, "doc_id long, text string, pairs string"), *files)
    found = {r.doc_id: r for r in token_alignment.compare_with_corpus(aligned, 32_000, most_sent).collect()}
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(found[i][n] for n in names) for i in range(len(ODD))] == plain(ODD, files)


def test_forgotten_windows_are_learned_again(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 1)
    aligner = token_alignment.Aligner(*files)
    first = aligner.align(ODD)
    aligner.align(["something else entirely", None])
    assert aligner.align(ODD) == first


def test_null_ids_and_no_documents(spark, files):
    rows = spark.createDataFrame([(None, "some text"), (None, "some text"), (1, None)], "doc_id long, text string")
    aligned = token_alignment.align_tokens(rows, *files)
    assert token_alignment.compare_with_corpus(aligned, 32_000).count() == 3
    assert token_alignment.compare_with_corpus(aligned.limit(0), 32_000).count() == 0
