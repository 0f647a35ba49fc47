"""Each operator against a plain version of what it promises, on small texts with odd cases."""

import math
import re
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashstar.llm import (
    bloom,
    decontamination,
    minhash,
    mixing,
    near_duplicates,
    quality_cnn,
    quality_rules,
    repeated_passages,
    toxicity,
    training_order,
    warc,
)
from crashstar.llm.text_arrays import Texts
from crashstar.llm.token_ids import Encoder
from tests.llm.conftest import rank_file

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_rules_report(documents, texts):
    found = by_id(quality_rules.apply_rules(documents))
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert tuple(found[i][k] for k in quality_rules.BASE) == expected
        assert found[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (found[i].kept and found[i].base_failed)


def test_rule_order_changes_no_verdict(texts):
    all_texts, names = Texts.of(texts), list(quality_rules.RULES)
    alive = np.ones(len(texts), bool)
    assert (quality_rules.cascade(all_texts, alive, names) == quality_rules.cascade(all_texts, alive, names[::-1])).all()


def test_word_length_counts_characters():
    texts = Texts.of(["საქართველო მდებარეობს", "word " * 9, "x" * 16, "a b", ""])
    assert quality_rules.RULES["word_length"](texts).tolist() == [False, False, True, True, True]


def test_quality_net_learns_and_scores_whole_texts(documents):
    good, bad = ["plain words in a row " * 5] * 20, ["plain words ### $$$ in a row " * 5] * 20
    net = quality_cnn.fit(good + bad, np.array([1] * 20 + [0] * 20), epochs=20)
    late = "plain words in a row " * 500 + " ### $$$ "
    scores = net.score(Texts.of([good[0], bad[0], late, ""]))
    assert scores[0] > 0.7 > scores[2] and scores[1] < 0.3 and 0 <= scores[3] <= 1
    assert quality_cnn.accepted(documents, net).columns == documents.columns
    assert quality_cnn.score_texts(documents, net).count() == documents.count()


def test_toxicity_models():
    # The insult stands for toxic text and is made up for this test. Near copies count once, so the texts differ.
    others = lambda k: " ".join(f"w{i}" for i in np.random.default_rng(k).integers(0, 200, 12))
    plain = [f"the {others(k)} of it all went well today" for k in range(80)]
    toxic = [t.replace(" of", " blargface of") for t in plain]
    models = toxicity.fit(plain + toxic, np.array([0] * len(plain) + [1] * len(toxic)))
    scores = models.score(Texts.of(["you are a blargface", "you are a friend", ""]).lower())
    assert scores[0] > 0.7 > scores[1] and 0 <= scores[2] <= 1


def test_toxicity_from_few_texts():
    # The insults and the texts around them are made up for this test.
    def text(k, extra=()):
        drawn = np.random.default_rng(k)
        words = [f"w{i}" for i in drawn.integers(0, 300, 60)]
        for insult in extra:
            words.insert(drawn.integers(0, 60), insult)
        return " ".join(words)

    toxic = [text(k, ["blargface", "snorkwit"][k % 2 :][:1]) for k in range(24)]
    models = toxicity.fit(toxic + [text(k) for k in range(100, 300)], np.array([1] * 24 + [0] * 200))
    insulting, plain = (models.gaps(Texts.of([text(k, extra) for k in range(500, 560)])) for extra in (["blargface", "snorkwit"], []))
    assert np.mean(insulting > np.quantile(plain, 0.9)) > 0.8
    word = lambda models: models.word_gap[np.searchsorted(models.words, Texts.of(["blargface"]).hashes(np.array([0]), np.array([9])))]
    label, once = np.array([1] * 24 + [0] * 200), Texts.of(toxic + [text(k) for k in range(100, 300)])
    copied = Texts.of(toxic[:1] * 50 + toxic[1:] + [text(k) for k in range(100, 300)])
    more = toxicity.fit_models(copied, np.array([1] * 73 + [0] * 200), toxicity.families(copied))
    assert word(more) == word(toxicity.fit_models(once, label, toxicity.families(once))) > 0


def test_toxicity_models_are_kneser_ney_models():
    """Counts, discount and shared backoff as written out for single words."""
    rows = [("bad bad word here", 1), ("bad thing", 1), ("bad luck here", 1), ("good thing here", 0), ("good word", 0), ("good luck today", 0)]
    rows = [(f"{t} x{k}", y) for k in range(6) for t, y in rows]
    texts, label = Texts.of([t for t, _ in rows]), np.array([y for _, y in rows])
    models = toxicity.fit_models(texts, label, np.arange(len(rows)))
    per_class = [Counter(w for t, y in rows if y == k for w in set(t.split())) for k in (0, 1)]
    follows = {w: len({(a, w) for t, _ in rows for a, b in zip(["<s>", *t.split()], t.split()) if b == w}) for w in per_class[0] | per_class[1]}
    pairs, d, s = sum(follows.values()) + 1, toxicity.DISCOUNT, toxicity.STRENGTH

    def smoothed(counts, backoff, strength):
        total, extra = sum(counts.values()), strength * len(follows)
        left = sum(min(d, n) for n in counts.values()) + extra
        return {w: (max(counts[w] - d, 0) + left * backoff[w]) / (total + extra) for w in follows}

    shared = smoothed(per_class[0] + per_class[1], {w: n / pairs for w, n in follows.items()}, 0)
    ordinary, toxic = (smoothed(c, shared, s) for c in per_class)
    for w in ("bad", "good"):
        held = models.word_gap[np.searchsorted(models.words, Texts.of([w]).hashes(np.array([0]), np.array([len(w)])))]
        assert held == pytest.approx(math.log(toxic[w] / ordinary[w]))


def test_near_duplicates(documents, texts):
    found = by_id(near_duplicates.find_groups(documents, width=2))
    sets = []
    for text in texts:
        words = SPACED.findall(lower(text))
        sets.append({tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in found] == [(len(sets[i]), group[i], group[i] == i) for i in found]


@pytest.mark.parametrize("rounds", [0, near_duplicates.ROUNDS])
def test_near_copies_within_a_template(spark, rounds, monkeypatch):
    """Texts from one template are 77 % alike and stay apart; only the copy of one of them is linked."""
    monkeypatch.setattr(near_duplicates, "SLICE", 8)
    shared = " ".join(f"shared{i}" for i in range(201))
    rows = [(k, " ".join([shared, *(f"own{k}x{i}" for i in range(30))])) for k in range(60)]
    rows += [(60, rows[59][1] + " more words at its end"), (60, "another text of that id"), (61, "another text of that id now")]
    found = near_duplicates.find_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=2, rounds=rounds)
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(k, min(k, 59)) for k in range(62)}


def test_components_of_a_chain(spark):
    links = spark.range(30).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component_id for r in near_duplicates.components(links).collect()} == {0}


def test_signatures_estimate_similarity():
    words = [f"w{i}" for i in range(1000)]
    sets = Texts.of([" ".join(words[:900]), " ".join(words[100:])])
    a, b = minhash.signatures(*minhash.shingle_sets(sets, 1), 2)
    assert abs((a == b).mean() - 0.8) < 0.15


@pytest.mark.parametrize("split_from", [2, 1000])
def test_repeated_passages(documents, texts, split_from, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SPLIT_FROM", split_from)
    found = by_id(repeated_passages.remove_stretches(documents, repeated_passages.repeated_stretches(documents)))
    seen = {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        own = {raw[k : k + 50] for k in range(len(raw) - 49)}
        for k in range(len(raw) - 49):
            if raw[k : k + 50] in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(dict.fromkeys(own))
        spans = sum(b and not a for a, b in zip(b"\0" + gone, gone))
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(raw), sum(gone), spans)
        assert bytes(found[i].kept) == bytes(c for c, g in zip(raw, gone) if not g)


def test_windows_of_split_buckets_travel_without_their_bytes(spark):
    line = "a line that all of these made-up documents have in common, word for word"
    rows = spark.createDataFrame([(i, f"{i} {line} {i * i}") for i in range(40)], "doc_id long, text string").repartition(8)
    every = np.unique(repeated_passages.anchors(Texts.of([r.text for r in rows.collect()]))[0])
    known = spark.sparkContext.broadcast((np.full((1, 1 << 19), 255, np.uint8), every))
    shares = [repeated_passages._context_rows(rows, known, k, 2).collect() for k in range(2)]
    assert all(shares) and not any(r.context for share in shares for r in share)
    assert not {r.bucket for r in shares[0] if r.context is not None} & {r.bucket for r in shares[1] if r.context is not None}


def test_segments_fill_evenly_from_lowest_hashes(spark):
    draw = np.random.default_rng(2)
    keys = draw.integers(0, 1 << 64, (100_000, 35), dtype=np.uint64).min(axis=1)
    frame = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "key long")
    held = bloom.build(frame, "key")
    assert held.may_hold(keys).all() and held.may_hold(draw.integers(0, 1 << 64, 100_000, dtype=np.uint64)).mean() < 0.03
    sizes = [r.n for r in frame.selectExpr("shiftright((key & 4294967295L) * 8L, 32) AS s").groupBy("s").agg(F.count("*").alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * len(keys) / 8


def test_decontamination(spark, documents, texts):
    items = [(1, " ".join(texts[6].split()[20:45])), (2, "É è ü"), (3, "ONE"), (4, None), (5, "not there at all"), (6, "")]
    found = by_id(decontamination.find_contamination(documents, spark.createDataFrame(items, "item_id long, text string")))
    windows = {}
    for item, text in items:
        words = LETTERS.findall(lower(text))
        for k in range(max(0, len(words) - 10) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    for i, text in enumerate(texts):
        words, hit, of = LETTERS.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    of |= names
        assert (found[i].n_words, found[i].n_hit, found[i]["items"], found[i].contaminated) == (len(words), len(hit), sorted(of), bool(hit))


def test_mixing_meets_targets(spark):
    rows = [(i, f"s{i % 4}", 5 + i % 7) for i in range(4000) if i % 4 or i < 400]
    docs = spark.createDataFrame([*rows, (-1, None, 0)], "doc_id long, source string, n long")
    mixed = mixing.mix(docs, mixing.repeating_weights(docs), F.col("n"), F.lit(1.0)).cache()
    per_source = mixed.groupBy("source").agg(F.sum(F.col("epochs") * F.col("size")).alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    assert sum(r.target for r in per_source) == pytest.approx(sum(n for *_, n in rows))
    assert all(abs(r.taken - r.target) <= 12 and r.target <= 3 * r.size for r in per_source)
    assert mixed.agg(F.max("epochs")).first()[0] <= 3
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(3), mixing.repeating_weights(docs), F.col("n"), F.lit(1.0)).collect())


def test_permutation_is_one_to_one():
    for count in (1, 2, 3, 10, 1000, 4097):
        assert sorted(training_order.permute(np.arange(count), count, 5).tolist()) == list(range(count))


def test_token_shards_round_trip(spark, documents, texts):
    path = tempfile.mkdtemp(prefix="llm-tests-") + "/shards"
    training_order.write_shards(documents, path, rank_file(), end_id=50256, length=16, shard_bytes=1 << 16)
    rows = training_order.read_shards(spark, path, length=16).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    plain = Encoder(rank_file()).encoding
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.part)
        assert [x for r in own for x in r["ids"]] == [*plain.encode_ordinary(text or ""), 50256]


def test_archives_round_trip(spark):
    pages = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "http://c.example", ""), (5, "u", "<b>" * 9000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = tempfile.mkdtemp(prefix="llm-tests-") + "/archives"
    warc.write_archives(df, path)
    found = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(raw), warc.payload_digest(raw))
        assert found[page_id].html == ((html or "") if found[page_id].record_type == "response" else None)


def test_pairs_of_a_large_family_grow_with_its_size(spark):
    """Near copies that all resemble each other are compared with few leaders, not with each other."""
    draw = np.random.default_rng(3)

    def pairs(size):
        rows = []
        for k in range(size):
            words = [f"w{i}" for i in range(200)]
            for i in draw.choice(200, 3, replace=False):
                words[i] = f"own{k}x{i}"
            rows.append((k, " ".join(words)))
        described = near_duplicates.describe(spark.createDataFrame(rows, "doc_id long, text string"), 2)
        buckets = described.select("doc_id", F.explode("bands").alias("bucket")).cache()
        return sum(near_duplicates._leader_pairs(buckets, None, salt).count() for salt in range(near_duplicates.ROUNDS))

    assert pairs(800) < 6 * pairs(200)


def test_pairs_between_large_components_do_not_grow_with_their_members(spark):
    members = spark.range(600).select(F.col("id").alias("doc_id"))
    buckets = members.crossJoin(spark.range(4).select(F.col("id").alias("bucket")))
    labels = members.withColumn("component_id", F.col("doc_id") % 2)
    assert 0 < near_duplicates._leader_pairs(buckets, labels, 1).count() <= near_duplicates.LATER_LEADERS
