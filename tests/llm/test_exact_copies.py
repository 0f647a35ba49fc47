import hashlib
import re

from crashstar.llm import exact_copies


def plain(rows):
    """{(doc_id, keep_id, group_size, digest): rows}, by hashing every text."""
    groups = {}
    for doc_id, text in rows:
        normal = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups.setdefault(hashlib.sha256(normal.encode()).hexdigest(), []).append(doc_id)
    order = lambda i: (i is None, i or 0)
    return sorted(((order(i), order(min(ids, key=order)), len(ids), digest) for digest, ids in groups.items() for i in ids))


def found_rows(df):
    order = lambda i: (i is None, i or 0)
    return sorted((order(r.doc_id), order(r.keep_id), r.group_size, r.digest) for r in df.collect())


def test_copies_of_odd_texts(spark, texts):
    same_start = "x" * 100
    odd = [(i, t) for i, t in enumerate(texts)] + [
        (100, "a\tb"), (99, "a  b"), (101, " a b"), (None, "a b"), (None, "only here"), (100, "a b"), (100, "a b"),
        (102, same_start + "1"), (103, same_start + "2"), (104, same_start + "2"), (105, "é" * 60), (106, "é" * 60),
    ]
    found = exact_copies.find_copies(spark.createDataFrame(odd, "doc_id long, text string"), every_digest=True)
    assert found_rows(found) == plain(odd)
    # One row stays for each text, also where rows repeat both id and text.
    assert found.where("kept").count() == len({r[3] for r in plain(odd)})


def test_only_possible_copies_are_hashed(spark):
    rows = [(1, "one length"), (2, "two length"), (3, "longer than the others"), (4, "one length")]
    found = {r.doc_id: r for r in exact_copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].digest == found[4].digest == hashlib.sha256(b"one length").hexdigest()
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, True, True, False]
    assert found[3].digest is None


def test_no_documents(documents):
    assert exact_copies.find_copies(documents.limit(0)).count() == 0


def test_extra_columns(documents, texts):
    assert exact_copies.find_copies(documents.selectExpr("*", "1 AS n", "2 AS place", "3 AS digest")).count() == len(texts)
