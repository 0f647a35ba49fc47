import os
import tempfile

import pytest

from crashstar.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="llm-tests-"))
    yield session


@pytest.fixture(scope="session")
def texts():
    """Made-up texts with the odd cases: null, empty, blank, very long, repeated and nearly repeated ones."""
    base = " ".join(f"word{i * 7 % 101}x{i}" for i in range(120))
    return [
        None, "", " \n\t", "one", "One", "a b", base, base, base.replace("word7x1 ", "changed "), "é è ü é è ü é è ü",
        "same line here\nsame line here\n\nother", "### $$$ %%% " * 30, base + "\n" + "tail " * 3, "long " * 40_000,
    ]


@pytest.fixture(scope="session")
def documents(spark, texts):
    """(doc_id, text) and columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", 0.5, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, bucket string")


def rank_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()
