import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with the odd cases: missing, empty, white space only, repeated, very long, not ASCII, clashing columns."""
    texts = [
        None, "", " \n\t ", "one", "One two three four", "The cat sat on the mat, and the dog sat on the cat.",
        "The cat sat on the mat, and the dog sat on the cat.", "Ünïcode tëxt… with “quotes” and 漢字 e\u0301 \u00a0 x",
        "line a\nline a\nline b\n\nline a", "it's don't we'll <|endoftext|> #$% 123 a1b2", "word " * 30_000, " ".join(f"w{i}" for i in range(9000)),
    ]
    rows = [(i, t, "en", "clash", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, start int, _measured string").repartition(3)
