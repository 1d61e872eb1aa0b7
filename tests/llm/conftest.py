import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir():
    path = os.environ.get("TOKENIZER_DIR")
    if not path:
        pytest.skip("TOKENIZER_DIR names no vocabulary folder")
    return path


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts or (text, source) pairs, numbered from 1, with a column whose name clashes."""
    def make(*texts):
        rows = []
        for i, t in enumerate(texts, 1):
            text, source = t if isinstance(t, tuple) else (t, "a")
            rows.append((i, text, "en", source, len(text or ""), "other"))
        return spark.createDataFrame(rows, DOCS + ", TEXT string")
    return make
