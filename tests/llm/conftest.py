"""Small document tables for the operators of training data."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from texts, or (id, text) pairs, to a table of documents."""

    def make(*texts, source="a"):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, "en", source, len(t or "")) for i, t in pairs]
        return spark.createDataFrame(rows, SCHEMA)

    return make
