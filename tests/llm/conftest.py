"""Small tables for the corpus operators; all texts, pages and credentials are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Build a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""

    def build(rows):
        return spark.createDataFrame(
            [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows], DOCUMENTS)
    return build


@pytest.fixture(scope="session")
def tokenizer():
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
