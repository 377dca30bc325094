"""Small document tables that the tests build."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Make a table of (doc_id, text[, lang, source]) with an extra column of a clashing name."""
    def make(*rows):
        full = [(i, *(list(r) + [None] * 4)[:4], "extra") for i, r in enumerate(rows)]
        return spark.createDataFrame([r[1:] for r in full], "doc_id long, text string, lang string, source string, size string")
    return make
