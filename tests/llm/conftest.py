"""Helpers of the corpus tests: a quick way to small documents tables."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with ids from 0, and a column whose name could clash with the operators' own."""
    def make(texts, langs=None, sources=None):
        rows = [(i, t, (langs or [None] * len(texts))[i], (sources or ["s"] * len(texts))[i], None if t is None else len(t), i)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, `page.id` long").repartition(3)
    return make
