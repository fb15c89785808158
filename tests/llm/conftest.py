"""Helpers for the training-data operators: small tables with odd rows, and an extra column whose name clashes."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Builds (doc_id, text, score, spans) rows from a dict or list of pairs."""
    def build(rows):
        pairs = rows.items() if isinstance(rows, dict) else rows
        return spark.createDataFrame([(i, t, "x", 1) for i, t in pairs], "doc_id long, text string, score string, spans int")
    return build
