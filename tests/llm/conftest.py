"""Python workers import the library too, so its folder must be on their path; and shared small tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

REPO = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([REPO, *filter(None, [os.environ.get("PYTHONPATH")])])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size string"


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text, source) rows, with extra columns whose names operators use too."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", s, 0, 9.0, "large") for i, t, s in rows], SCHEMA)

    return build


# Null id, null, empty and blank texts, a repeated row, and a text of one very long word.
ODD_ROWS = [(None, "no id here", "a"), (1, None, "a"), (2, "", None), (3, " \t\n ", "b"), (4, "twice the same row", "b"),
            (4, "twice the same row", "b"), (5, "x" * 20_000, "c"), (6, "Ünïcode 中文 text ☃ don't", "c")]
