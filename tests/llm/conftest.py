"""Small tables of documents for the tests."""

from __future__ import annotations

import os

import pytest

# Columns whose names an operator might use itself.
CLASHING = "doc_id long, text string, lang string, source string, id string, kept string, shard int, score int, _text string, _id int, _gone int, _language string, gone string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def frame(spark):
    """A function from (doc_id, text) pairs to documents with other columns, null in places, beside them."""

    def make(*rows: tuple[int | None, str | None]):
        full = [(i, t, None, "s", None, "x", None, 3, "y", 4, None, "z", "w") for i, t in rows]
        return spark.createDataFrame(full, CLASHING)

    return make
