"""Shared tokenizer and edge-case document fixtures for the corpus tests."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dwellrank.llm.queries import END_ID, TOKENIZER_FILE, load_default_encoder
from dwellrank.llm.tokenizing import TextEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def encoder(spark) -> TextEncoder:
    return load_default_encoder(spark)


@pytest.fixture(scope="session")
def whole_ids() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a full text directly with the tokenizer and appends ``END_ID``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])
