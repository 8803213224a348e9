"""Shared DataFrame and tokenizer fixtures for the corpus tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from billferry.llm.bpe import TOKENIZER_DIR_ENV_VAR
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"{TOKENIZER_DIR_ENV_VAR} is not set.")
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR])


@pytest.fixture
def awkward_docs(frame):
    return with_conflicting_columns(
        frame(DOCS_SCHEMA, *make_edge_case_rows())
    ).coalesce(2)


@pytest.fixture
def no_docs(frame):
    return frame(DOCS_SCHEMA)
