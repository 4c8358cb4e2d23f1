"""A vocabulary path and helpers for the corpus operators' tests; the session comes from the shared fixtures."""

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
