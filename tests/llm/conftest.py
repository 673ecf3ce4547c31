"""Shared fixture for the tokenizer vocabulary files."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "Set TOKENIZER_DIR to the folder of the vocabulary files."
    )
