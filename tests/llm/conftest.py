import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from rosterflow.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def ids_of(tokenizer):
    """Return a function that computes reference token IDs with the tokenizers library."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
