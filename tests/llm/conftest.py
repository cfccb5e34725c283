"""Shared fixtures for this project's BPE vocabulary and a reference encoder from the `tokenizers` library."""

import pytest
from tokenizers import Tokenizer

from dialtally.llm.bpe import Vocabulary, vocabulary_path


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_file(vocabulary_path())


@pytest.fixture(scope="session")
def library_ids():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
