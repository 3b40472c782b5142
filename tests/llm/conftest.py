"""Fixtures for the vocabulary, the reference tokenizer and the sample corpus."""

import os

import pytest
from tokenizers import Tokenizer

from linkrank.llm.queries import VOCABULARY_FILE, load_default_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


@pytest.fixture(scope="session")
def corpus(crawl_folder):
    return crawl_folder("sf0.01")
