"""Fixtures for the public vocabularies and the reference tokenizers that the operators must match."""

import os

import pytest
import tiktoken
from tokenizers import Tokenizer

from cohortwise.llm.bpe import read_ranks
from cohortwise.llm.pretokens import SPLIT_PATTERN
from cohortwise.llm.queries import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return tokenizer_file


@pytest.fixture(scope="session")
def ranks(vocabulary_file):
    return read_ranks(vocabulary_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="session")
def encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def tokenizer(vocabulary_file):
    return Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
