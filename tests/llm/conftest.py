from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from basketkin.llm.bpe import load_tokenizer
from tests.llm.support import EDGE_CASE_DOCS, documents, with_conflicting_columns


@pytest.fixture
def awkward(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))


@pytest.fixture
def nothing(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def codec():
    return load_tokenizer()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
