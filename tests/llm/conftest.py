"""Fixtures for the sample documents and reference token IDs computed directly by the tokenizer."""

from __future__ import annotations

import os
from functools import cache

import pytest
from tokenizers import Tokenizer

from pageloom.llm.queries import TOKENIZER_FILE
from tests.support import read_table_rows


@pytest.fixture(scope="session")
def sample(data_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(data_dir, "documents")
    ]


@pytest.fixture(scope="session")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )
