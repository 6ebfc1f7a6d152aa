"""Reference tokenizer fixture for validating the encoders."""

import pytest
from tokenizers import Tokenizer

from beatwatch.llm.pieces import read_tokenizer_json


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_json())
