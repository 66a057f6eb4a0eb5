import os

import pytest
from tokenizers import Tokenizer

from wireloom.llm.tokens import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def vocabulary(spark):
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that gets token ids by calling the tokenizer directly on the full text."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
