import os

import pytest
from tokenizers import Tokenizer

from riskledger.llm.tokenizing import DEFAULT_TOKENIZER_FILE


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that gets a full text's token IDs directly from ``tokenizers``."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
