import pytest
from tokenizers import Tokenizer

from tonemill.llm.queries import TOKENIZER_FILENAME
from tonemill.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(TOKENIZER_FILENAME)


@pytest.fixture(scope="session")
def plain_ids(tokenizer_path):
    """Return a reference encoder that maps a whole text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
