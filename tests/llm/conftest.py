"""Reference tokenizer fixtures shared by the corpus tests."""

import pytest
import tokenizers

from tendermill.llm.vocabularies import WORD_BPE, Vocabulary, read_vocabulary


@pytest.fixture(scope="session")
def word_bpe() -> Vocabulary:
    return read_vocabulary(WORD_BPE)


@pytest.fixture(scope="session")
def library_ids(word_bpe):
    """Return a function that encodes a full text to token IDs with the `tokenizers` library."""
    tokenizer = tokenizers.Tokenizer.from_buffer(word_bpe.content)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
