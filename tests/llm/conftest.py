import pytest
from tokenizers import Tokenizer

from forgepulse.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER
from forgepulse.llm.tokenizing import get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizers():
    names = STORAGE_TOKENIZER, PACKING_TOKENIZER
    return {name: Tokenizer.from_file(get_tokenizer_path(name)) for name in names}
