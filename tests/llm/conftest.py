import os

import pytest

from playlens.llm.tables import default_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of tokenizer files.")
    return default_tokenizer_path()
