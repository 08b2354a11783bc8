import os
from pathlib import Path

import pytest

from tests.support import LARGE_INPUT_CONF, settings
from tillhouse.llm.bounded import BROADCAST_BYTES
from tillhouse.llm.queries import TOKENIZER_NAME


@pytest.fixture
def without_broadcasts(spark):
    """Force a small corpus through the code paths used when lookup tables are too large to broadcast."""
    with settings(spark, {**LARGE_INPUT_CONF, BROADCAST_BYTES: -1}):
        yield


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
