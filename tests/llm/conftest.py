import os
from pathlib import Path

import pyarrow as pa
import pytest

from tallyspan.llm.byte_pairs import Tokenizer


@pytest.fixture(scope="session", autouse=True)
def warm_arrow():
    """Trigger Arrow's lazy pandas import up front so it cannot exceed a Hypothesis deadline."""
    pa.array([])


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def data_dir():
    return lambda name: str(Path(os.environ["TEST_DATA_DIR"]) / name)
