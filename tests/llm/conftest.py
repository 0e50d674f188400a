import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def docs_001(spark):
    return spark.read.parquet(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / "documents.parquet"))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
