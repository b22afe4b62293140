import os
from pathlib import Path

import pytest

from tests.support.frames import settings


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" not in request.fixturenames:
        yield
        return
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder with word_bpe_49k.json and byte_bpe_50k.json.",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])
