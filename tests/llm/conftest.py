import os

import pytest

from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import frame


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return with_conflicting_columns(frame(spark, DOCUMENTS_SCHEMA, []))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]
