import os

import pytest

from tests.conftest import spark

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; identifiers count from 0."""

    def build(*texts, copies=1):
        rows = [(i, t, "en" if i % 2 else None, "s", len(t) if t else None) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows * copies, SCHEMA)

    return build


@pytest.fixture(scope="session")
def small_corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
