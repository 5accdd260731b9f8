"""Small document tables with the odd rows that every corpus operator must survive."""

import os

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))


@pytest.fixture(scope="session")
def frame(spark):
    """Builds documents from (doc_id, text) or full rows."""
    def build(rows):
        return spark.createDataFrame([tuple(r) + (None,) * (5 - len(r)) for r in rows], DOCUMENTS)
    return build
