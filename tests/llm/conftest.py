"""Fixtures for the corpus operator tests."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS
from tradelens.llm.queries import VOCABULARY_FILE, load_default_codec
from tradelens.sources.scratch import materialize_as_parquet


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    """Return the path to a sample corpus of 1,000 documents."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory for two-partition DataFrames with extra columns to expose name collisions in the operators."""

    def create_df(rows, schema="doc_id bigint, text string"):
        df = spark.createDataFrame(
            spark.sparkContext.parallelize(list(rows), 2), schema
        )
        extra_columns = {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
        return materialize_as_parquet(df.withColumns(extra_columns), "test-rows")

    return create_df


@pytest.fixture(scope="session")
def odd_documents(frame):
    return frame(EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(frame):
    return frame([])


@pytest.fixture(scope="session")
def codec():
    return load_default_codec()


@pytest.fixture(scope="session")
def library_tokenizer():
    """Load the same vocabulary with the reference ``tokenizers`` library, which applies merges sequentially."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
