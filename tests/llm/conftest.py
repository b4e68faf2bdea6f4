"""Small tables for the corpus operations."""

import pytest
from pyspark.sql import types as T

DOCS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                     T.StructField("kept", T.StringType()), T.StructField("node", T.IntegerType())])


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds documents from ``(doc_id, text)`` pairs, with extra columns whose names clash."""

    def build(rows):
        return spark.createDataFrame([(i, text, "x", None) for i, text in rows], DOCS)

    return build
