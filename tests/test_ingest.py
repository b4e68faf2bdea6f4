import random
import re

import pytest
from hypothesis import  settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from marquee import schemas
from marquee.sources.store import TableStore


@pytest.fixture()
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def _lines(spark, rows):
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_replace_never_appends_and_survives_a_failed_write(spark, store):
    df = spark.createDataFrame([(1, 1, None, None), (1, 1, None, None)], schemas.RATING)
    store.replace("r", df)
    store.replace("r", df)
    assert store.read("r").count() == 2

    def boom(x):
        raise RuntimeError("made-up failure in the middle of a write")

    failing = df.select("uid", F.udf(boom, "long")("mid").alias("mid"), "score", "timestamp")
    with pytest.raises(Exception):
        store.replace("r", failing)
    assert store.read("r").count() == 2


def test_read_binds_by_name_and_fails_on_missing_column(spark, store):
    from marquee.sources.tables import bind_schema

    shuffled = spark.createDataFrame([("x", 5, "extra")], "name string, mid int, junk string")
    with pytest.raises(ValueError):
        bind_schema(shuffled, schemas.MOVIE)
    full = shuffled.select("junk", "name", "mid", *[F.lit("").alias(c) for c in schemas.MOVIE_TEXT_FIELDS[1:]])
    bound = bind_schema(full, schemas.MOVIE)
    assert bound.columns == [f.name for f in schemas.MOVIE.fields]
    assert bound.schema["mid"].dataType == schemas.MOVIE["mid"].dataType


_ids = st.integers(min_value=-(2**63), max_value=2**63 - 1)
_scores = st.integers(min_value=0, max_value=20).map(lambda n: n / 2)
_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="^,\n\r"), max_size=12
).map(lambda t: t.strip("".join(chr(c) for c in range(0x21))))


@pytest.fixture
def small_pieces(spark):
    """Lets Spark cut text files into pieces of 97 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "97", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)
