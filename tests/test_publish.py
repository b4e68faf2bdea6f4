"""Documents handed to a serving store, also by runs that fail."""

import pytest
from compare import assert_same
from pyspark.sql import functions as F

from marquee.plans import publish
from marquee.sources import collections


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_documents_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(publish.publish_movie_documents(spark, data_dir), data_dir, publish.PUBLISH_MOVIE_DOCUMENTS_SQL)


def test_store_replaces_appends_and_survives_a_failed_run(spark, tmp_path):
    collections.register(spark)
    options = {"store": tmp_path.as_uri(), "collection": "numbers"}

    def held():
        return sorted(row["n"] for row in spark.read.format("collection").options(**options).load().collect())

    collections.hand_over(spark.range(0, 100, 1, 4).toDF("n"), "collection", options)
    collections.hand_over(spark.range(5).toDF("n"), "collection", options)
    assert held() == [0, 1, 2, 3, 4]
    failing = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).cast("long").alias("n"))
    with pytest.raises(Exception, match="stop"):
        collections.hand_over(failing, "collection", options)
    assert held() == [0, 1, 2, 3, 4]
    spark.range(5, 7).toDF("n").write.format("collection").options(**options).mode("append").save()
    assert held() == [0, 1, 2, 3, 4, 5, 6]
    collections.hand_over(spark.range(0).toDF("n"), "collection", options)
    assert held() == []
