"""Freshness of the stored recommendation lists. All events are made up where they don't come from the tables."""

import datetime as dt
import random

import duckdb
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from marquee import schemas
from marquee.plans import streaming_queries as sq
from marquee.streaming.freshness import freshness, list_refreshes


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(sq.stream_recommendations_freshness(spark, data_dir), data_dir, sq.STREAM_RECOMMENDATIONS_FRESHNESS_SQL)


def test_lists_that_come_and_go(spark, tmp_path):
    """Few similar movies, so that lists also turn empty, over several days."""
    rng = random.Random(1)
    begin = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, rng.randrange(6), rng.randrange(7), rng.choice([None, 2.0, 5.0]), rng.randrange(1000),
             begin + dt.timedelta(seconds=rng.randrange(300) + 86_400 * rng.randrange(4))) for i in range(150)]
    factors = [(m, [1.0, 0.1 * m] if m < 4 else [-1.0, float(m)]) for m in range(7)]
    spark.createDataFrame(rows, schemas.RATING_EVENT).write.parquet(f"{tmp_path}/rating_feed.parquet")
    spark.createDataFrame(factors, "id long, features array<double>").write.parquet(f"{tmp_path}/movie_factors.parquet")
    feed, vectors = (spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in ("rating_feed", "movie_factors"))
    con = duckdb.connect()
    for name in ("rating_feed", "movie_factors"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    expected = con.execute(f"SELECT epoch(batch_start)::BIGINT, users_refreshed, oldest_age_seconds FROM ({sq.STREAM_RECOMMENDATIONS_FRESHNESS_SQL})").fetchall()
    found = freshness(feed, vectors).select(F.unix_seconds("batch_start"), "users_refreshed", "oldest_age_seconds").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert freshness(feed.limit(0), vectors).count() == 0


def test_days_of_many_users_are_worked_through_in_one_go(spark):
    # Made-up ratings: users with a few events on each of two days.
    events = spark.range(6000).selectExpr(
        "id % 1000 uid", "id % 7 mid", "4.0D score", "id timestamp", "(id div 3000) * 86400 + (id div 1000) * 2 start")
    factors = spark.createDataFrame([(i, [1.0, i / 10]) for i in range(7)], "id long, features array<double>")
    refreshes = list_refreshes(events, factors)
    assert "FlatMapGroupsIn" not in refreshes._jdf.queryExecution().executedPlan().toString()
    rows = refreshes.collect()
    assert len(rows) == 6000 and {r.listed for r in rows if r.start < 86400} == {True}
