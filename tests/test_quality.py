import pytest

from compare import assert_same
from marquee.operators import sketches
from marquee.plans import quality as q

CASES = [
    (q.latest_ratings, q.LATEST_RATINGS_SQL),
    (q.orphan_ratings, q.ORPHAN_RATINGS_SQL),
    (q.unrated_movies, q.UNRATED_MOVIES_SQL),
    (q.duplicate_catalog_ids, q.DUPLICATE_CATALOG_IDS_SQL),
    (q.tag_counts, q.TAG_COUNTS_SQL),
    (q.score_distribution, q.SCORE_DISTRIBUTION_SQL),
    (q.catalog_unknown_genres, q.CATALOG_UNKNOWN_GENRES_SQL),
    (q.cold_catalog_movies, q.COLD_CATALOG_MOVIES_SQL),
    (q.rating_quality_report, q.RATING_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_small_scale(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql)


def test_sketches_are_spread_by_movie(spark, monkeypatch):
    monkeypatch.setattr(sketches, "TASK_SKETCHES", 2)
    ratings = spark.range(4000).selectExpr("id % 40 mid", "id uid")
    found = sketches.approx_distinct_raters(ratings)
    assert found.rdd.getNumPartitions() >= 8 and "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert all(abs(r.raters - 100) <= 5 for r in found.collect()) and found.count() == 40
