import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from marquee import schemas
from marquee.operators import blocked, content, fold_in, sketches
from marquee.plans import recommend as q
from marquee.plans import sketch_queries as sq
from marquee.sources.store import TableStore
from marquee.sources.tables import read_table

CASES = [
    (q.active_users, q.ACTIVE_USERS_SQL),
    (q.user_recommendations, q.USER_RECOMMENDATIONS_SQL),
    (q.user_recommendations_unrated, q.USER_RECOMMENDATIONS_UNRATED_SQL),
    (q.recommendations_with_titles, q.RECOMMENDATIONS_WITH_TITLES_SQL),
    (q.recommendation_reasons, q.RECOMMENDATION_REASONS_SQL),
    (q.item_similarity_pairs, q.ITEM_SIMILARITY_PAIRS_SQL),
    (q.similar_items, q.SIMILAR_ITEMS_SQL),
    (q.similar_items_top10, q.SIMILAR_ITEMS_TOP10_SQL),
    (q.similar_movie_groups, q.SIMILAR_MOVIE_GROUPS_SQL),
    (q.item_based_recommendations, q.ITEM_BASED_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql, digits=6)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_at_small_scale(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), mid_dir, sql, digits=6)


def _tiny(spark):
    users = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, -1.0])], "id long, features array<double>")
    items = spark.createDataFrame(
        [(1, [1.0, 0.0]), (2, [3.0, 4.0]), (3, [4.0, 3.0]), (5, [0.0, 0.0]), (9, [2.0, 0.0])],
        "id long, features array<double>")
    movies = spark.createDataFrame([(m, "x") for m in (1, 2, 3, 4, 5)], "mid long, genres string")
    return users, items, movies


def test_chunked_products_equal_brute_force(spark):
    rng = np.random.default_rng(11)
    # Made-up vectors; chunks of 4 rows force several chunks per block.
    u = rng.normal(size=(30, 3))
    v = rng.normal(size=(45, 3))
    users = spark.createDataFrame([(i, u[i].tolist()) for i in range(30)], "id long, features array<double>")
    items = spark.createDataFrame([(i, v[i].tolist()) for i in range(45)], "id long, features array<double>")
    got = {(r.uid, r.mid) for r in blocked.top_scored_candidates(users, items, 3, block_rows=16, chunk_rows=4)
           .where("raw > 0").collect()}
    for i in range(30):
        best = sorted((j for j in range(45) if u[i] @ v[j] > 0), key=lambda j: -(u[i] @ v[j]))[:3]
        assert all((i, j) in got for j in best)
    pairs = {(r.movieId, r.mid) for r in blocked.cosine_pairs(items, 0.6, block_rows=16, chunk_rows=4).collect()}
    norms = np.linalg.norm(v, axis=1)
    want = {(a, b) for a in range(45) for b in range(45)
            if a != b and (v[a] @ v[b]) / (norms[a] * norms[b]) > 0.6}
    assert pairs == want


def test_export_factors_counts(spark, odd_dir):
    assert_same(q.export_factors(spark, odd_dir), odd_dir, q.EXPORT_FACTORS_SQL)


def test_holdout_precision_row(spark, mid_dir):
    row = q.als_holdout_precision_at_10(spark, mid_dir).first()
    assert row.test_users > 0
    assert 0.0 <= row.precision_at_10 <= 1.0 and 0.0 <= row.recall_at_10 <= 1.0


def test_holdout_rmse_row(spark, small_dir):
    row = q.als_holdout_rmse(spark, small_dir).first()
    assert row.train_rows > 0 and row.test_rows > 0
    assert math.isfinite(row.rmse) and row.rmse > 0 and row.baseline_rmse > 0


def test_sketch_bounds(spark, odd_dir):
    ratings = read_table(spark, odd_dir, "movie_ratings")
    exact = {r.mid: r.n for r in ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(exact.values())
    top = sq.approx_top_rated_movies(spark, odd_dir).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) == min(100, len(exact))
    assert all(exact[r.mid] <= r["count"] <= exact[r.mid] + 0.001 * n for r in top)
    c100 = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert {m for m, c in exact.items() if c > c100 + 0.001 * n} <= {r.mid for r in top}
    distinct = {r.mid: r.n for r in ratings.groupBy("mid").agg(F.countDistinct("uid").alias("n")).collect()}
    est = {r.mid: r.raters for r in sq.approx_distinct_raters(spark, odd_dir).collect()}
    assert est.keys() == distinct.keys()
    assert all(abs(est[m] - distinct[m]) <= 0.05 * distinct[m] for m in distinct)
    scores = {}
    for r in ratings.where(F.col("score").isNotNull()).select("mid", "score").collect():
        scores.setdefault(r.mid, []).append(r.score)
    for r in sq.approx_median_score(spark, odd_dir).collect():
        vals = scores[r.mid]
        assert r.median_score in vals
        assert sum(v <= r.median_score for v in vals) >= 0.49 * len(vals)
        assert sum(v >= r.median_score for v in vals) >= 0.49 * len(vals)


def test_frequent_items_skewed_partitions(spark):
    # Made-up ratings: one movie holds a third of the rows, the rest are flat.
    rows = [(7,)] * 3000 + [(m,) for m in range(1, 2001) for _ in range(3)]
    df = spark.createDataFrame(rows, "mid long").repartition(6)
    summary, n, bound = sketches.frequent_items(df, "mid", 0.01)
    assert n == len(rows) and bound <= 0.01 * n
    got = {r.mid: r.c for r in summary.collect()}
    assert got[7] <= 3000 <= got[7] + bound
    assert blocked.DEFAULT_BLOCK_ROWS > 0


def test_trained_similarities_agree_and_are_bounded(spark, small_dir):
    lists = q.offline_similar_movies_top10(spark, small_dir).collect()
    rated = {r.mid for r in read_table(spark, small_dir, "movie_ratings").where("score IS NOT NULL")
             .select("mid").distinct().collect()}
    edges = {(r.movieId, e.mid): e.score for r in lists for e in r.recommendations}
    assert edges and all(0.6 < s <= 1.0 for s in edges.values())
    assert all(edges.get((b, a), s) == s for (a, b), s in edges.items())
    assert {a for a, _ in edges} <= rated
    for r in lists:
        keys = [(-e.score, e.mid) for e in r.recommendations]
        assert keys == sorted(keys) and len(keys) <= 10


def test_scoring_plans_have_no_cross_joins(spark, mid_dir):
    plans = [
        q.user_recommendations(spark, mid_dir),
        q.user_recommendations_unrated(spark, mid_dir),
        q.item_similarity_pairs(spark, mid_dir),
        q.approx_similar_items(spark, mid_dir),
    ]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "FlatMapCoGroupsInPandas" in plan or "FlatMapGroupsInPandas" in plan


@pytest.mark.parametrize("part_movies", [3, 50_000])
def test_factors_of_new_users_solve_the_least_squares_system(spark, part_movies):
    rng = np.random.default_rng(4)
    movies = {mid: rng.normal(size=5) for mid in range(30)}
    rows = [(uid, int(rng.integers(0, 33)), float(rng.integers(1, 11)) / 2, 0) for uid in range(6) for _ in range(4 + 9 * uid)]
    rows += [(7, 31, 4.0, 0), (8, 1, None, 0)]  # no movie with factors, no score
    factors = spark.createDataFrame([(mid, f.tolist()) for mid, f in movies.items()], "id long, features array<double>")
    found = {r["id"]: r["features"] for r in fold_in.user_factors(
        spark.createDataFrame(rows, schemas.RATING), factors, 0.1, part_movies).collect()}
    assert set(found) == set(range(6))
    for uid, x in found.items():
        seen = [(movies[mid], score) for u, mid, score, _ in rows if u == uid and mid in movies]
        f, s = np.array([f for f, _ in seen]), np.array([score for _, score in seen])
        assert np.allclose(x, np.linalg.solve(f.T @ f + 0.1 * len(f) * np.eye(5), f.T @ s))


def test_new_users_get_ranked_movies(spark, mid_dir):
    rows = q.new_user_recommendations(spark, mid_dir).toPandas()
    known = {r["id"] for r in read_table(spark, mid_dir, "user_factors").select("id").collect()}
    assert len(rows) and not known & set(rows.uid) and (rows.score > 0).all()
    for _, group in rows.sort_values(["uid", "rank"]).groupby("uid"):
        assert group["rank"].tolist() == list(range(1, len(group) + 1)) and len(group) <= 10
        assert group.score.is_monotonic_decreasing


def test_the_best_model_is_chosen_and_stored(spark, small_dir, tmp_path):
    assert q.best_setting({(50, 0.1): 1.0, (10, 0.1): 1.0, (10, 1.0): 1.0, (10, 0.01): 2.0}) == (10, 1.0)
    store, ratings = TableStore(spark, str(tmp_path)), read_table(spark, small_dir, "movie_ratings")
    rows = q.select_model(ratings, store, q.HOLDOUT_CUTOFF, [(2, 0.1), (3, 1.0)]).collect()
    [chosen] = [r for r in rows if r["chosen"]]
    assert chosen["rmse"] == min(r["rmse"] for r in rows) and len({r["test_rows"] for r in rows}) == 1
    users, movies = store.read("selected_user_factors"), store.read("selected_movie_factors")
    assert {len(r["features"]) for r in users.unionByName(movies).collect()} == {chosen["rank"]}
    train, test = q.holdout_split(ratings, q.HOLDOUT_CUTOFF)
    assert test.count() == chosen["test_rows"] and train.where(f"timestamp >= {q.HOLDOUT_CUTOFF}").count() == 0


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_neighbours_of_cold_movies_match_the_join(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = [read_table(spark, data_dir, name) for name in ("movie_catalog", "movie_tags", "movie_factors")]
    assert_same(content.cold_movie_neighbours(*tables, 10, block_movies=9), data_dir, q.COLD_MOVIE_NEIGHBOURS_SQL, digits=5)


def test_given_pairs_are_scored_in_blocks(spark):
    rng = np.random.default_rng(5)
    u, v = rng.normal(size=(30, 3)), rng.normal(size=(40, 3))
    users, items = (spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(side)], "id long, features array<double>") for side in (u, v))
    rows = [(i, j, f"{i}-{j}") for i in range(32) for j in range(0, 43, 3)] + [(None, 1, "a"), (1, None, "b"), (2, 3, None), (2, 3, None)]
    found = blocked.scored_pairs(spark.createDataFrame(rows, "uid long, mid long, note string"), users, items, block_vectors=7, block_rows=20)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan  # a join would copy a vector for each pair
    expected = [(i, j, note, round(float(u[i] @ v[j]), 9)) for i, j, note in rows if None not in (i, j) and i < 30 and j < 40]
    assert sorted(map(str, expected)) == sorted(str((r.uid, r.mid, r.note, round(r.prediction, 9))) for r in found.collect())


def test_users_share_few_large_blocks_of_movies(spark):
    rng = np.random.default_rng(6)
    u, v = rng.normal(size=(40, 4)), rng.normal(size=(9000, 4)) * rng.uniform(0.01, 2, size=(9000, 1))
    users, items = (spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(side)], "id long, features array<double>") for side in (u, v))
    rated = {(i, int(j)) for i in range(0, 40, 2) for j in np.argsort(-(v @ u[i]))[:4]}
    found = blocked.top_scored_candidates(users, items, 3, exclude=spark.createDataFrame(sorted(rated), "uid long, mid long"))
    scores = u @ v.T
    for i, j in rated:
        scores[i, j] = -1
    expected = {(i, int(j)) for i in range(40) for j in np.argsort(-scores[i])[:3]}
    rows = [(r.uid, r.mid) for r in found.collect()]
    # One block of movies passes on three candidates a user, and rarely one within rounding distance.
    assert expected <= set(rows) and len(rows) <= 122


def test_rated_movies_are_shuffled_once_and_as_lists(spark):
    users = spark.createDataFrame([(1, [1.0]), (2, [1.0]), (3, [1.0])], "id long, features array<double>")
    items = spark.createDataFrame([(i, [float(i)]) for i in range(1, 6)], "id long, features array<double>")
    rated = spark.createDataFrame([(1, 5), (1, 5), (1, 4), (2, None), (2, 5), (None, 3), (9, 1)], "uid long, mid long")
    found = blocked.top_scored_candidates(users, items, 2, exclude=rated)
    assert {(r.uid, r.mid) for r in found.collect()} == {(1, 3), (1, 2), (2, 4), (2, 3), (3, 5), (3, 4)}
    aggregates = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert len(aggregates) == 1 and "collect_set(mid" in aggregates[0]


def test_equal_vectors_do_not_add_candidates(spark):
    # Made-up vectors: 50 copies of each of 4 movies, so that 50 of them share every place.
    base = np.random.default_rng(8).uniform(1, 2, size=(4, 5))
    items = spark.createDataFrame([(i, base[i % 4].tolist()) for i in range(200)], "id long, features array<double>")
    scored = blocked.top_scored_candidates(items.where("id < 20"), items, 3).collect()
    similar = blocked.top_scored_candidates(items, items, 3, cosine_above=0.6).collect()
    assert len(scored) == 20 * 3 and len(similar) == 200 * 3
    assert {r.mid for r in similar if r.uid == 8} == {0, 4, 12}


def test_users_with_zero_factors_have_no_candidates(monkeypatch):
    sizes = []
    monkeypatch.setattr(blocked, "_best_items", lambda rows, *rest: sizes.append(len(rows)) or np.arange(len(rows)))
    reached = []
    reaching = blocked._reaching
    monkeypatch.setattr(blocked, "_reaching", lambda products, least: reached.append(len(products)) or reaching(products, least))
    users = pd.DataFrame({"uid": [1, 2], "features": [np.zeros(3), np.ones(3)], "_rated": None})
    items = pd.DataFrame({"mid": range(500), "features": list(np.random.default_rng(2).uniform(size=(500, 3)))})
    blocked._top_products(users, items, 3, 512)
    assert reached == [1] and sizes[0] < 10


def test_the_users_to_score_are_found_once(spark, mid_dir):
    # The plan that scores starts from the users found, not from all ratings again.
    plan = q.user_recommendations(spark, mid_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan
