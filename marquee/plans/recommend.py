"""Recommendation queries and the offline recommender job.

Queries named after stored factors read ``user_factors`` and
``movie_factors``; the offline ones train a fresh ALS model on all ratings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import co_rating, content, fold_in, quality
from marquee.operators import collaborative as cf
from marquee.operators import similarity as sim
from marquee.operators.ranking import flatten_lists, top_k_per_group
from marquee.functions.columns import strip_edges
from marquee.plans.quality import LATEST_RATINGS_SQL
from marquee.session import release_shuffles, run_dir, store_root
from marquee.sources.store import TableStore
from marquee.sources.tables import read_table

TOP_K = 10
HISTORY = 20
HOLDOUT_CUTOFF = 1593561600  # 2020-07-01 00:00:00 UTC


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _active_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("uid").distinct()


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with at least one rating row."""
    return _active_users(_t(spark, data_dir, "movie_ratings"))


ACTIVE_USERS_SQL = "SELECT DISTINCT uid FROM movie_ratings"


# ----------------------------------------------------------- stored factors
def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 positive-scored catalog movies per active user, from stored factors."""
    ratings = _t(spark, data_dir, "movie_ratings")
    return cf.user_recommendations(
        _t(spark, data_dir, "user_factors"), _t(spark, data_dir, "movie_factors"),
        _t(spark, data_dir, "movie_catalog"), TOP_K, users=_active_users(ratings),
    )


_SCORED_PAIRS_SQL = """
WITH users AS (SELECT DISTINCT uid FROM movie_ratings),
cat AS (SELECT DISTINCT mid FROM movie_catalog),
scored AS (
  SELECT u.uid, c.mid, round(list_dot_product(uf.features, mf.features), 6) AS score
  FROM users u JOIN user_factors uf ON uf.id = u.uid
  CROSS JOIN cat c JOIN movie_factors mf ON mf.id = c.mid
)"""

USER_RECOMMENDATIONS_SQL = _SCORED_PAIRS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rk
  FROM scored WHERE score > 0
)
SELECT uid AS userId, list({'mid': mid, 'score': score} ORDER BY rk) AS recommendations
FROM ranked WHERE rk <= 10 GROUP BY uid
"""


def user_recommendations_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 positive-scored catalog movies per user among movies they have not rated."""
    ratings = _t(spark, data_dir, "movie_ratings")
    return cf.user_recommendations(
        _t(spark, data_dir, "user_factors"), _t(spark, data_dir, "movie_factors"),
        _t(spark, data_dir, "movie_catalog"), TOP_K,
        exclude=ratings.select("uid", "mid"), users=_active_users(ratings),
    )


USER_RECOMMENDATIONS_UNRATED_SQL = _SCORED_PAIRS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rk
  FROM scored s WHERE score > 0
    AND NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.uid = s.uid AND r.mid = s.mid)
)
SELECT uid AS userId, list({'mid': mid, 'score': score} ORDER BY rk) AS recommendations
FROM ranked WHERE rk <= 10 GROUP BY uid
"""


def recommendations_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """User recommendations as ranked rows with the movie's catalog name."""
    flat = flatten_lists(user_recommendations(spark, data_dir), "userId")
    names = _t(spark, data_dir, "movie_catalog").groupBy("mid").agg(F.min(strip_edges("name")).alias("name"))
    return flat.join(names, "mid", "left").select(
        F.col("userId").alias("uid"), "rank", "mid", "score", "name"
    )


RECOMMENDATIONS_WITH_TITLES_SQL = _SCORED_PAIRS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rk
  FROM scored WHERE score > 0
),
names AS (
  SELECT mid, min(regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS name
  FROM movie_catalog GROUP BY mid
)
SELECT r.uid, CAST(r.rk AS INTEGER) AS rank, r.mid, r.score, n.name
FROM ranked r LEFT JOIN names n ON n.mid = r.mid WHERE r.rk <= 10
"""


def item_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ordered pairs of different movies with cosine above 0.6."""
    return sim.item_similarity_pairs(_t(spark, data_dir, "movie_factors"))


_PAIRS_SQL = """
WITH f AS (SELECT id, features, sqrt(list_dot_product(features, features)) AS len FROM movie_factors),
pairs AS (
  SELECT a.id AS movieId, b.id AS mid,
         list_dot_product(a.features, b.features) / (a.len * b.len) AS cosine
  FROM f a JOIN f b ON a.id <> b.id
  WHERE a.len > 0 AND b.len > 0
)"""

ITEM_SIMILARITY_PAIRS_SQL = _PAIRS_SQL + """
SELECT movieId, mid, round(cosine, 6) AS score FROM pairs WHERE cosine > 0.6
"""


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, every movie with cosine above 0.6, most similar first."""
    return sim.similar_items(item_similarity_pairs(spark, data_dir))


SIMILAR_ITEMS_SQL = _PAIRS_SQL + """
SELECT movieId, list({'mid': mid, 'score': round(cosine, 6)} ORDER BY round(cosine, 6) DESC, mid)
       AS recommendations
FROM pairs WHERE cosine > 0.6 GROUP BY movieId
"""


def similar_items_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, its 10 most similar movies above cosine 0.6."""
    return sim.most_similar_items(_t(spark, data_dir, "movie_factors"), TOP_K)


SIMILAR_ITEMS_TOP10_SQL = _PAIRS_SQL + """,
ranked AS (
  SELECT movieId, mid, round(cosine, 6) AS score,
         row_number() OVER (PARTITION BY movieId ORDER BY round(cosine, 6) DESC, mid) AS rk
  FROM pairs WHERE cosine > 0.6
)
SELECT movieId, list({'mid': mid, 'score': score} ORDER BY rk) AS recommendations
FROM ranked WHERE rk <= 10 GROUP BY movieId
"""


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs above cosine 0.6 found through LSH buckets instead of all pairs."""
    return sim.approx_similar_pairs(_t(spark, data_dir, "movie_factors"))


def similar_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of movies linked by cosine above 0.6."""
    return sim.similar_movie_groups(item_similarity_pairs(spark, data_dir))


SIMILAR_MOVIE_GROUPS_SQL = _PAIRS_SQL + """,
edges AS (SELECT movieId AS a, mid AS b FROM pairs WHERE cosine > 0.6),
closure AS (
  WITH RECURSIVE r(a, b) AS (
    SELECT a, b FROM edges
    UNION
    SELECT r.a, e.b FROM r JOIN edges e ON e.a = r.b
  )
  SELECT * FROM r
)
SELECT a AS id, min(b) AS group_id, count(DISTINCT b) AS size FROM closure GROUP BY a
"""


def item_based_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unseen movies per user, scored by similarity-weighted recent ratings."""
    ratings = _t(spark, data_dir, "movie_ratings").where(F.col("timestamp").isNotNull())
    history = sim.recent_history(quality.latest_ratings(ratings), HISTORY)
    store = TableStore(spark, f"{run_dir(spark, 'item-based')}/store")
    store.replace("similarity_pairs", item_similarity_pairs(spark, data_dir))
    return sim.item_based_scores(history, store.read("similarity_pairs"), TOP_K)


ITEM_BASED_RECOMMENDATIONS_SQL = _PAIRS_SQL + """,
edges AS (SELECT movieId AS h, mid AS c, round(cosine, 6) AS sim FROM pairs WHERE cosine > 0.6),
latest AS (
  SELECT uid, mid, arg_max(score, ("timestamp", score)) AS score, max("timestamp") AS ts
  FROM movie_ratings WHERE score IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY uid, mid
),
hist AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, mid) AS rk FROM latest)
  WHERE rk <= 20
),
scored AS (
  SELECT h.uid, e.c AS mid, round(sum(e.sim * h.score) / sum(e.sim), 6) AS score
  FROM hist h JOIN edges e ON e.h = h.mid
  WHERE NOT EXISTS (SELECT 1 FROM hist x WHERE x.uid = h.uid AND x.mid = e.c)
  GROUP BY h.uid, e.c
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rk FROM scored)
SELECT uid, list({'mid': mid, 'score': score} ORDER BY rk) AS recommendations
FROM ranked WHERE rk <= 10 GROUP BY uid
"""


# ----------------------------------------------------------- trained models
def _side_rows(users: DataFrame, movies: DataFrame) -> DataFrame:
    return users.select(F.lit("user").alias("side"), "id", "features").unionByName(
        movies.select(F.lit("movie").alias("side"), "id", "features")
    )


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of an ALS model trained on all scored ratings, one row per user and movie."""
    users, movies = cf.factor_tables(cf.train_als(_t(spark, data_dir, "movie_ratings")))
    return _side_rows(users, movies)


def export_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings and store the user and movie factor tables."""
    store = TableStore(spark, store_root(spark, data_dir))
    users, movies = cf.factor_tables(cf.train_als(_t(spark, data_dir, "movie_ratings")))
    store.replace("user_factors", users)
    store.replace("movie_factors", movies)
    return _table_counts(store, {"user": "user_factors", "movie": "movie_factors"}, "side")


EXPORT_FACTORS_SQL = """
SELECT 'user' AS side, count(DISTINCT uid) AS rows FROM movie_ratings WHERE score IS NOT NULL
UNION ALL
SELECT 'movie', count(DISTINCT mid) FROM movie_ratings WHERE score IS NOT NULL
"""


def _table_counts(store: TableStore, names: dict[str, str], label: str) -> DataFrame:
    out = None
    for key, name in names.items():
        one = store.read(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(key).alias(label), "rows")
        out = one if out is None else out.unionByName(one)
    return out


def offline_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 catalog movies per user from a model trained on all ratings."""
    users, movies = cf.factor_tables(cf.train_als(_t(spark, data_dir, "movie_ratings")))
    return cf.user_recommendations(users, movies, _t(spark, data_dir, "movie_catalog"), TOP_K)


def offline_similar_movies_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's 10 most similar movies from a model trained on all ratings."""
    _, movies = cf.factor_tables(cf.train_als(_t(spark, data_dir, "movie_ratings")))
    return sim.most_similar_items(movies, TOP_K)


def run_offline(spark: SparkSession, ratings: DataFrame, catalog: DataFrame, store: TableStore) -> DataFrame:
    """Train once, then replace the user-recommendation and movie-similarity tables."""
    model = cf.train_als(ratings)
    users, movies = cf.factor_tables(model)
    store.replace("user_factors", users)
    store.replace("movie_factors", movies)
    users, movies = store.read("user_factors"), store.read("movie_factors")
    store.replace("user_recommendations", cf.user_recommendations(users, movies, catalog, TOP_K))
    store.replace("movie_similarities", sim.most_similar_items(movies, TOP_K))
    return _table_counts(
        store, {"user_recommendations": "user_recommendations", "movie_similarities": "movie_similarities"},
        "table_name",
    )


def offline_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole offline job: train, then write user recommendations and movie similarities."""
    store = TableStore(spark, store_root(spark, data_dir))
    return run_offline(spark, _t(spark, data_dir, "movie_ratings"), _t(spark, data_dir, "movie_catalog"), store)


def als_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train before 2020-07-01, test after it, against a mean-score baseline."""
    ratings = _t(spark, data_dir, "movie_ratings").where(
        F.col("score").isNotNull() & F.col("timestamp").isNotNull()
    )
    train = ratings.where(F.col("timestamp") < HOLDOUT_CUTOFF)
    later = ratings.where(F.col("timestamp") >= HOLDOUT_CUTOFF)
    test = later.join(train.select("uid").distinct(), "uid", "left_semi").join(
        train.select("mid").distinct(), "mid", "left_semi"
    )
    users, movies = cf.factor_tables(cf.train_als(train))
    predicted = cf.predict_scores(test, users, movies)
    # One aggregation over training and test rows gives every figure; the
    # baseline uses sum((m - s)^2) = n m^2 - 2 m sum(s) + sum(s^2).
    tagged = train.select(F.lit(True).alias("is_train"), "score", F.lit(None).cast("double").alias("prediction"))
    tagged = tagged.unionByName(predicted.select(F.lit(False).alias("is_train"), "score", "prediction"))
    is_test = ~F.col("is_train")
    sums = tagged.agg(
        F.count(F.when(F.col("is_train"), 1)).alias("train_rows"),
        F.sum(F.when(F.col("is_train"), F.col("score"))).alias("train_sum"),
        F.count(F.when(is_test, 1)).alias("test_rows"),
        F.sum(F.when(is_test, F.col("score"))).alias("test_sum"),
        F.sum(F.when(is_test, F.col("score") * F.col("score"))).alias("test_sq"),
        F.sum(F.when(is_test, (F.col("prediction") - F.col("score")) ** 2)).alias("model_sq"),
    )
    mean = F.col("train_sum") / F.col("train_rows")
    base_sq = F.col("test_rows") * mean * mean - 2 * mean * F.col("test_sum") + F.col("test_sq")
    return sums.select(
        "train_rows",
        "test_rows",
        F.sqrt(F.col("model_sq") / F.col("test_rows")).alias("rmse"),
        F.sqrt(F.greatest(base_sq, F.lit(0.0)) / F.col("test_rows")).alias("baseline_rmse"),
    )


RELEVANT_SCORE = 4.0


def als_holdout_precision_at_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality of the rating model on later ratings.

    Trains on scored ratings before 2020-07-01, recommends each user the 10
    best catalog movies they had not rated by then, and checks them against
    the movies the user rated 4.0 or more afterwards. One row: the number of
    users with such a later rating, mean precision at 10 and mean recall at
    10 (hits over the smaller of 10 and the user's relevant movies).
    """
    ratings = _t(spark, data_dir, "movie_ratings").where(
        F.col("score").isNotNull() & F.col("timestamp").isNotNull()
    )
    train = ratings.where(F.col("timestamp") < HOLDOUT_CUTOFF)
    relevant = (
        ratings.where((F.col("timestamp") >= HOLDOUT_CUTOFF) & (F.col("score") >= RELEVANT_SCORE))
        .select("uid", "mid").distinct()
        .join(train.select("uid", "mid"), ["uid", "mid"], "left_anti")
    )
    users, movies = cf.factor_tables(cf.train_als(train))
    recs = cf.user_recommendations(
        users, movies, _t(spark, data_dir, "movie_catalog"), TOP_K,
        exclude=train.select("uid", "mid"), users=relevant.select("uid"),
    )
    flat = flatten_lists(recs, "userId").select(F.col("userId").alias("uid"), "mid")
    hits = flat.join(relevant, ["uid", "mid"]).groupBy("uid").agg(F.count(F.lit(1)).alias("hits"))
    wanted = relevant.groupBy("uid").agg(F.count(F.lit(1)).alias("relevant"))
    per_user = wanted.join(hits, "uid", "left").select(
        "uid", F.coalesce("hits", F.lit(0)).alias("hits"), "relevant"
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("test_users"),
        F.avg(F.col("hits") / F.lit(TOP_K)).alias("precision_at_10"),
        F.avg(F.col("hits") / F.least(F.col("relevant"), F.lit(TOP_K))).alias("recall_at_10"),
    )


def new_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 catalog movies of users without stored factors, fitted to the stored movie factors."""
    movies = _t(spark, data_dir, "movie_factors")
    known = _t(spark, data_dir, "user_factors").select(F.col("id").alias("uid"))
    users = fold_in.user_factors(_t(spark, data_dir, "movie_ratings").join(known, "uid", "left_anti"), movies, cf.REG_PARAM)
    lists = cf.user_recommendations(users.checkpoint(), movies, _t(spark, data_dir, "movie_catalog"), TOP_K)
    return flatten_lists(lists, "userId").withColumnRenamed("userId", "uid")


def co_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie the 10 others that the same users rate alike."""
    return co_rating.co_rated_movies(_t(spark, data_dir, "movie_ratings"), TOP_K)


CO_RATED_MOVIES_SQL = f"""
WITH apart AS (
  SELECT uid, mid, score - avg(score) OVER (PARTITION BY uid) AS apart FROM ({LATEST_RATINGS_SQL})
), shares AS (
  SELECT uid, mid, apart / sqrt(sum(apart * apart) OVER (PARTITION BY mid)) AS share FROM apart WHERE apart <> 0
), scored AS (
  SELECT a.mid AS "movieId", b.mid AS mid, round(sum(a.share * b.share), 6) AS score
  FROM shares a JOIN shares b ON a.uid = b.uid AND a.mid <> b.mid GROUP BY ALL
), ranked AS (
  SELECT "movieId", CAST(row_number() OVER (PARTITION BY "movieId" ORDER BY score DESC, mid) AS INTEGER) AS rank, mid, score
  FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""


def cold_movie_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalogued movie without stored factors, the 10 with factors that are most like it."""
    return content.cold_movie_neighbours(
        _t(spark, data_dir, "movie_catalog"), _t(spark, data_dir, "movie_tags"), _t(spark, data_dir, "movie_factors"), TOP_K)


COLD_MOVIE_NEIGHBOURS_SQL = """
WITH said AS (
  SELECT mid, unnest(string_split(genres, '|')) AS term FROM movie_catalog
  UNION ALL SELECT mid, tag FROM movie_tags WHERE mid IN (SELECT mid FROM movie_catalog)
), terms AS (
  SELECT DISTINCT mid, lower(regexp_replace(term, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS term FROM said
), weighted AS (
  SELECT mid, term, ln((SELECT count(DISTINCT mid) FROM movie_catalog) / count(*) OVER (PARTITION BY term)) AS weight
  FROM terms WHERE term <> ''
), shares AS (
  SELECT mid, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY mid)) AS share FROM weighted WHERE weight > 0
), scored AS (
  SELECT a.mid AS "movieId", b.mid AS mid, round(sum(a.share * b.share), 6) AS score
  FROM shares a JOIN shares b USING (term)
  WHERE a.mid NOT IN (SELECT id FROM movie_factors) AND b.mid IN (SELECT id FROM movie_factors) GROUP BY ALL
), ranked AS (
  SELECT "movieId", CAST(row_number() OVER (PARTITION BY "movieId" ORDER BY score DESC, mid) AS INTEGER) AS rank, mid, score
  FROM scored WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 10
"""

SETTINGS = tuple((rank, reg_param) for rank in (10, 50) for reg_param in (0.01, 0.1, 1.0))


def holdout_split(ratings: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Scored ratings before ``cutoff``, and later ones of users and movies that occur before."""
    rated = ratings.where(F.col("score").isNotNull() & F.col("timestamp").isNotNull())
    train = rated.where(F.col("timestamp") < cutoff)
    test = rated.where(F.col("timestamp") >= cutoff)
    for key in ("uid", "mid"):
        test = test.join(train.select(key).distinct(), key, "left_semi")
    return train, test


def best_setting(errors: dict[tuple[int, float], float]) -> tuple[int, float]:
    """The (rank, regularisation) of least error; ties go to the smaller rank, then to more regularisation."""
    return min(errors, key=lambda setting: (errors[setting], setting[0], -setting[1]))


def select_model(ratings: DataFrame, store: TableStore, cutoff: int, settings: Sequence[tuple[int, float]] = SETTINGS) -> DataFrame:
    """Tries each (rank, regularisation) on later ratings, then trains the best on all and stores its factors.

    Returns one row per setting: rank, regularisation, test_rows, rmse, chosen.
    """
    train, test = holdout_split(ratings, cutoff)
    train, test = train.select("uid", "mid", "score").persist(), test.select("uid", "mid", "score").persist()
    try:
        measured = {}
        for rank, reg_param in settings:
            model = cf.train_als(train, rank=rank, reg_param=reg_param)
            predicted = cf.predict_scores(test, *cf.factor_tables(model))
            measured[rank, reg_param] = predicted.agg(
                F.count(F.lit(1)), F.sqrt(F.avg((F.col("prediction") - F.col("score")) ** 2))).first()
            del model, predicted
            release_shuffles(ratings.sparkSession)
    finally:
        train.unpersist()
        test.unpersist()
    chosen = best_setting({setting: row[1] for setting, row in measured.items()})
    users, movies = cf.factor_tables(cf.train_als(ratings, rank=chosen[0], reg_param=chosen[1]))
    store.replace("selected_user_factors", users)
    store.replace("selected_movie_factors", movies)
    rows = [(*setting, *row, setting == chosen) for setting, row in measured.items()]
    return ratings.sparkSession.createDataFrame(rows, "rank int, regularisation double, test_rows long, rmse double, chosen boolean")


def als_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six settings of the rating model compared on ratings from 2020-07-01 on; the best one is stored."""
    return select_model(_t(spark, data_dir, "movie_ratings"), TableStore(spark, store_root(spark, data_dir)), HOLDOUT_CUTOFF)


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recommended movie, the up to three movies the user liked that are most like it.

    Recommended and liked movies meet per user first, so only pairs that some user
    needs are looked up among the similar ones.
    """
    recommended = flatten_lists(user_recommendations_unrated(spark, data_dir), "userId").select(F.col("userId").alias("uid"), "mid")
    liked = quality.latest_ratings(_t(spark, data_dir, "movie_ratings")).where("score >= 4.0").select("uid", F.col("mid").alias("liked_mid"))
    pairs = item_similarity_pairs(spark, data_dir).select("mid", F.col("movieId").alias("liked_mid"), F.col("score").alias("similarity"))
    reasons = recommended.join(liked, "uid").join(pairs, ["mid", "liked_mid"])
    best = top_k_per_group(reasons, ["uid", "mid"], "liked_mid", "similarity", 3)
    return best.select("uid", "mid", F.col("rank").alias("reason"), "liked_mid", "similarity")


RECOMMENDATION_REASONS_SQL = f"""
WITH recommended AS (
  SELECT userId AS uid, unnest(recommendations).mid AS mid FROM ({USER_RECOMMENDATIONS_UNRATED_SQL})
),
liked AS (SELECT uid, mid AS liked_mid FROM ({LATEST_RATINGS_SQL}) WHERE score >= 4.0),
alike AS (SELECT movieId AS liked_mid, mid, score AS similarity FROM ({ITEM_SIMILARITY_PAIRS_SQL})),
ranked AS (
  SELECT uid, mid, liked_mid, similarity, row_number() OVER (PARTITION BY uid, mid ORDER BY similarity DESC, liked_mid) AS rk
  FROM recommended JOIN liked USING (uid) JOIN alike USING (mid, liked_mid)
)
SELECT uid, mid, CAST(rk AS INTEGER) AS reason, liked_mid, similarity FROM ranked WHERE rk <= 3
"""
