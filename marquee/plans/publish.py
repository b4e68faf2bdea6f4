"""Publishes search documents about movies to a serving store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import strip_edges
from marquee.operators.joins import substring_match
from marquee.operators.quality import tag_counts
from marquee.session import run_dir
from marquee.sources import collections
from marquee.sources.tables import read_table


def movie_documents(movies: DataFrame, ratings: DataFrame, tags: DataFrame, genres: DataFrame) -> DataFrame:
    """One row per catalog movie with all that a search shows: ``mid, name, genres, tags, ratings, avg``.

    Each input is reduced to one row per movie before the joins. A movie without
    genres or tags has empty lists; one without ratings has 0 of them and no average.
    """
    names = movies.groupBy("mid").agg(F.min(strip_edges("name")).alias("name"))
    texts = movies.where("genres is not null").select("mid", F.lower("genres").alias("_text")).distinct()
    words = genres.select("genre", F.lower("genre").alias("_word")).distinct()
    matched = substring_match(texts, "_text", words, "_word")
    listed = matched.groupBy("mid").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    tagged = tag_counts(tags).groupBy("mid").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    rated = ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg"))
    none = F.array().cast("array<string>")
    return names.join(listed, "mid", "left").join(tagged, "mid", "left").join(rated, "mid", "left").select(
        "mid", "name", F.coalesce("genres", none).alias("genres"), F.coalesce("tags", none).alias("tags"),
        F.coalesce("ratings", F.lit(0).cast("long")).alias("ratings"), "avg",
    )


def publish_movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the documents, hands them over and returns what the store then holds."""
    documents = movie_documents(
        *(read_table(spark, data_dir, name) for name in ("movie_catalog", "movie_ratings", "movie_tags", "genre_list"))
    )
    collections.register(spark)
    options = {"store": run_dir(spark, "serving"), "collection": "movies"}
    collections.hand_over(documents, "collection", options)
    return spark.read.format("collection").options(**options).load()


PUBLISH_MOVIE_DOCUMENTS_SQL = """
WITH names AS (
  SELECT mid, min(regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS name FROM movie_catalog GROUP BY mid
),
listed AS (
  SELECT mid, list_sort(list(DISTINCT genre)) AS genres
  FROM movie_catalog JOIN genre_list ON contains(lower(genres), lower(genre)) GROUP BY mid
),
tagged AS (
  SELECT mid, list_sort(list(DISTINCT tag)) AS tags FROM (
    SELECT mid, lower(regexp_replace(tag, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS tag FROM movie_tags)
  WHERE tag <> '' GROUP BY mid
),
rated AS (SELECT mid, count(*) AS ratings, avg(score) AS avg FROM movie_ratings GROUP BY mid)
SELECT mid, name, coalesce(genres, []) AS genres, coalesce(tags, []) AS tags, coalesce(ratings, 0) AS ratings, avg
FROM names LEFT JOIN listed USING (mid) LEFT JOIN tagged USING (mid) LEFT JOIN rated USING (mid)
"""
