"""Data-quality queries over the stored tables, each with its SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import quality
from marquee.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating of every (user, movie) pair."""
    return quality.latest_ratings(_t(spark, data_dir, "movie_ratings"))


LATEST_RATINGS_SQL = """
SELECT uid, mid, arg_max(score, ("timestamp" IS NOT NULL, coalesce("timestamp", 0), score)) AS score,
       max("timestamp") AS "timestamp"
FROM movie_ratings WHERE score IS NOT NULL GROUP BY uid, mid
"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated movie ids missing from the catalog."""
    return quality.orphan_ratings(_t(spark, data_dir, "movie_ratings"), _t(spark, data_dir, "movie_catalog"))


ORPHAN_RATINGS_SQL = """
SELECT mid, count(*) AS ratings FROM movie_ratings
WHERE mid NOT IN (SELECT mid FROM movie_catalog) GROUP BY mid
"""


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies nobody rated."""
    return quality.unrated_movies(_t(spark, data_dir, "movie_ratings"), _t(spark, data_dir, "movie_catalog"))


UNRATED_MOVIES_SQL = """
SELECT DISTINCT mid FROM movie_catalog WHERE mid NOT IN (SELECT mid FROM movie_ratings)
"""


def duplicate_catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids held by several rows."""
    return quality.duplicate_catalog_ids(_t(spark, data_dir, "movie_catalog"))


DUPLICATE_CATALOG_IDS_SQL = """
SELECT mid, sum(n)::BIGINT AS rows, count(*) AS versions FROM (
  SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors,
         count(*) AS n
  FROM movie_catalog GROUP BY ALL)
GROUP BY mid HAVING sum(n) >= 2
"""


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag uses per movie, case and edge spaces ignored."""
    return quality.tag_counts(_t(spark, data_dir, "movie_tags"))


TAG_COUNTS_SQL = """
SELECT mid, tag, count(*) AS count FROM (
  SELECT mid, lower(regexp_replace(tag, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS tag
  FROM movie_tags)
WHERE tag <> '' GROUP BY mid, tag
"""


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows per score value."""
    return quality.score_distribution(_t(spark, data_dir, "movie_ratings"))


SCORE_DISTRIBUTION_SQL = """
SELECT score, count(*) AS ratings FROM movie_ratings GROUP BY score
"""


def catalog_unknown_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre words of the catalog outside the vocabulary."""
    return quality.catalog_unknown_genres(_t(spark, data_dir, "movie_catalog"), _t(spark, data_dir, "genre_list"))


CATALOG_UNKNOWN_GENRES_SQL = """
WITH pieces AS (
  SELECT mid, lower(regexp_replace(unnest(string_split(genres, '|')),
                                   '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS genre_word
  FROM movie_catalog WHERE genres IS NOT NULL
)
SELECT genre_word, count(DISTINCT mid) AS movies FROM pieces
WHERE genre_word <> '' AND genre_word NOT IN (SELECT lower(genre) FROM genre_list)
GROUP BY genre_word
"""


def cold_catalog_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies without stored factors."""
    return quality.cold_catalog_movies(
        _t(spark, data_dir, "movie_catalog"), _t(spark, data_dir, "movie_factors"),
        _t(spark, data_dir, "movie_ratings"),
    )


COLD_CATALOG_MOVIES_SQL = """
SELECT DISTINCT mid, mid IN (SELECT mid FROM movie_ratings) AS rated FROM movie_catalog
WHERE mid NOT IN (SELECT id FROM movie_factors)
"""


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight dirt counts over the stored ratings."""
    return quality.rating_quality_report(_t(spark, data_dir, "movie_ratings"), _t(spark, data_dir, "movie_catalog"))


RATING_QUALITY_REPORT_SQL = """
SELECT 'total' AS "check", count(*) AS rows FROM movie_ratings
UNION ALL SELECT 'null_score', count(*) FILTER (WHERE score IS NULL) FROM movie_ratings
UNION ALL SELECT 'null_timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM movie_ratings
UNION ALL SELECT 'off_scale_score', count(*) FILTER (
  WHERE score IS NOT NULL AND NOT (score * 2 = floor(score * 2) AND score BETWEEN 0.5 AND 5.0))
  FROM movie_ratings
UNION ALL SELECT 'bad_timestamp', count(*) FILTER (
  WHERE "timestamp" <= 0 OR "timestamp" >= 2147483648) FROM movie_ratings
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM movie_ratings)
  - (SELECT count(*) FROM (SELECT DISTINCT uid, mid, score, "timestamp" FROM movie_ratings))
UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM movie_ratings)
  - (SELECT count(*) FROM (SELECT DISTINCT uid, mid FROM movie_ratings))
UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE mid NOT IN (SELECT mid FROM movie_catalog))
  FROM movie_ratings
"""
