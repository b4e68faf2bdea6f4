"""Approximate rating statistics from compact sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import sketches
from marquee.sources.tables import read_table


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per movie (HyperLogLog++, 1% standard error)."""
    return sketches.approx_distinct_raters(read_table(spark, data_dir, "movie_ratings"))


def approx_median_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median score per movie."""
    return sketches.approx_median_score(read_table(spark, data_dir, "movie_ratings"))


def approx_top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-rated movies from mergeable frequent-item summaries."""
    return sketches.approx_top_rated(read_table(spark, data_dir, "movie_ratings"), k=100, max_error=0.001)
