"""Neighbours of movies by what is said about them: genres and tags.

Rare terms weigh more than common ones. The comparison runs in blocks of movies, each
task passing on only what can still be among a movie's best.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.quality import normal_tag
from marquee.operators.ranking import top_k_per_group
from marquee.operators.sparse_products import SCHEMA, block_products
from marquee.session import ship_package

BLOCK_MOVIES = 2048


def movie_terms(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """``mid, term, share``: each catalogued movie's distinct terms, weighted by rarity over the movie's length."""
    catalogued = movies.select("mid").distinct()
    genres = movies.select("mid", F.explode(F.split("genres", r"\|")).alias("term"))
    said = genres.unionByName(tags.select("mid", F.col("tag").alias("term")).join(catalogued, "mid", "left_semi"))
    terms = said.select("mid", normal_tag("term").alias("term")).where("term != ''").distinct()
    weights = terms.groupBy("term").agg(F.log(F.lit(catalogued.count()) / F.count(F.lit(1))).alias("weight")).where("weight > 0")
    weighted = terms.join(weights, "term")
    lengths = weighted.groupBy("mid").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    return weighted.join(lengths, "mid").select("mid", "term", (F.col("weight") / F.col("length")).alias("share"))


def cold_movie_neighbours(
    movies: DataFrame, tags: DataFrame, movie_factors: DataFrame, k: int = 10, block_movies: int = BLOCK_MOVIES
) -> DataFrame:
    """``movieId, rank, mid, score``: for each catalogued movie without factors, the ``k`` most alike that have some."""
    ship_package(movies.sparkSession)
    terms = movie_terms(movies, tags).select("mid", F.xxhash64("term").alias("key"), "share").checkpoint()
    known = movie_factors.select(F.col("id").alias("mid"))
    cold, warm = terms.join(known, "mid", "left_anti"), terms.join(known, "mid", "left_semi")

    def blocks(side: DataFrame) -> int:
        return max(1, math.ceil(side.agg(F.count_distinct("mid")).first()[0] / block_movies))

    n_cold, n_warm = blocks(cold), blocks(warm)
    left = cold.select(
        F.pmod(F.xxhash64("mid"), F.lit(n_cold)).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_warm - 1).cast("long"))).alias("with"),
        "key", F.col("mid").alias("item"), "share")
    right = warm.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_cold - 1).cast("long"))).alias("of"), F.pmod(F.xxhash64("mid"), F.lit(n_warm)).alias("block"),
        F.col("key").alias("other_key"), F.col("mid").alias("other"), F.col("share").alias("other_share"))

    def products(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return block_products(a, b, k)

    alike = left.groupBy("block", "with").cogroup(right.groupBy("of", "block")).applyInPandas(products, SCHEMA)
    scored = alike.select(F.col("item").alias("movieId"), F.col("other").alias("mid"), F.round("score", 6).alias("score")).where("score > 0")
    return top_k_per_group(scored, ["movieId"], "mid", "score", k).select("movieId", F.col("rank").cast("int").alias("rank"), "mid", "score")
