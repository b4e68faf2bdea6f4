"""Factors of users that a trained model does not know, from the model's movie factors.

A user's vector is the regularised least-squares solution over their ratings. It
needs only sums of outer products, so the ratings of a very active user are summed in
parts by several tasks before the small system is solved.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ship_package

PART_MOVIES = 50_000  # rated movies of one user that one task sums


def _solved(gram: np.ndarray, moment: np.ndarray, n: int, reg_param: float) -> np.ndarray:
    return np.linalg.solve(gram + reg_param * n * np.eye(len(gram)), moment)


def user_factors(ratings: DataFrame, movie_factors: DataFrame, reg_param: float = 0.1, part_movies: int = PART_MOVIES) -> DataFrame:
    """``id, features`` of every user with a scored rating of a movie that has factors.

    The vector x minimises the sum of (score - x·f)² plus ``reg_param``·n·|x|² over the
    user's n ratings; repeated ratings each count.
    """
    ship_package(ratings.sparkSession)
    rated = ratings.where(F.col("score").isNotNull()).groupBy("uid", "mid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"))
    factors = movie_factors.select(F.col("id").alias("mid"), F.col("features").cast("array<double>").alias("features"))
    parts = rated.groupBy("uid").agg(F.ceil(F.count(F.lit(1)) / part_movies).cast("int").alias("parts"))
    dealt = rated.join(factors, "mid").join(parts, "uid").withColumn("part", F.pmod(F.xxhash64("mid"), F.col("parts")))

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        f, n = np.stack(group["features"].to_numpy()), group["n"].to_numpy(float)
        gram, moment, n_all = f.T @ (f * n[:, None]), f.T @ group["total"].to_numpy(float), int(n.sum())
        whole = group["parts"].iloc[0] == 1
        return pd.DataFrame({
            "id": group["uid"].iloc[:1].to_numpy(), "n": [n_all], "gram": [None if whole else gram.ravel()],
            "moment": [None if whole else moment], "features": [_solved(gram, moment, n_all, reg_param) if whole else None],
        })

    schema = "id long, n long, gram array<double>, moment array<double>, features array<double>"
    sums = dealt.groupBy("uid", "part").applyInPandas(summed, schema).checkpoint()

    def joined(parts: Iterable[pd.DataFrame]) -> np.ndarray:
        return sum(np.asarray(part, float) for part in parts)

    def solved(group: pd.DataFrame) -> pd.DataFrame:
        moment = joined(group["moment"])
        gram = joined(group["gram"]).reshape(len(moment), -1)
        return pd.DataFrame({"id": group["id"].iloc[:1].to_numpy(), "features": [_solved(gram, moment, int(group["n"].sum()), reg_param)]})

    whole = sums.where(F.col("gram").isNull()).select("id", "features")
    return whole.unionByName(sums.where(F.col("gram").isNotNull()).groupBy("id").applyInPandas(solved, "id long, features array<double>"))
