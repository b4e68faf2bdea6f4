"""Approximate statistics from compact, mergeable sketches.

* distinct raters per movie: HyperLogLog++ (``approx_count_distinct``);
* median score per movie: Greenwald-Khanna style quantile summaries
  (``percentile_approx``);
* most-rated movies: Misra-Gries frequent-item summaries (Agarwal et al.,
  "Mergeable Summaries", PODS 2012), built per partition and merged.

All three are partial aggregates: each task folds its rows into a summary of
bounded size, and only summaries cross the shuffle.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ship_package


TASK_SKETCHES = 10_000


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per movie, relative standard error ``rsd``.

    A sketch takes about 13 kB, so each task gets ``TASK_SKETCHES`` movies with all
    their ratings instead of holding a sketch for every movie.
    """
    movies = ratings.agg(F.approx_count_distinct("mid")).first()[0]
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(movies / TASK_SKETCHES))
    return ratings.select("mid", "uid").repartition(tasks, "mid").groupBy("mid").agg(F.approx_count_distinct("uid", rsd).alias("raters"))


def approx_median_score(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """An approximate median of each movie's non-null scores.

    The result is one of the movie's scores whose rank is within
    ``1 / accuracy`` of the middle.
    """
    scored = ratings.where(F.col("score").isNotNull())
    return scored.groupBy("mid").agg(F.percentile_approx("score", 0.5, accuracy).alias("median_score"))


def _reduce_counters(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: keep the ``capacity`` largest counters and
    subtract the (capacity+1)-th largest count from each of them."""
    if len(counts) <= capacity:
        return counts
    top = counts.nlargest(capacity + 1)
    return top.iloc[:capacity] - top.iloc[-1]


def frequent_items(df: DataFrame, item: str, max_error: float) -> tuple[DataFrame, int, int]:
    """A merged frequent-item summary ``(item, c)`` with its total N and
    decrement bound, as ``(summary, n_rows, error_bound)``.

    Each partition folds its rows into ``k = ceil(1/max_error)`` counters and
    also reports its row count; summaries are summed per item and reduced
    once more. For every item, ``c <= true count <= c + error_bound`` (an
    item absent from the summary has ``c = 0``), and
    ``error_bound <= N / (k + 1) < max_error * N``.
    """
    ship_package(df.sparkSession)
    capacity = max(1, math.ceil(1.0 / max_error))

    def summarise(batches):
        counts, rows = None, 0
        for pdf in batches:
            rows += len(pdf)
            part = pdf[item].value_counts()
            counts = part if counts is None else counts.add(part, fill_value=0)
            counts = _reduce_counters(counts, capacity)
        out = pd.DataFrame({item: pd.Series([None], dtype="Int64"), "c": [rows]})
        if counts is not None and len(counts):
            out = pd.concat([out, pd.DataFrame({
                item: pd.Series(counts.index, dtype="Int64"), "c": counts.to_numpy("int64"),
            })])
        yield out

    summaries = df.select(item).mapInPandas(summarise, f"{item} long, c long")
    merged = summaries.groupBy(item).agg(F.sum("c").alias("c")).checkpoint()
    n_rows = merged.where(F.col(item).isNull()).first()["c"] or 0
    counters = merged.where(F.col(item).isNotNull())
    top = counters.orderBy(F.desc("c")).limit(capacity + 1).collect()
    cut = top[capacity]["c"] if len(top) > capacity else 0
    reduced = counters.select(item, F.greatest(F.col("c") - F.lit(cut), F.lit(0)).alias("c"))
    kept = reduced.agg(F.sum("c")).first()[0] or 0
    error_bound = (n_rows - kept) // (capacity + 1)
    return reduced, int(n_rows), int(error_bound)


def approx_top_rated(ratings: DataFrame, k: int = 100, max_error: float = 0.001) -> DataFrame:
    """The ``k`` most-rated movies, ranked by a count estimate that is never
    below the true count and at most ``max_error`` of all rows above it.

    Any movie whose true count beats the k-th largest by more than that
    margin is guaranteed a place.
    """
    summary, _, error_bound = frequent_items(ratings, "mid", max_error)
    estimates = summary.select("mid", (F.col("c") + F.lit(error_bound)).alias("count"))
    top = estimates.orderBy(F.desc("count"), F.asc("mid")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("mid"))
    return top.select(F.row_number().over(w).alias("rank"), "mid", "count")
