"""Top-k per group and nesting of ranked lists.

Top-k filters ``row_number`` by a literal, which Spark turns into a
``WindowGroupLimit`` on both sides of the shuffle, so a hot key ships at most
``k`` rows per map task. Ties are always broken by the smaller item id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], item: str, score: str, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the ``k`` best rows per key, best score first, ties by ``item``."""
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(item).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def ranked_lists(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    score: str,
    list_col: str = "recommendations",
    item_field: str = "mid",
    score_field: str = "score",
) -> DataFrame:
    """Nest each key's rows into one array of (item, score), best first.

    The sort key is ``(-score, item)``, so the order matches
    :func:`top_k_per_group` without a window over the whole group.
    """
    entries = F.collect_list(F.struct((-F.col(score)).alias("neg"), F.col(item).alias("item")))
    nested = F.transform(
        F.sort_array(entries),
        lambda e: F.struct(e["item"].alias(item_field), (-e["neg"]).alias(score_field)),
    )
    return df.groupBy(*keys).agg(nested.alias(list_col))


def flatten_lists(
    df: DataFrame, key: str, list_col: str = "recommendations", rank_col: str = "rank"
) -> DataFrame:
    """The inverse of :func:`ranked_lists`: one row per entry with a 1-based rank."""
    exploded = df.select(key, F.posexplode(list_col).alias("pos", "entry"))
    return exploded.select(
        key,
        (F.col("pos") + 1).cast("int").alias(rank_col),
        F.col("entry.*"),
    )
