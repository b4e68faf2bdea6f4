"""Blocked factor products: exact top-k scoring and exact cosine pairs.

Scoring every user against every movie, or every movie against every other,
is quadratic. Instead of one row per pair, vectors are hashed into blocks of
at most about ``block_rows`` vectors; every pair of blocks that must meet is
formed by an equi-join key ``(p, q)`` on which the two sides are co-grouped,
and each group is a dense matrix product in NumPy inside an Arrow-batched
``applyInPandas`` task, computed a chunk of rows at a time. A task holds two
blocks, never a whole table, and emits only what can survive: the top
candidates per user, or the pairs above the similarity threshold. Ranking
and rounding are then finished in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import ship_package, work_dir

# Vectors per block. Shuffle volume falls as blocks grow (each vector is
# copied once per block of the other side), while task memory stays bounded
# because scores are computed ``_CHUNK_ROWS`` rows at a time.
DEFAULT_BLOCK_ROWS = 8192
_CHUNK_ROWS = 256

# Scoring users holds only the vectors of two blocks and a small matrix, so its blocks
# are larger: the copies of the vectors and the candidates per user fall with them.
SCORING_BLOCK_ROWS = 65_536
LEAST_USER_BLOCKS = 32
_SCORING_CHUNK_ROWS = 512
_CHUNK_ITEMS = 8192
_GROUP = 32  # products that are first looked at together

# Products within this distance of a row's k-th best are sifted no further before
# they are rounded to 6 decimals, so that rounding cannot promote a dropped one.
_ROUNDING_SLACK = 2e-6


def _block_count(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _matrix(features: pd.Series) -> np.ndarray:
    if len(features) == 0:
        return np.zeros((0, 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in features.values])


def _with_blocks(df: DataFrame, id_col: str, group_cols: Sequence[str], block_rows: int) -> DataFrame:
    """Add ``_nb`` (blocks in the row's group) and ``_blk`` (its block)."""
    if group_cols:
        sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
        sizes = sizes.select(
            *[F.col(c).alias(f"_s_{c}") for c in group_cols],
            F.greatest(F.lit(1), F.ceil(F.col("_n") / block_rows)).cast("int").alias("_nb"),
        )
        cond = [df[c] == sizes[f"_s_{c}"] for c in group_cols]
        df = df.join(sizes, cond).drop(*[f"_s_{c}" for c in group_cols])
    else:
        df = df.withColumn("_nb", F.lit(_block_count(df.count(), block_rows)))
    return df.withColumn("_blk", F.pmod(F.xxhash64(id_col), F.col("_nb")).cast("int"))


# ---------------------------------------------------------------- cosine pairs
def cosine_pairs(
    vectors: DataFrame,
    threshold: float,
    id_col: str = "id",
    features_col: str = "features",
    group_cols: Sequence[str] = (),
    block_rows: int = DEFAULT_BLOCK_ROWS,
    chunk_rows: int = _CHUNK_ROWS,
) -> DataFrame:
    """All ordered pairs (movieId, mid, cosine) of different ids whose cosine
    is strictly above ``threshold``, within each group of ``group_cols``.

    Each unordered pair of blocks is computed once (one triangle of the
    block grid) and both directions are emitted. A zero vector has no
    cosine and forms no pair. The dot product is divided by the product of
    the two lengths, with no prior normalisation.
    """
    ship_package(vectors.sparkSession)
    base = vectors.select(*group_cols, F.col(id_col).alias("id"), F.col(features_col).cast("array<double>").alias("features"))
    blocked = _with_blocks(base, "id", group_cols, block_rows)
    left = blocked.select(
        *group_cols, F.col("_blk").alias("_p"),
        F.explode(F.sequence(F.col("_blk"), F.col("_nb") - 1)).alias("_q"), "id", "features",
    )
    # The right side gets its own column names: both sides come from one
    # scan, and shared attribute ids would let the optimizer prune one side.
    right = blocked.select(
        *[F.col(c).alias(f"_r_{c}") for c in group_cols],
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_rp"),
        F.col("_blk").alias("_rq"), F.col("id").alias("rid"), F.col("features").alias("rfeatures"),
    )
    keys = [*group_cols, "_p", "_q"]
    right_keys = [*[f"_r_{c}" for c in group_cols], "_rp", "_rq"]
    schema = "movieId long, mid long, cosine double"

    def block_pairs(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if a.empty or b.empty:
            return pd.DataFrame({"movieId": [], "mid": [], "cosine": []}).astype(
                {"movieId": "int64", "mid": "int64", "cosine": "float64"})
        A, B = _matrix(a["features"]), _matrix(b["rfeatures"])
        ida, idb = a["id"].to_numpy(np.int64), b["rid"].to_numpy(np.int64)
        na, nb = np.sqrt((A * A).sum(axis=1)), np.sqrt((B * B).sum(axis=1))
        same_block = int(a["_p"].iloc[0]) == int(a["_q"].iloc[0])
        out_a, out_b, out_s = [], [], []
        for lo in range(0, len(A), chunk_rows):
            hi = min(lo + chunk_rows, len(A))
            denom = np.outer(na[lo:hi], nb)
            with np.errstate(divide="ignore", invalid="ignore"):
                cos = (A[lo:hi] @ B.T) / denom
            keep = (denom > 0) & (cos > threshold)
            if same_block:
                keep &= ida[lo:hi, None] < idb[None, :]
            else:
                keep &= ida[lo:hi, None] != idb[None, :]
            i, j = np.nonzero(keep)
            out_a += [ida[lo:hi][i], idb[j]]
            out_b += [idb[j], ida[lo:hi][i]]
            out_s += [cos[i, j]] * 2
        return pd.DataFrame({
            "movieId": np.concatenate(out_a), "mid": np.concatenate(out_b), "cosine": np.concatenate(out_s),
        })

    return left.groupBy(*keys).cogroup(right.groupBy(*right_keys)).applyInPandas(block_pairs, schema)


# ------------------------------------------------------------- top-k scoring
def top_scored_candidates(
    users: DataFrame,
    items: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    block_rows: int = SCORING_BLOCK_ROWS,
    chunk_rows: int = _SCORING_CHUNK_ROWS,
    cosine_above: float | None = None,
) -> DataFrame:
    """Per user, the items that can make its top ``k`` by dot product.

    ``users`` and ``items`` are ``(id, features)`` tables. ``exclude`` is an
    optional ``(uid, mid)`` table of pairs that must not be candidates (for
    example, movies a user already rated); it travels with the user block so
    a masked pair is never scored. Only positive scores are candidates. The
    result ``(uid, mid, raw)`` holds each user's k best items of every block by
    score rounded to 6 decimals, ties by smaller id.

    With ``cosine_above``, the score is the cosine of the two vectors, only scores
    strictly above that number are candidates, and no item is one for its own id.
    """
    ship_package(users.sparkSession)
    work_dir(users.sparkSession)
    u = users.select(F.col("id").alias("uid"), F.col("features").cast("array<double>").alias("features"))
    it = items.select(F.col("id").alias("mid"), F.col("features").cast("array<double>").alias("features"))
    # Both sides are counted, then copied to blocks: what they come from, such as all ratings, is read once.
    u, it = u.checkpoint(), it.checkpoint()
    n_users = u.count()
    n_user_blocks = max(_block_count(n_users, block_rows), min(LEAST_USER_BLOCKS, _block_count(n_users, chunk_rows)))
    n_item_blocks = _block_count(it.count(), block_rows)
    u = u.withColumn("_ub", F.pmod(F.xxhash64("uid"), F.lit(n_user_blocks)).cast("int"))
    it = it.withColumn("_ib", F.pmod(F.xxhash64("mid"), F.lit(n_item_blocks)).cast("int"))

    left = u.withColumn("_ib", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1))))
    if exclude is not None:
        # Repeated pairs are dropped while a user's items are gathered, so the pairs are shuffled once and as lists.
        masked = (
            exclude.select("uid", "mid", F.pmod(F.xxhash64("mid"), F.lit(n_item_blocks)).cast("int").alias("_ib"))
            .groupBy("uid", "_ib").agg(F.collect_set("mid").alias("_rated"))
        )
        left = left.join(masked, ["uid", "_ib"], "left")
    else:
        left = left.withColumn("_rated", F.lit(None).cast("array<long>"))
    right = it.withColumn("_ub", F.explode(F.sequence(F.lit(0), F.lit(n_user_blocks - 1))))

    def block_top(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return _top_products(a, b, k, chunk_rows, cosine_above)

    keys = ["_ub", "_ib"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(block_top, "uid long, mid long, raw double")


def _leading(rows: np.ndarray, scores: np.ndarray, k: int, slack: np.ndarray) -> np.ndarray:
    """The places of the entries within ``slack`` of their row's ``k``-th best score, row by row."""
    order = np.lexsort((-scores, rows))
    rows, scores = rows[order], scores[order]
    begins = np.searchsorted(rows, np.arange(len(slack)))
    ends = np.searchsorted(rows, np.arange(len(slack)), "right")
    full = ends - begins >= k
    least = np.full(len(slack), -np.inf)
    least[full] = scores[begins[full] + k - 1] - slack[full]
    return order[scores >= least[rows]]


def _best_items(rows: np.ndarray, mids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of each row's ``k`` best scores rounded to 6 decimals, ties by smaller id."""
    order = np.lexsort((mids, -np.floor(scores * 1e6 + 0.5), rows))
    rows = rows[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]


def _reaching(products: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the products of at least ``least``, which has one number for each row.

    Few products get that far, so most are only seen through the largest of their group.
    """
    n, m = products.shape
    groups = m // _GROUP
    grouped = products[:, : groups * _GROUP].reshape(n, _GROUP, groups)
    i, group = np.nonzero(grouped.max(axis=1) >= least[:, None])
    hit, member = np.nonzero(grouped[i, :, group] >= least[i, None])
    rest_i, rest_j = np.nonzero(products[:, groups * _GROUP :] >= least[:, None])
    return np.concatenate([i[hit], rest_i]), np.concatenate([member * groups + group[hit], rest_j + groups * _GROUP])


def _top_products(a: pd.DataFrame, b: pd.DataFrame, k: int, chunk_rows: int, cosine_above: float | None = None) -> pd.DataFrame:
    """``uid, mid, raw`` of the pairs of two blocks that can be among a user's ``k`` best.

    Long item vectors come first. A product is at most that of the two lengths, so the
    short ones are left out for users who have ``k`` better items already. Scores are
    sifted in single precision, with room for its error, and the rest computed in double.
    """
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(a) and len(b):
        U, V = _matrix(a["features"]), _matrix(b["features"])
        uids, mids = a["uid"].to_numpy(), b["mid"].to_numpy()
        user_lengths, lengths = np.linalg.norm(U, axis=1), np.linalg.norm(V, axis=1)
        order = np.argsort(-lengths, kind="stable")
        V, mids, lengths = V[order], mids[order], lengths[order]
        U32, V32, floor, divisors = U, V, 0.0, None
        if cosine_above is not None:
            floor, divisors = cosine_above, (user_lengths, lengths)
            U32, V32 = (side / np.where(length > 0, length, 1)[:, None] for side, length in ((U, user_lengths), (V, lengths)))
            user_lengths, lengths = np.ones(len(U)), np.ones(len(V))
        U32, V32 = U32.astype(np.float32), V32.astype(np.float32)
        error = 2 * (U.shape[1] + 4) * 2.0**-24 * lengths[0] * user_lengths + _ROUNDING_SLACK
        lists = [() if rated is None else rated for rated in a["_rated"]] if cosine_above is None else uids[:, None]
        rated_rows = np.repeat(np.arange(len(a)), [len(rated) for rated in lists])
        rated = np.concatenate(lists).astype(np.int64)
        by_mid = np.argsort(mids)
        place = by_mid[np.minimum(np.searchsorted(mids, rated, sorter=by_mid), len(mids) - 1)]
        rated_rows, place = rated_rows[mids[place] == rated], place[mids[place] == rated]
        for low in range(0, len(U), chunk_rows):
            high = min(low + chunk_rows, len(U))
            slack = error[low:high]
            least = floor - slack  # what a score must reach
            hidden = slice(*np.searchsorted(rated_rows, [low, high]))
            hidden_rows, hidden_items = rated_rows[hidden] - low, place[hidden]
            rows, columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32)
            for first in range(0, len(V), _CHUNK_ITEMS):
                last = min(first + _CHUNK_ITEMS, len(V))
                reach = user_lengths[low:high] * lengths[first]
                open_rows = np.flatnonzero((reach >= least) & (reach > 0))  # a vector of zeros has no positive score
                if not len(open_rows):
                    break
                products = U32[low + open_rows] @ V32[first:last].T
                at = np.full(high - low, -1)
                at[open_rows] = np.arange(len(open_rows))
                here = (hidden_items >= first) & (hidden_items < last) & (at[hidden_rows] >= 0)
                products[at[hidden_rows[here]], hidden_items[here] - first] = -np.inf
                if first == 0 and last > k:
                    # The k-th best of the groups' largest is no more than the k-th best of all.
                    groups = last // _GROUP
                    seen = products[:, : groups * _GROUP].reshape(len(products), _GROUP, groups).max(axis=1) if groups >= k else products
                    kth = np.partition(seen, -k, axis=1)[:, -k]
                    least[open_rows] = np.maximum(kth, floor) - slack[open_rows]
                i, j = _reaching(products, least[open_rows].astype(np.float32))
                rows, columns = np.concatenate([rows, open_rows[i]]), np.concatenate([columns, first + j])
                scores = np.concatenate([scores, products[i, j]])
                kept = _leading(rows, scores, k, slack)
                rows, columns, scores = rows[kept], columns[kept], scores[kept]
                begins = np.searchsorted(rows, np.arange(high - low))
                full = np.searchsorted(rows, np.arange(high - low), "right") - begins >= k
                least[full] = np.maximum(least[full], scores[begins[full] + k - 1] - slack[full])
            exact = np.einsum("ij,ij->i", U[low + rows], V[columns])
            if divisors is not None:
                scale = divisors[0][low + rows] * divisors[1][columns]
                exact = np.divide(exact, scale, out=np.full(len(exact), -np.inf), where=scale > 0)
            rows, columns, exact = rows[exact > floor], columns[exact > floor], exact[exact > floor]
            kept = _best_items(rows, mids[columns], exact, k)
            out.append((uids[low + rows[kept]], mids[columns[kept]], exact[kept]))
    return pd.DataFrame({name: np.concatenate(column) for name, column in zip(("uid", "mid", "raw"), zip(*out))})


# ---------------------------------------------------------------- given pairs
PAIR_BLOCK_VECTORS = 65_536
PAIR_BLOCK_ROWS = 1_000_000


def _vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and, row by row, their vectors."""
    rows = rows.take(pc.sort_indices(rows["id"]))
    return rows["id"].to_numpy(), pc.list_flatten(rows["features"]).to_numpy().reshape(len(rows), -1)


def scored_pairs(
    pairs: DataFrame, users: DataFrame, items: DataFrame, block_vectors: int = PAIR_BLOCK_VECTORS, block_rows: int = PAIR_BLOCK_ROWS
) -> DataFrame:
    """``pairs`` (uid, mid, ...) with ``prediction``, the dot product of the two vectors.

    Pairs whose user or item has no vector drop out. A task holds the vectors of one
    block of users and one of items, and the pairs between them.
    """
    ship_package(pairs.sparkSession)
    n_items = _block_count(items.count(), block_vectors)
    n_users = max(_block_count(users.count(), block_vectors), _block_count(pairs.count(), block_rows * n_items))
    user_block, item_block = (F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(n)).cast("int") for c, n in (("uid", n_users), ("mid", n_items)))
    asked = pairs.select("*", user_block.alias("_ub"), item_block.alias("_ib"))

    def side(vectors: DataFrame, of_users: bool) -> DataFrame:
        own = F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(n_users if of_users else n_items)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit((n_items if of_users else n_users) - 1)))
        blocks = (own.alias("_vub"), other.alias("_vib")) if of_users else (other.alias("_vub"), own.alias("_vib"))
        return vectors.select(*blocks, F.lit(of_users).alias("of_user"), F.col("id").cast("long").alias("id"), "features")

    vectors = side(users, True).unionByName(side(items, False))
    names = pairs.columns

    def score(rows: pa.Table, factors: pa.Table) -> pa.Table:
        predictions = np.zeros(0)
        rows = rows.select(names)
        sides = [_vectors(factors.filter(chosen)) for chosen in (factors["of_user"], pc.invert(factors["of_user"]))] if len(factors) else []
        known = np.full(len(rows), len(sides) == 2 and all(len(ids) for ids, _ in sides))
        if known.any():
            places = []
            for name, (ids, _) in zip(("uid", "mid"), sides):
                wanted = pc.fill_null(rows[name], 0).to_numpy()
                place = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
                known &= (ids[place] == wanted) & pc.is_valid(rows[name]).to_numpy()
                places.append(place)
            u, v = (place[known] for place in places)
            predictions = np.zeros(len(u))
            for low in range(0, len(u), _CHUNK_ROWS * 16):
                part = slice(low, low + _CHUNK_ROWS * 16)
                predictions[part] = np.einsum("ij,ij->i", sides[0][1][u[part]], sides[1][1][v[part]], dtype=np.float64)
        return rows.filter(pa.array(known)).append_column("prediction", pa.array(predictions))

    schema = T.StructType([*pairs.schema.fields, T.StructField("prediction", T.DoubleType())])
    return asked.groupBy("_ub", "_ib").cogroup(vectors.groupBy("_vub", "_vib")).applyInArrow(score, schema)
