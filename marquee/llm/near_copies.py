"""Near duplicates: documents whose word shingles are mostly the same.

1. Every document gets many universal-hash minima of its shingle set. Runs of
   minima (bands) are hashed to buckets; documents that share a bucket may be
   similar. The number of bands follows from the wanted similarity, so that two
   similar documents miss each other with a chance of one in a million at most.
2. Inside each bucket the signatures are compared, which separates documents
   that met by chance. What stays connected is a family.
3. Inside each family the full shingle sets are compared. Only links confirmed
   there count.
4. Connected components of the confirmed links are the groups of near copies.

Equal shingle sets are one node from the start, so exact copies cost nothing
more. Buckets and families are compared in blocks of bounded size: a large one
is spread over many tasks, and each task returns only links that connect its
rows, never all pairs.

Defined results for odd rows: a null text counts as empty; a text without words
is linked with nothing; one with fewer words than a shingle is one shingle; rows
that repeat an id are judged by their own texts; a null id is never the name of a
group unless all its ids are null; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import fresh, stored
from marquee.llm.components import components
from marquee.llm.word_sets import mix, shingle_set
from marquee.session import ship_package

MISS = 1e-6  # accepted chance of overlooking a pair at the wanted similarity
MOST_MINIMA = 128
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 2_000_000
LINKS = "a long, b long"


def banding(percent: int) -> tuple[int, int]:
    """Bands and minima per band: the longest bands that keep ``MISS`` within ``MOST_MINIMA``."""
    best = None
    for rows in range(1, 33):
        alike = (percent / 100) ** rows
        bands = 1 if alike >= 1 else math.ceil(math.log(MISS) / math.log1p(-alike))
        if bands * rows <= MOST_MINIMA or best is None:
            best = bands, rows
    return best


def _coefficients(n: int) -> tuple[np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)).astype(np.uint32)
    return values[:n, None] | np.uint32(1), values[n:, None]


def minima(shingles: np.ndarray, n: int) -> np.ndarray:
    """The smallest value of each of ``n`` universal hash functions over a set."""
    a, b = _coefficients(n)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(n, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 4096):
        np.minimum(least, (a * values[None, at : at + 4096] + b).min(axis=1), out=least)
    return least


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name for a shingle set."""
    h = mix(shingles + mix(np.arange(1, len(shingles) + 1, dtype=np.uint64)))
    return int(mix(np.array([h.sum() + np.uint64(len(h))], np.uint64)).view(np.int64)[0])


def signatures(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``doc, text_key, node, n_shingles, signature, buckets`` for every document."""
    bands, rows = banding(percent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, short, keys = [], [], [], []
            for text in batch.column(1):
                shingles = shingle_set((text.as_py() or "").encode(), width)
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None), short.append(None), keys.append([])
                    continue
                least = minima(shingles, bands * rows)
                key = np.arange(bands, dtype=np.uint64)
                for column in least.reshape(bands, rows).T:
                    key = mix(key + column)
                nodes.append(set_id(shingles)), short.append(least.astype(np.uint8).tobytes())
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(short, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc", "text_key", "node", "n_shingles", "signature", "buckets"],
            )

    schema = T.StructType([
        T.StructField("doc", docs.schema[id_col].dataType), T.StructField("text_key", T.LongType()),
        T.StructField("node", T.LongType()),
        T.StructField("n_shingles", T.LongType()), T.StructField("signature", T.BinaryType()),
        T.StructField("buckets", T.ArrayType(T.LongType())),
    ])
    return docs.select(id_col, text_col, F.xxhash64(text_col)).mapInArrow(run, schema)


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """Deals each group's rows to pairs of blocks, so that any two rows meet in some ``pair``.

    ``blocks`` holds the number of blocks of the row's group; a group of one
    block has one pair.
    """
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (
        rows.withColumn("own", own)
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .where("blocks = 1 or own != other")
        .withColumn("pair", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
        .drop("own", "other", "blocks")
    )


def _connecting(nodes: np.ndarray, alike: np.ndarray) -> pa.Table:
    """Links that connect the rows as ``alike`` does: each row with the first of its component."""
    label = np.arange(len(nodes), dtype=np.int32)
    while True:
        least = np.where(alike, label[None, :], np.int32(len(nodes))).min(axis=1)
        least = np.minimum(least, label)
        least = least[least]
        if (least == label).all():
            break
        label = least
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.table({"a": pa.array(nodes[moved], pa.int64()), "b": pa.array(nodes[label[moved]], pa.int64())})


def _family_links(percent: int):
    """Compares signatures; four standard errors below the wanted similarity still count."""
    bands, rows = banding(percent)
    n, wanted = bands * rows, percent / 100
    enough = math.floor(n * (wanted - 4.5 * math.sqrt(wanted * (1 - wanted) / n)))

    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        signature = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, n).T.copy()
        equal = np.zeros((len(nodes), len(nodes)), np.uint8)
        for column in signature:
            equal += column[:, None] == column[None, :]
        return _connecting(nodes, equal >= enough)

    return run


def _confirmed_links(width: int, percent: int):
    """Compares full shingle sets: intersection against union."""

    def run(table: pa.Table) -> pa.Table:
        nodes, sets = [], []
        for node, text in zip(table["node"].to_pylist(), table["text"]):
            shingles = shingle_set((text.as_py() or "").encode(), width)
            if len(shingles) and set_id(shingles) == node:  # another row may share the id
                nodes.append(node), sets.append(shingles)
        if len(nodes) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        sizes = np.array([len(s) for s in sets])
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = uses[column] > 1
        row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        step = 2048
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            low, high = np.searchsorted(column, [at, at + step])
            part = np.zeros((len(sets), step), np.float32)
            part[row[low:high], column[low:high] - at] = 1
            common += part @ part.T
        common = common.astype(np.int64)
        union = sizes[:, None] + sizes[None, :] - common
        return _connecting(np.array(nodes, np.int64), 100 * common >= percent * union)

    return run


def find_near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``width``-word shingles overlap by
    ``percent`` of their union or more. ``component_id`` is the smallest id
    that links lead to, and the document with that id is kept.
    """
    ship_package(docs.sparkSession)
    signed = stored(signatures(docs, id_col, text_col, width, percent), "signatures")
    own = F.struct("doc", "text_key")
    sets = signed.where("node is not null").groupBy("node").agg(
        F.coalesce(F.min(F.when(F.col("doc").isNotNull(), own)), F.min(own)).alias("own"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature"), F.first("buckets").alias("buckets"),
    ).select("node", "own.*", "n_shingles", "signature", "buckets")

    # Buckets with the same members are compared once.
    dealt = sets.select("node", F.explode("buckets").alias("bucket"))
    shared = (
        dealt.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("least"))
        .where("n > 1").groupBy("n", "who", "least").agg(F.min("bucket").alias("bucket"))
        .select("bucket", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    )
    met = dealt.join(shared, "bucket").join(sets.select("node", "signature"), "node")
    compare = _family_links(percent)
    families = components(
        _in_blocks(met, "bucket").select("pair", "node", "signature").groupBy("pair").applyInArrow(compare, LINKS)
    )

    members = families.join(sets.select("node", "doc", "text_key", "n_shingles"), "node")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    # Rows without an id are told apart by their texts, each of which is needed once.
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    rows = rows.where("id is not null").unionByName(rows.where("id is null").dropDuplicates(["key"]))
    texts = (
        members.join(sizes, "component").select("node", "component", "blocks", "doc", "text_key")
        .join(rows, F.col("doc").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
        .select("node", "component", "blocks", "text")
    )
    confirm = _confirmed_links(width, percent)
    groups = components(
        _in_blocks(texts, "component").select("pair", "node", "text").groupBy("pair").applyInArrow(confirm, LINKS)
    )

    # Name each group by its smallest document id.
    grouped = sets.select("node", "doc").join(groups, "node", "left").select(
        "node", "doc", F.coalesce("component", "node").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("doc").alias("component_id"))
    named = grouped.join(names, "component").select("node", "component_id")
    return signed.select("doc", "node", "n_shingles").join(named, "node", "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` with one document of each group of near copies; columns unchanged.

    Rows that share an id stay or go together.
    """
    kept = fresh("id")
    keep = find_near_copies(docs, id_col, text_col, **settings).where("kept").select(F.col(id_col).alias(kept)).distinct()
    return docs.join(keep, F.col(id_col).eqNullSafe(F.col(kept)), "left_semi")
