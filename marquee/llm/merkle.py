"""A Merkle tree over the rows of a dataset, and versions of it with changed rows.

Each row is a leaf. Leaves are ordered within their group, and runs of eight
nodes are hashed into one until a group has a single node, the subroot. The
subroots make up one more tree of the same kind; its top is the root.

The tree is persistent: a changed leaf makes a new version that copies only the
leaf's ancestors and shares every other node with the first version. Nodes are
handled in aligned blocks of 4096 leaves, so that four levels of a tree, and the
copies that changed leaves cause in them, are made in one task. The tops of
blocks are the leaves of the next, 4096 times smaller, layer. A version goes on
through the layers above with the siblings that are handed down to each block.

Defined results for odd rows: nulls count as values of their own; rows that repeat
an id are separate leaves, ordered by their digest; a null id comes first; an
empty table gives an empty result; columns that are not named are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.llm.common import stored
from marquee.session import ship_package

FANOUT = 8
LEVELS = 4  # levels of a tree that one task handles
BLOCK = FANOUT**LEVELS

NODE = "tree string, place long, n long, digest string"
SIBLINGS = "path array<struct<before:string,after:string>>, subroot string, root string"


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (lowercase hex) of a row: each value as byte count, colon and text; a null as a dash."""
    told = []
    for column in columns:
        text = column.cast("string")
        told.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*told), 256)


def combined(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def layers(digests: list[str], n: int) -> list[list[str]]:
    """The levels of a block, lowest first. ``n`` is the number of nodes in its whole tree.

    A tree that fits into one block ends with its only node. In a larger tree every
    block has all its levels, even if it holds few nodes.
    """
    found = [digests]
    while len(found[-1]) > 1 if n <= BLOCK else len(found) <= LEVELS:
        found.append([combined(found[-1][i : i + FANOUT]) for i in range(0, len(found[-1]), FANOUT)])
    return found


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """The digests before and after a node's own in its run, joined, for each level below the top."""
    found = []
    for level in levels[:-1]:
        begin = place - place % FANOUT
        found.append(("".join(level[begin:place]), "".join(level[place + 1 : begin + FANOUT])))
        place //= FANOUT
    return found


def copied(digest: str, path: Sequence[tuple[str, str]]) -> list[str]:
    """New ancestors of a node whose digest has changed, up to the root."""
    found = []
    for before, after in path:
        digest = sha256((before + digest + after).encode()).hexdigest()
        found.append(digest)
    return found


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` by ``order``, and the tree's size ``n``.

    Rows are sorted over all tasks at once, so one large tree is spread over many. The
    number of the row within the scan spreads rows that are alike in every column.
    """
    laid = nodes.withColumn("scanned", F.monotonically_increasing_id()).repartitionByRange("tree", *order, "scanned")
    laid = laid.sortWithinPartitions("tree", *order, "scanned").withColumn("at", F.monotonically_increasing_id())
    laid = stored(laid.withColumn("part", F.shiftright("at", 33)).drop("scanned"), "leaves")
    runs = laid.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    whole, before = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("part")
    shift = F.sum("rows").over(before) - F.col("rows") - F.col("first")
    runs = runs.select("tree", "part", shift.alias("shift"), F.sum("rows").over(whole).alias("n"))
    return laid.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _arrow(ddl: str) -> tuple[T.StructType, pa.Schema]:
    schema = T.StructType.fromDDL(ddl)
    return schema, to_arrow_schema(schema)


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The layers of blocks above ``nodes``, up to the one with a single node for each tree."""
    schema, arrow = _arrow(NODE)

    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        n = block["n"][0].as_py()
        digest = layers(block["digest"].to_pylist(), n)[-1][0]
        return _table([(block["tree"][0].as_py(), block["place"][0].as_py() // BLOCK, -(-n // BLOCK), digest)], arrow)

    found = [nodes]
    while True:
        found.append(stored(_blocks(found[-1].select("tree", "place", "n", "digest")).applyInArrow(top, schema), "blocks"))
        if (found[-1].agg(F.max("n")).first()[0] or 0) <= 1:
            return found


def _handed_down(nodes: DataFrame, above: DataFrame, subroots: bool) -> DataFrame:
    """``tree, place, path, subroot, root``: all siblings between each of ``nodes`` and the root.

    ``above`` holds the same for the layer above. If the ``nodes`` are ``subroots``, they name themselves.
    """
    schema, arrow = _arrow(f"tree string, place long, {SIBLINGS}")

    def paths(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digests = block["digest"].to_pylist()
        levels = layers(digests, block["n"][0].as_py())
        [path], [subroot], [root] = (top[name].to_pylist() for name in ("path", "subroot", "root"))
        return _table([
            (tree, place, [{"before": b, "after": a} for b, a in siblings(levels, i)] + path, digests[i] if subroots else subroot, root)
            for i, (tree, place) in enumerate(zip(block["tree"].to_pylist(), block["place"].to_pylist()))
        ], arrow)

    return stored(_blocks(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(paths, schema), "siblings")


def trace_versions(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_col: str = "doc_id",
    group_col: str = "lang",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per document: its place in the tree, its proof, and the version that it makes as received.

    ``received`` maps some of the ``columns`` to columns that hold the value as it
    arrived from elsewhere. Columns of the result: ``id_col``, ``leaf``, ``subroot``,
    ``root``, ``proof_sha256`` (a digest of all siblings up to the root),
    ``copies`` (the new nodes of the document's own version, from above the leaf to
    the root; empty if nothing changed), ``folded_root`` (the root as computed
    from the received row and the siblings) and ``verified`` (whether that is the root).
    """
    ship_package(docs.sparkSession)
    received = dict(received or {})
    group = F.col(group_col).cast("string")
    leaves = _placed(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"),
        row_digest([F.col(name) for name in columns]).alias("digest"),
        row_digest([F.col(received.get(name, name)) for name in columns]).alias("arrived"),
    ), ["id", "digest"])
    grown = _grown(leaves)
    # "-" for null sorts before "=" and a value, and strings compare by their bytes.
    subroots = grown[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    subroots = stored(_placed(subroots, ["group"]), "subroots")
    upper = _grown(subroots)

    none = F.array().cast("array<struct<before:string,after:string>>")
    above = upper[-1].select("tree", "place", none.alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for i in range(len(upper) - 2, -1, -1):
        above = _handed_down(upper[i].select("tree", "place", "n", "digest"), above, subroots=i == 0)
    above = above.join(subroots.select("place", "group"), "place").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "subroot", "root")
    for i in range(len(grown) - 2, 0, -1):
        above = _handed_down(grown[i], above, subroots=False)

    schema = T.StructType([docs.select(F.col(id_col)).schema[0], *T.StructType.fromDDL(
        "leaf string, subroot string, root string, proof_sha256 string, copies array<string>, folded_root string, verified boolean")])
    arrow = to_arrow_schema(schema)

    def versions(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        digests = block["digest"].to_pylist()
        levels = layers(digests, block["n"][0].as_py())
        upward = [(level["before"], level["after"]) for level in top["path"][0].as_py()]
        subroot, root = top["subroot"][0].as_py(), top["root"][0].as_py()
        rows = []
        for i, (key, leaf, arrived) in enumerate(zip(block["id"].to_pylist(), digests, block["arrived"].to_pylist())):
            path = siblings(levels, i) + upward
            copies = copied(arrived, path)
            folded = copies[-1] if copies else arrived
            proof = combined([part for level in path for part in level])
            rows.append((key, leaf, subroot, root, proof, copies if arrived != leaf else [], folded, folded == root))
        return _table(rows, arrow)

    return _blocks(leaves).cogroup(above.groupBy("tree", "place")).applyInArrow(versions, schema)
