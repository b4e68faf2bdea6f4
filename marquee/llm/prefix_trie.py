"""The trie of shared beginnings of conversations.

Every distinct sequence of first turns is a node, known by a digest of these turns.
A conversation is written as a path of fixed-width records, one for each turn, and
equal ones are merged. Each node then belongs to the first conversation, by number,
that passes through it. All nodes further down that conversation are its own as well,
so one depth tells which are. A total over the distinct nodes of a subtree is thus a
sum over the conversations that pass through its top, each giving what it owns from
there on. All totals come from two aggregations, however long the conversations are.

No node's members are ever gathered: counts are summed before and after the shuffle,
and the ids for ``ends_sha256`` pass through the hash in order, joined into pieces
beforehand.

Defined results for odd rows: a conversation without an id is ignored; null turns
count as none, a null role or text as empty; conversations that repeat an id are
separate members; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.session import ship_package

WORDS = r"[^\x20\x09-\x0D]+"
DIGEST, COUNT = 16, 4  # bytes of a turn's digest and of its number of words
RECORD = DIGEST + COUNT
PIECE = 1 << 20  # characters of joined ids after which a new piece begins
NOTHING = hashlib.sha256().hexdigest()


def gather_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col, turns``: each conversation's turns as ``(role, text)``, from rows with a ``turn`` number.

    A null number comes first; rows that repeat a number are ordered by role, then text.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select(id_col, F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _record(turn: Column) -> Column:
    """A turn as hex: a digest of role and text, then the number of words."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    told = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    words = F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 2 * COUNT, "0")
    return F.concat(F.substring(F.sha2(told, 256), 1, 2 * DIGEST), words)


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by path and id → pieces ``path, first, n, ids`` of comma-joined ids."""
    path, ids, chars = None, [], 0

    def piece() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "path": pa.array([path], pa.binary()), "first": pa.array([ids[0]], pa.int64()),
            "n": pa.array([len(ids)], pa.int64()), "ids": pa.array([",".join(map(str, ids))]),
        })

    for batch in batches:
        for at, member in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
            if ids and (at != path or chars > PIECE):
                yield piece()
                ids, chars = [], 0
            path, chars = at, chars + 8
            ids.append(member)
    if ids:
        yield piece()


def _hashed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces sorted by path and first id → one row for each path with the hash of all its ids."""
    path, first, n, digest = None, None, 0, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "path": pa.array([path], pa.binary()), "conv_id": pa.array([first], pa.int64()),
            "n_convs": pa.array([n], pa.int64()), "ends_sha256": pa.array([digest.hexdigest()]),
        })

    for batch in batches:
        for at, begin, count, ids in zip(*(batch[name].to_pylist() for name in ("path", "first", "n", "ids"))):
            if digest is None or at != path:
                if digest is not None:
                    yield row()
                path, first, n, digest = at, begin, 0, hashlib.sha256()
            else:
                digest.update(b",")
            n += count
            digest.update(ids.encode())
    if digest is not None:
        yield row()


def _ended(paths: DataFrame) -> DataFrame:
    """One row for each distinct whole conversation: smallest id, number of members, hash of their ids."""
    pieces = (
        paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .mapInArrow(_joined_ids, "path binary, first long, n long, ids string")
    )
    return pieces.repartition("path").sortWithinPartitions("path", "first").mapInArrow(
        _hashed_ids, "path binary, conv_id long, n_convs long, ends_sha256 string"
    )


TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
BATCH = 1 << 16  # nodes passed on at once


def _nodes(path: bytes) -> list[bytes]:
    """The digest of each beginning of ``path``, from the empty one to the whole."""
    so_far = hashlib.sha256()
    digests = [so_far.digest()[:DIGEST]]
    for at in range(0, len(path), RECORD):
        so_far.update(path[at : at + RECORD])
        digests.append(so_far.copy().digest()[:DIGEST])
    return digests


def _passed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``number, path`` → ``node, depth, number, length`` for every node on the path."""
    for batch in batches:
        nodes, numbers, lengths = [], [], []
        for row, (number, path) in enumerate(zip(batch["number"].to_pylist(), batch["path"].to_pylist()), 1):
            own = _nodes(path)
            nodes += own
            numbers.append(number)
            lengths.append(len(own))
            if len(nodes) >= BATCH or row == len(batch):
                sizes = np.array(lengths)
                yield pa.RecordBatch.from_pydict({
                    "node": pa.array(nodes, pa.binary()), "depth": np.concatenate([np.arange(n) for n in lengths]),
                    "number": np.repeat(np.array(numbers, np.int64), sizes), "length": np.repeat(sizes - 1, sizes),
                })
                nodes, numbers, lengths = [], [], []


def _end_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path, ends_sha256`` → the same with the node at the end of the path."""
    for batch in batches:
        ends = [hashlib.sha256(path).digest()[:DIGEST] for path in batch["path"].to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(ends, pa.binary()), batch["ends_sha256"]], names=["node", "ends_sha256"])


def _shares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each conversation adds to the totals of every node on its path."""
    names = ["node", "parent", "depth", "conv_id", *TOTALS]
    for batch in batches:
        nodes, parents, numbers = [], [], []
        rows = zip(*(batch[name].to_pylist() for name in ("path", "conv_id", "n_convs", "own_from", "leaf")))
        for row, (path, conv_id, n_convs, own_from, leaf) in enumerate(rows, 1):
            own = _nodes(path)
            nodes += own
            parents += [None, *own[:-1]]
            depth = np.arange(len(own))
            words = np.frombuffer(path, np.uint8).reshape(-1, RECORD)[:, DIGEST:].copy().view(">u4").ravel()
            words_from = np.append(np.cumsum(np.append(0, words)[::-1].astype(np.int64))[::-1], 0)
            own_from = len(own) if own_from is None else own_from
            numbers.append(np.stack([
                depth, np.full(len(own), conv_id), np.full(len(own), n_convs), (depth + 1 >= own_from) & (depth + 1 < len(own)),
                np.full(len(own), int(leaf or 0)), n_convs * words_from[depth] - words_from[np.maximum(depth, own_from)],
            ]))
            if len(nodes) >= BATCH or row == len(batch):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.binary()), pa.array(parents, pa.binary()), *map(pa.array, np.concatenate(numbers, axis=1))], names=names)
                nodes, parents, numbers = [], [], []


def build_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``conversations`` holds an integer id and an array of turns, structs with
    ``role`` and ``text``. A node is named by its depth and its smallest member.
    ``saved_tokens`` are the words that need not be processed again in the node's
    subtree if shared turns are processed once; ``ends_sha256`` is a digest of the
    ids of conversations that end at the node.
    """
    ship_package(conversations.sparkSession)
    turns = F.coalesce(F.col(turns_col), F.array().cast(conversations.schema[turns_col].dataType))
    paths = stored(conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.unhex(F.array_join(F.transform(turns, _record), "")).alias("path")
    ), "paths")
    ended = stored(_ended(paths).withColumn("number", F.monotonically_increasing_id()), "ended")
    # A node is childless if no conversation goes on from it; its owner is then the only one there.
    owned = ended.select("number", "path").mapInArrow(_passed, "node binary, depth long, number long, length long").groupBy("node", "depth").agg(
        F.min("number").alias("number"), F.max("length").alias("length")
    ).groupBy("number").agg(F.min("depth").alias("own_from"), F.max((F.col("depth") == F.col("length")).cast("int")).alias("leaf"))
    shares = ended.join(owned, "number", "left").select("path", "conv_id", "n_convs", "own_from", "leaf").mapInArrow(
        _shares, "node binary, parent binary, depth long, conv_id long, " + ", ".join(f"{name} long" for name in TOTALS))
    nodes = stored(shares.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in TOTALS)), "nodes")
    ends = ended.select("path", "ends_sha256").mapInArrow(_end_nodes, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", *TOTALS, F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
