"""Token counts of the documents in flat token files.

A token file is a plain run of little-endian ids without an index; an
end-of-document id closes each document. The files are cut into blocks that tasks
read and search on their own. A prefix scan over the blocks of a file then tells
each block how many documents ended before it and where the last one ended, which
puts documents together that lie across blocks.

Defined results for odd files: two end marks in a row enclose a document of 0
tokens; ids after the last end mark are a document that is not ``ended``; bytes at
the end that make no whole id are left out; an empty file or folder gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.session import ship_package

BLOCK_BYTES = 8 << 20


def _read(path: str, offset: int, size: int) -> bytes:
    """A range of a file in any store that Arrow knows."""
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    with store.open_input_file(name) as source:
        return source.read_at(size, offset)


def count_tokens(
    spark: SparkSession, path: str, end_id: int, id_bytes: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row per document: ``file, document, start, n_tokens, ended``.

    ``document`` counts from 0 within a file, ``start`` is the place of its first
    id, and ``n_tokens`` leaves out the end mark.
    """
    ship_package(spark)
    step = block_bytes - block_bytes % id_bytes
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select(F.col("path").alias("file"), (F.col("length") - F.col("length") % id_bytes).alias("size")).where("size > 0")
    )
    blocks = files.select("file", "size", F.explode(F.expr(f"sequence(0, size - 1, {step})")).alias("at"))
    tasks = max(spark.sparkContext.defaultParallelism, blocks.count() // 4)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, size, at in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.frombuffer(_read(file, at, min(step, size - at)), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + at // id_bytes
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "at": pa.array([at], pa.int64()), "ids": pa.array([len(ids)], pa.int64()),
                    "ends": pa.array([ends], pa.list_(pa.int64())),
                })

    found = stored(
        blocks.repartition(tasks, "file", "at").mapInArrow(search, "file string, at long, ids long, ends array<long>"),
        "separators",
    )
    # The prefix scan sees one small row for each block.
    before = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.size("ends") > 0, F.element_at("ends", -1))
    summary = found.select("file", "at", "ids", F.size("ends").cast("long").alias("n"), last.alias("last"))
    carried = summary.select(
        "file", "at", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
    )
    ended = (
        found.join(carried, ["file", "at"])
        .select("file", "documents", "open", "ends", F.posexplode("ends").alias("i", "end"))
        .withColumn("start", F.when(F.col("i") == 0, F.col("open")).otherwise(F.get("ends", F.col("i") - 1) + 1))
        .select("file", (F.col("documents") + F.col("i")).alias("document"), "start",
                (F.col("end") - F.col("start")).alias("n_tokens"), F.lit(True).alias("ended"))
    )
    rest = (
        summary.groupBy("file")
        .agg(F.sum("n").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.sum("ids").alias("ids"))
        .select("file", "document", "start", (F.col("ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
        .where("n_tokens > 0")
    )
    return ended.unionByName(rest)
