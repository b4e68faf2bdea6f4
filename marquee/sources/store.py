"""Stored tables that are replaced, appended and upserted atomically.

A table is a folder of immutable versions; each version is an ordinary
Parquet (or other format) folder written by Spark. A version becomes visible
only when a small commit file naming it is written after all of its data, so

* readers never see a half-written table, and a failed write leaves the
  previous version readable and whole;
* replacing never appends: a new version lists only its own folder;
* an append lists the previous parts plus its own, together with the landed
  source paths it applied, so a rerun can skip sources already applied;
* a micro-batch append records its batch id, so a replayed batch is
  recognised and skipped; parts can be folded into fewer parts (compaction)
  without changing what the table holds.

Layout under ``root``::

    <name>/v00000007/...          data written by Spark
    <name>/_commits/v00000007     JSON: parts, part levels, ledgers, batch id

Versions are never deleted by this module; retention is left to the
operator of the store. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_COMMITS = "_commits"


class TableStore:
    """A named-table store under one root folder, in one file format."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(conf)

    # ---- file-system helpers -------------------------------------------------
    def _p(self, *parts: str):
        return self._path_cls("/".join([self.root, *parts]))

    def _list_names(self, *parts: str) -> list[str]:
        path = self._p(*parts)
        if not self._fs.exists(path):
            return []
        return sorted(st.getPath().getName() for st in self._fs.listStatus(path))

    def _write_text(self, text: str, *parts: str) -> None:
        final = self._p(*parts)
        tmp = self._p(*parts[:-1], f".{parts[-1]}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self._fs.rename(tmp, final):
            raise RuntimeError(f"could not publish {final.toString()}")

    def _read_text(self, *parts: str) -> str:
        stream = self._fs.open(self._p(*parts))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # ---- versions --------------------------------------------------------------
    def _next_version(self, name: str) -> str:
        taken = [n for n in self._list_names(name) if n.startswith("v")]
        taken += self._list_names(name, _COMMITS)
        numbers = [int(n[1:9]) for n in taken if n[:1] == "v" and n[1:9].isdigit()]
        return f"v{(max(numbers) + 1) if numbers else 1:08d}"

    def latest_commit(self, name: str) -> dict | None:
        commits = [n for n in self._list_names(name, _COMMITS) if n.startswith("v")]
        if not commits:
            return None
        info = json.loads(self._read_text(name, _COMMITS, commits[-1]))
        info["version"] = commits[-1]
        return info

    def exists(self, name: str) -> bool:
        return self.latest_commit(name) is not None

    def _commit(self, name: str, version: str, info: dict) -> None:
        self._write_text(json.dumps(info), name, _COMMITS, version)

    def _write_df(self, df: DataFrame, name: str, version: str, partition_by: Sequence[str] = ()) -> str:
        path = f"{self.root}/{name}/{version}"
        writer = df.write.format(self.fmt).options(**self.options).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path

    # ---- public operations -----------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's latest committed contents; optionally bound to a schema."""
        info = self.latest_commit(name)
        if info is None:
            raise FileNotFoundError(f"no committed table {name!r} under {self.root}")
        if not info["parts"]:
            empty_schema = schema or T.StructType.fromJson(json.loads(info["schema"]))
            return self.spark.createDataFrame([], empty_schema)
        reader = self.spark.read.format(self.fmt).options(**self.options)
        df = reader.load(info["parts"]) if len(info["parts"]) != 1 else reader.load(info["parts"][0])
        if schema is not None:
            from marquee.sources.tables import bind_schema

            df = bind_schema(df, schema)
        return df

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (),
        index: Callable[[DataFrame], DataFrame] | None = None, **extra,
    ) -> str:
        """Write ``df`` as the table's whole new contents and publish it last.

        ``index`` makes a table about the written files, which becomes visible in
        the same step; ``read_index`` reads it.
        """
        version = self._next_version(name)
        path = self._write_df(df, name, version, partition_by)
        if index is not None:
            extra["index"] = f"{self.root}/{name}/_index/{version}"
            written = self.spark.read.format(self.fmt).options(**self.options).load(path)
            index(written).write.mode("errorifexists").parquet(extra["index"])
        self._commit(name, version, {"parts": [path], "levels": [0], "ledgers": [], **extra})
        return path

    def read_index(self, commit: dict) -> DataFrame:
        """The index published by ``commit``, as ``latest_commit`` returns it."""
        return self.spark.read.parquet(commit["index"])

    def create(self, name: str, schema: T.StructType) -> None:
        """Publish an empty table with ``schema`` unless the table exists."""
        if self.latest_commit(name) is None:
            version = self._next_version(name)
            self._commit(name, version, {"parts": [], "ledgers": [], "schema": schema.json(), "batch": -1})

    def batch_applied(self, name: str, batch_id: int) -> bool:
        """True when micro-batch ``batch_id`` is already part of the table."""
        info = self.latest_commit(name)
        return info is not None and info.get("batch", -1) >= batch_id

    def append_batch(self, name: str, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
        """Append one micro-batch's rows, once per ``batch_id``.

        A batch replayed after a failure finds its id already committed and
        is skipped; a batch that failed before its commit left only an
        unreferenced folder, and is written again under a new version.
        """
        info = self.latest_commit(name)
        if info is None:
            raise FileNotFoundError(f"append_batch needs an existing table {name!r}")
        if info.get("batch", -1) >= batch_id:
            return False
        version = self._next_version(name)
        path = self._write_df(df, name, version, partition_by)
        levels = info.get("levels", [0] * len(info["parts"])) + [0]
        self._commit(name, version, {**info, "parts": info["parts"] + [path], "levels": levels, "batch": batch_id})
        return True

    def part_levels(self, name: str) -> tuple[list[str], list[int]]:
        """The table's parts and their compaction levels, oldest first."""
        info = self.latest_commit(name) or {"parts": []}
        return info["parts"], info.get("levels", [0] * len(info["parts"]))

    def merge_tail(self, name: str, count: int, merged: DataFrame, level: int) -> str:
        """Replace the newest ``count`` parts by ``merged``, at ``level``."""
        info = self.latest_commit(name)
        parts, levels = info["parts"], info.get("levels", [0] * len(info["parts"]))
        version = self._next_version(name)
        path = self._write_df(merged, name, version)
        self._commit(name, version, {
            **info, "parts": parts[:-count] + [path], "levels": levels[:-count] + [level],
        })
        return path

    def parts(self, name: str) -> int:
        info = self.latest_commit(name)
        return 0 if info is None else len(info["parts"])

    def compact(self, name: str, snapshot: DataFrame) -> str:
        """Replace the table's parts with one ``snapshot`` of the same rows.

        The batch id and schema stay, so replayed micro-batches are still
        recognised. The caller must be the table's single writer.
        """
        info = self.latest_commit(name)
        if info is None:
            raise FileNotFoundError(f"compact needs an existing table {name!r}")
        version = self._next_version(name)
        path = self._write_df(snapshot, name, version)
        self._commit(name, version, {**info, "parts": [path], "levels": [0]})
        return path

    def applied_sources(self, name: str) -> DataFrame:
        """The landed source paths already applied to the table, one row each."""
        info = self.latest_commit(name)
        schema = T.StructType([T.StructField("path", T.StringType())])
        if info is None or not info.get("ledgers"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*info["ledgers"]).select("path")

    def append(self, name: str, df: DataFrame, sources: DataFrame) -> str | None:
        """Add ``df`` to the table together with the ``sources`` (one ``path``
        column) it came from, in one published step; a new part and its ledger
        become visible together or not at all."""
        info = self.latest_commit(name)
        if info is None:
            raise FileNotFoundError(f"append needs an existing table {name!r}")
        version = self._next_version(name)
        path = self._write_df(df, name, version)
        ledger = f"{self.root}/{name}/_ledger/{version}"
        sources.select("path").distinct().write.mode("errorifexists").parquet(ledger)
        levels = info.get("levels", [0] * len(info["parts"])) + [0]
        self._commit(name, version, {
            **info, "parts": info["parts"] + [path], "levels": levels,
            "ledgers": info.get("ledgers", []) + [ledger],
        })
        return path
