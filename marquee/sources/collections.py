"""A serving store that is named by a format and options, without a path.

A store holds collections of rows. Writing to one with mode ``overwrite`` replaces
its rows, ``append`` adds to them::

    register(spark)
    hand_over(df, "collection", {"store": "hdfs://host/serving", "collection": "movies"})
    spark.read.format("collection").option("store", ...).option("collection", "movies").load()

Each task writes its rows to a part of its own. A commit that names all parts of the
tasks that ended well is written last, so a failed or repeated task leaves nothing that
readers see, and a failed run leaves the earlier rows whole. Parts that no commit names
any more stay until the store's owner removes them. A collection has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from marquee.session import ship_package


@dataclass
class Part(WriterCommitMessage):
    """A part that a task has written; ``name`` is None if the task had no rows."""

    name: str | None


class Collection:
    """The files of one collection, on any file system that Arrow can open."""

    def __init__(self, options: dict[str, str]):
        missing = [name for name in ("store", "collection") if not options.get(name)]
        if missing:
            raise ValueError(f"the format 'collection' needs the options {missing}")
        self.files, root = fs.FileSystem.from_uri(options["store"])
        self.folder = f"{root.rstrip('/')}/{options['collection']}"

    def latest(self) -> tuple[int, dict]:
        """Number and contents of the newest commit; 0 and no parts before the first."""
        found = self.files.get_file_info(fs.FileSelector(f"{self.folder}/commits", allow_not_found=True))
        numbers = [int(file.base_name) for file in found if file.base_name.isdigit()]
        if not numbers:
            return 0, {"parts": []}
        with self.files.open_input_stream(f"{self.folder}/commits/{max(numbers)}") as commit:
            return max(numbers), json.loads(commit.read())

    def publish(self, number: int, contents: dict) -> None:
        self.files.create_dir(f"{self.folder}/commits")
        unfinished = f"{self.folder}/commits/unfinished-{uuid.uuid4().hex}"
        with self.files.open_output_stream(unfinished) as commit:
            commit.write(json.dumps(contents).encode())
        self.files.move(unfinished, f"{self.folder}/commits/{number}")


class _Writer(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str], schema: T.StructType, overwrite: bool):
        self.options, self.schema, self.overwrite = options, schema.json(), overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Part:
        collection, name, part = Collection(self.options), f"{uuid.uuid4().hex}.parquet", None
        for batch in iterator:
            if part is None:
                collection.files.create_dir(f"{collection.folder}/parts")
                part = pq.ParquetWriter(f"{collection.folder}/parts/{name}", batch.schema, filesystem=collection.files)
            part.write_batch(batch)
        if part is None:
            return Part(None)
        part.close()
        return Part(name)

    def commit(self, messages: Sequence[Part | None]) -> None:
        collection = Collection(self.options)
        number, earlier = collection.latest()
        parts = [message.name for message in messages if message and message.name]
        kept = [] if self.overwrite else earlier["parts"]
        collection.publish(number + 1, {"schema": json.loads(self.schema), "parts": kept + parts})


@dataclass
class _PartToRead(InputPartition):
    name: str


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def partitions(self) -> Sequence[InputPartition]:
        return [_PartToRead(name) for name in Collection(self.options).latest()[1]["parts"]] or [_PartToRead("")]

    def read(self, partition: _PartToRead) -> Iterator[pa.RecordBatch]:
        if partition.name:
            collection = Collection(self.options)
            with collection.files.open_input_file(f"{collection.folder}/parts/{partition.name}") as part:
                yield from pq.ParquetFile(part).iter_batches()


class CollectionSource(DataSource):
    """The format ``collection``; its options are ``store``, a folder's address, and ``collection``, a name."""

    @classmethod
    def name(cls) -> str:
        return "collection"

    def schema(self) -> T.StructType:
        number, commit = Collection(self.options).latest()
        if not number:
            raise FileNotFoundError(f"nothing was written to the collection {self.options['collection']!r} yet")
        return T.StructType.fromJson(commit["schema"])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return _Reader(dict(self.options))

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceArrowWriter:
        return _Writer(dict(self.options), schema, overwrite)


def register(spark: SparkSession) -> None:
    """Makes the format ``collection`` known to ``spark``."""
    ship_package(spark)
    spark.dataSource.register(CollectionSource)


def hand_over(rows: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Replaces what the store named by ``fmt`` and ``options`` holds with ``rows``, whatever table they are."""
    rows.write.format(fmt).options(**options).mode("overwrite").save()
