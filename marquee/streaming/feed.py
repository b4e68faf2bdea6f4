"""The rating feed as a typed stream, and redelivery removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas

# Rating events that agree on these fields are deliveries of one event.
EVENT_KEY = ["uid", "mid", "score", "timestamp"]

# The micro-batch interval of the streaming jobs.
TRIGGER_INTERVAL = "2 seconds"


def read_feed(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """The rating feed landing in ``folder`` as a stream with the fixed event schema.

    ``file_glob`` restricts the files taken from the folder; other formats
    and their options pass through to the file source unchanged.
    """
    reader = spark.readStream.format(fmt).schema(schemas.RATING_EVENT).options(**(options or {}))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """The feed table at ``path`` as a stream, be it one file or a folder of files."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(target).isDirectory():
        return read_feed(spark, path)
    return read_feed(spark, path.rpartition("/")[0], file_glob=target.getName())


def drop_redeliveries(events: DataFrame) -> DataFrame:
    """One delivery per event, however late or out of order deliveries arrive.

    Every seen event stays in the state store, so no event is lost and none is
    counted twice. Use the RocksDB state store for long-lived feeds.
    """
    return events.dropDuplicates(EVENT_KEY)
