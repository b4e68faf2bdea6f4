"""Ratings taken in from a message log as raw payloads.

A message is a log's name, a position in it and a payload of bytes. Each
micro-batch is parsed as it is and stored in one step: typed ratings and malformed
messages are rows of the same stored part, told apart by ``reason``. A stop between
the two is therefore impossible, and a replayed batch is recognised by its number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.sources.landing import parse_ratings
from marquee.sources.store import TableStore
from marquee.streaming.feed import TRIGGER_INTERVAL
from marquee.streaming.jobs import Changelog, start

POSITION = [T.StructField("log", T.StringType()), T.StructField("position", T.LongType())]
MESSAGE = T.StructType([*POSITION, T.StructField("payload", T.BinaryType())])
STORED = T.StructType([*POSITION, *schemas.RATING.fields, T.StructField("payload", T.BinaryType()), T.StructField("reason", T.StringType())])

# A log that delivers a position again adds nothing.
MESSAGES = Changelog("rating_messages", STORED, lambda rows: rows.dropDuplicates(["log", "position"]))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed ratings, and for malformed payloads the reason and the unchanged bytes."""
    lines = messages.select(F.col("log").alias("path"), F.col("position").alias("line_no"), F.col("payload").cast("string").alias("line"))
    parsed, good = parse_ratings(lines), F.col("reason").isNull()
    return parsed.select(
        F.col("path").alias("log"), F.col("line_no").alias("position"),
        *(F.when(good, F.col(field.name)).alias(field.name) for field in schemas.RATING.fields),
        F.when(~good, F.col("line").cast("binary")).alias("payload"), "reason",
    )


def ingest_messages(messages: DataFrame, store: TableStore, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Starts to store a stream of ``MESSAGE`` rows."""
    return start(messages, MESSAGES.writer(store, lambda batch, _: parse_messages(batch)), checkpoint, trigger)


def accepted(store: TableStore) -> DataFrame:
    """``log, position`` and the rating of every well-formed message."""
    return MESSAGES.read(store).where(F.col("reason").isNull()).drop("payload", "reason")


def quarantined(store: TableStore) -> DataFrame:
    """``log, position, payload, reason`` of every malformed message."""
    return MESSAGES.read(store).where(F.col("reason").isNotNull()).select("log", "position", "payload", "reason")
