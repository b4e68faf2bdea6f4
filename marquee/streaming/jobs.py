"""Structured Streaming jobs over the rating feed.

Every job writes through ``foreachBatch`` into a stored changelog table:
each micro-batch appends one part tagged with its batch id, published only
when complete, and a replayed batch id is skipped, so output is exactly once
across stops, failures and restarts. Reading a changelog folds its parts
with an order-free rule (min, max, sum, or last batch per key), so the
result does not depend on how events were split into batches or in which
order they arrived. Per-user history is Spark state
(``applyInPandasWithState``), bounded to the 20 newest movies per user.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee import schemas
from marquee.functions.columns import utc_month
from marquee.operators import similarity as sim
from marquee.operators.ranking import top_k_per_group
from marquee.session import ship_package
from marquee.sources.store import TableStore
from marquee.streaming.feed import EVENT_KEY, TRIGGER_INTERVAL, drop_redeliveries

HISTORY_SIZE = 20
STATE_USERS = 8  # users whose histories are kept as one state
TOP_K = 10

BatchFn = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame, on_batch: BatchFn, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL,
    name: str | None = None, output_mode: str | None = None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` sink and a checkpoint.

    Stateful streaming stages do not use adaptive partition coalescing, so
    their partition count is fixed when a checkpoint is first used. It is
    taken from ``state_partitions`` (default: the cluster's parallelism)
    rather than from the session's shuffle setting, which suits batch jobs.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    if output_mode:
        writer = writer.outputMode(output_mode)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    if name:
        writer = writer.queryName(name)
    partitions = state_partitions or max(1, spark.sparkContext.defaultParallelism)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def consume(batch: DataFrame) -> None:
    """Run a micro-batch to the end without output.

    A replayed batch whose output is already stored must still run, so the
    state stores upstream commit its version.
    """
    batch.write.format("noop").mode("overwrite").save()


def run_until_consumed(query: StreamingQuery) -> None:
    """Block until every available input is processed, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


# --------------------------------------------------------------- changelogs
# Tiered compaction: whenever the newest FANOUT parts share a level, they are
# folded into one part of the next level, so a row is rewritten about
# log_FANOUT(batches) times and a table holds at most FANOUT parts per level.
FANOUT = 16


@dataclass(frozen=True)
class Changelog:
    """A stored table fed one part per micro-batch and folded on read.

    ``fold`` gives the table's answer; ``snapshot`` gives rows in the
    changelog's own schema that fold to the same answer, used to compact.
    """

    name: str
    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]
    snapshot: Callable[[DataFrame], DataFrame] | None = None

    def create(self, store: TableStore) -> None:
        store.create(self.name, self.schema)

    def writer(
        self, store: TableStore, per_batch: Callable[[DataFrame, int], DataFrame],
        fanout: int | None = FANOUT,
    ) -> BatchFn:
        self.create(store)

        def write(batch: DataFrame, batch_id: int) -> None:
            if store.batch_applied(self.name, batch_id):
                consume(batch)
                return
            # The batch is cached and run once before anything else reads
            # it, so stateful stages upstream run exactly once per batch.
            batch = batch.persist()
            try:
                consume(batch)
                if batch.isEmpty():
                    return
                store.append_batch(self.name, per_batch(batch, batch_id), batch_id)
            finally:
                batch.unpersist()
            if fanout:
                self.merge_levels(store, fanout)

        return write

    def _folded(self, rows: DataFrame) -> DataFrame:
        snap = self.snapshot(rows) if self.snapshot else self.fold(rows)
        return snap.select(*self.schema.names)

    def merge_levels(self, store: TableStore, fanout: int) -> None:
        """Fold the newest ``fanout`` parts into one while they share a level.

        Every fold here is associative, so folding any run of parts and
        folding the result with the rest gives the same table.
        """
        while True:
            parts, levels = store.part_levels(self.name)
            tail = levels[-fanout:]
            if len(tail) < fanout or len(set(tail)) != 1:
                return
            rows = self.spark_read(store, parts[-fanout:])
            store.merge_tail(self.name, fanout, self._folded(rows), tail[0] + 1)

    def spark_read(self, store: TableStore, paths: list[str]) -> DataFrame:
        return store.spark.read.format(store.fmt).schema(self.schema).load(paths)

    def compact(self, store: TableStore) -> None:
        """Fold all parts into one (run by the table's writer)."""
        store.compact(self.name, self._folded(store.read(self.name, self.schema)))

    def read(self, store: TableStore) -> DataFrame:
        return self.fold(store.read(self.name, self.schema))


def _sum_by(keys: list[str], value: str = "count") -> Callable[[DataFrame], DataFrame]:
    def fold(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))

    return fold


def _last_batch_rows(key: str) -> Callable[[DataFrame], DataFrame]:
    """Keep, per key, the rows written by the key's latest batch (with batch_id)."""

    def snapshot(df: DataFrame) -> DataFrame:
        last = df.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
        return df.join(last, [key, "batch_id"], "left_semi")

    return snapshot


def _last_batch_per(key: str) -> Callable[[DataFrame], DataFrame]:
    """Keep, per key, the rows written by the key's latest batch."""

    def fold(df: DataFrame) -> DataFrame:
        return _last_batch_rows(key)(df).drop("batch_id")

    return fold


def _count_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields] + [T.StructField("count", T.LongType())])


# ------------------------------------------------------------ raw capture
def capture_feed(events: DataFrame, folder: str, checkpoint: str, trigger: str | None = TRIGGER_INTERVAL) -> StreamingQuery:
    """Copy the typed feed into a Parquet folder with the exactly-once file sink."""
    writer = events.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def late_events(events: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Events that arrived more than ``max_delay_seconds`` after they were made."""
    delay = F.floor(F.unix_micros("arrived_at") / F.lit(1_000_000)).cast("bigint") - F.col("timestamp")
    return events.select(
        "log_pos", "uid", "mid", "timestamp", "arrived_at", delay.alias("delay_seconds")
    ).where(F.col("delay_seconds") > max_delay_seconds)


# --------------------------------------------------------------- dedup
DEDUP = Changelog(
    "events",
    T.StructType([T.StructField("log_pos", T.LongType())] + [schemas.RATING[c] for c in EVENT_KEY]),
    lambda df: df.groupBy(*EVENT_KEY).agg(F.min("log_pos").alias("log_pos")).select("log_pos", *EVENT_KEY),
)


def dedup_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    """The first delivery (smallest log position) of each event in the batch."""
    return batch.groupBy(*EVENT_KEY).agg(F.min("log_pos").alias("log_pos")).select("log_pos", *EVENT_KEY)


# ---------------------------------------------------------- latest ratings
LATEST = Changelog(
    "latest_ratings",
    schemas.RATING,
    lambda df: _latest(df),
)


def _latest(df: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("timestamp").alias("t"), F.col("score").alias("s")))
    return df.where(F.col("score").isNotNull()).groupBy("uid", "mid").agg(best.alias("b")).select(
        "uid", "mid", F.col("b.s").alias("score"), F.col("b.t").alias("timestamp")
    )


def latest_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    return _latest(batch)


# ------------------------------------------------------------------ counts
MOVIE_COUNTS = Changelog("movie_counts", _count_schema(("mid", T.LongType())), _sum_by(["mid"]))
HOURLY_COUNTS = Changelog(
    "hourly_counts", _count_schema(("window_start", T.TimestampType()), ("mid", T.LongType())),
    _sum_by(["window_start", "mid"]),
)
MONTHLY_COUNTS = Changelog(
    "monthly_counts", _count_schema(("mid", T.LongType()), ("time", T.StringType())),
    lambda df: _sum_by(["mid", "time"])(df).select("mid", "count", "time"),
)
SLIDING_COUNTS = Changelog(
    "sliding_counts", _count_schema(("window_start", T.TimestampType()), ("mid", T.LongType())),
    _sum_by(["window_start", "mid"]),
)


def movie_counts_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def hourly_counts_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    hour = F.window(F.timestamp_seconds("timestamp"), "1 hour")
    return batch.groupBy(hour.start.alias("window_start"), "mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_counts_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    return batch.groupBy("mid", utc_month("timestamp").alias("time")).agg(F.count(F.lit(1)).alias("count")).select(
        "mid", "time", "count"
    )


def sliding_counts_batch(batch: DataFrame, batch_id: int) -> DataFrame:
    w = F.window(F.timestamp_seconds("timestamp"), "1 hour", "15 minutes")
    return batch.groupBy(w.start.alias("window_start"), "mid").agg(F.count(F.lit(1)).alias("count"))


def top_per_window(counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most-rated movies of every window, ties by smaller mid."""
    best = top_k_per_group(counts, ["window_start"], "mid", "count", k)
    return best.select("window_start", "rank", "mid", "count")


# ----------------------------------------------------- history and lists
HISTORY_ROW = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])
HISTORY_STATE = T.StructType([
    T.StructField("uids", T.ArrayType(T.LongType())),
    T.StructField("mids", T.ArrayType(T.LongType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("times", T.ArrayType(T.LongType())),
])
HISTORY = Changelog(
    "user_history",
    T.StructType(HISTORY_ROW.fields + [T.StructField("batch_id", T.LongType())]),
    _last_batch_per("uid"),
    _last_batch_rows("uid"),
)
RECOMMENDATIONS = Changelog(
    "stream_recommendations",
    T.StructType([
        T.StructField("userId", T.LongType()),
        T.StructField("recommendations", schemas.RECOMMENDATIONS),
        T.StructField("batch_id", T.LongType()),
    ]),
    lambda df: _last_batch_per("userId")(df).where(F.col("recommendations").isNotNull()),
    _last_batch_rows("userId"),
)


def _newest_movies(uid: np.ndarray, mid: np.ndarray, score: np.ndarray, ts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each user's 20 newest movies (latest rating per movie), user by user and newest first.

    A movie pushed out of the 20 can only return through a newer rating of
    it, which carries everything needed, so dropping it loses nothing.
    """
    # Latest rating per movie: newest time, then higher score.
    order = np.lexsort((-score, -ts, mid, uid))
    uid, mid, score, ts = (column[order] for column in (uid, mid, score, ts))
    first = np.append(True, (uid[1:] != uid[:-1]) | (mid[1:] != mid[:-1]))
    uid, mid, score, ts = (column[first] for column in (uid, mid, score, ts))
    # The 20 newest movies, ties by smaller id.
    order = np.lexsort((mid, -ts, uid))
    uid = uid[order]
    kept = np.arange(len(uid)) - np.searchsorted(uid, uid) < HISTORY_SIZE
    return uid[kept], *(column[order][kept] for column in (mid, score, ts))


def _update_histories(key, frames, state: GroupState):
    """Keep the histories of ``STATE_USERS`` users as one state; yields those of the users in ``frames``."""
    held = state.get if state.exists else ([], [], [], [])
    rows = [np.asarray(column, dtype) for column, dtype in zip(held, (np.int64, np.int64, np.float64, np.int64))]
    touched = np.zeros(STATE_USERS, bool)
    for pdf in frames:
        uid = pdf["uid"].to_numpy()
        touched[uid % STATE_USERS] = True
        new = uid, pdf["mid"].to_numpy(np.int64), pdf["score"].to_numpy(), pdf["timestamp"].to_numpy()
        rows = _newest_movies(*(np.concatenate(both) for both in zip(rows, new)))
    state.update(tuple(column.tolist() for column in rows))
    uid, mid, score, ts = (column[touched[rows[0] % STATE_USERS]] for column in rows)
    rank = (np.arange(1, len(uid) + 1) - np.searchsorted(uid, uid)).astype(np.int32)
    yield pd.DataFrame({"uid": uid, "rank": rank, "mid": mid, "score": score, "timestamp": ts})


def user_history_stream(events: DataFrame) -> DataFrame:
    """Each touched user's current 20-movie history, per micro-batch.

    Calling Python and passing it a state costs far more than the ratings of one
    user, so users with neighbouring ids share both. They are few, because their
    whole state is written when one of them rates. A checkpoint fits one
    ``STATE_USERS`` only. Events without a score or time refresh nobody.
    """
    ship_package(events.sparkSession)
    rated = events.where("score is not null and not isnan(score) and timestamp is not null")
    users = (F.col("uid") - F.pmod("uid", F.lit(STATE_USERS))).alias("users")
    return rated.select(users, "uid", "mid", "score", "timestamp").groupBy("users").applyInPandasWithState(
        _update_histories, HISTORY_ROW, HISTORY_STATE, "update", GroupStateTimeout.NoTimeout
    )


def recommendations_for(history: DataFrame, pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """(userId, recommendations) for every user of ``history``; a user with
    no candidate gets a null list, which deletes the user's stored row.

    Micro-batches run without adaptive partitions, so a large one is dealt
    over more tasks here."""
    lists = sim.item_based_scores(history.select("uid", "mid", "score"), pairs, k)
    users = history.select("uid").distinct()
    return users.join(lists, "uid", "left").select(F.col("uid").alias("userId"), "recommendations")


def history_and_recommendations_writer(store: TableStore, pairs: DataFrame) -> BatchFn:
    """For each micro-batch of refreshed histories: store them, then refresh
    and store the lists of exactly those users."""
    HISTORY.create(store)
    RECOMMENDATIONS.create(store)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            consume(batch)
            if batch.isEmpty():
                return
            store.append_batch(HISTORY.name, batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id)
            lists = recommendations_for(batch, pairs).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            store.append_batch(RECOMMENDATIONS.name, lists, batch_id)
            for log in (HISTORY, RECOMMENDATIONS):
                log.merge_levels(store, FANOUT)
        finally:
            batch.unpersist()

    return write


# ------------------------------------------------------------ whole runs
def run_changelog_job(
    events: DataFrame, store: TableStore, log: Changelog, per_batch, checkpoint: str,
    dedup: bool = True, trigger: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a job that appends ``per_batch(batch)`` to ``log`` every micro-batch."""
    stream = drop_redeliveries(events) if dedup else events
    return start(stream, log.writer(store, per_batch), checkpoint, trigger)


def run_recommender(
    events: DataFrame, store: TableStore, pairs: DataFrame, checkpoint: str,
    trigger: str | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start the streaming recommender: per-user history state → item-based
    lists for the users of each micro-batch → stored upserts.

    A redelivered event leaves a history as it is, so none are dropped before."""
    history = user_history_stream(events)
    return start(history, history_and_recommendations_writer(store, pairs), checkpoint, trigger, output_mode="update")


def similarity_edges(spark: SparkSession, movie_factors: DataFrame, store: TableStore) -> DataFrame:
    """Compute the similarity pairs once and store them for every micro-batch to join."""
    store.replace("similarity_pairs", sim.item_similarity_pairs(movie_factors))
    return store.read("similarity_pairs")
