"""How fresh the stored recommendation lists were after each interval of arrival time.

The report rests on the captured events alone, not on the micro-batches that a run
happened to make, so a restart or another split of the feed gives the same rows.

A user's history after an interval follows from the history before the day and the
day's own events. Histories are therefore carried from day to day first, at most
20 movies each, and then all days are worked through side by side, so that a user
with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.operators.similarity import most_similar_items
from marquee.session import run_dir, ship_package
from marquee.streaming.jobs import HISTORY_SIZE

INTERVAL = 2  # seconds
DAY = 86_400
BATCH = 1 << 16  # rows passed on at once


def _newest(times: dict[int, int]) -> dict[int, int]:
    """The movies of ``times`` that stay in a history: the newest, ties by smaller id."""
    if len(times) <= HISTORY_SIZE:
        return times
    return dict(sorted(times.items(), key=lambda item: (-item[1], item[0]))[:HISTORY_SIZE])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*part)], names=names)


def _histories(daily: Iterable[tuple]) -> Iterator[tuple]:
    """Each user's history before each of their days, from ``uid, day, mid, timestamp`` in order of user and day."""
    for _, own in groupby(daily, itemgetter(0)):
        known: dict[int, int] = {}
        for (uid, day), rated in groupby(own, itemgetter(0, 1)):
            yield from ((uid, day, mid, time) for mid, time in known.items())
            for *_, mid, time in rated:
                known[mid] = max(time, known.get(mid, time))
            known = _newest(known)


def _refreshes(events: Iterable[tuple]) -> Iterator[tuple]:
    """For each interval of a user's day, whether their new list holds anything.

    ``events`` are ``uid, day, start, mid, timestamp, many, few`` in order of user, day
    and start; the history before the day has start -1.
    """
    for (uid, _), own in groupby(events, itemgetter(0, 1)):
        known: dict[int, int] = {}
        near: dict[int, set[int] | None] = {}
        for start, rated in groupby(own, itemgetter(2)):
            for *_, mid, time, many, few in rated:
                known[mid] = max(time, known.get(mid, time))
                if mid not in near:
                    near[mid] = None if many else set(few or ())
            known = _newest(known)
            if start >= 0:
                yield uid, start, any(near[mid] is None or not near[mid] <= known.keys() for mid in known)


def list_refreshes(events: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """``uid, start, listed``: every refresh of a user's list, and whether the new list holds anything.

    A list is empty if all movies similar to the history are in it. A history has at
    most ``HISTORY_SIZE`` movies, so one with as many similar movies always gives a list.
    """
    ship_package(events.sparkSession)
    rated = events.where("score is not null and timestamp is not null").select(
        "uid", F.floor(F.col("start") / DAY).alias("day"), "start", "mid", "timestamp"
    )
    latest = rated.groupBy("uid", "day", "mid").agg(F.max("timestamp").alias("timestamp"))
    daily = top_k_per_group(latest, ["uid", "day"], "mid", "timestamp", HISTORY_SIZE).select("uid", "day", "mid", "timestamp")
    before = daily.repartition("uid").sortWithinPartitions("uid", "day").mapInArrow(
        lambda batches: _batches(_histories(_rows(batches)), ["uid", "day", "mid", "timestamp"]), "uid long, day long, mid long, timestamp long")
    similar = most_similar_items(movie_factors, HISTORY_SIZE).select("movieId", F.col("recommendations.mid").alias("few"))
    many = F.size("few") >= HISTORY_SIZE
    similar = similar.select(F.col("movieId").alias("mid"), many.alias("many"), F.when(~many, F.col("few")).alias("few"))
    rows = rated.unionByName(before.withColumn("start", F.lit(-1).cast("long"))).join(similar, "mid", "left")
    # Users have few events a day, so a task takes many days in order and not one group at a time.
    ordered = rows.select("uid", "day", "start", "mid", "timestamp", "many", "few").repartition("uid", "day").sortWithinPartitions("uid", "day", "start")
    return ordered.mapInArrow(lambda batches: _batches(_refreshes(_rows(batches)), ["uid", "start", "listed"]), "uid long, start long, listed boolean")


def _oldest(lives: DataFrame, starts: DataFrame, levels: int) -> DataFrame:
    """For each of ``starts``, the smallest ``start`` of the ``lives`` [start, until) that hold it.

    Each life is cut into aligned blocks whose lengths are powers of two, at most two of
    each length, and each start looks up the blocks that it lies in.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    a = F.expr("shiftright(start + shiftleft(1L, level) - 1, level)")
    b = F.expr("shiftright(until, level)")
    blocks = lives.select("start", "until", level).select("start", "level", a.alias("a"), b.alias("b")).where("a < b").select(
        "start", "level", F.explode(F.expr("filter(array(if(a % 2 = 1, a, null), if(b % 2 = 1, b - 1, null)), x -> x is not null)")).alias("block")
    )
    least = blocks.groupBy("level", "block").agg(F.min("start").alias("oldest"))
    asked = starts.select("start", level).withColumn("block", F.expr("shiftright(start, level)"))
    return asked.join(least, ["level", "block"]).groupBy("start").agg(F.min("oldest").alias("oldest"))


def freshness(events: DataFrame, movie_factors: DataFrame) -> DataFrame:
    """``batch_start, users_refreshed, oldest_age_seconds`` for each interval with an event.

    ``oldest_age_seconds`` is the age of the list that has gone longest without a
    refresh; null while no list is stored.
    """
    start = F.floor(F.unix_micros("arrived_at") / (INTERVAL * 1_000_000)) * INTERVAL
    events = events.withColumn("start", start.cast("long"))
    starts = events.select("start").distinct()
    later = F.lead("start").over(Window.partitionBy("uid").orderBy("start"))
    refreshes = list_refreshes(events, movie_factors).withColumn("until", later)
    # Written once, since both the counts and the lives below rest on it.
    folder = run_dir(events.sparkSession, "refreshes")
    refreshes.groupBy("start").agg(
        F.count(F.lit(1)).alias("users"), F.max("listed").alias("listed"),
        F.max(F.when(F.col("listed"), F.coalesce("until", F.lit(1 << 62)))).alias("until"),
    ).write.parquet(folder)
    by_start = events.sparkSession.read.schema("start long, users long, listed boolean, until long").parquet(folder)
    first, last = starts.agg(F.min("start"), F.max("start")).first()
    if first is None:
        first = last = 0
    place = lambda column: ((F.col(column) - first) / INTERVAL).cast("long")
    until = F.least("until", F.lit(last + INTERVAL))
    lives = by_start.where("listed").withColumn("until", until).select(place("start").alias("start"), place("until").alias("until"))
    levels = int((last - first) // INTERVAL + 1).bit_length()
    oldest = _oldest(lives, starts.select(place("start").alias("start")), levels)
    oldest = oldest.select((F.col("start") * INTERVAL + first).alias("start"), (F.col("oldest") * INTERVAL + first).alias("oldest"))
    return starts.join(by_start.select("start", "users"), "start", "left").join(oldest, "start", "left").select(
        F.timestamp_seconds("start").alias("batch_start"), F.coalesce("users", F.lit(0)).cast("long").alias("users_refreshed"),
        (F.col("start") - F.col("oldest")).alias("oldest_age_seconds"),
    )
