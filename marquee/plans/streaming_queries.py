"""Streaming queries: each consumes the rating feed of ``data_dir`` as a
stream in 2-second micro-batches until it is used up, then returns the
stored result. Every call works in a fresh run folder with its own
checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.session import run_dir
from marquee.sources.store import TableStore
from marquee.sources.tables import read_table, table_path
from marquee.streaming import jobs
from marquee.streaming.freshness import freshness
from marquee.streaming.feed import read_feed_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(data_dir, "rating_feed"))


def _run(spark: SparkSession, data_dir: str, label: str, log: jobs.Changelog, per_batch, dedup: bool = True) -> DataFrame:
    folder = run_dir(spark, label)
    store = TableStore(spark, f"{folder}/store")
    query = jobs.run_changelog_job(_feed(spark, data_dir), store, log, per_batch, f"{folder}/checkpoint", dedup=dedup)
    jobs.run_until_consumed(query)
    return log.read(store)


def rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed taken in as a typed stream and captured unchanged."""
    folder = run_dir(spark, "rating-stream")
    jobs.run_until_consumed(jobs.capture_feed(_feed(spark, data_dir), f"{folder}/events", f"{folder}/checkpoint"))
    return spark.read.schema(schemas.RATING_EVENT).parquet(f"{folder}/events")


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event, its first delivery."""
    return _run(spark, data_dir, "dedup", jobs.DEDUP, jobs.dedup_batch, dedup=False)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rating per user and movie, maintained from the stream."""
    return _run(spark, data_dir, "latest", jobs.LATEST, jobs.latest_batch, dedup=False)


def stream_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of events per movie."""
    return _run(spark, data_dir, "counts", jobs.MOVIE_COUNTS, jobs.movie_counts_batch)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per movie in each UTC hour of event time."""
    return _run(spark, data_dir, "hourly", jobs.HOURLY_COUNTS, jobs.hourly_counts_batch)


def stream_monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per movie and UTC month of event time."""
    return _run(spark, data_dir, "monthly", jobs.MONTHLY_COUNTS, jobs.monthly_counts_batch)


def stream_recent_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 movies in every sliding 1-hour window, advancing by 15 minutes."""
    counts = _run(spark, data_dir, "sliding", jobs.SLIDING_COUNTS, jobs.sliding_counts_batch)
    return jobs.top_per_window(counts)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that arrived more than an hour after they were made."""
    folder = run_dir(spark, "late")
    late = jobs.late_events(_feed(spark, data_dir))
    jobs.run_until_consumed(jobs.capture_feed(late, f"{folder}/late", f"{folder}/checkpoint"))
    return spark.read.schema(late.schema).parquet(f"{folder}/late")


def _recommender(spark: SparkSession, data_dir: str, label: str, with_late_events: bool = False) -> TableStore:
    folder = run_dir(spark, label)
    store = TableStore(spark, f"{folder}/store")
    pairs = jobs.similarity_edges(spark, read_table(spark, data_dir, "movie_factors"), store)
    queries = [jobs.run_recommender(_feed(spark, data_dir), store, pairs, f"{folder}/checkpoint")]
    if with_late_events:
        # The side output runs next to the main job on the same feed.
        late = jobs.late_events(_feed(spark, data_dir))
        queries.append(jobs.capture_feed(late, f"{folder}/late_events", f"{folder}/late_checkpoint"))
    for query in queries:
        jobs.run_until_consumed(query)
    return store


def stream_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's 20 most recently rated movies, from per-user stream state."""
    return jobs.HISTORY.read(_recommender(spark, data_dir, "history"))


def stream_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user top-10 lists refreshed as the user rates."""
    return jobs.RECOMMENDATIONS.read(_recommender(spark, data_dir, "recommendations"))


def upsert_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored recommendations table after merging every micro-batch."""
    return jobs.RECOMMENDATIONS.read(_recommender(spark, data_dir, "upsert"))


def streaming_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole streaming job: dedup, history state, refreshed lists, merged
    table, with late events written to their own table alongside."""
    return jobs.RECOMMENDATIONS.read(_recommender(spark, data_dir, "recommender-job", with_late_events=True))


def stream_recommendations_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each 2-second interval of the feed, how many lists were refreshed and how old the oldest one is."""
    return freshness(rating_stream(spark, data_dir), read_table(spark, data_dir, "movie_factors"))


_DEDUP_SQL = """
WITH events AS (
  SELECT min(log_pos) AS log_pos, uid, mid, score, "timestamp" FROM rating_feed GROUP BY uid, mid, score, "timestamp"
)"""

RATING_STREAM_SQL = 'SELECT log_pos, uid, mid, score, "timestamp", arrived_at FROM rating_feed'
STREAM_DEDUP_EVENTS_SQL = _DEDUP_SQL + ' SELECT log_pos, uid, mid, score, "timestamp" FROM events'
STREAM_LATEST_RATINGS_SQL = """
SELECT uid, mid, arg_max(score, ("timestamp", score)) AS score, max("timestamp") AS "timestamp"
FROM rating_feed WHERE score IS NOT NULL GROUP BY uid, mid
"""
STREAM_RATING_COUNTS_SQL = _DEDUP_SQL + " SELECT mid, count(*) AS count FROM events GROUP BY mid"
STREAM_HOURLY_COUNTS_SQL = _DEDUP_SQL + """
SELECT make_timestamptz(("timestamp" // 3600) * 3600 * 1000000) AS window_start, mid, count(*) AS count
FROM events GROUP BY ALL
"""
STREAM_MONTHLY_RATING_COUNTS_SQL = _DEDUP_SQL + """
SELECT mid, count(*) AS count, strftime(make_timestamp("timestamp" * 1000000), '%Y%m') AS time
FROM events GROUP BY ALL
"""
STREAM_RECENT_POPULAR_SQL = _DEDUP_SQL + """,
windows AS (
  SELECT ((("timestamp" // 900) - s) * 900) AS ws, mid
  FROM events, range(0, 4) AS r(s)
),
counts AS (SELECT ws, mid, count(*) AS count FROM windows GROUP BY ws, mid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY count DESC, mid) AS rk FROM counts)
SELECT make_timestamptz(ws * 1000000) AS window_start, CAST(rk AS INTEGER) AS rank, mid, count
FROM ranked WHERE rk <= 10
"""
STREAM_LATE_EVENTS_SQL = """
SELECT log_pos, uid, mid, "timestamp", arrived_at,
       CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) - "timestamp" AS delay_seconds
FROM rating_feed
WHERE CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) - "timestamp" > 3600
"""
STREAM_USER_HISTORY_SQL = """
WITH latest AS (
  SELECT uid, mid, arg_max(score, ("timestamp", score)) AS score, max("timestamp") AS "timestamp"
  FROM rating_feed WHERE score IS NOT NULL GROUP BY uid, mid
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY "timestamp" DESC, mid) AS rk FROM latest)
SELECT uid, CAST(rk AS INTEGER) AS rank, mid, score, "timestamp" FROM ranked WHERE rk <= 20
"""
STREAM_RECOMMENDATIONS_SQL = """
WITH f AS (SELECT id, features, sqrt(list_dot_product(features, features)) AS len FROM movie_factors),
edges AS (
  SELECT a.id AS h, b.id AS c, round(list_dot_product(a.features, b.features) / (a.len * b.len), 6) AS sim
  FROM f a JOIN f b ON a.id <> b.id
  WHERE a.len > 0 AND b.len > 0 AND list_dot_product(a.features, b.features) / (a.len * b.len) > 0.6
),
latest AS (
  SELECT uid, mid, arg_max(score, ("timestamp", score)) AS score, max("timestamp") AS ts
  FROM rating_feed WHERE score IS NOT NULL GROUP BY uid, mid
),
hist AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts DESC, mid) AS rk FROM latest)
  WHERE rk <= 20
),
scored AS (
  SELECT h.uid, e.c AS mid, round(sum(e.sim * h.score) / sum(e.sim), 6) AS score
  FROM hist h JOIN edges e ON e.h = h.mid
  WHERE NOT EXISTS (SELECT 1 FROM hist x WHERE x.uid = h.uid AND x.mid = e.c)
  GROUP BY h.uid, e.c
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS rk FROM scored)
SELECT uid AS userId, list({'mid': mid, 'score': score} ORDER BY rk) AS recommendations
FROM ranked WHERE rk <= 10 GROUP BY uid
"""
UPSERT_RECOMMENDATIONS_SQL = STREAM_RECOMMENDATIONS_SQL
STREAMING_RECOMMENDER_JOB_SQL = STREAM_RECOMMENDATIONS_SQL
STREAM_RECOMMENDATIONS_FRESHNESS_SQL = """
WITH f AS (SELECT id, features, sqrt(list_dot_product(features, features)) AS len FROM movie_factors),
edges AS (
  SELECT a.id AS h, b.id AS c FROM f a JOIN f b ON a.id <> b.id
  WHERE a.len > 0 AND b.len > 0 AND list_dot_product(a.features, b.features) / (a.len * b.len) > 0.6
),
events AS (SELECT uid, mid, score, "timestamp" AS ts, (epoch_us(arrived_at) // 2000000) * 2 AS s FROM rating_feed),
refreshes AS (SELECT DISTINCT uid, s FROM events WHERE score IS NOT NULL),
latest AS (
  SELECT r.uid, r.s, e.mid, max(e.ts) AS ts
  FROM refreshes r JOIN events e ON e.uid = r.uid AND e.s <= r.s WHERE e.score IS NOT NULL GROUP BY ALL
),
hist AS (SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY uid, s ORDER BY ts DESC, mid) <= 20),
listed AS (
  SELECT DISTINCT h.uid, h.s FROM hist h JOIN edges e ON e.h = h.mid
  WHERE NOT EXISTS (SELECT 1 FROM hist x WHERE x.uid = h.uid AND x.s = h.s AND x.mid = e.c)
),
lives AS (
  SELECT r.uid, r.s, l.s IS NOT NULL AS listed, lead(r.s) OVER (PARTITION BY r.uid ORDER BY r.s) AS until
  FROM refreshes r LEFT JOIN listed l ON l.uid = r.uid AND l.s = r.s
),
oldest AS (
  SELECT b.s, min(l.s) AS oldest FROM (SELECT DISTINCT s FROM events) b
  LEFT JOIN lives l ON l.listed AND l.s <= b.s AND (l.until IS NULL OR l.until > b.s) GROUP BY b.s
)
SELECT make_timestamptz(o.s * 1000000) AS batch_start, count(r.uid) AS users_refreshed, o.s - any_value(o.oldest) AS oldest_age_seconds
FROM oldest o LEFT JOIN refreshes r ON r.s = o.s GROUP BY o.s
"""
