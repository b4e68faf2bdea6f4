import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.sources.store import TableStore
from marquee.plans import streaming_queries
from marquee.streaming import jobs
from marquee.streaming.feed import read_feed

UTC = dt.timezone.utc
DAY = 86400
T0 = 1609459200  # 2021-01-01 00:00:00 UTC


def _at(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC)


# Made-up rating events: (log_pos, uid, mid, score, timestamp, arrival seconds).
EVENTS = [
    (1, 1, 10, 4.0, T0 + 10, T0 + 11),
    (2, 1, 11, 3.0, T0 + 20, T0 + 21),
    (3, 2, 10, 5.0, T0 + 30, T0 + 31),
    (4, 2, 10, 5.0, T0 + 30, T0 + 300),       # redelivery of 3
    (5, 3, 12, None, T0 + 40, T0 + 41),       # null score
    (6, 3, 12, None, T0 + 40, T0 + 400),      # redelivery with null score
    (7, 1, 10, 2.0, T0 + 3600, T0 + 3601),    # re-rating, newer
    (8, 4, 13, 1.5, T0 - 20 * DAY, T0 + 3700),  # weeks late
    (9, 2, 11, 4.5, T0 + 7200, T0 + 7201),
    (0, 5, 14, 3.5, T0 + 7300, T0 + 7400),    # smaller log position arriving later
    (12, 5, 14, 3.5, T0 + 7300, T0 + 7301),   # first arrival of the same event
]


def _land(spark, folder, groups):
    for rows in groups:
        df = spark.createDataFrame(
            [(p, u, m, s, t, _at(a)) for p, u, m, s, t, a in rows], schemas.RATING_EVENT
        )
        df.coalesce(1).write.mode("append").parquet(folder)


def _run(spark, tmp_path, name, groups, log, per_batch, dedup=True):
    folder = tmp_path / name
    _land(spark, str(folder / "feed"), groups)
    store = TableStore(spark, str(folder / "store"))
    stream = read_feed(spark, str(folder / "feed"), max_files_per_trigger=1)
    query = jobs.run_changelog_job(stream, store, log, per_batch, str(folder / "ck"), dedup=dedup, trigger=None)
    jobs.run_until_consumed(query)
    return log.read(store)


SPLITS = {
    "one_batch": [EVENTS],
    "three_batches": [EVENTS[:3], EVENTS[3:8], EVENTS[8:]],
    "reversed_batches": [EVENTS[8:], EVENTS[3:8], EVENTS[:3]],
}


@pytest.mark.parametrize("split", list(SPLITS))
def test_dedup_keeps_smallest_position_whatever_the_batches(spark, tmp_path, split):
    got = sorted(tuple(r) for r in _run(spark, tmp_path, split, SPLITS[split], jobs.DEDUP, jobs.dedup_batch, dedup=False).collect())
    assert len(got) == 8
    assert (0, 5, 14, 3.5, T0 + 7300) in got and (3, 2, 10, 5.0, T0 + 30) in got
    assert (5, 3, 12, None, T0 + 40) in got


@pytest.mark.parametrize("split", list(SPLITS))
def test_counts_and_windows_do_not_depend_on_batches(spark, tmp_path, split):
    counts = {r.mid: r["count"] for r in _run(spark, tmp_path, split, SPLITS[split], jobs.MOVIE_COUNTS, jobs.movie_counts_batch).collect()}
    assert counts == {10: 3, 11: 2, 12: 1, 13: 1, 14: 1}
    hourly = {(r.window_start.astimezone(UTC), r.mid): r["count"]
              for r in _run(spark, tmp_path, split + "_h", SPLITS[split], jobs.HOURLY_COUNTS, jobs.hourly_counts_batch).collect()}
    assert hourly[(_at(T0), 10)] == 2 and hourly[(_at(T0 + 3600), 10)] == 1
    assert hourly[(_at(T0 - 20 * DAY), 13)] == 1
    months = {(r.mid, r.time): r["count"]
              for r in _run(spark, tmp_path, split + "_m", SPLITS[split], jobs.MONTHLY_COUNTS, jobs.monthly_counts_batch).collect()}
    assert months[(13, "202012")] == 1 and months[(10, "202101")] == 3


def test_compaction_keeps_the_answer(spark, tmp_path):
    folder = tmp_path / "compact"
    _land(spark, str(folder / "feed"), [EVENTS[:3], EVENTS[3:6], EVENTS[6:9], EVENTS[9:]])
    store = TableStore(spark, str(folder / "store"))
    stream = read_feed(spark, str(folder / "feed"), max_files_per_trigger=1)
    write = jobs.DEDUP.writer(store, jobs.dedup_batch, fanout=2)
    jobs.run_until_consumed(jobs.start(stream, write, str(folder / "ck"), trigger=None))
    parts, levels = store.part_levels(jobs.DEDUP.name)
    assert len(parts) == 1 and levels == [2]
    got = sorted(tuple(r) for r in jobs.DEDUP.read(store).collect())
    assert len(got) == 8 and (0, 5, 14, 3.5, T0 + 7300) in got
    history = TableStore(spark, str(folder / "hist"))
    history.create(jobs.HISTORY.name, jobs.HISTORY.schema)
    rows = spark.createDataFrame([(1, 1, 10, 4.0, 5, 0), (1, 1, 11, 4.0, 9, 1), (2, 1, 12, 1.0, 3, 0)],
                                 jobs.HISTORY.schema)
    for b in (0, 1):
        history.append_batch(jobs.HISTORY.name, rows.where(f"batch_id = {b}"), b)
    before = sorted(tuple(r) for r in jobs.HISTORY.read(history).collect())
    jobs.HISTORY.compact(history)
    assert history.parts(jobs.HISTORY.name) == 1
    assert sorted(tuple(r) for r in jobs.HISTORY.read(history).collect()) == before == [
        (1, 1, 11, 4.0, 9), (2, 1, 12, 1.0, 3)]


def test_latest_ratings_ignore_nulls_and_older_events(spark, tmp_path):
    got = sorted(tuple(r) for r in _run(spark, tmp_path, "latest", SPLITS["reversed_batches"], jobs.LATEST, jobs.latest_batch, dedup=False).collect())
    assert (1, 10, 2.0, T0 + 3600) in got
    assert all(r[1] != 12 for r in got)


def test_late_events_side_output(spark):
    df = spark.createDataFrame([(p, u, m, s, t, _at(a)) for p, u, m, s, t, a in EVENTS], schemas.RATING_EVENT)
    late = {r.log_pos: r.delay_seconds for r in jobs.late_events(df).collect()}
    assert late == {8: 20 * DAY + 3700}


def _factors(spark):
    # Made-up factors: 10, 11 and 14 point one way, 12 and 13 another.
    rows = [(10, [1.0, 0.1]), (11, [1.0, 0.2]), (14, [0.9, 0.0]), (12, [0.0, 1.0]), (13, [0.1, 1.0]), (15, [0.0, 0.0])]
    return spark.createDataFrame(rows, "id long, features array<double>")


def _run_recommender(spark, tmp_path, name, groups, kill_batch=None):
    folder = tmp_path / name
    _land(spark, str(folder / "feed"), groups)
    store = TableStore(spark, str(folder / "store"))
    pairs = jobs.similarity_edges(spark, _factors(spark), store)

    def stream():
        return jobs.user_history_stream(
            jobs.drop_redeliveries(read_feed(spark, str(folder / "feed"), max_files_per_trigger=1)))

    write = jobs.history_and_recommendations_writer(store, pairs)
    if kill_batch is not None:
        def dying(batch, batch_id):
            write(batch, batch_id)
            if batch_id == kill_batch:
                raise RuntimeError("made-up crash after the batch was stored")

        query = jobs.start(stream(), dying, str(folder / "ck"), trigger=None, output_mode="update")
        with pytest.raises(Exception):
            query.awaitTermination(120)
        query.stop()
    query = jobs.start(stream(), write, str(folder / "ck"), trigger=None, output_mode="update")
    jobs.run_until_consumed(query)
    return store


def test_a_user_whose_list_empties_loses_the_row(spark, tmp_path):
    first = [(1, 7, 10, 4.0, T0, T0 + 1)]
    second = [(2, 7, 11, 4.0, T0 + 5, T0 + 6), (3, 7, 14, 4.0, T0 + 6, T0 + 7)]
    store = _run_recommender(spark, tmp_path, "empties", [first, second])
    assert jobs.RECOMMENDATIONS.read(store).where(F.col("userId") == 7).count() == 0
    stored = store.read(jobs.RECOMMENDATIONS.name).where(F.col("userId") == 7).count()
    assert stored == 2  # a list, then the deleting row


def test_history_state_is_bounded_to_twenty(spark, tmp_path):
    rows = [(i, 9, 100 + i, 3.0, T0 + i, T0 + i) for i in range(30)]
    store = _run_recommender(spark, tmp_path, "bounded", [rows[:15], rows[15:]])
    hist = jobs.HISTORY.read(store).where(F.col("uid") == 9).orderBy("rank").collect()
    assert [r.mid for r in hist] == list(range(129, 109, -1))


def test_neighbouring_users_share_a_state_but_not_their_history(spark, tmp_path):
    users = range(-4, 28)
    first = [(u, u, mid, 3.0, T0 + mid, T0 + 60) for u in users for mid in (1, 2)]
    # Made-up odd events: users 4 and 5 rate without a score, so only user 3 is refreshed.
    second = [(90, 3, 1, 5.0, T0 + 9, T0 + 70), (91, 4, 3, None, T0 + 9, T0 + 70), (92, 5, 3, float("nan"), T0 + 9, T0 + 70)]
    _land(spark, str(tmp_path / "feed"), [first])
    batches = []

    def consume_next():
        feed = read_feed(spark, str(tmp_path / "feed"))
        query = jobs.start(jobs.user_history_stream(feed), lambda batch, _: batches.append(sorted(map(tuple, batch.collect()))),
                           str(tmp_path / "ck"), trigger=None, output_mode="update")
        jobs.run_until_consumed(query)
        return max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])

    assert consume_next() == 5  # users -8 to -1, 0 to 7, and so on
    assert batches == [sorted((u, rank, mid, 3.0, T0 + mid) for u in users for rank, mid in ((1, 2), (2, 1)))]
    _land(spark, str(tmp_path / "feed"), [second])
    consume_next()
    assert batches[1:] == [[(3, 1, 1, 5.0, T0 + 9), (3, 2, 2, 3.0, T0 + 2)]]


def test_old_files_and_late_redeliveries_count_once(spark, tmp_path):
    day = 86400
    rows = [(i, 1, i % 2, 4.0, T0 + i * day, T0 + i * day) for i in range(4)]
    late = (9, *rows[3][1:5], T0 + 9 * day)
    _land(spark, str(tmp_path / "feed"), [[row] for row in reversed(rows)] + [[late]])
    store = TableStore(spark, str(tmp_path / "store"))
    feed = read_feed(spark, str(tmp_path / "feed"), max_files_per_trigger=1)
    jobs.run_until_consumed(jobs.run_changelog_job(
        feed, store, jobs.MOVIE_COUNTS, jobs.movie_counts_batch, str(tmp_path / "ck"), trigger=None))
    assert {r.mid: r["count"] for r in jobs.MOVIE_COUNTS.read(store).collect()} == {0: 2, 1: 2}


def test_feed_stored_as_a_folder(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/rating_feed.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "rating_feed.parquet"))
    for query in (streaming_queries.rating_stream, streaming_queries.stream_rating_counts):
        assert sorted(query(spark, str(tmp_path)).collect()) == sorted(query(spark, small_dir).collect())
