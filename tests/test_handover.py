"""Jobs that move streamed rows into stored tables, stopped and run again at every step.

All messages and events are made up.
"""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from marquee.sources.store import TableStore
from marquee.streaming import jobs, messages

PAYLOADS = [b"1,2,4.0,5", b"uid,mid,score,timestamp", b"", b" 1 ,2,4,5\r", b"\xff\xfe", None, b"1,2,4.0,5", b"1,2"]


class Stopped(Exception):
    pass


def stop_once(monkeypatch, owner, name, after):
    """Makes the next call of ``owner.name`` fail, before or after it did its work."""
    work = getattr(owner, name)
    left = [1]

    def call(*args, **kwargs):
        result = work(*args, **kwargs) if after or not left else None
        if left:
            left.pop()
            raise Stopped("stopped here")
        return result

    monkeypatch.setattr(owner, name, call)


@pytest.mark.parametrize("after", [False, True])
def test_every_message_is_in_one_place_after_a_stop(spark, tmp_path, monkeypatch, after):
    rows = [(f"log{i % 2}", i, payload) for i, payload in enumerate(PAYLOADS)]
    for part in (rows[:5], rows[5:], rows[:1]):  # the last one delivers a position again
        spark.createDataFrame(part, messages.MESSAGE).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    store = TableStore(spark, str(tmp_path / "store"))

    def run():
        stream = spark.readStream.schema(messages.MESSAGE).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "log"))
        jobs.run_until_consumed(messages.ingest_messages(stream, store, str(tmp_path / "checkpoint"), trigger=None))

    stop_once(monkeypatch, store, "append_batch", after)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    good = sorted(tuple(r) for r in messages.accepted(store).collect())
    assert good == [("log0", 0, 1, 2, 4.0, 5), ("log0", 6, 1, 2, 4.0, 5), ("log1", 3, 1, 2, 4.0, 5)]
    bad = {r["position"]: r["payload"] for r in messages.quarantined(store).collect()}
    assert bad == {i: payload for i, payload in enumerate(PAYLOADS) if i not in (0, 3, 6)}
