"""Removes passages that occur more than once, byte for byte.

A string of ``length`` bytes is repeated if it also starts anywhere else, in
another document or the same one; every byte that a repeated string covers goes.

Suffix arrays find such strings, but one for a whole corpus would not fit a
machine. So the text is dealt out such that equal strings meet: among the short
grams of any string, the one with the smallest hash is its anchor, and equal
strings hold equal anchors at equal places. Anchors whose surroundings occur only
once are set aside at once, and where all text around two anchors is equal it is
repeated as a whole, so that one copy of it stands for all. What is left goes to
the shard that the anchor's hash names. Each shard sorts its suffixes by induced
sorting, and neighbours with a common prefix of ``length`` bytes or more are repeated.

The same anchor may have very many different surroundings, as at the edges of a
passage that much of the corpus holds. Its strings are then split by the place of
the anchor in them: those of a narrow range of places share most of their bytes, so
only surroundings that agree in these meet again. Where some still do, each string is
compared by its own hash. No task therefore holds all the text around one anchor.

Defined results for odd rows: a null text counts as empty; equal texts repeat each
other, so all of them go if they are long enough; repeated rows are equal texts;
texts are bytes in UTF-8, and a removed run may end inside a character; an empty
table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import stored
from marquee.llm.suffix_array import common_prefixes, suffix_array
from marquee.llm.word_sets import mix
from marquee.session import ship_package

LENGTH = 400
GRAM = 32
SHARD_BYTES = 2_000_000
CROWD = 1000  # most different surroundings of an anchor that one shard compares
RANGE = 16  # places of the anchor that a crowd's strings are first split by
BREAK = b"\xff"  # never part of UTF-8


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes at each place; ``size`` is a power of two."""
    hashed, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < size:
        factor = np.uint64(pow(0x9E3779B97F4A7C15, width, 1 << 64))
        hashed = hashed[:-width] * factor + hashed[width:]
        width *= 2
    return hashed


def _sliding(values: np.ndarray, size: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` over every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values, width = choose(values[:-width], values[width:]), 2 * width
    return choose(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def _side(length: int) -> np.ndarray:
    """Where the grams lie that stand for the text on a side of an anchor: one after the other up to half the window."""
    return np.arange(0, (length - GRAM + 1) // 2 - GRAM, GRAM)


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of all anchors, and hashes of the text after, before and all around each.

    A string reaches at least half its length to one side of its anchor, so an
    anchor matters only if the text on one of its sides occurs again.
    """
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros((0, 3), np.uint64)
    window, reach = length - GRAM + 1, length - GRAM
    outside = np.full(length, BREAK[0], np.uint8)
    padded = _gram_hashes(np.concatenate([outside, data, outside]), GRAM)
    hashed = padded[length : length + len(data) - GRAM + 1]
    order = ((hashed * np.uint64(0xFF51AFD7ED558CCD)) >> np.uint64(32)).astype(np.uint32)
    least = _sliding(order, window, np.minimum)
    edge = np.zeros(window - 1, np.uint32)
    places = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), window, np.maximum) == order)
    side = _side(length)
    around = np.append(np.arange(-reach, reach, GRAM), reach)
    texts = []
    for salt, steps in enumerate((side, -side, around)):
        grams = mix(padded[places[:, None] + (length + steps)])
        texts.append(mix(grams @ (mix(np.arange(1, len(steps) + 1, dtype=np.uint64)) | np.uint64(1))) ^ np.uint64(salt))
    return places, mix(hashed[places]), np.stack(texts, axis=1)


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals as separate intervals in order; touching ones are one."""
    order = np.argsort(starts, kind="stable")
    starts, stops = starts[order], np.maximum.accumulate(stops[order])
    first = np.append(True, starts[1:] > stops[:-1]) if len(starts) else np.zeros(0, bool)
    return starts[first], stops[np.append(first[1:], True)] if len(starts) else stops


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(np.frombuffer(text.as_buffer() or b"", np.uint8), length) for text in batch.column(1)]
            if not found:
                continue
            places, hashed, texts = map(np.concatenate, zip(*found))
            after, before, around = np.ascontiguousarray(texts.T).view(np.int64)
            keys = np.repeat(batch.column(0).to_numpy(), [len(own) for own, _, _ in found])
            columns = [keys, places, hashed.view(np.int64), after, before, around]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column) for column in columns], names=["key", "place", "core", "after", "before", "whole"]
            )

    return docs.mapInArrow(run, "key long, place long, core long, after long, before long, whole long")


def _digest(core: int, place: int, *parts: bytes) -> int:
    key = (core % (1 << 64)).to_bytes(8) + place.to_bytes(8)
    return int.from_bytes(hashlib.blake2b(b"".join(parts), digest_size=8, key=key).digest(), signed=True)


def _split(texts: DataFrame, length: int) -> DataFrame:
    """Splits the strings around each anchor into runs that begin at ``RANGE`` places next to each other.

    ``core`` is a hash of the bytes that all strings of a run share, and of the
    anchor's place in them; ``left`` and ``right`` are the bytes on both sides of these.
    """
    reach = length - GRAM

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = BREAK * length + text.as_py() + BREAK * length
                rows = []
                for own in runs:
                    begin = own["place"] - reach
                    for at in range((own["first"] - begin) // RANGE * RANGE, own["last"] - begin + 1, RANGE):
                        first, last = begin + at, min(begin + at + RANGE - 1, own["place"])
                        if max(first, 0) > min(last, len(data) - 3 * length):
                            continue  # none of these strings lies inside the text
                        a, b, c, d = first + length, last + length, first + 2 * length, last + 2 * length
                        core, left, right = _digest(own["core"], at, data[b:c]), data[a:b], data[c:d]
                        rows.append((key, own["place"], first, last, core, _digest(core, 0, left, right), left, right))
                if rows:
                    types = [pa.int64()] * 6 + [pa.binary()] * 2
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                        names=["key", "place", "first", "last", "core", "whole", "left", "right"],
                    )

    return texts.mapInArrow(
        run, "key long, place long, first long, last long, core long, whole long, left binary, right binary"
    )


def _strings(runs: DataFrame) -> DataFrame:
    """Each single string of the runs that ``_split`` makes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (key, first + i, _digest(core, i, left[i:], right[:i]))
                for key, first, core, left, right in zip(*(column.to_pylist() for column in batch.columns))
                for i in range(len(left) + 1) if BREAK not in left[i:] and BREAK not in right[:i]
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["key", "first", "whole"])

    return runs.select("key", "first", "core", "left", "right").mapInArrow(run, "key long, first long, whole long")


def _compare(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The runs of strings whose whole text occurs again, and those that must be looked at more closely.

    The latter share their core with runs of other texts; one run stands for all
    of equal text, and ``kinds`` counts the different texts around the core.
    """
    runs, run = stored(runs, "runs"), F.xxhash64("key", "first", "core")
    texts = stored(runs.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(run).alias("one")), "run-texts")
    kinds = stored(texts.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")), "run-kinds")
    shared = stored(texts.join(kinds, "core").where("n > 1 or kinds > 1"), "shared-runs")
    judged = stored(runs.join(shared, ["core", "whole"]), "judged-runs")
    return judged.where("n > 1"), judged.where((F.col("kinds") > 1) & (run == F.col("one")))


def _regions(texts: DataFrame, length: int, shards: int) -> DataFrame:
    """The text of each text's runs of strings, once for each shard and place."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, runs in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = memoryview(text.as_buffer())
                first, last = (runs.values.field(name).to_numpy() for name in ("first", "last"))
                shard = runs.values.field("core").to_numpy().view(np.uint64) % np.uint64(shards)
                rows = []
                for number in np.unique(shard):
                    own = shard == number
                    starts, stops = merged(np.maximum(first[own], 0), np.minimum(last[own] + length, len(data)))
                    rows += [(int(number), key, int(a), bytes(data[a:b])) for a, b in zip(starts, stops)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["shard", "key", "start", "part"],
                )

    return texts.mapInArrow(run, "shard long, key long, start long, part binary")


def _repeated_in_shard(length: int):
    def run(table: pa.Table) -> pa.Table:
        parts = table["part"].to_pylist()
        text = np.frombuffer(BREAK.join(parts) + BREAK, np.uint8)
        previous, common = common_prefixes(text, suffix_array(text, length), length)
        hit = np.flatnonzero(common >= length)
        again = np.zeros(len(text), bool)
        again[hit] = again[previous[hit]] = True
        sizes = np.array([len(part) for part in parts])
        begins = np.cumsum(sizes + 1) - sizes - 1
        found = np.flatnonzero(again)
        row = np.searchsorted(begins, found, side="right") - 1
        whole = found + length <= begins[row] + sizes[row]
        found, row = found[whole], row[whole]
        starts, stops = merged(found, found + length)  # never touches the next part: a break lies between
        row = np.searchsorted(begins, starts, side="right") - 1
        shift = table["start"].to_numpy()[row] - begins[row]
        return pa.table({"key": pa.array(table["key"].to_numpy()[row]), "start": pa.array(starts + shift),
                         "stop": pa.array(stops + shift)})

    return run


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """One row per document: ``id_col, n_bytes, removed, kept``.

    ``removed`` lists the removed runs as ``start`` and ``stop`` in bytes;
    ``kept`` holds the remaining bytes.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("key"), text.cast("binary").alias("data"))
    marks = stored(_anchor_rows(keyed.select("key", "data"), length), "anchors")
    # Copies of a text have equal keys and places and do not count as occurring again.
    spot = F.xxhash64("key", "place")
    again = stored(
        marks.select(F.explode(F.array("after", "before")).alias("side"), spot.alias("spot")).groupBy("side")
        .agg(F.min("spot").alias("low"), F.max("spot").alias("high")).where("low < high").select("side"),
        "sides",
    )
    near = (
        marks.join(again, F.col("after") == F.col("side"), "left_semi").withColumn("is_after", F.lit(1))
        .unionByName(marks.join(again, F.col("before") == F.col("side"), "left_semi").withColumn("is_after", F.lit(0)))
        .groupBy("key", "place", "core", "whole").agg(F.max("is_after").alias("after"), F.min("is_after").alias("not_before"))
    )
    # A string that holds all the text on a side can only occur again if that text does.
    reach = length - GRAM
    before, after = max(_side(length)), max(_side(length)) + GRAM
    runs = near.select(
        "key", "place", "core", "whole",
        (F.col("place") - F.when(F.col("not_before") == 0, reach).otherwise(min(reach, before - 1))).alias("first"),
        (F.col("place") - F.when(F.col("after") == 1, 0).otherwise(length - after + 1)).alias("last"),
    )

    def with_text(runs: DataFrame) -> DataFrame:
        """``key, data, runs`` of each distinct text that has some."""
        grouped = runs.groupBy("key").agg(F.collect_list(F.struct("place", "first", "last", "core")).alias("runs"))
        return keyed.groupBy("key").agg(F.first("data").alias("data")).join(grouped, "key")

    equal, differing = _compare(runs)
    few, crowded = differing.where(F.col("kinds") <= CROWD), differing.where(F.col("kinds") > CROWD)
    repeated = [equal.select("key", "first", "last")]
    if not crowded.isEmpty():
        equal, differing = _compare(_split(with_text(crowded), length))
        strings = stored(_strings(differing), "strings")
        twice = stored(strings.groupBy("whole").count().where("count > 1").select("whole"), "equal-strings")
        repeated += [equal.select("key", "first", "last"),
                     strings.join(twice, "whole", "left_semi").select("key", "first", F.col("first").alias("last"))]
    size = few.agg(F.coalesce(F.sum(F.col("last") - F.col("first") + length), F.lit(0))).first()[0]
    found = _regions(with_text(few), length, max(1, int(size // SHARD_BYTES))).groupBy("shard").applyInArrow(
        _repeated_in_shard(length), "key long, start long, stop long"
    )
    # Runs may reach over the ends of their text; ``cut`` clips them.
    spans = stored(reduce(DataFrame.unionByName, [
        found, *(equal.select("key", F.col("first").alias("start"), (F.col("last") + length).alias("stop")) for equal in repeated)
    ]), "spans")
    copies = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    removed = (
        spans.groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
        .join(copies, "key", "full").select("key", "spans", "copies")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for data, spans_, copies_ in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()):
                starts = stops = np.zeros(0, np.int64)
                if copies_ and len(data) >= length:
                    starts, stops = np.array([0]), np.array([len(data)])
                elif spans_.is_valid:
                    starts, stops = (spans_.values.field(name).to_numpy() for name in ("start", "stop"))
                    starts, stops = merged(np.maximum(starts, 0), np.minimum(stops, len(data)))
                sizes.append(len(data))
                runs.append([{"start": int(a), "stop": int(b)} for a, b in zip(starts, stops)])
                kept.append(b"".join(data[a:b] for a, b in zip([0, *stops], [*starts, len(data)])))
            run = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "n_bytes": pa.array(sizes, pa.int64()),
                "removed": pa.array(runs, pa.list_(run)), "kept": pa.array(kept, pa.binary()),
            })

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), *T.StructType.fromDDL(
        "n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")])
    return keyed.join(removed, "key", "left").select("id", "data", "spans", "copies").mapInArrow(cut, schema)
