"""Packing of tokenised examples into training sequences.

Every example needs room in three dimensions: tokens, segments and tokens that
bear loss. Each sequence is filled by the dot-product heuristic: of the waiting
examples that still fit, the one whose needs point most in the direction of the
room left goes in next. When none fits, the best one is cut at the gap and its
rest waits on. A sequence that stays short is cut at powers of two, lengths that
need no padding.

Each task packs the rows of its own input partition, a bounded pool at a time,
so nothing is shuffled and a lost task is simply run again.

Defined results for odd rows: a null text is an empty one and gives its end
mark only; an example without ids has nothing to place and gives no row;
repeated rows are packed once each; a null id is kept as null; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marquee.llm.tokens import TOKENIZER_FILE, encoder
from marquee.session import ship_package

POOL = 256
TOKENS, SEGMENTS, LOSS = range(3)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass(frozen=True)
class Example:
    """Ids that are still to be placed; ``start`` counts those placed before."""

    key: object
    ids: bytes
    total: int
    start: int = 0
    loss: np.ndarray | None = None  # per id, whether it bears loss; None: all do

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def needs(self) -> tuple[int, int, int]:
        return self.length, 1, self.length if self.loss is None else int(self.loss.sum())

    def split(self, at: int) -> tuple[Example, Example]:
        head, tail = (None, None) if self.loss is None else (self.loss[:at], self.loss[at:])
        return (
            replace(self, ids=self.ids[: 4 * at], loss=head),
            replace(self, ids=self.ids[4 * at :], start=self.start + at, loss=tail),
        )

    def prefix(self, tokens: int, loss_tokens: int) -> int:
        """The most ids from the start that stay within both numbers."""
        if self.loss is None:
            return min(self.length, tokens, loss_tokens)
        return int(np.searchsorted(np.cumsum(self.loss[:tokens]), loss_tokens, side="right"))


class Pool:
    """Waiting examples with their needs in one array."""

    def __init__(self, limits: Limits):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens])
        self.waiting: list[Example] = []
        self.needs = np.zeros((POOL + 1, 3), np.int64)

    def add(self, example: Example) -> None:
        self.needs[len(self.waiting)] = example.needs()
        self.waiting.append(example)

    def take(self, i: int) -> Example:
        example, last = self.waiting[i], self.waiting.pop()
        if last is not example:
            self.waiting[i] = last
            self.needs[i] = self.needs[len(self.waiting)]
        return example

    def fill(self) -> list[Example]:
        """The pieces of the next sequence."""
        room, pieces = self.limits.copy(), []
        while self.waiting and (room > 0).all():
            needs = self.needs[: len(self.waiting)]
            score = (needs / self.limits) @ (room / self.limits)
            fits = (needs <= room).all(axis=1)
            if room[SEGMENTS] > 1 and fits.any():
                piece = self.take(int(np.argmax(np.where(fits, score, -1.0))))
            else:  # close the gap with the head of an example
                example = self.take(int(np.argmax(score)))
                piece, rest = example.split(example.prefix(int(room[TOKENS]), int(room[LOSS])))
                if rest.length:
                    self.add(rest)
                if not piece.length:
                    break
            pieces.append(piece)
            room -= piece.needs()
        return pieces


def cut_at_powers(pieces: list[Example], full: int) -> Iterator[list[Example]]:
    """One full sequence, or several whose lengths are powers of two."""
    left = sum(piece.length for piece in pieces)
    if left == full:
        yield pieces
        return
    pieces = pieces[::-1]
    while left:
        room, part = 1 << (left.bit_length() - 1), []
        left -= room
        while room:
            piece = pieces.pop()
            if piece.length > room:
                piece, rest = piece.split(room)
                pieces.append(rest)
            part.append(piece)
            room -= piece.length
        yield part


def sequences(examples: Iterable[Example], limits: Limits) -> Iterator[list[Example]]:
    """Packs a stream of examples, keeping at most ``POOL`` of them waiting."""
    pool = Pool(limits)
    for example in examples:
        if example.length:
            pool.add(example)
        while len(pool.waiting) >= POOL:
            yield from cut_at_powers(pool.fill(), limits.tokens)
    while pool.waiting:
        yield from cut_at_powers(pool.fill(), limits.tokens)


def _schema(df: DataFrame, id_col: str) -> T.StructType:
    columns = [("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType()),
               ("doc_tokens", T.LongType()), ("sequence_id", T.LongType()), ("offset", T.LongType())]
    return T.StructType([T.StructField(id_col, df.schema[id_col].dataType)]
                        + [T.StructField(name, kind) for name, kind in columns])


def _rows(examples: Iterable[Example], limits: Limits, key_type: pa.DataType, id_col: str) -> Iterator[pa.RecordBatch]:
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    number, rows, held = TaskContext.get().partitionId() << 33, [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names
        )

    for sequence in sequences(examples, limits):
        offset = 0
        for piece in sequence:
            rows.append((piece.key, piece.start, piece.length, piece.ids, piece.total, number, offset))
            offset += piece.length
        number, held = number + 1, held + offset
        if held >= 1 << 20:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def pack_examples(
    examples: DataFrame,
    id_col: str = "doc_id",
    ids_col: str = "ids",
    loss_col: str | None = None,
    limits: Limits = Limits(),
) -> DataFrame:
    """Packs tokenised examples; one row per placed piece.

    ``ids_col`` holds little-endian unsigned 32-bit ids. ``loss_col``, if
    given, holds one byte per id, 0 where the id bears no loss (null: all do).
    Returns ``id_col, start, length, ids, doc_tokens, sequence_id, offset``.
    """
    ship_package(examples.sparkSession)
    columns = [id_col, ids_col] + ([loss_col] if loss_col else [])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return

        def read() -> Iterator[Example]:
            for batch in (b for source in ([first], batches) for b in source):
                for row in zip(*(column.to_pylist() for column in batch.columns)):
                    ids = row[1] or b""
                    loss = np.frombuffer(row[2], np.uint8) != 0 if loss_col and row[2] is not None else None
                    yield Example(row[0], ids, len(ids) // 4, 0, loss)

        yield from _rows(read(), limits, first.schema.field(0).type, id_col)

    return examples.select(columns).mapInArrow(run, _schema(examples, id_col))


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer_dir: str | None = None,
    end_id: int = 2,
    limits: Limits = Limits(),
) -> DataFrame:
    """Tokenises whole documents, ends each with ``end_id`` and packs them.

    ``tokenizer_dir`` is a folder that every executor has; the environment
    variable ``TOKENIZER_DIR`` names the default.
    """
    ship_package(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        first = next(batches, None)
        if first is None:
            return

        def read() -> Iterator[Example]:
            words = encoder(path)
            for batch in (b for source in ([first], batches) for b in source):
                for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = words.encode(text.as_py() or "") + end
                    yield Example(key, ids, len(ids) // 4)

        yield from _rows(read(), limits, first.schema.field(0).type, id_col)

    return docs.select(id_col, text_col).mapInArrow(run, _schema(docs, id_col))
