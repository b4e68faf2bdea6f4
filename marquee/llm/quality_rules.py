"""Quality rules whose cutoffs come with a guarantee about good documents.

A document fails a rule if one of its statistics lies beyond a cutoff. How strict
the cutoffs may be is decided for each stratum by labelled documents: the exact
binomial bound must show that the rules together reject no more than a stated
share of good documents. The bound holds for every combination of cutoffs in every
stratum at once (the risk is divided by their number), so the best combination can
be picked freely. Rules are made stricter step by step, each time where most
bad documents are caught for the good ones lost.

Labelled documents are counted by how far they lie beyond the cutoffs, so what a
task holds depends on the number of cutoffs and not on the number of documents.
Equal texts count once, since copies are no independent evidence.

Defined results for odd rows: a null text has no words; a null stratum is one of
its own; a stratum with too few labelled documents rejects only what the base rules
reject; labels that are null or belong to no document are ignored, and of different
labels for one text the better one counts; repeated rows get the same verdict; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marquee.llm.common import fresh, stored
from marquee.session import ship_package

WINDOW = 8  # words
SPACES = bytes([0x20, *range(0x09, 0x0E)])
SYMBOL = re.compile(rb"[#*$%&|<>]")
COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class Rule:
    """Rejects documents whose ``part`` for each ``whole`` is above (or below) a cutoff."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[float, ...]  # from lenient to strict
    below: bool = False

    def beyond(self) -> Column:
        """How many of the cutoffs a document's statistic lies beyond."""
        value = F.col(self.part) / F.greatest(F.col(self.whole), F.lit(1))
        beyond = [(value < cutoff if self.below else value > cutoff).cast("int") for cutoff in self.cutoffs]
        return sum(beyond, F.lit(0))


RULES = (
    Rule("symbols", "n_symbols", "n_words", (1.0, 0.5, 0.25, 0.1, 0.05)),
    Rule("long words", "word_chars", "n_words", (15.0, 12.0, 10.0, 9.0, 8.0, 7.0, 6.5)),
    Rule("short words", "word_chars", "n_words", (2.0, 2.5, 3.0, 3.5, 4.0, 4.25), below=True),
    Rule("repeated lines", "n_dup_lines", "n_lines", (0.5, 0.4, 0.3, 0.2, 0.1)),
    Rule("repeated words", "n_repeat_words", "n_words", (0.25, 0.2, 0.15, 0.1, 0.05)),
)


@dataclass(frozen=True)
class Settings:
    rules: tuple[Rule, ...] = RULES
    false_rejections: float = 0.05  # most good documents that the rules may reject in a stratum
    risk: float = 0.05  # chance that this is exceeded in any stratum
    least_words: int = 20  # base rules: fewer words,
    most_repeated: int = 30  # or more than this percentage of repeated words


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in runs of eight words which occur more than once, compared exactly."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ranks = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    width = 1
    while width < WINDOW:  # runs of twice the width, numbered by pairs of runs
        _, ranks, counts = np.unique(
            ranks[:-width] * (len(words) + 1) + ranks[width:], return_inverse=True, return_counts=True)
        if len(counts) == len(ranks):
            return 0
        width *= 2
    starts = (counts[ranks] > 1).astype(np.int64)
    edges = np.append(starts, np.zeros(WINDOW, np.int64)) - np.append(np.zeros(WINDOW, np.int64), starts)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The values of ``COUNTS`` for a text in UTF-8."""
    words = text.split()  # bytes split at exactly SPACES
    letters = np.frombuffer(b"".join(words), np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return (
        len(words), int(((letters & 0xC0) != 0x80).sum()), len(SYMBOL.findall(text)), len(lines), len(lines) - len(set(lines)),
        _repeated_words(words),
    )


def count_texts(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """``id_col, stratum``, the ``COUNTS`` of every text and its hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_counts((text.as_py() or "").encode()) for text in batch.column(3)]
            counts = np.array(found, np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array(column) for column in counts.T)], names=[id_col, "stratum", "same", *COUNTS])

    given = docs.select(id_col, F.col(stratum_col).alias("stratum"), F.xxhash64(text_col).alias("same"), text_col)
    schema = T.StructType([*given.schema.fields[:3], *(T.StructField(name, T.LongType()) for name in COUNTS)])
    return given.mapInArrow(run, schema)


def binomial_tail(n: int, k: int, share: float) -> float:
    """The chance of ``k`` or fewer hits in ``n`` draws that each hit with chance ``share``."""
    if k >= n * share:
        return 1.0  # the true value is about a half or more: no evidence
    term = math.exp(
        math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share))
    total = 0.0
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k * (1 - share) / ((n - k + 1) * share)
        k -= 1
    return total


def choose_cutoffs(
    beyond: np.ndarray, good: np.ndarray, bad: np.ndarray, steps: Sequence[int], limit: float, risk: float
) -> tuple[list[int], int, int]:
    """The number of cutoffs to apply for each rule, and the good and bad documents then rejected.

    Row i stands for ``good[i]`` good and ``bad[i]`` bad documents that lie beyond
    ``beyond[i]`` cutoffs of each rule, which are the strictest ones. ``steps`` tells how
    many cutoffs each rule has; they are applied from the lenient end.
    """
    n = int(good.sum())

    def rejected(applied: Sequence[int]) -> tuple[int, int]:
        out = np.zeros(len(beyond), bool)
        for rule, used in enumerate(applied):
            out |= beyond[:, rule] > steps[rule] - used
        return int(good[out].sum()), int(bad[out].sum())

    chosen, (lost, caught) = [0] * len(steps), (0, 0)
    while True:
        better = []
        for rule, most in enumerate(steps):
            for used in range(chosen[rule] + 1, most + 1):
                lost_then, caught_then = rejected([*chosen[:rule], used, *chosen[rule + 1 :]])
                if caught_then > caught and binomial_tail(n, lost_then, limit) <= risk:
                    better.append(((caught_then - caught) / (lost_then - lost + 1), -used, -rule, lost_then, caught_then))
        if not better:
            return chosen, lost, caught
        _, used, rule, lost, caught = max(better)
        chosen[-rule] = -used


def learn_cutoffs(counted: DataFrame, labels: DataFrame, id_col: str, settings: Settings) -> DataFrame:
    """``stratum, applied, good, bad, good_rejected, bad_rejected``: the cutoffs to apply in each labelled stratum.

    ``labels`` holds ``id_col`` and ``label``, 1 for good documents and 0 for bad ones.
    """
    rules = settings.rules
    labelled = counted.join(labels.where("label is not null").select(id_col, "label"), id_col)
    texts = labelled.where(~_base_failed(settings)).groupBy("stratum", "same", *COUNTS).agg(F.max("label").alias("label"))
    cells = stored(
        texts.groupBy("stratum", F.array(*(rule.beyond() for rule in rules)).alias("beyond"))
        .agg(F.sum(F.col("label").cast("long")).alias("good"), F.count(F.lit(1)).alias("n")), "cells")
    strata = cells.select("stratum").distinct().count()
    steps = [len(rule.cutoffs) for rule in rules]
    risk = settings.risk / max(1, strata * math.prod(step + 1 for step in steps))

    schema = T.StructType([cells.schema["stratum"], *T.StructType.fromDDL(
        "applied array<int>, good long, bad long, good_rejected long, bad_rejected long")])

    def choose(group: pa.Table) -> pa.Table:
        good, n = group["good"].to_numpy(), group["n"].to_numpy()
        beyond = np.array(group["beyond"].to_pylist(), np.int64)
        applied, lost, caught = choose_cutoffs(beyond, good, n - good, steps, settings.false_rejections, risk)
        row = [group["stratum"][0].as_py(), applied, int(good.sum()), int((n - good).sum()), lost, caught]
        return pa.Table.from_arrays([pa.array([value], to_arrow_type(field.dataType)) for value, field in zip(row, schema)], names=schema.names)

    return cells.groupBy("stratum").applyInArrow(choose, schema)


def _base_failed(settings: Settings) -> Column:
    words = F.col("n_words")
    return (words < settings.least_words) | (100 * F.col("n_repeat_words") > settings.most_repeated * words)


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    settings: Settings = Settings(),
) -> DataFrame:
    """One row per document: ``id_col``, the ``COUNTS``, ``base_failed, kept`` and ``failed``, the names of the failed rules."""
    ship_package(docs.sparkSession)
    counted = stored(count_texts(docs, id_col, text_col, stratum_col), "counts")
    same = fresh("stratum")
    learned = stored(learn_cutoffs(counted, labels, id_col, settings), "cutoffs").select(F.col("stratum").alias(same), "applied")
    judged = counted.join(learned, F.col("stratum").eqNullSafe(F.col(same)), "left")
    failed = [
        F.when(rule.beyond() > len(rule.cutoffs) - F.get("applied", F.lit(i)), rule.name) for i, rule in enumerate(settings.rules)
    ]
    base = _base_failed(settings)
    return judged.select(id_col, *COUNTS, base.alias("base_failed"), F.array_compact(F.array(*failed)).alias("failed")).select(
        id_col, *COUNTS, "base_failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed")
