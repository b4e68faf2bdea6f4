"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a vector of transformed statistics (lengths, shares of
kinds of characters, repetition). Each label gets a Gaussian: its mean and its
covariance, shrunk towards the pooled one and towards a sphere so that it can
always be inverted. A document's score is the posterior of label 1, from the
difference of the two log densities; their Mahalanobis distances use Cholesky
factors that are computed once.

Moments are summed by Spark over all labelled documents, so the model's size does
not depend on the number of documents.

Defined results for odd rows: a null text counts as empty, and empty texts are
scored like others; rows with a null label or id teach nothing; repeated labelled
rows count as often as they occur; without examples of both labels every score is
the share of label 1 (0.5 if there are no labels); an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import stored
from marquee.llm.word_sets import word_hashes
from marquee.session import ship_package

_LETTER, _DIGIT, _UPPER, _SPACE, _MARK = range(5)
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = _LETTER
_KIND[ord("A") : ord("Z") + 1] = _UPPER
_KIND[ord("0") : ord("9") + 1] = _DIGIT
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_USUAL = np.isin(np.arange(256), [ord(c) for c in ".,;:'\"-()?"])
FEATURES = 15


def _share(part: float, whole: float) -> float:
    """A share on a scale without ends."""
    p = (part + 0.5) / (whole + 1.0)
    return math.log(p / (1 - p + 1e-9)) if p < 1 else 10.0


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of one text."""
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    kinds = np.bincount(_KIND[data], minlength=5)
    letters = kinds[_LETTER] + kinds[_UPPER]
    words = word_hashes(text)
    _, counts = np.unique(words, return_counts=True)
    pairs = np.unique(words[1:] * np.uint64(3) + words[:-1]) if len(words) > 1 else words
    repeated = int((words[1:] == words[:-1]).sum()) if len(words) > 1 else 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    odd = int(((_KIND[data] == _MARK) & ~_USUAL[data]).sum())
    return [
        math.log1p(n),
        math.log1p(len(words)),
        math.log((letters + 1) / (len(words) + 1)),
        _share(kinds[_UPPER], letters),
        _share(kinds[_DIGIT], n - kinds[_SPACE]),
        _share(kinds[_MARK] - odd, n - kinds[_SPACE]),
        _share(odd, len(words)) if odd <= len(words) else math.log1p(odd / (len(words) + 1)) + 1,
        math.log((len(counts) + 1) / math.sqrt(len(words) + 1)),
        _share(int(counts.max()) if len(counts) else 0, len(words)),
        _share(len(words) - 1 - len(pairs), len(words)) if len(words) > 1 else _share(0, 0),
        _share(repeated, len(words)),
        _share(len(lines) - len(set(lines)), len(lines)),
        math.log((len(words) + 1) / (len(lines) + 1)),
        _share(text.count(b"|"), len(words)) if text.count(b"|") <= len(words) else 1.0,
        _share(text.count(b"!"), n),
    ]


@dataclass
class Discriminant:
    """Two Gaussians with cached Cholesky factors."""

    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors
    offsets: np.ndarray  # log prior minus half the log determinant
    share: float | None = None  # the answer where the labels allow no model

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.share is not None:
            return np.full(len(x), self.share)
        logs = [
            offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(moments: dict[int, np.ndarray], shrinkage: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """Builds the model from sums of products of ``[1, features]`` per label."""
    counts = [moments[label][0, 0] if label in moments else 0.0 for label in (0, 1)]
    if min(counts) < 2:
        share = counts[1] / sum(counts) if sum(counts) else 0.5
        return Discriminant(np.zeros((2, 0)), np.zeros((2, 0, 0)), np.zeros(2), share)
    means = [moments[label][0, 1:] / counts[label] for label in (0, 1)]
    spreads = [moments[label][1:, 1:] / counts[label] - np.outer(means[label], means[label]) for label in (0, 1)]
    pooled = (counts[0] * spreads[0] + counts[1] * spreads[1]) / sum(counts)
    sphere = np.diag(np.maximum(np.diag(pooled), 1e-6))
    factors, offsets = [], []
    for count, spread in zip(counts, spreads):
        own = shrinkage + (1 - shrinkage) * len(pooled) / (len(pooled) + count)  # few rows lean on the pool
        covariance = (1 - ridge) * ((1 - own) * spread + own * pooled) + ridge * sphere
        cholesky = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(cholesky))
        offsets.append(math.log(count / sum(counts)) - np.log(np.diag(cholesky)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def document_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id_col, features`` for every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [statistics((text.as_py() or "").encode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(features, pa.list_(pa.float64()))], names=[id_col, "features"]
            )

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("features", T.ArrayType(T.DoubleType()))])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _moments(labelled: DataFrame) -> dict[int, np.ndarray]:
    """Per label, the summed outer products of ``[1, features]``."""
    side = FEATURES + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, side, side))
        for batch in batches:
            x = np.array(batch.column(0).to_pylist(), float).reshape(-1, FEATURES)
            x = np.hstack([np.ones((len(x), 1)), x])
            labels = np.array(batch.column(1).to_pylist())
            for label in (0, 1):
                sums[label] += x[labels == label].T @ x[labels == label]
        yield pa.RecordBatch.from_pydict({
            "place": pa.array(range(sums.size), pa.int32()), "value": pa.array(sums.ravel(), pa.float64())
        })

    sums = np.zeros(2 * side * side)
    parts = labelled.select("features", "label").mapInArrow(run, "place int, value double")
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        sums[row["place"]] = row["value"]
    return {label: part for label, part in enumerate(sums.reshape(2, side, side)) if part[0, 0]}


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """One row per document: ``id_col, score, predicted``.

    ``labels`` has the columns ``id_col`` and ``label`` (0 or 1) for documents
    of ``docs`` to learn from.
    """
    ship_package(docs.sparkSession)
    described = stored(document_statistics(docs, id_col, text_col), "statistics")
    model = fit(_moments(described.join(labels.where("label is not null").select(id_col, "label"), id_col)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(np.array(batch.column(1).to_pylist(), float).reshape(-1, FEATURES))
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "score": pa.array(scores, pa.float64()),
                "predicted": pa.array((scores >= threshold).astype(np.int32)),
            })

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return described.mapInArrow(run, schema)
