"""Toxicity scores from the nearest labelled examples.

Documents and examples are TF-IDF vectors over all their words. Terms that mark
the label weigh more than other words, so that texts are alike mainly if they
share such terms, and a copy of an example is found even if it holds none.

The examples lie in an inverted index with block maxima: similar examples form
blocks, and each term keeps its largest weight in every block that holds it. The
sum of these maxima bounds the cosine of all examples in a block, so only blocks
that can hold a neighbour are compared in full, the most promising first. The
search is exact.

The neighbours vote together with the base rate of documents without any marked
term. A vote grows with the similarity, and that of a copy outweighs all others.
The neighbours that cast them are the evidence.

Labels are learned from distinct texts, drawn by hash: at most ``Settings.examples``
texts and ``Settings.example_bytes`` bytes of each label, so the index has a
bounded size and is broadcast. Document frequencies come from all documents; a word
that no example holds counts as one that is in no document.

Defined results for odd rows: a null or empty text, or one that resembles no
example, gets the base rate; examples with a null label or text are ignored; copies of an
example count once, with the label that most of them have; repeated rows get the
same score; without examples of both labels every score is the base rate (0 if there
are no labels); an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from marquee.llm.common import fresh, stored
from marquee.session import ship_package

WORD = re.compile(r"[^\W\d_]+")
COPY = 1e-3  # a copy's vote is one over this
BLOCK = 8  # examples in a block of the index
SLACK = 1e-5  # for sums of rounded weights
SPREAD = 8  # a term in more than one of so many blocks has a row for all blocks


@dataclass(frozen=True)
class Settings:
    examples: int = 4000  # most distinct texts of each label that are learned from
    example_bytes: int = 32 << 20  # most bytes of these texts; one over a hundredth of it is left out
    terms: int = 1000  # most terms that can mark the label
    association: float = 20.0  # least chi-square of a marked term
    support: int = 5  # least texts of label 1 that hold it
    emphasis: float = 10.0  # weight of a marked term against that of another word
    neighbours: int = 15
    similarity: float = 0.3  # least cosine of a neighbour
    base_votes: float = 0.5  # votes that the base rate counts for
    threshold: float = 0.3


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several ranges, one after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Vocabulary:
    """The words that examples hold, numbered; each Python worker makes the lookup table once."""

    def __init__(self, words: pa.Array):
        self.words = words

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {word: i for i, word in enumerate(self.words.to_pylist())}


@dataclass
class Index:
    """Labelled examples as vectors, in blocks, and each term's largest weight in every block."""

    idf: np.ndarray
    unknown: float  # idf of a word that no example holds
    places: np.ndarray  # the examples in the order of the index, as rows of the table given
    labels: np.ndarray
    weights: np.ndarray  # votes of an example of each label
    base: float
    n_blocks: int
    posted: np.ndarray  # where each term's cells begin; a cell stands for the term in one block
    blocks: np.ndarray  # each cell's block and largest weight
    maxima: np.ndarray
    begins: np.ndarray  # where each cell's examples begin in ``holders`` and ``shares``
    holders: np.ndarray
    shares: np.ndarray
    rows: np.ndarray  # for a term in many blocks, its row in ``peaks`` and ``cells``; -1 for others
    peaks: np.ndarray  # its largest weight in every block
    cells: np.ndarray  # and its cell there, or -1

    def vector(self, terms: np.ndarray, counts: np.ndarray, others: float = 0.0) -> np.ndarray:
        """Weights of ``terms`` in a text; ``others`` is the sum of squares for its unknown words."""
        values = (1 + np.log(counts)) * self.idf[terms]
        return values / np.sqrt((values**2).sum() + others * self.unknown**2)

    def nearest(self, terms: np.ndarray, values: np.ndarray, k: int, least: float) -> list[tuple[float, int]]:
        """The ``k`` examples of largest cosine, ``least`` or more, exactly; equal ones by their place."""
        rows = self.rows[terms]
        spread, weights = rows >= 0, values.astype(np.float32)
        rows, heavy = rows[spread], weights[spread]
        rest = terms[~spread]
        sizes = self.posted[rest + 1] - self.posted[rest]
        cells, light = _ranges(self.posted[rest], sizes), np.repeat(weights[~spread], sizes)
        blocks = self.blocks[cells]
        bounds = np.bincount(blocks, self.maxima[cells] * light, self.n_blocks) + heavy @ self.peaks[rows] + SLACK

        wanted = bounds >= least
        near = wanted[blocks]
        inside = self.cells[np.ix_(rows, np.flatnonzero(wanted))]
        held = inside >= 0
        cells = np.append(cells[near], inside[held])
        weights = np.append(light[near], np.repeat(heavy, held.sum(axis=1)))
        sizes = self.begins[cells + 1] - self.begins[cells]
        at = _ranges(self.begins[cells], sizes)
        cosines = np.bincount(self.holders[at], self.shares[at] * np.repeat(weights, sizes), len(self.labels))
        kept = np.flatnonzero(cosines >= least)
        kept = kept[np.argsort(-cosines[kept], kind="stable")][:k]
        return list(zip(cosines[kept].tolist(), kept.tolist()))


def _words(text: str | None) -> Counter:
    return Counter(WORD.findall((text or "").lower()))


def _vocabulary(examples: DataFrame) -> pa.Array:
    """All words of the examples."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = set().union(*(_words(text.as_py()) for text in batch.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], names=["word"])

    words = examples.select("text").mapInArrow(run, "word string").distinct().orderBy("word").toArrow()["word"]
    return pa.concat_arrays([pa.array([], pa.string()), *(chunk.cast(pa.string()) for chunk in words.chunks)])


def _term_counts(docs: DataFrame, columns: list[str], text_col: str, vocabulary: Broadcast) -> DataFrame:
    """``columns, terms, counts, others``: which words of the vocabulary each text holds and how
    often, and the sum of squares of the dampened counts of all its other words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = vocabulary.value.numbers
        for batch in batches:
            held, counts, others = [], [], []
            for text in batch.column(len(columns)):
                words = _words(text.as_py())
                at = np.array([places.get(word, -1) for word in words], np.int32)
                n = np.array(list(words.values()), np.int32)
                held.append(at[at >= 0]), counts.append(n[at >= 0])
                others.append(float(((1 + np.log(n[at < 0])) ** 2).sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], pa.array(held, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32())),
                 pa.array(others, pa.float64())],
                names=[*columns, "terms", "counts", "others"],
            )

    schema = T.StructType([*(docs.schema[name] for name in columns), *T.StructType.fromDDL(
        "terms array<int>, counts array<int>, others double")])
    return docs.select(*columns, text_col).mapInArrow(run, schema)


def _document_frequencies(counted: DataFrame, n: int) -> np.ndarray:
    """In how many texts each of ``n`` terms occurs."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["term", "n"])

    found = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n, np.int64)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


def _examples(texts: DataFrame, labels: DataFrame, settings: Settings) -> tuple[DataFrame, dict[int, int]]:
    """``draw, example, label, text`` of the distinct texts to learn from, and how many of each label there are.

    Texts meet their labels as hashes; only the drawn ones are read in full.
    """
    hashed = texts.where("text is not null").withColumn("draw", F.xxhash64(F.lower("text")))
    distinct = (
        hashed.select("example", "draw", F.octet_length("text").alias("size")).join(labels.where("label is not null"), "example")
        .groupBy("draw").agg(F.min("example").alias("example"), (F.avg("label") >= 0.5).cast("int").alias("label"), F.max("size").alias("size"))
    )
    distinct = stored(distinct, "labelled")
    sizes = {row["label"]: row["count"] for row in distinct.groupBy("label").count().collect()}
    drawn = distinct.limit(0)
    for label in sizes:
        short = distinct.where((F.col("label") == label) & (F.col("size") * 100 <= settings.example_bytes))
        drawn = drawn.unionByName(short.orderBy("draw").limit(settings.examples))
    # At most settings.examples rows of each label, so a window over them is small and their ids may be broadcast.
    total = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
    drawn = drawn.withColumn("total", total).where(F.col("total") <= settings.example_bytes).select("draw", "example", "label")
    chosen = hashed.join(F.broadcast(drawn), ["example", "draw"]).dropDuplicates(["draw"])
    return stored(chosen.select("draw", "example", "label", "text"), "examples"), sizes


def _marked_terms(labels: np.ndarray, lengths: np.ndarray, held: np.ndarray, n_terms: int, settings: Settings) -> np.ndarray:
    """Which terms occur with label 1 far more often than chance allows; the strongest if there are many."""
    n, ones = float(len(labels)), float(labels.sum())
    if not 0 < ones < n:
        return np.zeros(n_terms, bool)
    both = np.bincount(held, minlength=n_terms).astype(float)
    a = np.bincount(held, np.repeat(labels, lengths), n_terms)
    apart = a * (n - ones) - (both - a) * ones  # positive where label 1 has more than its share
    chi = np.where((a >= settings.support) & (apart > 0), n * apart**2 / (ones * (n - ones) * both * (n + 1 - both)), 0)
    marked = np.zeros(n_terms, bool)
    marked[np.argsort(-chi, kind="stable")[: settings.terms]] = True
    return marked & (chi >= settings.association)


def build_index(
    labels: np.ndarray, lengths: np.ndarray, held: np.ndarray, counts: np.ndarray,
    idf: np.ndarray, sizes: dict[int, int], marked: np.ndarray, unknown: float = 0.0,
) -> Index:
    """The index of examples that hold ``lengths`` terms each, one after the other in ``held``."""
    weights = np.array([sizes.get(label, 0) / max(1, (labels == label).sum()) for label in (0, 1)])
    weights = weights / max(weights.max(), 1e-9)
    n, n_terms = len(labels), len(idf)
    owner = np.repeat(np.arange(n, dtype=np.int32), lengths)
    plain = np.bincount(owner, marked[held], n) == 0
    base = float((weights[labels] * labels)[plain].sum() / max(weights[labels][plain].sum(), 1e-9))
    values = (1 + np.log(counts)) * idf[held]
    values /= np.sqrt(np.bincount(owner, values**2, n))[owner]
    # Examples with the same strongest term lie together, if others hold that term too.
    strength = values * (np.bincount(held, minlength=n_terms)[held] > BLOCK)
    strongest = np.full(n, -1)
    if len(held):
        top = np.repeat(np.maximum.reduceat(strength, (np.cumsum(lengths) - lengths)[lengths > 0]), lengths[lengths > 0])
        strongest[owner[strength == top]] = held[strength == top]
    places = np.argsort(strongest, kind="stable")[(lengths == 0).sum() :]  # texts without words are near to none
    place = np.zeros(n, np.int32)
    place[places] = np.arange(len(places))
    n_blocks = max(1, -(-len(places) // BLOCK))
    holders = place[owner]
    order = np.lexsort((holders, held))
    held, holders, values = held[order], holders[order], values[order]
    key = held.astype(np.int64) * n_blocks + holders // BLOCK
    begins = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
    maxima = np.maximum.reduceat(values, begins) if len(begins) else np.zeros(0)
    term, block = key[begins] // n_blocks, key[begins] % n_blocks
    posted = np.searchsorted(term, np.arange(n_terms + 1))
    spread = np.diff(posted) * SPREAD > n_blocks
    rows = np.where(spread, np.cumsum(spread) - 1, -1)
    peaks, cells = np.zeros((spread.sum(), n_blocks), np.float32), np.full((spread.sum(), n_blocks), -1, np.int32)
    wide = np.flatnonzero(spread[term])
    peaks[rows[term[wide]], block[wide]] = maxima[wide]
    cells[rows[term[wide]], block[wide]] = wide
    return Index(
        idf, unknown, places, labels[places], weights, base, n_blocks, posted, block.astype(np.int32), maxima.astype(np.float32),
        np.append(begins, len(key)), holders.astype(np.int32), values.astype(np.float32), rows.astype(np.int32), peaks, cells,
    )


def score_toxicity(
    docs: DataFrame,
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: Settings = Settings(),
) -> DataFrame:
    """One row per document: ``id_col, score, predicted, evidence``.

    The labelled examples are ``texts`` (``example``, an id, and ``text``) with
    a row in ``labels`` (``example`` and ``label``, 0 or 1). ``score`` lies between 0 and 1; ``evidence`` lists the neighbours
    with their similarity and label, nearest first.
    """
    ship_package(docs.sparkSession)
    examples, sizes = _examples(texts, labels, settings)
    spark = docs.sparkSession
    terms = _vocabulary(examples)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(terms))
    known = _term_counts(examples, ["draw", "example", "label"], "text", vocabulary).drop("others").toArrow().sort_by("draw")
    labels = known["label"].to_numpy()
    lengths = pc.list_value_length(known["terms"]).to_numpy().astype(np.int64)
    held, counts = pc.list_flatten(known["terms"]).to_numpy(), pc.list_flatten(known["counts"]).to_numpy()
    keys = known["example"]
    del known
    marked = _marked_terms(labels, lengths, held, len(terms), settings)
    counted = stored(_term_counts(docs, [id_col], text_col, vocabulary), "terms")
    df, total = _document_frequencies(counted, len(terms)), counted.count()
    idf = (np.log((1 + total) / (1 + df)) + 1e-6) * np.where(marked, settings.emphasis, 1.0)
    index = build_index(labels, lengths, held, counts, idf, sizes, marked, float(np.log(1 + total)) + 1e-6)
    keys = keys.take(pa.array(index.places)).to_pylist()
    example_type = examples.schema["example"].dataType
    # Its size follows from settings.example_bytes.
    shared = spark.sparkContext.broadcast((index, keys))

    def judged(held: bytes, counts: bytes, others: float) -> tuple[float, list[dict]]:
        index, keys = shared.value
        near = []
        if held:
            terms = np.frombuffer(held, np.int32)
            values = index.vector(terms, np.frombuffer(counts, np.int32), others)
            near = index.nearest(terms, values, settings.neighbours, settings.similarity)
        votes = [cosine / (max(0.0, 1 - cosine) + COPY) * index.weights[index.labels[i]] for cosine, i in near]
        ones = sum(vote for vote, (_, i) in zip(votes, near) if index.labels[i] == 1)
        base = settings.base_votes
        return min(1.0, float((ones + base * index.base) / (sum(votes) + base))), [
            {"example": keys[i], "similarity": cosine, "label": int(index.labels[i])} for cosine, i in near
        ]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=1000)(judged)  # for copies
        for batch in batches:
            found = [known(held.values.to_numpy().tobytes(), counts.values.to_numpy().tobytes(), others.as_py())
                     for held, counts, others in zip(*batch.columns[1:])]
            scores, evidence = [score for score, _ in found], [near for _, near in found]
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "score": pa.array(scores, pa.float64()),
                "predicted": pa.array([int(s >= settings.threshold) for s in scores], pa.int32()),
                "evidence": pa.array(evidence, evidence_type),
            })

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("score", T.DoubleType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("evidence", T.ArrayType(T.StructType([
            T.StructField("example", example_type), T.StructField("similarity", T.DoubleType()),
            T.StructField("label", T.IntegerType()),
        ]))),
    ])
    evidence_type = to_arrow_type(schema["evidence"].dataType)
    return counted.mapInArrow(run, schema)


def drop_toxic(
    docs: DataFrame, texts: DataFrame, labels: DataFrame, text_col: str = "text", settings: Settings = Settings()
) -> DataFrame:
    """``docs`` without the rows whose text is predicted toxic; columns unchanged."""
    key = fresh("text")
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    toxic = score_toxicity(keyed, texts, labels, key, text_col, settings).where("predicted = 1").select(key).distinct()
    return keyed.join(toxic, key, "left_anti").select(docs.columns)
