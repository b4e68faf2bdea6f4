"""Language identification with a Bloom filter that answers for all languages at once.

Every slot of the filter holds one bit per language. The character n-grams that a
language uses set its bit in the slots they hash to. Looking an n-gram up and
combining its slots gives the set of languages that contain it. For each language
the hits of a text are counted, corrected for the hits that the filter would give
by chance, and the language with the largest share of known n-grams is predicted.

The filter has a fixed number of slots, so the model's size does not depend on the
number of documents. N-grams are counted over all documents with a known language.

Defined results for odd rows: a null text, or one without letters, is ``und`` with
score 0; rows with a null language teach nothing; equal shares go to the language
that comes first in order; repeated rows get the same answer; without any known
language every answer is ``und``; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.common import stored
from marquee.llm.word_sets import mix
from marquee.session import ship_package

UNKNOWN = "und"
_letters: np.ndarray | None = None


@dataclass(frozen=True)
class Settings:
    gram: int = 4
    slot_bits: int = 20  # the filter has 2**slot_bits slots
    hashes: int = 3
    rarest: float = 1e-5  # least share of a language's n-grams that one of them must have
    relative: float = 0.1  # and its least share relative to the language that uses it most


def _letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text with 0 for everything but letters."""
    global _letters
    if _letters is None:
        codes = np.arange(0x110000, dtype=np.uint32)
        codes[0xD800:0xE000] = 0
        _letters = np.char.isalpha(codes.view("<U1"))
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    return np.where(_letters[codes], codes, 0)


def grams(text: str, size: int) -> np.ndarray:
    """Hashes of the character n-grams that begin at a letter or just before one."""
    codes = _letter_codes(text)
    if not codes.any():
        return np.zeros(0, np.uint64)
    codes = np.concatenate([[0], codes[(codes > 0) | (np.roll(codes, 1) > 0)], np.zeros(size, np.int64)]).astype(np.uint64)
    n = len(codes) - size + 1
    hashed = np.zeros(n, np.uint64)
    for i in range(size):
        hashed = hashed * np.uint64(0x110001) + codes[i : i + n]
    return mix(hashed[codes[1 : 1 + n] > 0])


def slots(hashed: np.ndarray, settings: Settings) -> list[np.ndarray]:
    """The filter's slots of each n-gram."""
    low, high = hashed & np.uint64(0xFFFFFFFF), hashed >> np.uint64(32)
    mask = np.uint64((1 << settings.slot_bits) - 1)
    return [((low + np.uint64(i) * (high | np.uint64(1))) & mask).astype(np.int64) for i in range(settings.hashes)]


@dataclass
class Filter:
    languages: list[str]
    bits: np.ndarray  # words of 64 languages x slots
    chance: np.ndarray  # per language, the share of unknown n-grams that hit all the same

    def shares(self, hashed: np.ndarray, settings: Settings) -> np.ndarray:
        """Per language, the share of n-grams it contains, corrected for chance hits."""
        places = slots(hashed, settings)
        hits = np.zeros(64 * len(self.bits))
        for word, row in enumerate(self.bits):
            found = row[places[0]]
            for place in places[1:]:
                found = found & row[place]
            for bit in range(min(64, len(self.languages) - 64 * word)):
                hits[64 * word + bit] = np.count_nonzero(found & np.uint64(1 << bit))
        observed = hits[: len(self.languages)] / len(hashed)
        return np.clip((observed - self.chance) / (1 - self.chance + 1e-9), 0, 1)


def learn(docs: DataFrame, text_col: str, lang_col: str, settings: Settings = Settings()) -> Filter:
    """Builds the filter from the rows of ``docs`` whose language is known."""
    ship_package(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                by_language.setdefault(language, []).append(grams(text.as_py(), settings.gram))
            for language, parts in by_language.items():
                hashed, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([language] * len(hashed), pa.string()),
                    "gram": pa.array(hashed.view(np.int64)), "n": pa.array(counts, pa.int64()),
                })

    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counted = stored(
        known.select(lang_col, text_col).mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "grams",
    )
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = sorted(row["lang"] for row in totals.collect())
    numbers = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)]) if languages else None
    bits = np.zeros((max(1, -(-len(languages) // 64)), 1 << settings.slot_bits), np.uint64)
    if not languages:
        return Filter([], bits, np.zeros(0))
    used = counted.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    most = used.groupBy("gram").agg(F.max("share").alias("most"))
    used = used.join(most, "gram").where(
        (F.col("share") >= settings.rarest) & (F.col("share") >= settings.relative * F.col("most"))
    ).select("gram", numbers[F.col("lang")].alias("number"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column(1).to_numpy(zero_copy_only=False)
            for slot in slots(batch.column(0).to_numpy().view(np.uint64), settings):
                yield pa.RecordBatch.from_pydict({
                    "word": pa.array(number // 64, pa.int32()), "slot": pa.array(slot, pa.int64()),
                    "mask": pa.array(np.uint64(1) << (number % 64).astype(np.uint64)).view(pa.int64()),
                })

    # At most one row for each slot and 64 languages reaches the driver.
    filled = used.mapInArrow(place, "word int, slot long, mask long").groupBy("word", "slot").agg(F.bit_or("mask").alias("mask"))
    rows = filled.toPandas()
    bits[rows["word"].to_numpy(), rows["slot"].to_numpy()] = rows["mask"].to_numpy(np.int64).view(np.uint64)
    fill = np.array([np.count_nonzero(bits[i // 64] & np.uint64(1 << (i % 64))) for i in range(len(languages))])
    return Filter(languages, bits, (fill / (1 << settings.slot_bits)) ** settings.hashes)


def predict_language(
    docs: DataFrame, model: Filter, id_col: str = "doc_id", text_col: str = "text", settings: Settings = Settings()
) -> DataFrame:
    """One row per document: ``id_col, lang_pred, score``.

    ``score`` is the predicted language's part of all corrected shares.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                hashed = grams(text.as_py() or "", settings.gram)
                if not len(hashed) or not known.languages:
                    names.append(UNKNOWN), scores.append(0.0)
                    continue
                shares = known.shares(hashed, settings)
                best = int(np.argmax(shares))
                names.append(known.languages[best])
                scores.append(float(shares[best] / shares.sum()) if shares[best] > 0 else 0.0)
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column(0), "lang_pred": pa.array(names, pa.string()), "score": pa.array(scores, pa.float64())
            })

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)
