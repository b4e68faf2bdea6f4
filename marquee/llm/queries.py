"""The corpus operations with production settings over the tables of a data folder.

Every query takes ``(spark, data_dir)`` and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import benchmark_overlap, exact_copies, language, near_copies, packing, quality, quality_rules, repeated_spans, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def toxic_examples(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Texts and labels to learn toxicity from; every fourth fold is held out."""
    example = F.col("doc_id").alias("example")
    labels = _table(spark, data_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)
    return _table(spark, data_dir, "documents").select(example, "text"), labels.select(example, F.col("toxic").alias("label"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, with the labelled examples it rests on."""
    docs = _table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, *toxic_examples(spark, data_dir))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted", "evidence")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its equal texts stays, and the text's digest."""
    return exact_copies.find_copies(_table(spark, data_dir, "documents"), digest_all=True)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return benchmark_overlap.find_overlap(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 4096 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_copies.find_near_copies(_table(spark, data_dir, "documents"), width=3, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur again."""
    cut = repeated_spans.remove_repeats(_table(spark, data_dir, "documents"))
    lengths = F.transform("removed", lambda run: run["stop"] - run["start"])
    return cut.select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; every third fold of the labels is held out."""
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score_quality(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; every third fold is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language.learn(docs.where(~held_out), "text", "lang")
    predicted = language.predict_language(docs, model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with cutoffs that the labelled documents of each language allow."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"), labels)
