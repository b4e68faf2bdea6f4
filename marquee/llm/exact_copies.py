"""Exact duplicates, found by refining groups step by step.

Documents are grouped by byte length and a hash of their first characters.
Most documents are alone in their group and are settled there. Only the
crowded groups go on to a hash of the full text. Everything runs as DataFrame
expressions, and repeated rows are counted before they are shuffled.

Two texts are equal when they are identical after lower-casing A-Z. Defined
results for odd rows: a null text counts as empty; a null id sorts below every
other id; rows that repeat an id are separate documents, and if id and text
both repeat, exactly one of those rows is kept; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import ascii_lower, fresh

PREFIX_CHARS = 256


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the A-Z-lowered text in UTF-8."""
    return F.sha2(ascii_lower(text), 256)


def find_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    digest_all: bool = False,
) -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the largest id among equal texts. ``text_sha256`` is null
    for documents that were settled without their full text, unless
    ``digest_all`` asks for the digest of every document.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # One scan gives the first two levels of the refinement: length, then prefix hash.
    levels = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(ascii_lower(F.substring(text, 1, prefix_chars))).alias("prefix"),
    )
    crowded = (
        levels.groupBy("n_bytes", "prefix").count().where("count > 1")
        .select("n_bytes", "prefix", F.lit(True).alias("crowded"))
    )
    digest = text_digest(F.col("text"))
    if digest_all:  # hash while scanning, so that no text is shuffled
        levels = levels.select("id", "n_bytes", "prefix", digest.alias("text"))
        digest = F.col("text")
    settled = levels.join(crowded, ["n_bytes", "prefix"], "left")

    alone = settled.where(F.col("crowded").isNull()).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), (digest if digest_all else F.lit(None).cast("string")).alias("digest"),
    )
    members = (
        settled.where("crowded").select("id", digest.alias("digest"))
        .groupBy("digest", "id").agg(F.count(F.lit(1)).alias("n"))
    )
    groups = members.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
    compared = (
        members.join(groups, "digest")
        .select("*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("repeat"))
        .select(
            "id", "keep_id", "group_size",
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"), "digest",
        )
    )
    return alone.unionByName(compared).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``find_copies`` does not keep; columns unchanged."""
    same_id, same_text, repeat, digest, row = map(fresh, ("id", "text", "repeat", "digest", "row"))
    dropped = (
        find_copies(docs, id_col, text_col, digest_all=True).where(~F.col("kept"))
        .groupBy(F.col(id_col).alias(same_id), F.col("text_sha256").alias(same_text))
        .agg(F.bool_or(F.col(id_col).eqNullSafe(F.col("keep_id"))).alias(repeat))
    )
    keyed = docs.withColumn(digest, text_digest(F.col(text_col)))
    marked = keyed.join(
        dropped, F.col(id_col).eqNullSafe(F.col(same_id)) & (F.col(digest) == F.col(same_text)), "left"
    )
    # Rows that repeat both the kept id and its text shrink to one.
    one = Window.partitionBy(id_col, digest).orderBy(text_col)
    repeats = marked.where(repeat).withColumn(row, F.row_number().over(one)).where(F.col(row) == 1)
    return marked.where(F.col(repeat).isNull()).select(docs.columns).unionByName(repeats.select(docs.columns))
