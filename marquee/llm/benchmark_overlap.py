"""Finds benchmark items inside documents, so that they can be kept out of training.

An item is found in a document when the document holds at least a given share
of the item's word shingles (its containment). Items are short and documents
long, so their MinHash signatures as wholes have next to nothing in common.
The search therefore compares minima by size: items are partitioned by their
number of shingles, and each partition keeps as many of an item's smallest
hashes as a document could lack at most, plus one. A document that contains the
item then holds at least one of those minima, so no match is missed. Documents
that hold a minimum are candidates; only they are read again and verified by
exact containment of whole shingle sets. Everything runs as DataFrame expressions.

An item with fewer words than a shingle is one shingle of its own length, which is
looked up among all runs of that length.

Defined results for odd rows: words are runs of letters and digits in any case;
null texts and texts without words match nothing; rows that repeat an id are judged one by one, and the best containment
of a (document, item) pair is reported once; empty tables give an empty result;
other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import fresh


def split_words(text: str) -> Column:
    """The words of a text; one empty word if it has none."""
    return F.split(F.trim(F.regexp_replace(F.lower(F.col(text)), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles(rows: DataFrame, keys: list[str], text: str, width: int) -> DataFrame:
    """``keys`` and ``hash``: one row for each run of ``width`` words."""
    words = split_words(text)
    starts = F.expr(f"sequence(0, greatest(size(words) - {width}, 0))")
    run = [F.get("words", F.col("at") + i) for i in range(width)]
    return (
        rows.select(*keys, words.alias("words"))
        .select(*keys, "words", F.explode(starts).alias("at"))
        .where(F.size("words") >= width)
        .select(*keys, F.xxhash64(*run).alias("hash"))
    )


def size_class(n: Column) -> Column:
    """The power of two that bounds ``n`` from above."""
    return F.pow(F.lit(2), F.ceil(F.log2(n))).cast("long")


def find_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 5,
    containment: float = 0.8,
) -> DataFrame:
    """One row per document and item found in it.

    Returns ``id_col, item_id_col, shingles_found, item_shingles, containment``.
    """
    item_sets = (
        shingles(
            items.select(F.col(item_id_col).alias("item"), F.xxhash64(item_text_col).alias("item_text"),
                         F.col(item_text_col).alias("text")),
            ["item", "item_text"], "text", width,
        )
        .distinct()
    )
    per_item = Window.partitionBy("item", "item_text")
    ranked = item_sets.select(
        "*", F.count(F.lit(1)).over(per_item).alias("item_shingles"),
        F.row_number().over(per_item.orderBy("hash")).alias("rank"),
    )
    # At most this many shingles can be missing, judged by the upper size of the partition.
    missing = size_class(F.col("item_shingles")) * F.lit(1 - containment)
    minima = ranked.where(F.col("rank") <= F.floor(missing + 1e-9) + 1).select("hash").distinct()

    rows = docs.select(
        F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("doc_text")
    )
    candidates = (
        shingles(rows, ["doc_text"], "text", width).join(minima, "hash", "left_semi").select("doc_text").distinct()
    )
    again = rows.join(candidates, "doc_text", "left_semi")
    found = (
        shingles(again, ["doc", "doc_text"], "text", width)
        .join(ranked.select("item", "item_text", "item_shingles", "hash"), "hash")
        .groupBy("doc", "doc_text", "item", "item_text", "item_shingles")
        .agg(F.count_distinct("hash").alias("shingles_found"))
        .withColumn("containment", F.col("shingles_found") / F.col("item_shingles"))
        .where(F.col("containment") >= containment)
    )
    found = found.select("doc", "item", "shingles_found", "item_shingles", "containment")
    short = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"), split_words(item_text_col).alias("words"))
    short = short.where((F.size("words") < width) & (F.get("words", F.lit(0)) != ""))
    for row in short.select(F.size("words").alias("n")).distinct().collect():  # at most width - 1 rows
        whole = shingles(short.where(F.size("words") == row["n"]), ["item"], "text", row["n"])
        one = F.lit(1).cast("long")
        found = found.unionByName(
            shingles(rows, ["doc"], "text", row["n"]).join(whole, "hash").select(
                "doc", "item", one.alias("shingles_found"), one.alias("item_shingles"), F.lit(1.0).alias("containment")))
    best = found.groupBy("doc", "item").agg(
        F.max(F.struct("containment", "shingles_found", "item_shingles")).alias("best")
    )
    return best.select(
        F.col("doc").alias(id_col), F.col("item").alias(item_id_col),
        "best.shingles_found", "best.item_shingles", "best.containment",
    )


def drop_overlap(docs: DataFrame, items: DataFrame, text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; columns unchanged."""
    key = fresh("text")
    keyed = docs.withColumn(key, F.xxhash64(text_col))
    leaks = find_overlap(keyed, items, key, text_col, **settings).select(key).distinct()
    return keyed.join(leaks, key, "left_anti").select(docs.columns)
