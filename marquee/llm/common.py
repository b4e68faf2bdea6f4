"""Helpers shared by the corpus operations."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import run_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes the empty string.

    ``lower`` is fast but also changes letters beyond A-Z, so it serves texts
    of plain ASCII (as many characters as bytes) and ``translate`` the others.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read files that every executor can reach, so a lost
    executor costs one task and not the steps before it.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh(label: str) -> str:
    """A column name that no input table uses."""
    return f"_{label}_{uuid.uuid4().hex[:8]}"
