"""Typed schemas of the stored tables and the default genre vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

MOVIE_TEXT_FIELDS = [
    "name", "descri", "timelong", "issue", "shoot",
    "language", "genres", "actors", "directors",
]

MOVIE = T.StructType(
    [T.StructField("mid", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in MOVIE_TEXT_FIELDS]
)

RATING = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAG = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

RATING_EVENT = T.StructType([
    T.StructField("log_pos", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
])

FACTORS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

LANDED_LINE = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RECOMMENDATION = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
])

RECOMMENDATIONS = T.ArrayType(RECOMMENDATION)
