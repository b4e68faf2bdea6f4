import pytest


def _rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_month_is_utc_whatever_the_session_zone(spark):
    from marquee.functions.columns import utc_month

    df = spark.createDataFrame([(0,), (1575158399,), (1575158400,), (2**31 + 5,), (None,)], "t long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = [r.m for r in df.select(utc_month("t").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["197001", "201911", "201912", "203801", None]


def test_strip_edges_keeps_inner_characters(spark):
    from marquee.functions.columns import strip_edges

    texts = ["abc \u2028", "\t\x00 a b \r\n", " \u00a0x", "", " "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_edges("t")).collect()
    assert [r[0] for r in rows] == ["abc \u2028", "a b", "\u00a0x", "", ""]
