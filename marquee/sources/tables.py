"""Reading the typed input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "movie_catalog": schemas.MOVIE,
    "movie_ratings": schemas.RATING,
    "movie_tags": schemas.TAG,
    "rating_feed": schemas.RATING_EVENT,
    "movie_factors": schemas.FACTORS,
    "user_factors": schemas.FACTORS,
    "landing_lines": schemas.LANDED_LINE,
    "genre_list": T.StructType([T.StructField("genre", T.StringType())]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, bound by column name to its schema.

    The projection is a plain ``select`` of the schema's columns, so Catalyst
    still prunes unused columns and pushes filters into the Parquet scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return bind_schema(df, schema)


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, cast to its types.

    Extra columns are dropped; a missing column raises, naming the column.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"stored table lacks schema columns: {missing}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)
