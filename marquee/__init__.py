"""marquee: ratings analytics and movie recommendations on Apache Spark.

The package is a set of plain functions over DataFrames:

* ``sources``    read the typed tables, parse landed text files, and keep stored
                 tables that are replaced, appended and upserted atomically.
* ``functions``  column expressions shared by every job (text stripping, months,
                 vector arithmetic, ranked lists).
* ``operators``  the statistics, data-quality, sketch, matrix-factorisation and
                 similarity operators.
* ``plans``      the jobs and named queries: each takes ``(spark, data_dir)``,
                 reads the tables it needs and returns a DataFrame.
* ``streaming``  Structured Streaming jobs over the rating feed.
"""

__version__ = "0.1.0"
