"""Built-in queries over a data directory, each a function of ``(spark, data_dir)``.

A query applies the library's jobs and operators to the directory's tables with their default settings,
and writes any output under ``spark.checkpoint.dir``. Where the result can be expressed in SQL, a
constant next to the query holds the equivalent DuckDB statement, and the tests check that they match.
"""
