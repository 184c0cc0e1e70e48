"""Named reports over a data directory, each a function of ``(spark, data_dir)``.

Each report has a ``*_SQL`` constant with an equivalent DuckDB reference query, not optimized for
performance or skew. It documents the expected result, and tests compare the Spark output to it.
"""
