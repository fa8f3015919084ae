"""Named queries, each a function of ``(spark, data_dir)`` over a directory of feeds.

A plan passes feeds to library code with the default settings. Plans that run jobs write to a new
scratch directory and return the written output. The ``*_sql`` modules define equivalent DuckDB
queries, and the tests compare the results.
"""
