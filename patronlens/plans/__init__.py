"""Jobs that read tables from a data directory, chain operators and return a single DataFrame.

Every job is called as ``job(spark, data_dir)``. Jobs that publish files also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. The modules ending in ``_sql`` define equivalent
DuckDB reference queries, and the tests compare their results with the Spark output.
"""
