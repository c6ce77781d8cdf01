"""Named end-to-end queries over a directory of input tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. It runs
the library's operators and jobs with the default settings, and writes only to new directories under
``spark.checkpoint.dir``. Queries with exact results have a DuckDB reference implementation in
``sql/<name>.sql``, and the tests compare the two.
"""
