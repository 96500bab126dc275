"""Batch jobs. Each reads its inputs, composes operators, writes any output tables and returns its main result.

Every job takes a Spark session and a `source`: either a directory of `<table>.parquet` tables or, for a single-input
job, the path of that input. Jobs that write also take an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules hold DuckDB reference queries that define the exact results for the tests.
"""
