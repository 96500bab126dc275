"""Structured Streaming jobs that incrementally update stored tables as Parquet files arrive.

Each job takes the same `source` and `output` as a batch job, plus a `Pace`. By default it processes the files
that have arrived since its last run on that output, stops, and returns its table. The checkpoint is kept in the output
directory and every micro-batch is committed under its batch ID, so a restart neither loses nor duplicates rows. No job
uses a watermark: late messages are never dropped, and results do not depend on batch boundaries or arrival order.
"""
