"""Readers and writers for Parquet tables, telemetry text files, trial CSVs, saved models and versioned outputs."""
