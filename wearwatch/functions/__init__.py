"""Row-level building blocks: column expressions, and NumPy routines that run on Arrow batches."""
