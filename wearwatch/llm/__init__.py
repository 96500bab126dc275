"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

The operators accept any DataFrame with a long `doc_id` column and a string `text` column; `jobs` applies them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
