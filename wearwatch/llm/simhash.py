"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Only distinct fingerprints are compared and clustered, so any number of exact duplicates costs a single row in those
stages. The join back to the documents is salted to spread large groups across tasks.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, struct

from wearwatch.llm.components import connected_components
from wearwatch.llm.corpus import (
    KEY_COLUMNS,
    doc_key_to_id,
    salted_join,
    key_columns,
    unique_column_name,
    join_document_results,
)
from wearwatch.llm.hamming import BITS, find_spanning_edges
from wearwatch.runtime import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
HASH_SEED = 42

# Maximum number of shingles whose votes can be summed without overflowing a 16-bit counter.
_VOTE_BATCH_SIZE = 65_535


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed 64-bit integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply `compute_simhash` to a column, treating null as an empty string."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(value.as_py() or b"", shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component) for each row.

    Documents are linked if the Hamming distance between their fingerprints is at most `radius`. Null, empty and blank
    texts share fingerprint 0 and are linked as usual. Duplicate rows are preserved. Rows with a null id are also
    linked, but `component_id` is null only if the group has no other id. Other input columns are ignored.
    """
    doc_fingerprints, leaders = _cluster_fingerprints(docs, shingle_words, radius)
    return salted_join(doc_fingerprints, leaders, "fingerprint").select(
        doc_key_to_id("doc_key").alias("doc_id"),
        "fingerprint",
        doc_key_to_id("leader.doc_key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, for the first document of each group in `near_duplicate_groups`."""
    doc_fingerprints, leaders = _cluster_fingerprints(docs, shingle_words, radius)
    clustered = salted_join(
        doc_fingerprints.groupBy(*KEY_COLUMNS, "fingerprint").count(),
        leaders,
        "fingerprint",
    )
    clustered = clustered.withColumn("leads", struct(*KEY_COLUMNS) == col("leader"))
    duplicates = materialize(
        clustered.filter(~col("leads") | (col("count") > 1)).select(
            *KEY_COLUMNS, "leads"
        )
    )

    flag_col = unique_column_name(docs, "repeated_leader")
    flagged = join_document_results(
        docs, duplicates, lambda result: {flag_col: result["leads"]}
    )
    deduplicated = flagged.filter(col(flag_col).isNull())
    if not duplicates.filter("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(col(flag_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(flag_col)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and fingerprint, and each fingerprint's `count` and `leader` (its group's smallest key)."""
    doc_fingerprints = materialize(
        docs.select(
            *key_columns(), fingerprint(col("text"), shingle_words).alias("fingerprint")
        )
    )
    count = F.count("*").alias("count")
    distinct = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY_COLUMNS)).alias("first"), count
        )
    )
    components = connected_components(
        find_spanning_edges(distinct, radius)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(distinct.drop("count").join(components, "fingerprint"))
    component_leaders = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"), count)
    )
    with_leaders = salted_join(members.drop("first"), component_leaders, "component")
    leader = coalesce("leader", "first").alias("leader")
    return doc_fingerprints, materialize(
        distinct.join(with_leaders, "fingerprint", "left").select(
            "fingerprint", "count", leader
        )
    )
