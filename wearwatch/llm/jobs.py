"""Jobs that run the corpus operators on the full tables of a data folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from wearwatch.errors import MissingInputError
from wearwatch.llm import (
    decontamination,
    language,
    lines,
    mixing,
    packing,
    pii,
    search,
    secret_scan,
    simhash,
    substrings,
)
from wearwatch.llm.columns import count_spans_of_kind, format_spans
from wearwatch.llm.vocabulary import Vocabulary
from wearwatch.sources import files
from wearwatch.sources.releases import resolve_data_folder, table_path

# Budget of 90% of the corpus, with large sources downweighted and at most two epochs per source.
TRAINING_MIX = mixing.MixConfig(entropy=0.95, max_epochs=2.0, budget_share=0.9)
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the `documents`, `benchmark` or `embeddings` table from a data folder."""
    path = table_path(resolve_data_folder(spark, source), table)
    if not files.exists(spark, path):
        raise MissingInputError(f"No {table} input at {source}.")
    return spark.read.parquet(path)


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose language labels are held out to evaluate accuracy."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def pack_token_ids(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize all documents and pack them into binary rows of 2,048 ids, with segment bounds and positions.

    If `output` is set, the rows are also written there along with a manifest.
    """
    docs = read_table(spark, source, "documents")
    vocabulary = Vocabulary.read(tokenizer)
    return (
        packing.write_packed_dataset(docs, vocabulary, output)
        if output
        else packing.pack_documents(docs, vocabulary)
    )


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = simhash.near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the exact top 5 neighbours of every 50th embedding by integer inner product, excluding the query itself."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", search.quantise("embedding").alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search.PivotIndex.build(vectors).search(queries, NUM_NEIGHBOURS)


def dedup_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines from each document that duplicate an earlier line exactly or differ from it by one character."""
    deduped = lines.drop_repeated_lines(read_table(spark, source, "documents"))
    return deduped.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_removed")
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language by compression, training on the labels that are not held out."""
    docs = read_table(spark, source, "documents")
    predictions = language.identify_language(
        docs, language.train_dictionaries(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def scan_secrets(spark: SparkSession, source: str) -> DataFrame:
    """List each document's credentials and random-looking tokens, with counts and a hash of the pattern matches."""
    docs = read_table(spark, source, "documents")
    scanned = secret_scan.find_secrets(
        docs, secret_scan.train_model(secret_scan.build_training_samples(docs))
    )
    base_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return scanned.select(
        "doc_id",
        *_span_report_columns(col("secrets"), base_spans, tuple(secret_scan.PATTERNS)),
    )


def flag_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and maximum similarity."""
    docs = read_table(spark, source, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, source, "benchmark"))
    return decontamination.flag_contaminated(docs, leaks).select(
        "doc_id", "contaminated", "n_items", "similarity"
    )


def mix_by_temperature(spark: SparkSession, source: str) -> DataFrame:
    """Sample the training mix, returning one row per document occurrence with its position in the schedule."""
    mixed = mixing.mix_sources(read_table(spark, source, "documents"), TRAINING_MIX)
    return mixed.select(
        "doc_id", "source", mixing.word_count().cast("long").alias("n_tokens"), "mix.*"
    )


def scan_pii(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII, including obfuscated PII, with counts and a hash of the unobfuscated matches."""
    scanned = pii.find_pii(read_table(spark, source, "documents"))
    return scanned.select(
        "doc_id",
        *_span_report_columns(
            col("pii"), F.filter("pii", lambda span: span["base"]), pii.KINDS
        ),
    )


def dedup_substrings(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings, returning each document's removal counts and a hash of the remaining bytes."""
    return substrings.drop_repeated_substrings(
        read_table(spark, source, "documents")
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _span_report_columns(
    spans: Column, base_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    counts = [
        count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
