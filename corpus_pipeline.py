"""Five-stage pipeline that turns raw documents into packed training data.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the last return
input rows with every column unchanged, regardless of column names. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from wearwatch.llm import decontamination, language, mixing, packing, simhash
from wearwatch.llm.corpus import unique_column_name
from wearwatch.llm.jobs import TRAINING_MIX, held_out, read_table
from wearwatch.llm.vocabulary import Vocabulary
from wearwatch.runtime import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no clear best language by compression score, and those that are null or have no letters."""
    return language.drop_rejected(
        docs, language.train_dictionaries(docs.filter(~held_out()))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated rows and exact or near-duplicate texts, keeping each group's smallest id (nulls last)."""
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts never match."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null counts as a source; texts without words are dropped."""
    mix_column = unique_column_name(docs, "mix")
    return mixing.mix_sources(docs, TRAINING_MIX, into=mix_column).drop(mix_column)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. A null or empty text becomes a single end-of-text token."""
    return packing.pack_documents(docs, Vocabulary.read())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("token_packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs
