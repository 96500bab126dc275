"""Model persistence in three Parquet tables: `model_features` (the scaler), `tree_nodes` and `network_weights`."""

import warnings
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from wearwatch.errors import InvalidInputError, MissingInputError
from wearwatch.models.model_set import MAIN_MODELS, TREE_MODELS, ModelSet
from wearwatch.models.network import Network
from wearwatch.models.scaler import Scaler
from wearwatch.models.trees import TreeEnsemble
from wearwatch.runtime import collect_bounded, run_concurrently
from wearwatch.schema import TABLE_SCHEMAS
from wearwatch.sources import files
from wearwatch.sources.releases import Release, resolve_data_folder, table_path

# Models are sent to every task, so tables of unknown origin are limited to this many rows (about 700 MB of nodes).
MAX_MODEL_ROWS = 10_000_000


def build_model_tables(
    spark: SparkSession, model_set: ModelSet
) -> dict[str, DataFrame]:
    """Convert the scaler and models to DataFrames keyed by table name, with node and tree IDs unique across models."""
    parts_by_table = {
        "model_features": [model_set.scaler.to_table()],
        "tree_nodes": [],
        "network_weights": [],
    }
    node_offset = tree_offset = 0
    for name, model in model_set.models.items():
        if isinstance(model, TreeEnsemble):
            parts_by_table["tree_nodes"].append(
                model.to_table(name, node_offset, tree_offset)
            )
            node_offset = node_offset + len(model.tree)
            tree_offset = tree_offset + len(model.roots)
        else:
            parts_by_table["network_weights"].append(model.to_table(name))

    def to_dataframe(table: str) -> DataFrame:
        typed_parts = [
            part.cast(to_arrow_schema(TABLE_SCHEMAS[table]))
            for part in parts_by_table[table]
        ]
        return spark.createDataFrame(
            pa.concat_tables(typed_parts), TABLE_SCHEMAS[table]
        )

    return {
        table: to_dataframe(table) for table in parts_by_table if parts_by_table[table]
    }


def save_models(release: Release, model_set: ModelSet) -> None:
    """Write the scaler with its feature order, and the model tables partitioned by model name."""

    def write_model_table(table: str, df: DataFrame) -> None:
        partition_cols = ["model"] if "model" in df.columns else None
        df.coalesce(1).write.parquet(
            table_path(release.path, table), partitionBy=partition_cols
        )

    tables = build_model_tables(release.spark, model_set)
    run_concurrently(
        release.spark,
        *(partial(write_model_table, table, df) for table, df in tables.items()),
    )


def load_models(
    spark: SparkSession,
    source: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
    max_rows: int = MAX_MODEL_ROWS,
) -> ModelSet:
    """Load the scaler and named models. Raise if the scaler or a required model is missing; warn for optional ones."""
    folder = resolve_data_folder(spark, source)
    table_by_model = {
        name: "tree_nodes" if name in TREE_MODELS else "network_weights"
        for name in (*required, *optional)
    }
    table_names = ["model_features", *set(table_by_model.values())]
    arrow_tables = run_concurrently(
        spark,
        *(
            partial(
                _collect_model_table,
                spark,
                folder,
                table,
                list(table_by_model),
                max_rows,
            )
            for table in table_names
        ),
    )
    tables = dict(zip(table_names, arrow_tables))
    if not tables["model_features"].num_rows:
        raise MissingInputError(f"No scaler (model_features) in {source}.")

    models = {}
    for name, table in table_by_model.items():
        model_rows = tables[table].filter(pc.field("model") == name)
        if not model_rows.num_rows and name in required:
            raise MissingInputError(f"No model '{name}' in {source}.")
        if not model_rows.num_rows:
            warnings.warn(
                f"No model '{name}' in {source}; going on without it.", stacklevel=2
            )
        elif name in TREE_MODELS:
            models[name] = TreeEnsemble.from_table(
                model_rows, boosted=name == "boosted"
            )
        else:
            models[name] = Network.from_table(model_rows)

    scaler = Scaler.from_table(tables["model_features"])
    if incompatible_models := [
        name
        for name, model in models.items()
        if not model.accepts(len(scaler.features))
    ]:
        raise InvalidInputError(
            f"In {source}, the scaler's features are not those of: {', '.join(incompatible_models)}."
        )
    return ModelSet(scaler, models)


def save_and_reload(release: Release, model_set: ModelSet) -> ModelSet:
    """Save the models and reload them, raising the row limit if needed to fit all tree nodes."""
    save_models(release, model_set)
    num_nodes = sum(
        len(model.tree)
        for model in model_set.models.values()
        if isinstance(model, TreeEnsemble)
    )
    return load_models(
        release.spark,
        release.path,
        list(model_set.models),
        max_rows=max(num_nodes, MAX_MODEL_ROWS),
    )


def load_all_models(spark: SparkSession, source: str) -> ModelSet:
    """Load all five classifiers; only the neural network is optional."""
    return load_models(spark, source, MAIN_MODELS, optional=["mlp"])


def _collect_model_table(
    spark: SparkSession, folder: str, table: str, names: list[str], max_rows: int
) -> pa.Table:
    path = table_path(folder, table)
    if not files.exists(spark, path):
        return to_arrow_schema(TABLE_SCHEMAS[table]).empty_table()
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    if "model" in df.columns:
        df = df.where(col("model").isin(names))
    arrow_table = collect_bounded(df, max_rows)
    if arrow_table is None:
        raise InvalidInputError(
            f"{path} has over {max_rows:,} rows, too many to send to every task."
        )
    if columns_with_nulls := [
        name for name in arrow_table.column_names if arrow_table[name].null_count
    ]:
        raise InvalidInputError(
            f"{path} lacks values in {', '.join(columns_with_nulls)}."
        )
    return arrow_table
