"""Test that splits and samples have exact sizes, are unbiased, and depend only on the keys and seed."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_set

from tests.compare import run_reference_sql
from wearwatch.operators import sampling
from wearwatch.plans import exploration, ingestion_sql, preparation_sql, splits
from wearwatch.schema import READING_KEY
from wearwatch.sources.model_store import load_models
from wearwatch.sources.releases import get_current_release


def labelled(spark, num_healthy: int, num_failing: int):
    return spark.range(num_healthy + num_failing).selectExpr(
        "id DIV 50 - 3 AS unit_id",
        "int(id % 50) AS cycle",
        f"int(id >= {num_healthy}) AS failure",
    )


def to_indexed_pandas(df):
    return df.toPandas().set_index(list(READING_KEY)).sort_index()


@pytest.mark.parametrize(
    ("class_rows", "quotas"),
    [
        ({}, {}),
        ({1: 1}, {1: 1}),
        ({0: 5, 1: 5}, {0: 2, 1: 1}),
        ({0: 8, 1: 2}, {0: 2, 1: 1}),
        ({0: 90, 1: 11}, {0: 28, 1: 3}),
    ],
)
def test_allocates_test_rows_by_largest_remainder_with_ties_to_healthy_class(
    class_rows, quotas
):
    assert sampling.allocate_test_counts(class_rows) == quotas


@pytest.mark.parametrize(
    ("healthy", "failing"), [(0, 0), (0, 1), (9, 1), (5, 5), (1003, 152)]
)
def test_split_and_folds_have_exact_sizes(spark, healthy, failing):
    sizes = Counter(
        (row.failure, row.fold)
        for row in sampling.split_rows(labelled(spark, healthy, failing)).collect()
    )
    quotas = sampling.allocate_test_counts(
        {label: count for label, count in enumerate((healthy, failing)) if count}
    )
    assert sizes.total() == healthy + failing
    assert {label: sizes[label, None] for label in quotas} == quotas
    for labels in ([0], [1], [0, 1]):
        assert (
            np.ptp([sum(sizes[label, fold] for label in labels) for fold in range(3)])
            <= 1
        )


@pytest.mark.parametrize("max_candidates", [0, 3])
def test_multi_pass_selection_matches_full_sort(spark, monkeypatch, max_candidates):
    monkeypatch.setattr(sampling, "MAX_CANDIDATES", max_candidates)
    df = labelled(spark, 20_000, 0)
    test_df = (
        sampling.split_rows(df.repartition(7))
        .where("subset = 'test'")
        .select(*READING_KEY)
    )
    assert set(test_df.collect()) == set(
        df.orderBy(*sampling.random_sort_columns("split"))
        .select(*READING_KEY)
        .take(6000)
    )


def test_split_is_unbiased_across_cycles_and_varies_with_seed(spark):
    df = labelled(spark, 20_000, 0)
    first_mask, second_mask = (
        to_indexed_pandas(sampling.split_rows(df, seed=seed)).subset == "test"
        for seed in (42, 43)
    )
    assert first_mask.groupby("cycle").mean().between(0.2, 0.4).all()
    assert (first_mask & second_mask).mean() == pytest.approx(0.09, abs=0.01)


def test_all_jobs_use_the_same_test_set(spark, small_fleet):
    split = to_indexed_pandas(splits.stratified_split(spark, small_fleet))
    labels = (
        run_reference_sql(small_fleet, preparation_sql.RUL_LABELS)
        .to_pandas()
        .set_index(list(READING_KEY))
        .sort_index()
    )
    assert split.failure.equals(labels.failure)

    holdout = to_indexed_pandas(splits.validation_holdout(spark, small_fleet)).subset
    assert (holdout == "test").equals(split.subset == "test")
    assert (holdout == "fit").sum() == 4 * (split.subset == "train").sum() // 5

    sample = to_indexed_pandas(splits.sample_test_rows(spark, small_fleet))
    assert sorted(sample.draw) == list(range(1, 501))
    assert sample.index.is_unique
    assert (split.subset[sample.index] == "test").all()


def test_unit_split_assigns_each_unit_to_one_subset(spark, awkward_fleet):
    split_df = splits.unit_split(spark, awkward_fleet)
    units = (
        split_df.groupBy("unit_id").agg(collect_set("subset").alias("sides")).collect()
    )
    assert all(len(unit.sides) == 1 for unit in units)
    assert sum(unit.sides == ["test"] for unit in units) == math.ceil(
        3 * len(units) / 10
    )


def test_scaler_is_fitted_on_training_rows_only(spark, awkward_fleet, tmp_path):
    result = to_indexed_pandas(
        splits.standardize_features(spark, awkward_fleet, str(tmp_path))
    )
    scaler = load_models(spark, str(tmp_path), []).scaler
    table = (
        run_reference_sql(awkward_fleet, preparation_sql.FEATURE_TABLE)
        .to_pandas()
        .sort_values(list(READING_KEY))
    )
    features = table.drop(columns=["unit_id", "rul", "failure"]).dropna(axis="columns")
    train = features.to_numpy()[result.subset == "train"]
    assert list(scaler.features) == list(features.columns)
    np.testing.assert_allclose(
        np.stack(result.scaled),
        (features - train.mean(axis=0)) / train.std(axis=0),
        atol=1e-6,
    )


def test_sampled_units_include_their_full_history(spark, awkward_fleet, tmp_path):
    samples = exploration.sample_units(spark, awkward_fleet, str(tmp_path)).collect()
    audit_by_unit = {
        row["unit_id"]: row
        for row in run_reference_sql(
            awkward_fleet, ingestion_sql.HISTORY_AUDIT
        ).to_pylist()
    }
    assert sorted(row.draw for row in samples) == list(range(1, 11))
    assert len({(row.unit_id, row.cycle) for row in samples}) == 10
    assert all(
        row.last_cycle == audit_by_unit[row.unit_id]["last_cycle"] for row in samples
    )
    written_counts = Counter(
        row.unit_id
        for row in get_current_release(spark, str(tmp_path))
        .read("trajectories")
        .collect()
    )
    assert written_counts == {row.unit_id: row.readings for row in samples}
    assert written_counts == {
        unit_id: audit_by_unit[unit_id]["readings"] for unit_id in written_counts
    }


@pytest.mark.parametrize(
    "job",
    [
        splits.unit_split,
        splits.validation_holdout,
        splits.sample_test_rows,
        splits.standardize_features,
        exploration.sample_units,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_fleet, job):
    assert job(spark, empty_fleet).collect() == []
