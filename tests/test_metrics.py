"""Test metrics on hand-checked scores, and the running totals that exact metrics depend on."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest

from tests.compare import run_reference_sql
from wearwatch.operators import metrics, running
from wearwatch.plans import exploration, exploration_sql, trials
from wearwatch.runtime import create_local_df


@pytest.fixture(scope="module")
def scored(spark):
    rows = [("m", 0, score) for score in (0.1, 0.2, 0.3, 0.5, 0.7)] + [
        ("m", 1, score) for score in (0.5, 0.7, 0.9)
    ]
    return create_local_df(spark, rows, "model string, failure int, probability double")


def test_macro_f1_does_not_weight_classes_by_size(scored):
    (report,) = metrics.classification_report(scored).collect()
    assert (report.tp, report.fp, report.fn, report.tn) == (2, 1, 1, 4)
    assert report.macro_f1 == pytest.approx(0.733333, abs=1e-6)


def test_log_loss(scored):
    assert metrics.compute_log_loss(scored).collect()[0].log_loss == pytest.approx(
        0.467185, abs=1e-6
    )


def test_roc_keeps_every_point_and_auc_counts_ties_as_half(scored):
    threshold_counts_df = metrics.compute_threshold_counts(scored)
    curve = [
        (row.fpr, row.tpr)
        for row in sorted(metrics.compute_roc_points(threshold_counts_df).collect())
    ]
    assert curve == [
        (0, 0),
        (0, 1 / 3),
        (0.2, 2 / 3),
        (0.4, 1),
        (0.6, 1),
        (0.8, 1),
        (1, 1),
    ]
    assert metrics.compute_exact_auc(threshold_counts_df).collect()[
        0
    ].auc == pytest.approx(13 / 15)
    assert metrics.find_operating_point(threshold_counts_df).collect() == [
        ("m", 0.7, 0.2, 2 / 3)
    ]


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_across_many_ranges(spark, monkeypatch, descending):
    monkeypatch.setattr(running, "RANGE_ROWS", 20)
    rng = random.Random(0)
    dense_values = [0.5 + step * 1e-15 for step in range(300)]
    groups = {
        "hot": [-math.inf, -1e300, *dense_values, math.inf],
        "lone": [0.5],
        "wide": [2.0**step for step in range(-40, 40)],
    }
    rows = sorted(
        (
            (name, value, rng.randrange(9))
            for name, values in groups.items()
            for value in values
        ),
        reverse=descending,
    )

    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "name string, at double, amount long"
    )
    totals_df = running.add_running_totals(df, ["name"], "at", ["amount"], descending)
    actual = {
        (row.name, row.at): (row.amount_so_far, row.amount_total)
        for row in totals_df.collect()
    }
    for name in groups:
        group_rows = [row for row in rows if row[0] == name]
        sums = list(accumulate(amount for *_, amount in group_rows))
        assert [actual[row[:2]] for row in group_rows] == [
            (running_total, sums[-1]) for running_total in sums
        ]


@pytest.mark.parametrize("count", [running.RANGE_ROWS, running.RANGE_ROWS + 2])
def test_preserves_null_group_with_and_without_range_partitioning(spark, count):
    df = spark.range(count).selectExpr(
        "nullif(id % 2, 0) AS name", "id AS at", "1 AS amount"
    )
    totals_df = running.add_running_totals(df, ["name"], "at", ["amount"])
    assert totals_df.columns == [
        "name",
        "at",
        "amount",
        "amount_so_far",
        "amount_total",
    ]
    assert (
        totals_df.where(
            f"amount_so_far = at div 2 + 1 AND amount_total = {count // 2}"
        ).count()
        == count
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, medium_fleet):
    groups = (
        run_reference_sql(medium_fleet, exploration_sql.LONG_READINGS)
        .to_pandas()
        .groupby(["sensor", "failure"])
        .value
    )
    estimates = exploration.approx_sensor_quartiles(spark, medium_fleet).collect()
    assert len(estimates) == groups.ngroups
    for row in estimates:
        values = groups.get_group((row.sensor, row.failure)).to_numpy()
        assert (row.readings, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert np.sum(values < estimate) <= (quantile + 0.001) * len(values) + 1
            assert np.sum(values <= estimate) >= (quantile - 0.001) * len(values) - 1
