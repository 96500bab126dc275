"""Rolling means and standard deviations over sorted columns.

Spark's sliding window frame re-aggregates all 20 rows for every row and sensor. This module instead merges windows of
1, 2, 4, ... rows pairwise (Chan, Golub and LeVeque, 1979). That takes five steps for 20 rows, is numerically stable for
sensors with a large mean and a small variance, and gives a standard deviation of exactly 0 for constant input.
"""

from typing import NamedTuple

import numpy as np


def rows_since_start(keys: np.ndarray) -> np.ndarray:
    """Return each row's zero-based offset within its run of equal keys, given a (keys, rows) matrix."""
    row_index = np.arange(keys.shape[1])
    is_start = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    return row_index - np.maximum.accumulate(row_index * is_start)


def compute_rolling_stats(
    sensors: np.ndarray, depth: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the rolling mean and sample standard deviation of the finite values in a (sensors, rows) matrix.

    Each row's trailing window includes at most `depth` preceding rows. The mean is NaN for a window with no finite
    values, and the standard deviation is 0 for a window with fewer than two.
    """
    means = np.empty(sensors.shape)
    stddevs = np.empty(sensors.shape)
    dense_plan = _WindowMergePlan(np.ones(len(depth)), depth, window)
    with np.errstate(over="ignore", invalid="ignore"):
        for i, values in enumerate(sensors):
            plan, is_finite = dense_plan, np.isfinite(values)
            if not is_finite.all():
                plan, values = _WindowMergePlan(
                    is_finite.astype(float), depth, window
                ), np.where(is_finite, values, 0.0)
            means[i], stddevs[i] = plan.statistics(values)
    return means, stddevs


class _WindowMerge(NamedTuple):
    """A step that merges the window of `recent` rows ending at each row with the preceding window of `earlier` rows.

    Both arrays are indexed from row `recent`. `share` is the earlier window's fraction of the combined count, and
    `cut_off` lists the rows whose earlier window lies before the start of their unit.
    """

    recent: int
    earlier: int
    share: np.ndarray
    cut_off: np.ndarray


class _WindowMergePlan:
    """The merge steps that build the windows. They depend only on the validity mask, so sensors can share a plan."""

    def __init__(self, valid_mask: np.ndarray, depth: np.ndarray, window: int):
        self._window = window
        self._counts = {1: valid_mask}
        self._merges = []
        self._plan(window, depth)

    def _plan(self, span: int, depth: np.ndarray) -> None:
        if span in self._counts:
            return
        recent, earlier = (span - 1, 1) if span % 2 else (span // 2, span // 2)
        self._plan(recent, depth)
        earlier_count = self._counts[earlier][:-recent] * (depth[recent:] >= recent)
        count = self._counts[span] = self._counts[recent].copy()
        count[recent:] += earlier_count
        share = earlier_count / np.maximum(count[recent:], 1)
        self._merges.append(
            _WindowMerge(
                recent, earlier, share, np.flatnonzero(depth[recent:] < recent)
            )
        )

    def statistics(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean, m2 = values.copy(), np.zeros(len(values))
        for recent, earlier, share, cut_off in self._merges:
            is_doubling = recent == earlier
            delta = (mean if is_doubling else values)[:-recent] - mean[recent:]
            delta[cut_off] = 0
            mean_update = delta * share
            m2_update = np.multiply(
                delta, mean_update * self._counts[recent][recent:], out=delta
            )
            if is_doubling:
                m2_update += m2[:-recent]
                m2_update[cut_off] = 0
            mean[recent:] += mean_update
            m2[recent:] += m2_update
        count = self._counts[self._window]
        mean[count == 0] = np.nan
        return mean, np.sqrt(m2 / np.maximum(count - 1, 1))
