"""Process one tile of a correlation matrix. Runs within a task and needs only NumPy."""

import numpy as np
import pandas as pd

# Below this fraction of the raw second moment, a variance computed from sums suffers catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-6
_MAX_VALUES_PER_CHUNK = 1 << 22


def link_tile(
    tile: pd.DataFrame, min_hours: int, min_correlation: float
) -> pd.DataFrame:
    """Return each linked sensor's degree (``links``) and the smallest ID in its connected component (``reaches``).

    Each row of ``tile`` holds one sensor's time series and flags whether it belongs to the tile's rows,
    its columns or both. The result has at most one row per sensor, however many pairs are linked.
    """
    tile = tile.sort_values("sensor_id", ignore_index=True)
    series = _align_series(tile["hours"], tile["values"])
    row_mask = tile["on_rows"].to_numpy()
    column_mask = tile["on_columns"].to_numpy()
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    correlations = _pairwise_correlations(
        series[row_mask], series[column_mask], min_hours
    )
    adjacency[np.ix_(row_mask, column_mask)] = correlations >= min_correlation
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    ids = tile["sensor_id"].to_numpy()
    result = {
        "sensor_id": ids,
        "reaches": ids[_component_labels(adjacency)],
        "links": adjacency.sum(axis=1),
    }
    return pd.DataFrame(result)[adjacency.any(axis=1)]


def _align_series(hours: pd.Series, values: pd.Series) -> np.ndarray:
    """Pivot to one row per sensor and one column per observed hour, with NaN for missing values."""
    distinct_hours, column_indices = np.unique(
        np.concatenate(hours.to_list()), return_inverse=True
    )
    series = np.full((len(hours), len(distinct_hours)), np.nan)
    series[np.repeat(np.arange(len(hours)), hours.map(len)), column_indices] = (
        np.concatenate(values.to_list())
    )
    return series


def _pairwise_correlations(
    left: np.ndarray, right: np.ndarray, min_hours: int
) -> np.ndarray:
    """Compute the Pearson correlation of each pair of series over their overlapping hours; NaN if undefined."""
    if not (len(left) and len(right)):
        return np.empty((len(left), len(right)))
    mask_a, mask_b = (np.isfinite(side).astype(float) for side in (left, right))
    with np.errstate(all="ignore"):
        a, b = (
            np.nan_to_num(s - np.nanmedian(s, axis=1, keepdims=True))
            for s in (left, right)
        )
        n_overlap = mask_a @ mask_b.T
        sum_a = a @ mask_b.T
        sum_b = mask_a @ b.T
        sum_sq_a = (a * a) @ mask_b.T
        sum_sq_b = mask_a @ (b * b).T
        sq_dev_a = sum_sq_a - sum_a**2 / n_overlap
        sq_dev_b = sum_sq_b - sum_b**2 / n_overlap
        result = (a @ b.T - sum_a * sum_b / n_overlap) / np.sqrt(sq_dev_a * sq_dev_b)
        is_stable = (
            np.minimum(sq_dev_a / sum_sq_a, sq_dev_b / sum_sq_b) > _MIN_VARIANCE_RATIO
        )
        is_eligible = (n_overlap >= min_hours) & (sum_sq_a != 0) & (sum_sq_b != 0)
        unstable = np.argwhere(is_eligible & ~is_stable).T
        for i, j in np.array_split(
            unstable, 1 + unstable.size * left.shape[1] // _MAX_VALUES_PER_CHUNK, axis=1
        ):
            result[i, j] = _centred_correlations(np.stack([left[i], right[j]]))
    return np.where(is_eligible, result, np.nan)


def _centred_correlations(pairs: np.ndarray) -> np.ndarray:
    """Correlate ``pairs[0]`` with ``pairs[1]`` row by row, centring each pair over its overlapping hours."""
    overlap = np.isfinite(pairs).all(axis=0)
    # Shift each series by one of its own values so that a constant series becomes exactly zero.
    shifted = pairs - np.max(
        pairs, axis=2, where=overlap, initial=-np.inf, keepdims=True
    )
    a, b = np.where(
        overlap, shifted - np.mean(shifted, axis=2, where=overlap, keepdims=True), 0
    )
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
