"""Tests that assert_same_rows, which most other tests rely on, detects every kind of mismatch."""

import math

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

SAMPLE_COLUMNS = {
    "name": ["a", "a", None],
    "tags": [["x"], [], None],
    "value": [1.0, math.nan, None],
}


def test_ignores_row_order_and_float_rounding_error():
    perturbed = pa.table(SAMPLE_COLUMNS | {"value": [1 + 1e-12, math.nan, None]})
    assert_same_rows(perturbed.take([2, 0, 1]), pa.table(SAMPLE_COLUMNS))


@pytest.mark.parametrize(
    "change",
    [
        {"name": ["a", "a", ""]},
        {"tags": [["x"], [], []]},
        {"value": [1.000001, math.nan, None]},
        {"value": [1.0, None, None]},
        {"value": [1.0, math.nan, 0.0]},
        {name: column[:2] for name, column in SAMPLE_COLUMNS.items()},
    ],
    ids=str,
)
def test_fails_on_value_or_row_count_mismatch(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(SAMPLE_COLUMNS | change), pa.table(SAMPLE_COLUMNS))
