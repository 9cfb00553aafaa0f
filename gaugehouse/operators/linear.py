"""Per-group covariance matrices and least squares, using only aggregates and column expressions.

Partial aggregation reduces each group to its moments, regardless of its size. The small matrix is
then solved in columns with the sweep operator (Goodnight, "A Tutorial on the SWEEP Operator", 1979).
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_vector(columns: Sequence[str]) -> Column:
    """Aggregate the columns into an array of their means."""
    return F.array(*map(F.avg, columns))


def covariance_matrix(columns: Sequence[str]) -> Column:
    """Aggregate the columns into their sample covariance matrix, as an array of rows."""
    entries = {
        pair: F.covar_samp(*pair) for pair in combinations_with_replacement(columns, 2)
    }
    entries |= {(b, a): entry for (a, b), entry in entries.items()}
    return F.array(*(F.array(*(entries[a, b] for b in columns)) for a in columns))


def with_inverse(df: DataFrame, matrix_col: str, size: int) -> DataFrame:
    """Add the ``inverse`` and ``determinant`` of a covariance matrix; null if it is singular."""
    swept = _sweep(df, matrix_col, size, pivots=size)
    row_exprs = (
        ", ".join(f"-{_cell_name(i, j)}" for j in range(size)) for i in range(size)
    )
    inverse = F.array(*(F.expr(f"array({row_expr})") for row_expr in row_exprs))
    return swept.select(*df.columns, inverse.alias("inverse"), "determinant")


def fit_linear_models(
    df: DataFrame, keys: Sequence[str], target: str, ridge: Mapping[str, float]
) -> DataFrame:
    """Fit a ridge regression of ``target`` per group, returning its ``intercept`` and ``slopes``.

    ``ridge`` maps each feature to a penalty added to its variance. A feature whose variance within a
    group is far below its penalty gets a slope near 0 instead of an unstable estimate.
    """
    columns = [*ridge, target]
    num_features = len(ridge)
    moments = df.groupBy(*keys).agg(
        mean_vector(columns).alias("means"),
        covariance_matrix(columns).alias("covariances"),
    )
    swept = _sweep(
        moments,
        "covariances",
        num_features + 1,
        pivots=num_features,
        ridge=list(ridge.values()),
    )
    slopes = [
        F.coalesce(_cell_name(i, num_features), F.lit(0.0)) for i in range(num_features)
    ]
    means = F.col("means")
    intercept = means[num_features] - sum(
        slope * means[i] for i, slope in enumerate(slopes)
    )
    return swept.select(
        *keys, intercept.alias("intercept"), F.array(*slopes).alias("slopes")
    )


def linear_prediction(features: Sequence[Column]) -> Column:
    """Return the prediction for ``features`` using the row's ``intercept`` and ``slopes``."""
    return F.col("intercept") + sum(
        F.col("slopes")[i] * value for i, value in enumerate(features)
    )


def _cell_name(i: int, j: int) -> str:
    return f"_cell_{min(i, j)}_{max(i, j)}"


def _sweep(
    df: DataFrame, matrix_col: str, size: int, pivots: int, ridge: Sequence[float] = ()
) -> DataFrame:
    """Flatten a symmetric matrix into columns and sweep its first ``pivots`` variables.

    The pivot block becomes its negated inverse, and the off-diagonal block holds the slopes from
    regressing the remaining variables on the swept ones.
    """
    cells = list(combinations_with_replacement(range(size), 2))
    penalties = {(i, i): penalty for i, penalty in enumerate(ridge)}

    def sweep_cell(i: int, j: int, k: int) -> str:
        if i == j == k:
            return f"try_divide(-1D, {_cell_name(k, k)})"
        if k in (i, j):
            return f"try_divide({_cell_name(i, j)}, {_cell_name(k, k)})"
        return f"{_cell_name(i, j)} - try_divide({_cell_name(i, k)} * {_cell_name(k, j)}, {_cell_name(k, k)})"

    initial_exprs = (
        f"{matrix_col}[{i}][{j}] + {penalties.get((i, j), 0)}D AS {_cell_name(i, j)}"
        for i, j in cells
    )
    result = df.selectExpr("*", "1D AS determinant", *initial_exprs)
    for k in range(pivots):
        result = result.selectExpr(
            *df.columns,
            f"determinant * {_cell_name(k, k)} AS determinant",
            *(f"{sweep_cell(i, j, k)} AS {_cell_name(i, j)}" for i, j in cells),
        )
    return result
