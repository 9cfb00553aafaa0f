"""Multivariate anomaly detection: flag readings unusual for their sensor, even if each measure is in range."""

import operator
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.numbers import finite_or_null, is_finite, varies
from gaugehouse.operators.linear import covariance_matrix, mean_vector, with_inverse
from gaugehouse.schemas import MEASURES, READING_KEY
from gaugehouse.sources import snapshot
from gaugehouse.sources.scratch import output_folder, save

# Chi-squared critical value with four degrees of freedom, exceeded by 0.1% of normal readings.
SCORE_LIMIT = 18.47
MIN_READINGS = 30
# A correlation matrix determinant below this means the measures are nearly collinear.
MIN_DETERMINANT = 1e-6


def fit_gaussians(readings: DataFrame) -> DataFrame:
    """Compute each sensor's ``means`` and ``covariances``, plus that matrix's ``inverse`` and ``determinant``.

    Sensors with too few readings or with a constant measure are excluded.
    """
    all_vary = reduce(operator.and_, map(varies, MEASURES))
    moments = (
        _filter_complete_readings(readings)
        .groupBy("sensor_id")
        .agg(
            mean_vector(MEASURES).alias("means"),
            covariance_matrix(MEASURES).alias("covariances"),
            ((F.count("*") >= MIN_READINGS) & all_vary).alias("usable"),
        )
    )
    return with_inverse(
        moments.filter("usable").drop("usable"), "covariances", len(MEASURES)
    )


def find_multivariate_outliers(
    readings: DataFrame, models: DataFrame, threshold: float = SCORE_LIMIT
) -> DataFrame:
    """Return the readings whose ``score`` (squared Mahalanobis distance) exceeds ``threshold``."""
    indices = range(len(MEASURES))
    pairs = list(combinations_with_replacement(indices, 2))
    variance_product = reduce(
        operator.mul, (F.col("covariances")[i][i] for i in indices)
    )
    is_invertible = (
        finite_or_null(F.try_divide("determinant", variance_product)) >= MIN_DETERMINANT
    )
    model_params = models.filter(is_invertible).selectExpr(
        "sensor_id",
        *(f"means[{i}] AS mean_{i}" for i in indices),
        *(
            f"{1 if i == j else 2} * inverse[{i}][{j}] AS weight_{i}_{j}"
            for i, j in pairs
        ),
    )
    deviations = [f"({name} - mean_{i})" for i, name in enumerate(MEASURES)]
    terms = (f"weight_{i}_{j} * {deviations[i]} * {deviations[j]}" for i, j in pairs)
    score = F.expr(" + ".join(terms)).alias("score")
    scored = (
        _filter_complete_readings(readings)
        .join(model_params, "sensor_id")
        .select(*READING_KEY, score)
    )
    return scored.filter(F.col("score") > threshold)


def multivariate_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = SCORE_LIMIT,
    path: str | None = None,
) -> DataFrame:
    """Fit and save a multivariate Gaussian per sensor, and return the anomalous readings."""
    readings = snapshot.SILVER.read(spark, data_dir)
    models = save(
        fit_gaussians(readings), output_folder(spark, path, "mixes") / "model"
    )
    return find_multivariate_outliers(readings, models, threshold)


def _filter_complete_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(reduce(operator.and_, map(is_finite, MEASURES)))
