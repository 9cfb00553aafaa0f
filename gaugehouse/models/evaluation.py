"""Evaluate models on held-out data and store the metrics alongside the model."""

import json
import logging
from datetime import UTC, datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.sources.files import Folder

log = logging.getLogger(__name__)

# Train/test split for snapshots: models train on readings before this time and are evaluated on the rest.
SNAPSHOT_CUTOFF = datetime(2025, 11, 1, tzinfo=UTC)
# Cap on each absolute error, in degrees, so that a few sensor error codes cannot dominate the metric.
ERROR_CAP = 10.0
SCORES_FILE = "scores.json"


def compute_capped_mae(
    df: DataFrame, **prediction_cols: str
) -> dict[str, float | None]:
    """Compute the capped mean absolute error of each prediction column over rows with a non-null ``actual``."""
    mae_exprs = (
        F.avg(F.least(F.abs(F.col(column) - F.col("actual")), F.lit(ERROR_CAP))).alias(
            name
        )
        for name, column in prediction_cols.items()
    )
    return df.filter(F.isnotnull("actual")).agg(*mae_exprs).first().asDict()


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` unless both classes are present."""
    if df.agg(F.count_distinct(label_col)).first()[0] < 2:
        return None
    labelled = df.select(score_col, F.col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, numBins=0
    ).evaluate(labelled)


def report(folder: Folder, metrics: dict[str, float | None]) -> None:
    """Log the metrics and write them to the model's folder."""
    log.info("scores of the model in %s: %s", folder.path, metrics)
    folder.write_text(SCORES_FILE, json.dumps(metrics, indent=2))
