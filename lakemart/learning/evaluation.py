"""Holdout split and model evaluation."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.runtime import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Titles whose id ends in one of these suffixes (about 20%) are excluded from training.
HOLDOUT_ID_SUFFIXES = ("0", "5")


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions with model and baseline ``metric`` scores over ``tested`` rows. Scores are None without test rows."""

    rows: DataFrame
    metric: str
    tested: int
    model: float | None
    baseline: float | None


def held_out() -> Column:
    return F.right("tconst", F.lit(1)).isin(*HOLDOUT_ID_SUFFIXES).alias("held_out")


def evaluate(
    predictions: DataFrame,
    output_cols: list[str],
    metric: str,
    tested: Column,
    model: Column,
    baseline: Column,
) -> EvaluationResult:
    """Checkpoint ``predictions``, compute the three evaluation aggregates in the same pass and log them."""
    predictions, metrics = checkpoint_with_metrics(
        predictions, tested=tested, model=model, baseline=baseline
    )
    result = EvaluationResult(predictions.select(*output_cols), metric, **metrics)
    log.info(
        "%s on %d held-out rows: %s (baseline: %s)",
        metric,
        result.tested,
        result.model,
        result.baseline,
    )
    return result
