"""Evaluation metrics for predictions on holdout data. Undefined metrics are returned as None."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.sql import exprs

Metrics = dict[str, float | None]

_PROBABILITY_BINS = 10_000


def area_under_curve(df: DataFrame, label_col: str, probability_col: str) -> Metrics:
    """Compute the ROC AUC of `probability_col` against the boolean `label_col`.

    Tied pairs count as 0.5. Probabilities are binned to four decimals to bound the size of the collected histogram.
    """
    histogram_df = df.groupBy(
        *exprs(f"floor({probability_col} * {_PROBABILITY_BINS}) AS step")
    ).agg(*exprs(f"count_if({label_col})", f"count_if(NOT {label_col})"))
    positives = negatives = 0
    concordant_pairs = 0.0
    for _, bin_positives, bin_negatives in sorted(histogram_df.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
    total_pairs = positives * negatives
    return {
        "rows": positives + negatives,
        "auc": concordant_pairs / total_pairs if total_pairs else None,
    }


def rmse_with_baseline(
    df: DataFrame, label_expr: str, prediction_expr: str, baseline: float
) -> Metrics:
    """Compute the RMSE of `prediction_expr` and of a constant `baseline` prediction."""
    metrics_df = df.selectExpr(
        f"count({label_expr}) AS rows",
        f"sqrt(avg(pow({label_expr} - {prediction_expr}, 2))) AS rmse",
        f"sqrt(avg(pow({label_expr} - ({baseline!r}D), 2))) AS constant_rmse",
    )
    return metrics_df.first().asDict()
