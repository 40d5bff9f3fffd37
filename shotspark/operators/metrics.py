"""Confusion matrix and classification report, each computed with a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide

from shotspark.functions.values import safe_divide, sum_where


def _count_confusion_cells(
    df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence[str],
    weight: str | None,
) -> tuple[DataFrame, list[list[Column]]]:
    """Return a one-row DataFrame of counts and its columns, indexed as [actual][predicted]."""
    row_weight = lit(1) if weight is None else col(weight)
    counts_df = df.agg(
        *(
            sum_where(
                row_weight, (col(actual) == y_true) & (col(predicted) == y_pred)
            ).alias(f"_{i}_{j}")
            for i, y_true in enumerate(classes)
            for j, y_pred in enumerate(classes)
        )
    )
    indices = range(len(classes))
    return counts_df, [[col(f"_{i}_{j}") for j in indices] for i in indices]


def confusion_matrix(
    df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Return ``rows`` and ``share`` of the actual class per (``actual``, ``predicted``) pair."""
    counts_df, cells = _count_confusion_cells(df, actual, predicted, classes, weight)
    entries = [
        struct(
            lit(y_true).alias("actual"),
            lit(y_pred).alias("predicted"),
            cell.alias("rows"),
            safe_divide(cell, sum(matrix_row)).alias("share"),
        )
        for y_true, matrix_row in zip(classes, cells, strict=True)
        for y_pred, cell in zip(classes, matrix_row, strict=True)
    ]
    return counts_df.select(inline(array(*entries)))


def accuracy(actual: str, predicted: str, weight: str | None = None) -> Column:
    """Return an aggregate for the fraction of correct predictions, null for empty input."""
    row_weight = lit(1) if weight is None else col(weight)
    return try_divide(
        sum_where(row_weight, col(actual) == col(predicted)), F.sum(row_weight)
    )


def classification_report(
    df: DataFrame,
    actual: str,
    predicted: str,
    classes: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Compute ``precision``, ``recall``, ``f1`` and ``support`` per ``label``, treating 0/0 as 0.

    The result has one row per class, plus ``macro avg``, ``weighted avg`` and ``accuracy``. The
    accuracy is reported in the ``f1`` column.
    """
    counts_df, cells = _count_confusion_cells(df, actual, predicted, classes, weight)
    metrics = ("precision", "recall", "f1")

    def build_row(label: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = (
            value.alias(name) for name, value in zip(metrics, values, strict=True)
        )
        return struct(lit(label).alias("label"), *metric_cols, support.alias("support"))

    def build_class_row(i: int) -> Column:
        tp = cells[i][i]
        support = sum(cells[i])
        num_predicted = sum(row[i] for row in cells)
        ratios = ((tp, num_predicted), (tp, support), (2 * tp, num_predicted + support))
        return build_row(
            classes[i], [safe_divide(*ratio) for ratio in ratios], support
        ).alias(f"_{i}")

    indices = range(len(classes))
    num_correct = sum(cells[i][i] for i in indices).alias("hits")
    class_metrics_df = counts_df.select(*map(build_class_row, indices), num_correct)
    by_class = [col(f"_{i}") for i in indices]
    total = sum(c.support for c in by_class)
    null_metric = lit(None).cast("double")
    macro = [sum(c[m] for c in by_class) / len(classes) for m in metrics]
    weighted = [
        safe_divide(sum(c[m] * c.support for c in by_class), total) for m in metrics
    ]
    summaries = [
        build_row(
            "accuracy",
            [null_metric, null_metric, safe_divide(col("hits"), total)],
            total,
        ),
        build_row("macro avg", macro, total),
        build_row("weighted avg", weighted, total),
    ]
    return class_metrics_df.select(inline(array(*by_class, *summaries)))
