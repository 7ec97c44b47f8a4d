"""Exact classification metrics that scale to any number of rows and groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from turnpoint.columns import DIRECTIONS, TRANSITIONS
from turnpoint.functions import aggregates
from turnpoint.functions.arithmetic import ratio
from turnpoint.functions.literals import named_struct
from turnpoint.functions.scores import MOST_LIKELY_DIRECTION, predicted_label
from turnpoint.operators.bounded import collect_aggregates
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.operators.ordering import with_range_slices, with_running_totals


def area_under_roc(
    rows: DataFrame, by: Sequence[str], label: str, score: str = "prob_transition"
) -> DataFrame:
    """Compute ``auc`` per group: the probability that a positive scores higher than a negative.

    Ties count as 0.5, and the result is null for single-class groups. Rows are aggregated by score
    and then range-partitioned into slices to spread each group across tasks. A positive outranks
    the lower-scoring negatives in its own slice and all negatives in preceding slices.
    """
    sliced = with_range_slices(
        _count_labels_by_score(rows, by, label, score), [*by, "score"]
    )
    cumulative = derive(
        sliced,
        beaten=f"{_running_sum_expr('negatives', [*by, 'slice'], 'score')} - negatives / 2",
    )
    slices = summarize(
        cumulative,
        [*by, "slice"],
        wins="sum(positives * beaten)",
        positives="double(sum(positives))",
        negatives="double(sum(negatives))",
    )
    return auc_from_slices(slices, by)


def auc_from_slices(slices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``auc`` from each ordered ``slice``'s ``wins``, ``positives`` and ``negatives``."""
    cumulative = derive(
        slices, beaten=f"{_running_sum_expr('negatives', by, 'slice')} - negatives"
    )
    auc = ratio("sum(wins + positives * beaten)", "sum(positives) * sum(negatives)")
    return summarize(cumulative, by, auc=auc)


def roc_curve(rows: DataFrame, label: str, score: str = "prob_transition") -> DataFrame:
    """Compute true and false positive counts and rates at every distinct score threshold."""
    totals = collect_aggregates(
        rows, positives=f"count_if({label} = 1)", negatives=f"count_if({label} = 0)"
    )
    points = with_running_totals(
        _count_labels_by_score(rows, [], label, score),
        [desc("score")],
        true_positives="positives",
        false_positives="negatives",
    )
    return project(
        points,
        "score AS threshold",
        "true_positives",
        "false_positives",
        tpr=ratio("true_positives", f"{totals['positives']}L"),
        fpr=ratio("false_positives", f"{totals['negatives']}L"),
    )


def binary_metrics(
    rows: DataFrame,
    by: Sequence[str],
    label: str,
    score: str = "prob_transition",
    **extra: str,
) -> DataFrame:
    """Compute row count, AUC, metrics at a 0.5 threshold and ``extra`` aggregates per group."""
    metrics = summarize(
        derive(rows, predicted=predicted_label(score)),
        by,
        n_rows="count(*)",
        accuracy=aggregates.accuracy(label, "predicted"),
        precision=aggregates.precision(label, "predicted", 1),
        recall=aggregates.recall(label, "predicted", 1),
        f1_binary=aggregates.f1(label, "predicted", 1),
        f1_macro=aggregates.macro_f1(label, "predicted", (0, 1)),
        **extra,
    )
    return metrics.join(area_under_roc(rows, by, label, score), list(by))


def direction_metrics(rows: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Compute row count, accuracy, F1 for each direction and macro F1 per group."""
    return summarize(
        derive(rows, predicted=MOST_LIKELY_DIRECTION),
        by,
        n_rows="count(*)",
        accuracy=aggregates.accuracy(label, "predicted"),
        **{
            f"f1_{name}": aggregates.f1(label, "predicted", d)
            for d, name in DIRECTIONS.items()
        },
        macro_f1=aggregates.macro_f1(label, "predicted", DIRECTIONS),
    )


def transition_confusion(rows: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Build a confusion matrix with metrics per group, one row per actual ``transition``."""
    predictions = derive(rows, predicted=predicted_label("prob_transition"))
    return _confusion_matrix(predictions, by, label, "transition", TRANSITIONS)


def direction_confusion(rows: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    """Build a confusion matrix with metrics per group, one row per actual ``direction``."""
    predictions = derive(rows, predicted=MOST_LIKELY_DIRECTION)
    return _confusion_matrix(predictions, by, label, "direction", DIRECTIONS)


def _confusion_matrix(
    predictions: DataFrame,
    by: Sequence[str],
    label: str,
    class_col: str,
    classes: Mapping[int, str],
) -> DataFrame:
    def matrix_row_expr(actual: int) -> str:
        prediction_counts = {
            f"pred_{class_name}": f"count_if({label} = {actual} AND predicted = {predicted})"
            for predicted, class_name in classes.items()
        }
        return named_struct(
            **{class_col: str(actual)},
            support=f"count_if({label} = {actual})",
            **prediction_counts,
            precision=aggregates.precision(label, "predicted", actual),
            recall=aggregates.recall(label, "predicted", actual),
            f1=aggregates.f1(label, "predicted", actual),
            macro_f1=aggregates.macro_f1(label, "predicted", classes),
            accuracy=aggregates.accuracy(label, "predicted"),
        )

    valid_rows = predictions.dropna(subset=[label, "predicted"])
    matrix = summarize(
        valid_rows, by, lines=f"array({', '.join(map(matrix_row_expr, classes))})"
    )
    return project(matrix, *by, "inline(lines)")


def _count_labels_by_score(
    rows: DataFrame, by: Sequence[str], label: str, score: str
) -> DataFrame:
    """Count positives and negatives per group and distinct score.

    Nulls are excluded inside the aggregates because a filter would be pushed down below model
    inference, scoring each row twice.
    """
    counts = summarize(
        project(rows, *by, score=score, label=label),
        [*by, "score"],
        positives="count_if(label = 1 AND score IS NOT NULL)",
        negatives="count_if(label = 0 AND score IS NOT NULL)",
    )
    return counts.filter("positives + negatives > 0")


def _running_sum_expr(column: str, partition_by: Sequence[str], order_by: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"sum({column}) OVER ({partition_clause} ORDER BY {order_by})"
