"""Define the target labels for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import KEY
from turnpoint.functions.literals import literal
from turnpoint.operators.frames import project
from turnpoint.plans.labels import Thresholds
from turnpoint.plans.study import Source, Study

__all__ = [
    "transition_scores",
    "modeling_set",
    "transition_labels_approx",
    "outcome_deltas",
    "label_history",
]


def transition_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each ZIP's change in price, supply and bidding from the trailing year to the next."""
    return Study.of(spark, source).transition_scores


def modeling_set(spark: SparkSession, source: Source) -> DataFrame:
    """Add the binary heating label and the direction to each ZIP-month that has all 70 features."""
    return Study.of(spark, source).modeling_set


def transition_labels_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Label the modelling rows using approximate quartiles, saving a pass over a large panel."""
    scored_df = Study.of(spark, source).scored.filter("complete")
    thresholds = Thresholds.estimated(scored_df)
    scores_with_thresholds = project(
        scored_df,
        *KEY,
        "transition_score",
        lower_threshold=f"double({literal(thresholds.lower)})",
        upper_threshold=f"double({literal(thresholds.upper)})",
    )
    return thresholds.label(scores_with_thresholds)


def outcome_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each ZIP-month's signal deltas over the following year from the raw feeds."""
    return Study.of(spark, source).outcome_deltas


def label_history(spark: SparkSession, source: Source) -> DataFrame:
    """Merge the original labels and the later validated outcomes into one label per ZIP-month."""
    return Study.of(spark, source).label_history
