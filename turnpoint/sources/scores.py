"""Published model scores. The input may contain duplicates from repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnpoint.columns import CLUSTER_COLUMNS, DIRECTION_PROBABILITIES
from turnpoint.functions.literals import literal, named_struct
from turnpoint.functions.periods import ALL_MONTHS, Period
from turnpoint.operators.frames import derive, project
from turnpoint.sources.tables import ISSUED_SCORES

SCORE_COLUMNS = (*CLUSTER_COLUMNS, "prob_transition", *DIRECTION_PROBABILITIES)
# Output name under which a retrained model's scores are stored for the dashboard.
PUBLISHED_SCORES = "published_scores"


def model_scores(
    issued_df: DataFrame,
    model: str,
    columns: tuple[str, ...] = SCORE_COLUMNS,
    period: Period = ALL_MONTHS,
) -> DataFrame:
    """Return a model's scores by ``zip`` and ``month`` for a period, dropping exact duplicates."""
    filtered_df = issued_df.filter(
        f"model_name = {literal(model)} AND {period.holds('score_month')}"
    )
    return filtered_df.selectExpr("zip", "score_month AS month", *columns).distinct()


def to_issued_scores(
    scores_df: DataFrame, model: str, features: Sequence[str]
) -> DataFrame:
    """Convert new scores and their ``shap_<feature>`` columns to the issued scores schema."""
    drivers = (
        named_struct(feature=literal(feature), phi=f"shap_{feature}")
        for feature in features
    )
    issued_df = derive(
        scores_df,
        score_month="month",
        model_name=literal(model),
        drivers=f"array({', '.join(drivers)})",
        issued_at="current_timestamp()",
    )
    return project(issued_df, *ISSUED_SCORES.columns)
