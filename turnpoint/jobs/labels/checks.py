"""Sanity-check the labels before model training."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from turnpoint.columns import DIRECTIONS
from turnpoint.functions.aggregates import share
from turnpoint.functions.arithmetic import percent
from turnpoint.functions.literals import literal
from turnpoint.ml.folds import ALL_FOLDS, Fold, assign_folds
from turnpoint.operators.bounded import collect_aggregates, summary_rows
from turnpoint.operators.correlation import correlate
from turnpoint.operators.frames import project, stack, summarize
from turnpoint.operators.ordering import with_row_number
from turnpoint.operators.profiling import clipped_histogram
from turnpoint.operators.quantiles import column_quantiles
from turnpoint.plans.labels import DELTAS, DIRECTION_COUNTS, FORWARD_MEANS, Z_SCORES
from turnpoint.plans.study import Source, Study
from turnpoint.storage import Store, materialize

__all__ = [
    "transition_score_histogram",
    "label_threshold_sweep",
    "label_balance",
    "label_share_by_month",
    "label_signal_means",
    "label_signal_histograms",
    "zip_transition_rates",
    "zip_rate_histograms",
    "score_component_correlations",
]

MAX_REPORTED_ZIPS = 15


def transition_score_histogram(
    spark: SparkSession, source: Source, *, bins: int = 80
) -> DataFrame:
    """Compute an unclipped histogram of the transition scores that the labels are derived from."""
    values = stack(Study.of(spark, source).transition_scores, [], ["transition_score"])
    return clipped_histogram(values, ["feature"], bins, tail=0.0).drop("feature")


def label_threshold_sweep(
    spark: SparkSession, source: Source, *, steps: int = 50
) -> DataFrame:
    """Compute the share labelled as heating at thresholds from the 50th to the 95th percentile."""
    scores = Study.of(spark, source).transition_scores
    p50, p95 = column_quantiles(scores, "transition_score", 0.50, 0.95)
    thresholds = [] if p50 is None else np.linspace(p50, p95, steps).tolist()
    count_exprs = ", ".join(
        f"count_if(transition_score >= {literal(t)})" for t in thresholds
    )
    counts = summarize(
        scores,
        [],
        n_rows="count(*)",
        reached=f"cast(array({count_exprs}) AS ARRAY<BIGINT>)",
    )
    return project(
        counts.selectExpr("n_rows", "posexplode(reached) AS (step, n_up)"),
        "step",
        threshold=f"double({literal(thresholds)}[step])",
        n_up="n_up",
        up_pct=percent("n_up", "n_rows"),
    )


def label_balance(
    spark: SparkSession, source: Source, *, folds: Sequence[Fold] = ALL_FOLDS
) -> DataFrame:
    """Compare the class balance of each fold's training and test sets, as it drifts over time."""
    return summarize(
        assign_folds(Study.of(spark, source).modeling_labels, folds),
        ["test_year", "role"],
        n_rows="count(*)",
        n_zips="count(DISTINCT zip)",
        **DIRECTION_COUNTS,
        positive_rate="avg(transition_next_12m)",
    )


def label_share_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count cooling, stable and heating ZIPs per month to show the label distribution over time."""
    return summarize(
        Study.of(spark, source).labelled,
        ["month"],
        n_zips="count(*)",
        **DIRECTION_COUNTS,
        pct_transitioning=percent("sum(transition_next_12m)", "count(*)"),
    )


def label_signal_means(spark: SparkSession, source: Source) -> DataFrame:
    """Average the label-defining signals per direction to check that the classes differ."""
    return summarize(
        Study.of(spark, source).labelled,
        ["transition_direction"],
        n_rows="count(*)",
        share="count(*) / sum(count(*)) OVER ()",
        **{signal: f"avg({signal})" for signal in FORWARD_MEANS + DELTAS},
    )


def label_signal_histograms(
    spark: SparkSession, source: Source, *, bins: int = 50, tail: float = 0.02
) -> DataFrame:
    """Compute a histogram of each signal's delta per direction to show class overlap."""
    deltas = stack(
        Study.of(spark, source).labelled, ["transition_direction"], DELTAS, "signal"
    )
    return clipped_histogram(deltas, ["signal", "transition_direction"], bins, tail)


def zip_transition_rates(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Rank the ZIPs by their heating and cooling rates, and report the extremes."""
    rates = _direction_rates(Study.of(spark, source))
    report = {}
    for direction in ("up", "down"):
        rate_col = f"{direction}_rate"
        rank_col = f"{direction}_position"
        rates = with_row_number(rates, [desc(rate_col), "zip"], rank_col)
        top_zips = rates.filter(f"{rank_col} <= {MAX_REPORTED_ZIPS}").orderBy(rank_col)
        report[direction] = {
            **collect_aggregates(
                rates,
                never=f"count_if({rate_col} = 0)",
                always=f"count_if({rate_col} = 1)",
            ),
            "leaders": summary_rows(top_zips.select("zip", rate_col)),
        }
    Store(spark, output_dir).report("transition_rate_extremes", report)
    return rates


def zip_rate_histograms(
    spark: SparkSession, source: Source, *, bins: int = 40
) -> DataFrame:
    """Bin ZIPs by heating and cooling rate to show if transitions concentrate in a few ZIPs."""
    rates = stack(
        _direction_rates(Study.of(spark, source)), [], ["up_rate", "down_rate"], "rate"
    )
    return clipped_histogram(rates, ["rate"], bins, tail=0.0)


def score_component_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate the transition score and its three components to check that none dominates."""
    pairs = list(
        combinations_with_replacement(sorted(("transition_score", *Z_SCORES)), 2)
    )
    return correlate(Study.of(spark, source).transition_scores, pairs).selectExpr(
        "first AS component_1", "second AS component_2", "correlation", "covariance"
    )


def _direction_rates(study: Study) -> DataFrame:
    aggs = {
        f"{DIRECTIONS[d]}_rate": share(f"transition_direction = {d}")
        for d in (1, 0, -1)
    }
    return materialize(
        summarize(study.labelled, ["zip"], total_months="count(*)", **aggs)
    )
