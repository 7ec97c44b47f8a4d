"""Calibrate decision thresholds and probabilities from the scores of all labelled rows."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from turnpoint.llm.words import lengths_to_offsets
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import derive, project, summarize

_SLOPES = np.geomspace(0.1, 1000, 81)


def majority_vote_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id`` by majority vote, dropping ties."""
    votes = project(
        labels, doc_id="bigint(doc_id)", vote=f"int(boolean({column}))"
    ).dropna()
    vote_shares = summarize(votes, ["doc_id"], share="avg(vote)").filter("share <> 0.5")
    return project(vote_shares, "doc_id", label="share > 0.5")


@dataclass(frozen=True)
class ScoreHistogram:
    """Positive and negative row counts per non-empty score bin, in ascending score order."""

    width: float
    lows: np.ndarray
    positives: np.ndarray
    negatives: np.ndarray

    @classmethod
    def count(
        cls, df: DataFrame, score_expr: str, label_expr: str, width: float
    ) -> ScoreHistogram:
        """Build a histogram of all rows. The bin count is bounded by score range / ``width``."""
        binned = derive(df, bin=f"floor({score_expr} / {width}D)")
        counts = summarize(
            binned, ["bin"], hits=f"count_if({label_expr})", total="count(*)"
        )
        bins = sorted(tuple(row.values()) for row in summary_rows(counts))
        bin_indices, positives, totals = np.array(bins, float).reshape(-1, 3).T
        return cls(width, bin_indices * width, positives, totals - positives)

    def threshold(self, false_alarm_cost: float = 1.0) -> float:
        """Return the decision threshold that minimises misclassification cost.

        A false negative costs 1 and a false positive costs ``false_alarm_cost``. The threshold lies
        midway between two non-empty bins. It is infinite if no cutoff beats predicting every row
        as negative, including when there are no rows or no positives.
        """
        false_negatives = lengths_to_offsets(self.positives.astype(np.int64))
        false_positives = self.negatives.sum() - lengths_to_offsets(
            self.negatives.astype(np.int64)
        )
        costs = false_negatives + false_alarm_cost * false_positives
        cutoff_bin = len(costs) - 1 - int(np.argmin(costs[::-1]))
        if cutoff_bin == len(self.lows):
            return math.inf
        lower_bound = (
            self.lows[cutoff_bin - 1] + self.width if cutoff_bin else self.lows[0]
        )
        return float(lower_bound + self.lows[cutoff_bin]) / 2

    def slope(self, threshold: float) -> float:
        """Grid-search the maximum-likelihood slope of a logistic curve centred on ``threshold``."""
        margins = np.outer(_SLOPES, self.lows + self.width / 2 - threshold)
        losses = np.logaddexp(0, -margins) @ self.positives
        losses += np.logaddexp(0, margins) @ self.negatives
        return float(_SLOPES[np.argmin(losses)])
