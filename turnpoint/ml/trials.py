"""Fit multiple models concurrently and evaluate their held-out predictions together."""

from __future__ import annotations

from collections import ChainMap, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from turnpoint.columns import DIRECTION_PROBABILITIES, DIRECTIONS, KEY, LABELS
from turnpoint.ml.classifiers import Classifier
from turnpoint.ml.families import ModelFamily
from turnpoint.ml.folds import Fold
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import derive, project, union_all
from turnpoint.operators.metrics import binary_metrics, direction_metrics
from turnpoint.session import map_concurrently, run_concurrently
from turnpoint.storage import materialize

TRANSITION, DIRECTION = LABELS

# For each label, maps the predicted probability columns to their classes.
PROBABILITIES = {
    TRANSITION: {"prob_transition": 1},
    DIRECTION: dict(zip(DIRECTION_PROBABILITIES, DIRECTIONS)),
}
_EVALUATORS = {TRANSITION: binary_metrics, DIRECTION: direction_metrics}


@dataclass(frozen=True)
class Trial:
    """A model configuration to fit and evaluate on one fold."""

    family: ModelFamily
    features: tuple[str, ...]
    fold: Fold
    label: str = TRANSITION


@dataclass(frozen=True)
class Result:
    """A trial's model, test predictions and metrics; ``figures`` is empty without test rows."""

    trial: Trial
    model: Classifier
    predictions: DataFrame
    figures: Mapping[str, Any]

    @property
    def n_test(self) -> int:
        """The number of test rows."""
        return self.figures.get("n_rows", 0)

    @property
    def auc(self) -> float | None:
        """The test AUC of a binary trial; None unless the test set contains both classes."""
        return self.figures.get("auc")

    def figure(self, name: str) -> float:
        """Return the named metric (accuracy, precision, recall or F1), or 0 without test rows."""
        return self.figures.get(name, 0.0)


def run_trials(df: DataFrame, trials: Sequence[Trial]) -> list[Result]:
    """Run trials on labelled data and return the results in order; ``df`` should be cheap to scan."""

    def predict(trial: Trial, model: Classifier) -> tuple[Classifier, DataFrame]:
        scored_df = model.predict(
            trial.fold.test_rows(df), **PROBABILITIES[trial.label]
        )
        return model, materialize(
            project(scored_df, *KEY, *LABELS, *PROBABILITIES[trial.label])
        )

    def run_trial_group(
        indices: Sequence[int],
    ) -> dict[int, tuple[Classifier, DataFrame]]:
        group = [trials[idx] for idx in indices]
        model_specs = [(trial.features, trial.label) for trial in group]
        models = group[0].family.fit_all(group[0].fold.train_rows(df), model_specs)
        predict_jobs = (
            partial(predict, trial, model) for trial, model in zip(group, models)
        )
        return dict(zip(indices, run_concurrently(spark, *predict_jobs)))

    spark = df.sparkSession
    trial_groups = defaultdict(list)
    for idx, trial in enumerate(trials):
        trial_groups[trial.family, trial.fold].append(idx)
    fitted_by_index = ChainMap(
        *map_concurrently(spark, run_trial_group, trial_groups.values())
    )
    fitted = [fitted_by_index[idx] for idx in range(len(trials))]
    metrics = {}
    for label in {trial.label for trial in trials}:
        all_predictions_df = union_all(
            derive(predictions_df, trial=str(idx))
            for idx, (_, predictions_df) in enumerate(fitted)
            if trials[idx].label == label
        )
        metric_rows = summary_rows(
            _EVALUATORS[label](all_predictions_df, ["trial"], label)
        )
        metrics |= {row.pop("trial"): row for row in metric_rows}
    return [
        Result(trial, *fitted[idx], metrics.get(idx, {}))
        for idx, trial in enumerate(trials)
    ]


def select_best_result(results: Sequence[Result], metric: str = "auc") -> Result:
    """Return the result with the highest metric (missing is lowest), breaking ties by family name."""
    return min(
        results,
        key=lambda r: (-metric_sort_key(r.figures.get(metric)), r.trial.family.name),
    )


def metric_sort_key(value: float | None) -> float:
    """Return a sort key that ranks a missing metric lowest."""
    return float("-inf") if value is None else value


def gain(value: float | None, baseline: float | None) -> float | None:
    """Return a metric value minus its baseline, or None if either is missing."""
    return None if value is None or baseline is None else value - baseline
