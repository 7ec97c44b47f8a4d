"""Fitted single-label classifiers: scoring, feature importances and persistence."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from turnpoint.functions.arithmetic import weighted_sum
from turnpoint.functions.literals import literal, without_codegen
from turnpoint.operators.frames import derive, project
from turnpoint.operators.scaling import Scale
from turnpoint.storage.files import Folder

_METADATA_FILE = "classifier.json"


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return expr(f"array({', '.join(f'double({feature})' for feature in features)})")


@dataclass(frozen=True)
class Classifier(ABC):
    """A model fitted on ``n_train`` rows; ``classes`` holds the label values seen in training."""

    features: tuple[str, ...]
    classes: tuple[int, ...]
    n_train: int

    def predict(self, rows: DataFrame, **classes: int) -> DataFrame:
        """Add a probability column per ``name=class`` argument; unseen classes get 0."""
        assembled = rows.withColumn("inputs", feature_array(self.features))
        return self.predict_inputs(assembled, **classes).drop("inputs")

    def predict_inputs(self, rows: DataFrame, **classes: int) -> DataFrame:
        """Like `predict`, for rows whose features are already assembled in an ``inputs`` array."""
        total = " + ".join(f"odds[{i}]" for i in range(len(self.classes)))
        probabilities = {
            label: f"odds[{i}] / ({total})" for i, label in enumerate(self.classes)
        }
        output_exprs = {
            name: probabilities.get(label, "0D") for name, label in classes.items()
        }
        return project(self._with_odds(rows), *rows.columns, **output_exprs)

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances from impurity decrease or absolute coefficients."""
        weights = self._feature_weights()
        if not weights.any():
            weights = np.ones(len(self.features))
        return dict(zip(self.features, (weights / weights.sum()).tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new folder."""
        metadata = {
            "kind": type(self).__name__,
            "features": self.features,
            "classes": self.classes,
            "n_train": self.n_train,
            **self._save_parts(spark, f"{path}/parts"),
        }
        Folder(spark, path).create_text(_METADATA_FILE, json.dumps(metadata))

    @staticmethod
    def load(spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by `save`."""
        metadata = json.loads(Folder(spark, path).read_text(_METADATA_FILE))
        subclass = {cls.__name__: cls for cls in Classifier.__subclasses__()}[
            metadata["kind"]
        ]
        parts = subclass._load_parts(spark, f"{path}/parts", metadata)
        return subclass(
            tuple(metadata["features"]),
            tuple(metadata["classes"]),
            metadata["n_train"],
            *parts,
        )

    @abstractmethod
    def _with_odds(self, rows: DataFrame) -> DataFrame:
        """Add ``odds``, an array of unnormalized class probabilities computed from ``inputs``."""

    @abstractmethod
    def _feature_weights(self) -> np.ndarray:
        """Return unnormalized feature importances."""

    def _save_parts(self, spark: SparkSession, path: str) -> dict[str, Any]:
        """Write the model's large fields to ``path`` and return the small ones as metadata."""
        return {}

    @staticmethod
    def _load_parts(
        spark: SparkSession, path: str, metadata: Mapping[str, Any]
    ) -> tuple:
        """Load the values of the subclass-specific fields."""
        return ()


@dataclass(frozen=True)
class ConstantClassifier(Classifier):
    """A classifier that always predicts the only class in its training data."""

    def _with_odds(self, rows: DataFrame) -> DataFrame:
        return derive(rows, odds="array(1D)")

    def _feature_weights(self) -> np.ndarray:
        return np.zeros(len(self.features))


@dataclass(frozen=True)
class LinearClassifier(Classifier):
    """A classifier whose per-class log-odds are linear in the scaled features."""

    scales: Mapping[str, Scale]
    coefficients: Sequence[Sequence[float]]
    intercepts: Sequence[float]

    def log_odds_terms(self) -> tuple[float, dict[str, str]]:
        """Return the log-odds intercept and per-feature terms for a binary model's second class."""
        (neg_coefs, pos_coefs), (neg_intercept, pos_intercept) = (
            self.coefficients,
            self.intercepts,
        )
        terms = {
            name: f"{literal(pos_coef - neg_coef)} * {self.scales[name].scaled(f'double({name})')}"
            for name, neg_coef, pos_coef in zip(self.features, neg_coefs, pos_coefs)
        }
        return pos_intercept - neg_intercept, terms

    def _with_odds(self, rows: DataFrame) -> DataFrame:
        inputs = [
            self.scales[name].scaled(f"inputs[{i}]")
            for i, name in enumerate(self.features)
        ]
        margins = ", ".join(
            f"{without_codegen(literal(intercept))} + {weighted_sum(inputs, weights)}"
            for intercept, weights in zip(self.intercepts, self.coefficients)
        )
        odds = (
            f"exp(margins[{i}] - array_max(margins))" for i in range(len(self.classes))
        )
        scored = derive(rows, margins=f"array({margins})")
        return derive(scored, odds=f"array({', '.join(odds)})")

    def _feature_weights(self) -> np.ndarray:
        return np.abs(self.coefficients).sum(axis=0)

    def _save_parts(self, spark: SparkSession, path: str) -> dict[str, Any]:
        return asdict(self)

    @staticmethod
    def _load_parts(
        spark: SparkSession, path: str, metadata: Mapping[str, Any]
    ) -> tuple:
        scales = {
            feature: Scale(**scale) for feature, scale in metadata["scales"].items()
        }
        return scales, metadata["coefficients"], metadata["intercepts"]


@dataclass(frozen=True)
class EnsembleClassifier(Classifier):
    """MLlib tree ensembles: a single model for all classes, or a one-vs-rest model per class."""

    models: tuple[GBTClassificationModel | RandomForestClassificationModel, ...]

    def _with_odds(self, rows: DataFrame) -> DataFrame:
        scored = rows.withColumn("features", array_to_vector("inputs"))
        prob_columns = [f"chances_{i}" for i in range(len(self.models))]
        for name, model in zip(prob_columns, self.models):
            scored = model.transform(scored).withColumn(
                name, vector_to_array("probability")
            )
            scored = scored.drop("probability", "rawPrediction", "prediction")
        one_vs_rest_expr = f"array({', '.join(f'{name}[1]' for name in prob_columns)})"
        return derive(
            scored, odds=one_vs_rest_expr if len(prob_columns) > 1 else prob_columns[0]
        )

    def _feature_weights(self) -> np.ndarray:
        return sum(model.featureImportances.toArray() for model in self.models)

    def _save_parts(self, spark: SparkSession, path: str) -> dict[str, Any]:
        PipelineModel(list(self.models)).write().session(spark).save(path)
        return {}

    @staticmethod
    def _load_parts(
        spark: SparkSession, path: str, metadata: Mapping[str, Any]
    ) -> tuple:
        return (tuple(PipelineModel.read().session(spark).load(path).stages),)
