"""Distributed training of three model families behind a common interface."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from turnpoint.columns import KEY
from turnpoint.errors import DataError
from turnpoint.functions.literals import literal, without_codegen
from turnpoint.ml.boosting import CUT_ROWS, Target, bin_cuts, grow_trees
from turnpoint.ml.classifiers import (
    Classifier,
    ConstantClassifier,
    EnsembleClassifier,
    LinearClassifier,
    feature_array,
)
from turnpoint.ml.components import fit_rotation
from turnpoint.ml.ensembles import boosted_model, joined_forest
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import project, summarize
from turnpoint.operators.scaling import WINSOR_TAIL, Scale, apply_scales, fit_scales
from turnpoint.session import map_concurrently, task_count
from turnpoint.storage import checkpoint, materialize

SEED = 42
# A fit can make thousands of passes; with fewer rows per task, startup overhead dominates.
MIN_TASK_ROWS = 15_000
# A forest makes few passes but processes each row for every tree, so its tasks are smaller.
_FOREST_TASK_ROWS = 2_500
# Minimum ratio of a subforest's shard size to the bootstrap sample size of one tree.
_SUBFOREST_DRAWS = 6
# Cells (rows x features x classes) per task needed to amortize task startup in a boosting pass.
_BOOSTING_TASK_CELLS = 8_000_000
# A pass's aggregates count as small up to this fraction of those cells, which is half a megabyte.
_SMALL_AGGREGATE_FRACTION = 0.004

# Principal components below this variance ratio are rounding noise from collinear features.
_MIN_VARIANCE_RATIO = 1e-13

# A model's feature columns and label column.
TrainingSpec = tuple[Sequence[str], str]


@dataclass(frozen=True)
class TrainingSet:
    """ZIP-month training rows without nulls, and the row count of each class."""

    rows: DataFrame
    features: tuple[str, ...]
    label: str
    class_sizes: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str], label: str) -> TrainingSet:
        """Build a training set by counting rows per class. Raise `DataError` on empty input."""
        counts = summary_rows(summarize(rows, [label], n="count(*)"))
        if not counts:
            raise DataError(f"there are no rows to learn {label} from")
        return cls(
            rows, tuple(features), label, {row[label]: row["n"] for row in counts}
        )

    @property
    def classes(self) -> tuple[int, ...]:
        """The distinct label values, in ascending order."""
        return tuple(sorted(self.class_sizes))

    @property
    def size(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    def class_weights(self, balanced: bool) -> tuple[float, ...]:
        """Return the sample weight per class. If ``balanced``, classes have equal total weight."""
        mean_size = self.size / len(self.classes)
        return tuple(
            mean_size / self.class_sizes[label] if balanced else 1.0
            for label in self.classes
        )

    def sampled(self, max_rows: int, seed: int) -> TrainingSet:
        """Downsample by key hash to an approximate maximum of ``max_rows`` rows."""
        n_sampled = min(max_rows, self.size)
        rows = self.rows.filter(
            f"pmod(xxhash64({seed}, {', '.join(KEY)}), {self.size}) < {n_sampled}"
        )
        sizes = {
            label: math.ceil(n * n_sampled / self.size)
            for label, n in self.class_sizes.items()
        }
        return replace(self, rows=rows, class_sizes=sizes)

    def dealt(self, n_partitions: int, *kept: str) -> DataFrame:
        """Return each row's ``inputs`` and class index (``place``), partitioned and sorted by key.

        A deterministic layout keeps seeded sampling reproducible, even after executor loss.
        """
        return (
            self._placed(*kept)
            .repartition(n_partitions, *KEY)
            .sortWithinPartitions(*KEY)
        )

    def examples(self, balanced: bool = False, min_tasks: int = 1) -> DataFrame:
        """Return checkpointed ``features``, ``label`` and ``weight`` columns for MLlib training."""
        tasks = max(
            min_tasks, task_count(self.rows.sparkSession, self.size, MIN_TASK_ROWS)
        )
        return checkpoint(self._as_examples(self.dealt(tasks), balanced))

    def shared_out(self, count: int) -> DataFrame:
        """Split the rows into ``count`` numbered shards by key hash and materialize them."""
        shard_expr = f"int(pmod(xxhash64('share', {', '.join(KEY)}), {count}))"
        rows = project(self.rows, *KEY, *self.features, self.label, share=shard_expr)
        partitioned = rows.repartition(count, "share").sortWithinPartitions(
            "share", *KEY
        )
        return materialize(partitioned, "share")

    def share(
        self, shards: DataFrame, shard_id: int, balanced: bool = False
    ) -> DataFrame:
        """Return one shard's `examples` in a single partition, pruning unused feature columns."""
        indexed = (
            replace(self, rows=shards.filter(f"share = {shard_id}"))
            ._placed()
            .coalesce(1)
        )
        # A shard may be missing a rare class, so give MLlib the class count explicitly.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.classes)}}
        return self._as_examples(indexed, balanced).withMetadata(
            "label", label_metadata
        )

    def _placed(self, *kept: str) -> DataFrame:
        position = f"array_position({literal(self.classes)}, {self.label})"
        class_index = expr(f"int({position} - {without_codegen('1')}) AS place")
        return self.rows.select(
            *KEY, *kept, feature_array(self.features).alias("inputs"), class_index
        )

    def _as_examples(self, indexed: DataFrame, balanced: bool) -> DataFrame:
        return indexed.select(
            array_to_vector("inputs").alias("features"),
            expr("double(place) AS label"),
            expr(f"{literal(self.class_weights(balanced))}[place] AS weight"),
        )


class ModelFamily(ABC):
    """A model type and its hyperparameters."""

    name: ClassVar[str]

    def fit(self, rows: DataFrame, features: Sequence[str], label: str) -> Classifier:
        """Fit a classifier on ZIP-month rows without nulls. The input is scanned several times."""
        train = TrainingSet.of(rows, features, label)
        return _fit_constant_classifier(train) or self._fit(train)

    def fit_all(
        self, rows: DataFrame, specs: Sequence[TrainingSpec]
    ) -> list[Classifier]:
        """Fit one model per training spec on the same rows, running shared preprocessing once."""
        family = self.prepared(rows, _ordered_union(features for features, _ in specs))
        return map_concurrently(
            rows.sparkSession, lambda spec: family.fit(rows, *spec), specs
        )

    def prepared(self, rows: DataFrame, features: Sequence[str]) -> ModelFamily:
        """Return the family with state precomputed for fitting any feature subset on these rows."""
        return self

    @abstractmethod
    def _fit(self, train: TrainingSet) -> Classifier:
        """Fit on a training set with at least two classes."""


@dataclass(frozen=True)
class Logistic(ModelFamily):
    """Logistic regression that minimizes total log loss plus half the weights' squared L2 norm.

    The features are so correlated that MLlib needs hundreds of passes to converge. Fitting on their
    principal components is faster, and both the loss and the penalty are rotation-invariant.
    """

    name: ClassVar[str] = "logistic"
    balanced: bool = True
    winsorized: bool = False

    def prepared(self, rows: DataFrame, features: Sequence[str]) -> ModelFamily:
        return _ScaledLogistic(
            self.balanced, self.winsorized, self._scales(rows, features)
        )

    def _scales(self, rows: DataFrame, features: Sequence[str]) -> dict[str, Scale]:
        return fit_scales(rows, features, tail=WINSOR_TAIL if self.winsorized else None)

    def _fit(self, train: TrainingSet) -> Classifier:
        scales = self._scales(train.rows, train.features)
        scaled = replace(train, rows=apply_scales(train.rows, scales))
        examples, axes = _with_principal_components(
            scaled.examples(balanced=self.balanced), len(train.features)
        )
        # MLlib divides the loss by the total weight (the row count), so scale the penalty to match.
        model = LogisticRegression(
            featuresCol="components",
            weightCol="weight",
            regParam=1 / train.size,
            standardization=False,
            maxIter=1000,
            tol=1e-8,
        ).fit(examples)

        coefficients = (model.coefficientMatrix.toArray() @ axes.T).tolist()
        intercepts = model.interceptVector.toArray().tolist()
        if len(train.classes) == 2:
            coefficients.insert(0, [0.0] * len(train.features))
            intercepts.insert(0, 0.0)
        return LinearClassifier(
            train.features, train.classes, train.size, scales, coefficients, intercepts
        )


@dataclass(frozen=True)
class _ScaledLogistic(Logistic):
    """Logistic regression with precomputed feature scales."""

    scales: Mapping[str, Scale] = field(default_factory=dict)

    def _scales(self, rows: DataFrame, features: Sequence[str]) -> dict[str, Scale]:
        return {feature: self.scales[feature] for feature in features}


@dataclass(frozen=True)
class Forest(ModelFamily):
    """A random forest. The depth limit bounds the model size regardless of data volume.

    Each tree uses a bootstrap sample of about ``tree_rows`` rows, capped at the training set size,
    so the whole forest needs a sample of at most ``trees * tree_rows`` rows.

    MLlib visits every row for every tree, sampled or not. A large sample is therefore split into
    random shards, each of which trains a subforest with the same bootstrap sample size per tree.
    """

    name: ClassVar[str] = "forest"
    trees: int = 300
    depth: int = 12
    min_leaf_rows: int = 1
    balanced: bool = True
    seed: int = SEED
    tree_rows: int = 5_000
    bins: int = 16

    def fitter(
        self, rows: DataFrame, candidate_features: Sequence[str], label: str
    ) -> Callable[[Sequence[str]], Classifier]:
        """Return a function that fits any subset of the candidate features, sharding only once."""
        train = TrainingSet.of(rows, candidate_features, label)
        if len(train.classes) == 1:
            return lambda features: _fit_constant_classifier(
                replace(train, features=tuple(features))
            )
        return self._fitter(train)

    def _fit(self, train: TrainingSet) -> Classifier:
        return self._fitter(train)(train.features)

    def _fitter(self, train: TrainingSet) -> Callable[[Sequence[str]], Classifier]:
        sample = train.sampled(self.trees * self.tree_rows, self.seed)
        spark = train.rows.sparkSession
        n_shards = max(
            1, min(self.trees, sample.size // (_SUBFOREST_DRAWS * self.tree_rows))
        )
        shards = sample.shared_out(n_shards) if n_shards > 1 else None

        def fit_subforest(
            subset: TrainingSet, shard_id: int
        ) -> RandomForestClassificationModel:
            if n_shards > 1:
                examples = subset.share(shards, shard_id, self.balanced)
            else:
                min_tasks = math.ceil(
                    min(sample.size, self.tree_rows) / _FOREST_TASK_ROWS
                )
                examples = subset.examples(self.balanced, min_tasks)
            trees = len(range(shard_id, self.trees, n_shards))
            return self._estimator(
                trees, sample.size / n_shards, self.seed + shard_id
            ).fit(examples)

        def fit(features: Sequence[str]) -> Classifier:
            subset = replace(sample, features=tuple(features))
            model = joined_forest(
                spark,
                map_concurrently(
                    spark, partial(fit_subforest, subset), range(n_shards)
                ),
            )
            return EnsembleClassifier(
                subset.features, train.classes, train.size, (model,)
            )

        return fit

    def _estimator(
        self, trees: int, n_rows: float, seed: int
    ) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            featureSubsetStrategy="sqrt",
            subsamplingRate=min(1.0, self.tree_rows / n_rows),
            weightCol="weight",
            cacheNodeIds=True,
            checkpointInterval=-1,
            seed=seed,
        )


@dataclass(frozen=True)
class Boosting(ModelFamily):
    """Gradient-boosted trees, using one-vs-rest for more than two classes.

    Training runs many short passes, and two settings reduce their latency without changing the
    trees. ``core_share`` limits each fit to a fraction of the cluster so that concurrent fits do
    not queue behind each other. ``collect_small_sums`` skips the second stage of most passes at
    the cost of up to a megabyte of task results per round, which suits jobs with few fits.
    """

    name: ClassVar[str] = "boosting"
    trees: int = 300
    learning_rate: float = 0.05
    depth: int = 4
    subsample: float = 0.8
    min_leaf_rows: int = 20
    seed: int = SEED
    core_share: float = 1.0
    collect_small_sums: bool = False

    def fit_all(
        self, rows: DataFrame, specs: Sequence[TrainingSpec]
    ) -> list[Classifier]:
        """Fit all models in shared passes, producing the same trees as separate fits."""
        train_sets = map_concurrently(
            rows.sparkSession, lambda spec: TrainingSet.of(rows, *spec), specs
        )
        trainable = [train for train in train_sets if len(train.classes) > 1]
        fitted = iter(self._fit_together(trainable) if trainable else ())
        return [_fit_constant_classifier(train) or next(fitted) for train in train_sets]

    def _fit(self, train: TrainingSet) -> Classifier:
        return self._fit_together([train])[0]

    def _fit_together(self, train_sets: Sequence[TrainingSet]) -> list[Classifier]:
        combined = replace(
            train_sets[0],
            features=_ordered_union(train.features for train in train_sets),
        )
        labels = tuple(dict.fromkeys(train.label for train in train_sets))
        conditions = _class_conditions(combined.rows, labels)

        def build_targets(train: TrainingSet) -> list[Target]:
            feature_indices = tuple(map(combined.features.index, train.features))
            positive_classes = (
                train.classes if len(train.classes) > 2 else train.classes[1:]
            )
            return [
                Target(conditions[train.label, value], feature_indices)
                for value in positive_classes
            ]

        models = self._grown(
            combined, labels, _ordered_union(map(build_targets, train_sets))
        )
        return [
            EnsembleClassifier(
                t.features, t.classes, t.size, tuple(map(models.get, build_targets(t)))
            )
            for t in train_sets
        ]

    def _grown(
        self, train: TrainingSet, labels: Sequence[str], targets: Sequence[Target]
    ) -> dict[Target, GBTClassificationModel]:
        spark = train.rows.sparkSession
        weights = [1.0, *[self.learning_rate] * (self.trees - 1)]
        cuts = bin_cuts(train.sampled(CUT_ROWS, self.seed).dealt(1))
        rows_per_task = math.ceil(
            _BOOSTING_TASK_CELLS / sum(len(target.places) for target in targets)
        )
        tasks = _round_to_full_waves(
            spark, task_count(spark, train.size, rows_per_task)
        )
        max_collected_cells = round(_SMALL_AGGREGATE_FRACTION * _BOOSTING_TASK_CELLS)
        fitted_trees = grow_trees(
            train.dealt(task_count(spark, train.size, MIN_TASK_ROWS), *labels),
            cuts,
            targets,
            weights,
            depth=self.depth,
            subsample=self.subsample,
            min_leaf_rows=self.min_leaf_rows,
            seed=self.seed,
            tasks=_cap_tasks_by_core_share(spark, tasks, self.core_share),
            collected_cells=max_collected_cells if self.collect_small_sums else 0,
        )

        def build_model(target_index: int) -> GBTClassificationModel:
            target_cuts = [
                cuts[feature_index] for feature_index in targets[target_index].places
            ]
            return boosted_model(
                spark, fitted_trees[target_index], weights, target_cuts, self.depth
            )

        return dict(
            zip(targets, map_concurrently(spark, build_model, range(len(targets))))
        )


def _fit_constant_classifier(train: TrainingSet) -> Classifier | None:
    """Return a constant classifier if the training set has a single class, otherwise None."""
    if len(train.classes) > 1:
        return None
    return ConstantClassifier(train.features, train.classes, train.size)


def _class_conditions(
    rows: DataFrame, labels: Sequence[str]
) -> dict[tuple[str, int], str]:
    """Map each (label, class) to a SQL predicate. Classes that cover the same rows share one."""
    combinations = summary_rows(rows.select(*labels).distinct())
    conditions, conditions_by_mask = {}, {}
    for label in labels:
        for value in {row[label] for row in combinations}:
            mask = tuple(row[label] == value for row in combinations)
            conditions[label, value] = conditions_by_mask.setdefault(
                mask, f"{label} = {literal(value)}"
            )
    return conditions


def _ordered_union(groups: Iterable[Iterable]) -> tuple:
    """Flatten and deduplicate the groups, preserving first-seen order."""
    return tuple(dict.fromkeys(member for group in groups for member in group))


def _round_to_full_waves(spark: SparkSession, tasks: int) -> int:
    """Round the task count down to full waves, if any, so a final wave leaves no cores idle."""
    cores = spark.sparkContext.defaultParallelism
    return tasks // cores * cores or tasks


def _cap_tasks_by_core_share(spark: SparkSession, tasks: int, share: float) -> int:
    """Reduce the task count if a wave would use more than the given share of the cores."""
    slots = max(tasks, spark.sparkContext.defaultParallelism)
    return max(1, min(tasks, round(slots * share)))


def _with_principal_components(
    examples: DataFrame, n_features: int
) -> tuple[DataFrame, np.ndarray]:
    """Add the principal ``components`` with non-negligible variance, and also return their axes."""
    pca = fit_rotation(examples, n_features)
    n_components = max(
        1, int((pca.explainedVariance.toArray() > _MIN_VARIANCE_RATIO).sum())
    )
    slicer = VectorSlicer(
        inputCol="rotated", outputCol="components", indices=range(n_components)
    )
    return slicer.transform(pca.transform(examples)), pca.pc.toArray()[:, :n_components]
