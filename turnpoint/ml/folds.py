"""Walk-forward validation: always train on the past and test on the year that follows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from turnpoint.functions.periods import Period, month_end
from turnpoint.operators.frames import explode_variants

# The first month with enough history for every rolling window and lag in the study.
FIRST_MODEL_MONTH = month_end(2019, 6)


@dataclass(frozen=True)
class Fold:
    """A training period and a subsequent test period."""

    test_year: int
    train: Period
    test: Period

    def __post_init__(self) -> None:
        if not (
            self.train.last and self.test.first and self.train.last < self.test.first
        ):
            raise ValueError(
                f"training ({self.train}) must end before testing ({self.test}) starts"
            )

    @classmethod
    def before(cls, test_year: int, first_month: date = FIRST_MODEL_MONTH) -> Fold:
        """Create a fold that tests on ``test_year`` and trains on the preceding months."""
        return cls(
            test_year,
            Period(first_month, month_end(test_year - 1, 12)),
            Period.of_year(test_year),
        )

    def inner(self) -> Fold:
        """Return a nested fold that holds out the last calendar year of the training period."""
        full_year_fold = Fold.before(self.train.last.year, self.train.first)
        return replace(
            full_year_fold, test=Period(full_year_fold.test.first, self.train.last)
        )

    def role(self) -> str:
        """Return a SQL expression for a row's split in this fold: 'train', 'test' or null."""
        return (
            f"IF({self.train.holds()}, 'train', IF({self.test.holds()}, 'test', NULL))"
        )

    def train_rows(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the training period."""
        return rows.filter(self.train.holds())

    def test_rows(self, rows: DataFrame) -> DataFrame:
        """Filter rows to the test period."""
        return rows.filter(self.test.holds())


# The fold used to compare model families and feature sets.
MAIN_FOLD = Fold.before(2021)


def expanding_folds(test_years: Iterable[int]) -> tuple[Fold, ...]:
    """Create one expanding-window fold per test year, training on all preceding months."""
    return tuple(map(Fold.before, test_years))


ALL_FOLDS = expanding_folds(range(2020, 2024))
# Validation folds for the production model; the last one is published.
PRODUCTION_FOLDS = expanding_folds(range(2021, 2024))


def assign_folds(rows: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per fold that uses it, adding ``test_year`` and ``role``."""
    fold_exprs = (
        {"test_year": str(fold.test_year), "role": fold.role()} for fold in folds
    )
    return explode_variants(rows, rows.columns, fold_exprs).filter("role IS NOT NULL")
