"""Profile each ZIP's history, cluster similar ZIPs, and join the cluster labels to other tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnpoint.columns import CLUSTER_COLUMNS, exclude_columns
from turnpoint.functions import series
from turnpoint.functions.arithmetic import all_not_null
from turnpoint.functions.literals import literal, quoted
from turnpoint.functions.periods import Period
from turnpoint.ml.kmeans import Clustering, run_kmeans, select_best_clustering
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import derive, project, summarize
from turnpoint.operators.joins import lookup_join
from turnpoint.operators.scaling import fit_scales
from turnpoint.plans.features import ANNUAL_FEATURES
from turnpoint.plans.production import PRODUCTION_FEATURES
from turnpoint.storage import materialize

SEGMENTS = 5
SEGMENT_STARTS = 50
NO_SEGMENT = {"cluster_id": -1, "cluster_name": "unknown"}
PROFILE_MONTHS = Period.parse("2019-06:2024-12")

# Table names for the current cluster labels and for the modelling set joined with them.
LABEL_TABLE = "zip_labels"
CLUSTERED_SET = "clustered_modeling_set"


@dataclass(frozen=True)
class Profile:
    """The features whose long-run means and trend slopes describe a ZIP."""

    means: tuple[str, ...]
    slopes: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns of `matrix`, in feature vector order."""
        return (
            *(f"{c}_mean" for c in self.means),
            *(f"{c}_slope" for c in self.slopes),
        )

    def matrix(self, df: DataFrame) -> DataFrame:
        """Aggregate each ZIP's null-free months into one row; a single month gives null slopes."""
        complete_df = df.filter(all_not_null(dict.fromkeys(self.means + self.slopes)))
        agg_exprs = [f"avg({c})" for c in self.means] + [
            f"regr_slope({c}, step)" for c in self.slopes
        ]
        indexed_df = derive(complete_df, step=series.row_index())
        return summarize(
            indexed_df,
            ["zip"],
            n_months="count(*)",
            **dict(zip(self.columns, agg_exprs)),
        )

    def points(self, df: DataFrame) -> DataFrame:
        """Materialize `matrix` and add each ZIP's standardised feature vector as ``point``.

        Scales are fitted on the ``complete`` ZIPs. Missing values in the others are mean-imputed,
        so those ZIPs can be assigned to a cluster without affecting the fit.
        """
        matrix_df = derive(
            materialize(self.matrix(df)), complete=all_not_null(self.columns)
        )
        scales = fit_scales(matrix_df.filter("complete"), self.columns)
        z_score_exprs = (
            f"coalesce({scales[column].scaled(column)}, 0D)" for column in self.columns
        )
        return derive(matrix_df, point=f"array({', '.join(z_score_exprs)})")

    def cluster_means(self, clustered_df: DataFrame) -> list[dict[str, float]]:
        """Return each cluster's size and column means, on the original scale."""
        mean_exprs = {column: f"avg({column})" for column in self.columns}
        summary_df = summarize(
            clustered_df, ["cluster_id"], n_zips="count(*)", **mean_exprs
        )
        return summary_rows(summary_df.orderBy("cluster_id"))


ARCHETYPE_PROFILE = Profile(
    means=(
        "home_value_index",
        "home_value_yoy_pct",
        "home_value_mom_12m_avg",
        "home_value_accel",
        "pct_sold_above_list",
        "avg_sale_to_list_ratio",
        "pct_off_market_in_2wks",
        "median_days_on_market",
        "inventory",
        "inventory_mom_pct",
        "inventory_accel",
        "price_to_income_ratio",
        "median_household_income",
        "owner_occupancy_rate",
        "home_value_vs_baseline",
        "sale_price_vs_baseline",
    ),
    slopes=(
        "home_value_yoy_pct",
        "home_value_accel",
        "pct_sold_above_list",
        "inventory_mom_pct",
        "home_value_vs_baseline",
        "sale_price_vs_baseline",
    ),
)
MARKET_PROFILE = Profile(
    exclude_columns(ARCHETYPE_PROFILE.means, ANNUAL_FEATURES), ARCHETYPE_PROFILE.slopes
)
PRODUCTION_PROFILE = Profile(PRODUCTION_FEATURES)


@dataclass(frozen=True)
class Segmentation:
    """A ZIP clustering scheme. Clusters are numbered and named by their mean of ``order_by``."""

    profile: Profile
    order_by: str
    names: Sequence[str]

    @property
    def order_dimension(self) -> int:
        """The index of ``order_by`` in the feature vector, used to number the clusters."""
        return self.profile.columns.index(self.order_by)

    def fit(self, points_df: DataFrame, starts: int = SEGMENT_STARTS) -> Clustering:
        """Fit k-means on the complete points and return the best of ``starts`` initializations."""
        k = len(self.names)
        runs = run_kmeans(points_df.filter("complete"), {k: starts})[k]
        return select_best_clustering(runs).ordered_by(self.order_dimension)

    def label(self, points_df: DataFrame, clustering: Clustering) -> DataFrame:
        """Add each point's cluster ID, cluster name and distance to the centroid."""
        return derive(
            clustering.assign(points_df),
            cluster_name=f"{literal(self.names)}[cluster_id]",
        )


ARCHETYPES = Segmentation(
    ARCHETYPE_PROFILE,
    "home_value_index_mean",
    (
        "entry_market",
        "modest_market",
        "middle_market",
        "upper_market",
        "premium_market",
    ),
)
GROWTH_SEGMENTS = Segmentation(
    PRODUCTION_PROFILE,
    "home_value_yoy_pct_mean",
    ("slowest_growth", "slow_growth", "steady_growth", "fast_growth", "fastest_growth"),
)


def replace_cluster_columns(df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Add or overwrite the cluster columns from ``segments_df``; unmatched ZIPs get nulls."""
    labels_df = project(segments_df, "zip", *CLUSTER_COLUMNS)
    joined_df = lookup_join(df.drop(*CLUSTER_COLUMNS), labels_df, "zip")
    return project(
        joined_df, *map(quoted, dict.fromkeys((*df.columns, *CLUSTER_COLUMNS)))
    )


def with_segments(df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Left-join the cluster columns to ZIPs or ZIP-months; unmatched ZIPs get -1 and 'unknown'."""
    return df.join(project(segments_df, "zip", *CLUSTER_COLUMNS), "zip", "left").fillna(
        NO_SEGMENT
    )
