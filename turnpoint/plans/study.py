"""The pipeline for one data directory: every stage from raw tables to labels, built lazily."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cached_property, wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import KEY, LABELS
from turnpoint.functions.periods import ALL_MONTHS, Period
from turnpoint.operators.frames import project
from turnpoint.operators.histories import pack_histories
from turnpoint.operators.joins import RowFilter, build_semi_join_filter
from turnpoint.plans import labels, outcomes, panel, screening
from turnpoint.plans.features import BASE_FEATURES, MODELING_FEATURES, build_features
from turnpoint.plans.panel import PANEL_MEASURES, panel_histories, panel_rows
from turnpoint.plans.production import production_features
from turnpoint.plans.segments import ARCHETYPE_PROFILE, LABEL_TABLE, with_segments
from turnpoint.plans.snapshot import build_snapshot, latest_month
from turnpoint.session import map_concurrently
from turnpoint.sources import census, tables, tax, tracker
from turnpoint.sources.cards import (
    CARD_NAME,
    MONTHLY_MODEL,
    get_current_card,
    get_serving_model,
)
from turnpoint.sources.census import DATASETS
from turnpoint.sources.indexes import PackedIndex, combine_indexes, pack_index
from turnpoint.sources.mortgage import monthly_rates
from turnpoint.sources.scores import PUBLISHED_SCORES, model_scores
from turnpoint.sources.zips import clean_universe
from turnpoint.storage import Store, materialize

VALIDATION_YEAR = 2024


def stage(name: str) -> Callable[[Callable[[Study], DataFrame]], cached_property]:
    """Create a cached property that reads the stored stage ``name``, or else builds it."""

    def decorator(build_fn: Callable[[Study], DataFrame]) -> cached_property:
        @wraps(build_fn)
        def read_or_build(study: Study) -> DataFrame:
            return (
                study.stages.read(name) if study.has_stored(name) else build_fn(study)
            )

        return cached_property(read_or_build)

    return decorator


class Study:
    """Lazily computed pipeline stages, shared by all jobs that use the same instance.

    If ``stages``, the output store of earlier jobs, is given, stored stages are read instead of
    rebuilt, except for those listed in ``outdated``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        stages: Store | None = None,
        property_type: str = tracker.ALL_RESIDENTIAL,
        outdated: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.stages = stages
        self.property_type = property_type
        self.outdated = outdated
        self._tables: dict[str, DataFrame] = {}
        self._market_is_kept = False

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Study:
        """Return ``source`` if it is a study, otherwise create one for that data directory."""
        return source if isinstance(source, cls) else cls(spark, source)

    def table(self, spec: tables.TableSpec) -> DataFrame:
        """Read a raw input table with its declared schema, reusing the DataFrame on later calls."""
        if spec.name not in self._tables:
            self._tables[spec.name] = tables.read_table(self.spark, self.data_dir, spec)
        return self._tables[spec.name]

    def has_stored(self, name: str) -> bool:
        """Return whether a stage is stored and not marked as outdated."""
        return (
            self.stages is not None
            and name not in self.outdated
            and self.stages.has(name)
        )

    def prepare(self, *names: str) -> list[Any]:
        """Evaluate the named properties concurrently. They must not share expensive stages."""
        return map_concurrently(self.spark, lambda name: getattr(self, name), names)

    def keep(self, name: str) -> DataFrame:
        """Materialize a stage, for a job that reads both it and its downstream stages."""
        setattr(self, name, materialize(getattr(self, name)))
        return getattr(self, name)

    def keep_features(self) -> DataFrame:
        """Materialize the features, labelling them in the same pass to avoid a shuffle."""
        if self._has_modeling_set():
            return self.keep("features")
        self.features, self.modeling_set = labels.features_and_modeling_rows(
            self.features
        )
        return self.features

    def keep_market(self) -> None:
        """Materialize the market data so it is cleaned once for features, outcomes and panel."""
        if not self._market_is_kept and not self.has_stored("market_monthly"):
            self.keep("market")
            self._market_is_kept = True

    def _has_modeling_set(self) -> bool:
        return "modeling_set" in vars(self) or self.has_stored("modeling_set")

    # Cleaned sources.

    @cached_property
    def universe(self) -> DataFrame:
        """The study ZIPs."""
        return clean_universe(self.table(tables.ZIP_UNIVERSE))

    @cached_property
    def in_study(self) -> RowFilter:
        """A semi-join filter that restricts any table to the study ZIPs."""
        return build_semi_join_filter(self.universe, "zip")

    @stage(LABEL_TABLE)
    def segments(self) -> DataFrame:
        """Each modelled ZIP's segment, from a stored clustering or else from the input table."""
        return self.table(tables.ZIP_SEGMENTS)

    @cached_property
    def home_values(self) -> PackedIndex:
        """Each ZIP's series of typical home values."""
        return pack_index(self.table(tables.HOME_VALUES), "home_value_index")

    @cached_property
    def rents(self) -> PackedIndex:
        """Each ZIP's series of typical rents."""
        return pack_index(self.table(tables.RENT_INDEX), "rent_value_index")

    @stage("price_index_long")
    def prices(self) -> DataFrame:
        """Home values and rents by ZIP and month."""
        return combine_indexes(*self.prepare("home_values", "rents"))

    @stage("market_monthly")
    def market(self) -> DataFrame:
        """The current market measures by ZIP and month."""
        return tracker.current_figures(
            self.table(tables.MARKET_TRACKER), self.property_type
        )

    @cached_property
    def rates(self) -> DataFrame:
        """National mortgage rates by month."""
        return monthly_rates(self.table(tables.MORTGAGE_RATES))

    @cached_property
    def census_pages(self) -> DataFrame:
        """The parsed census responses."""
        return census.parse_pages(self.table(tables.CENSUS_PAGES))

    @cached_property
    def households(self) -> DataFrame:
        """Household measures by ZIP and year."""
        return census.annual_measures(self.census_pages, census.HOUSEHOLDS)

    @cached_property
    def taxes(self) -> DataFrame:
        """Income tax totals by ZIP and year."""
        return tax.compute_annual_totals(tax.read_tax_lines(self.spark, self.data_dir))

    # Panel stages. Histories stay packed between stages and are exploded only for consumers.

    @cached_property
    def price_histories(self) -> list[DataFrame]:
        """The histories of home values and rents."""
        if self.has_stored("price_index_long"):
            return [
                pack_histories(
                    self.in_study(self.prices),
                    subject=panel.source_display_name("prices"),
                )
            ]
        return [index.histories() for index in self.prepare("home_values", "rents")]

    def consolidate(
        self,
        measures: Collection[str] = PANEL_MEASURES,
        period: Period = ALL_MONTHS,
        publication_lag_years: int = 0,
    ) -> DataFrame:
        """Build panel histories, filtering each source to study ZIPs before its first shuffle."""
        zip_filter, price_histories, rates_df, pages_df = self.prepare(
            "in_study", "price_histories", "rates", "census_pages"
        )
        if self._market_is_kept or self.has_stored("market_monthly"):
            market_df = zip_filter(self.market)
        else:
            tracker_df = self.table(tables.MARKET_TRACKER)
            market_df = tracker.current_figures(
                tracker_df, self.property_type, zip_filter
            )
        monthly_sources = [
            *price_histories,
            pack_histories(market_df, subject=panel.source_display_name("market")),
        ]
        annual_sources = {
            dataset.name: census.annual_measures(pages_df, dataset, zip_filter)
            for dataset in DATASETS
        }
        annual_sources["taxes"] = tax.compute_annual_totals(
            tax.read_tax_lines(self.spark, self.data_dir), zip_filter
        )
        return panel.build_panel(
            self.universe,
            monthly_sources,
            rates_df,
            annual_sources,
            period,
            publication_lag_years,
            measures,
        )

    @stage("panel_build")
    def panel(self) -> DataFrame:
        """All sources on a dense ZIP-by-month grid."""
        return panel_rows(self.consolidate())

    def screened_zips(self, measures: Collection[str] = ()) -> DataFrame:
        """Return each study ZIP's screening verdict and study-period history of ``measures``."""
        if self.has_stored("panel_build"):
            return screening.screen_zips(panel_histories(self.panel))
        return screening.screen_zips(
            self.consolidate({*measures, *screening.SCREENED_MEASURES})
        )

    def kept_zips(
        self, measures: Collection[str] = screening.MODELLED_MEASURES
    ) -> DataFrame:
        """Return the histories of the ZIPs that passed screening."""
        if self.has_stored("panel_zip_filter"):
            return panel_histories(self.filtered_panel)
        return screening.kept_zips(self.screened_zips(measures))

    @stage("panel_zip_filter")
    def filtered_panel(self) -> DataFrame:
        """The panel filtered to the study period and the ZIPs that passed screening."""
        return screening.modelled_rows(self.kept_zips())

    @stage("panel_impute")
    def imputed_panel(self) -> DataFrame:
        """The filtered panel with missing values imputed."""
        return screening.impute_panel(self.kept_zips())

    def imputed(self, measures: Sequence[str]) -> DataFrame:
        """Return the given measures of the imputed panel without computing the others."""
        if self.has_stored("panel_impute"):
            return project(self.imputed_panel, *KEY, *measures)
        return screening.impute_panel(self.kept_zips(measures), measures).drop("year")

    # Research features and labels.

    @stage("feature_build")
    def features(self) -> DataFrame:
        """The research features of every modelled ZIP and month."""
        return build_features(self.imputed(BASE_FEATURES))

    @cached_property
    def transition_scores(self) -> DataFrame:
        """The transition scores and their components, computed from only three panel columns."""
        signals_df = self.imputed(list(labels.SIGNALS.values()))
        return labels.materialize_and_score(labels.with_signal_deltas(signals_df))

    @cached_property
    def label_candidates(self) -> DataFrame:
        """The feature rows with a full year of data before and after."""
        return labels.label_candidates(self.features)

    @cached_property
    def scored(self) -> DataFrame:
        """The label candidates' scores, with a flag for complete features."""
        return labels.materialize_and_score(self.label_candidates, "complete")

    @cached_property
    def labelled(self) -> DataFrame:
        """All scored rows with their labels, including rows with incomplete features."""
        return labels.with_labels(self.scored)

    def training_rows(self, input_cols: Sequence[str]) -> DataFrame:
        """Return the modelling set's keys, ``input_cols`` and labels, ready for repeated scans."""
        if self._has_modeling_set():
            return project(self.modeling_set, *KEY, *input_cols, *LABELS)
        return labels.modeling_rows(self.label_candidates, input_cols)

    @stage("modeling_set")
    def modeling_set(self) -> DataFrame:
        """The labelled rows with complete features."""
        if "modeling_set" in self.outdated and self.has_stored("feature_build"):
            # The result is about to be written, so skip materializing an intermediate copy.
            return labels.lazy_modeling_rows(self.label_candidates)
        return labels.modeling_rows(self.label_candidates, MODELING_FEATURES)

    @cached_property
    def modeling_labels(self) -> DataFrame:
        """The keys and labels of the modelling set."""
        return self.training_rows(())

    @cached_property
    def segmented_set(self) -> DataFrame:
        """The modelling set with each ZIP's segment, materialized for reuse across model fits."""
        if self.has_stored("modeling_set"):
            return materialize(
                with_segments(self.modeling_set, self.segments).drop("cluster_name")
            )
        candidates_df = with_segments(self.label_candidates, self.segments)
        return labels.modeling_rows(candidates_df, (*MODELING_FEATURES, "cluster_id"))

    @cached_property
    def modelled_rows(self) -> DataFrame:
        """The keys and features of the modelling set, without running the labelling passes."""
        if self._has_modeling_set():
            return self.modeling_set
        return self.label_candidates.filter("complete")

    @cached_property
    def archetype_points(self) -> DataFrame:
        """Each modelled ZIP's long-run means and trend slopes, raw and standardised."""
        return ARCHETYPE_PROFILE.points(self.modelled_rows)

    # Production model: features, observed outcomes and served scores.

    @cached_property
    def production_features(self) -> DataFrame:
        """The production model's features for every ZIP in the feeds."""
        return production_features(*self.prepare("home_values", "market"))

    @cached_property
    def outcome_deltas(self) -> DataFrame:
        """The observed signal deltas by ZIP and month."""
        return outcomes.observed_deltas(*self.prepare("home_values", "market"))

    @cached_property
    def validation(self) -> outcomes.Validation:
        """The monthly model's scores for the validation year, with their outcomes."""
        issued_df = self.table(tables.ISSUED_SCORES)
        scores_df = model_scores(
            issued_df, MONTHLY_MODEL, period=Period.of_year(VALIDATION_YEAR)
        )
        return outcomes.validate_scores(scores_df, self.outcome_deltas)

    @cached_property
    def label_history(self) -> DataFrame:
        """All known labels, original and validated."""
        original_df, validation = self.prepare("modeling_labels", "validation")
        return outcomes.merge_labels(original_df, validation.rows)

    @cached_property
    def model_card(self) -> dict[str, Any]:
        """The current model card, from the stored stages or else from the input table."""
        if self.has_stored(CARD_NAME):
            return self.stages.read_report(CARD_NAME)
        return get_current_card(self.table(tables.MODEL_CARDS))

    @stage(PUBLISHED_SCORES)
    def served_scores(self) -> DataFrame:
        """The dashboard's scores: a retrained model's if stored, otherwise the issued scores."""
        return self.table(tables.ISSUED_SCORES)

    @cached_property
    def served_model(self) -> str:
        """The name of the model whose scores the dashboard ranks."""
        if self.has_stored(PUBLISHED_SCORES):
            return MONTHLY_MODEL
        return get_serving_model(self.model_card)

    @cached_property
    def served_month(self) -> Period:
        """The latest month scored by the served model."""
        return latest_month(self.served_scores, self.served_model)

    @cached_property
    def snapshot(self) -> DataFrame:
        """The served model's score for each ZIP in the latest scored month."""
        latest_scores_df = model_scores(
            self.served_scores, self.served_model, period=self.served_month
        )
        return build_snapshot(latest_scores_df, self.table(tables.ZIP_PLACES))


# A job's input: the directory of the input tables, or an existing Study.
Source = str | Study
