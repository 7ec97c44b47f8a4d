"""Ingest the annual sources: household and business surveys, and income tax statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnpoint.functions.literals import literal
from turnpoint.operators.bounded import summary_rows
from turnpoint.operators.frames import project, summarize, union_all
from turnpoint.plans.study import Source, Study
from turnpoint.session import map_concurrently, run_concurrently
from turnpoint.sources import census
from turnpoint.storage import Store, materialize

__all__ = [
    "census_landing",
    "census_households_load",
    "census_business_load",
    "census_missing_zips",
    "tax_totals",
]

_LOAD_KEY = ("dataset", "survey_year")
_PAGE_FAILURE_COLUMNS = ("response_id", *_LOAD_KEY, "http_status", "failure")


def census_landing(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse census responses into one year-partitioned table per dataset and return load stats.

    Failed pages are recorded with their failure reason and do not fail the job. A rerun overwrites
    the partition of each year with a valid page, even an empty one, and leaves the rest unchanged.
    """
    store = Store(spark, output_dir)
    pages = materialize(Study.of(spark, source).census_pages)
    records = {
        dataset.name: census.extract_page_records(pages, dataset)
        for dataset in census.DATASETS
    }
    valid_loads = summary_rows(
        pages.filter("failure IS NULL").select(*_LOAD_KEY).distinct()
    )

    def write_dataset(name: str) -> None:
        years = [load["survey_year"] for load in valid_loads if load["dataset"] == name]
        store.write_partitions(
            f"census_{name}_records", records[name], "survey_year", years
        )

    run_concurrently(
        spark,
        lambda: map_concurrently(spark, write_dataset, records),
        lambda: store.write(
            "census_failed_pages", _select_failed_pages(pages, "failure IS NOT NULL")
        ),
    )
    zip_dfs = (
        project(records[n], "survey_year", "zip", dataset=literal(n)) for n in records
    )
    load_stats = summarize(
        pages,
        _LOAD_KEY,
        n_pages="count(*)",
        failed_pages="count(failure)",
        n_records="sum(IF(failure IS NULL, size(records), 0))",
    )
    zip_counts = summarize(union_all(zip_dfs), _LOAD_KEY, n_zips="count(DISTINCT zip)")
    return project(
        load_stats.join(zip_counts, list(_LOAD_KEY), "left"),
        *load_stats.columns,
        n_zips="coalesce(n_zips, 0)",
        loaded="failed_pages < n_pages",
    )


def census_households_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write income, home value, rent and owner share per study ZIP and year; count missing ZIPs."""
    study = Study.of(spark, source)
    store = Store(spark, output_dir)
    households = _load_dataset(study, store, census.HOUSEHOLDS)
    store.write("census_missing_zips", _count_missing_zips(households, study.universe))
    return households


def census_business_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write establishments, employment and pay per study ZIP and year."""
    return _load_dataset(
        Study.of(spark, source), Store(spark, output_dir), census.BUSINESS
    )


def census_missing_zips(spark: SparkSession, source: Source) -> DataFrame:
    """Count the study ZIPs present in and missing from the household data, per year."""
    study = Study.of(spark, source)
    return _count_missing_zips(
        study.households.join(study.universe, "zip", "left_semi"), study.universe
    )


def tax_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the yearly tax files, with or without brackets, into totals per ZIP and year."""
    return Study.of(spark, source).taxes


def _load_dataset(study: Study, store: Store, dataset: census.Dataset) -> DataFrame:
    """Write a dataset's study rows, both unpartitioned and partitioned by year.

    Also records the pages that have no ZIP column.
    """
    name = f"census_{dataset.name}"
    pages = census.filter_study_pages(study.census_pages, dataset)
    study_df = census.annual_measures(pages, dataset).join(
        study.universe, "zip", "left_semi"
    )
    no_zip_pages = _select_failed_pages(pages, f"failure = '{census.NO_ZIP_COLUMN}'")
    stored_df = store.write_all(
        {name: study_df, f"{name}_pages_without_zip": no_zip_pages}
    )[name]
    store.write_partitions(f"{name}_by_year", stored_df, "year", replacing=None)
    return stored_df


def _select_failed_pages(pages: DataFrame, condition: str) -> DataFrame:
    return project(pages.filter(condition), *_PAGE_FAILURE_COLUMNS)


def _count_missing_zips(matched_df: DataFrame, universe: DataFrame) -> DataFrame:
    years = project(
        summarize(universe, [], universe_zips="count(*)"),
        "universe_zips",
        year=f"explode({literal(list(census.HOUSEHOLDS.years))})",
    )
    counts = years.join(
        summarize(matched_df, ["year"], matched_zips="count(*)"), "year", "left"
    )
    return project(
        counts.fillna({"matched_zips": 0}),
        "year",
        "universe_zips",
        "matched_zips",
        missing_zips="universe_zips - matched_zips",
    )
