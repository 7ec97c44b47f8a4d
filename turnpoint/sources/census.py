"""Parse stored census API responses: JSON arrays of arrays whose first entry is the header."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnpoint.functions.arithmetic import ratio
from turnpoint.functions.literals import literal
from turnpoint.functions.parsing import parse_decimal, normalize_zip
from turnpoint.operators.documents import parse_payload
from turnpoint.operators.frames import derive, latest_per_key, project
from turnpoint.operators.joins import RowFilter, keep_all

NO_ZIP_COLUMN = "no_zip_column"


@dataclass(frozen=True)
class Dataset:
    """A census dataset's source columns and the measures derived from them."""

    name: str
    years: range
    zip_headers: tuple[str, ...]
    variables: tuple[str, ...]
    measures: Mapping[str, str]
    # Sentinel value that the API returns for "no estimate".
    no_estimate: int | None = None


HOUSEHOLDS = Dataset(
    name="households",
    years=range(2013, 2023),
    zip_headers=("zcta", "zip code tabulation area"),
    variables=(
        "B19013_001E",
        "B25077_001E",
        "B25064_001E",
        "B25003_002E",
        "B25003_003E",
    ),
    measures={
        "median_household_income": "B19013_001E",
        "median_owner_home_value": "B25077_001E",
        "median_gross_rent": "B25064_001E",
        "owner_occupancy_rate": ratio("B25003_002E", "B25003_002E + B25003_003E"),
    },
    no_estimate=-666666666,
)
BUSINESS = Dataset(
    name="business",
    years=range(2018, 2023),
    zip_headers=("zip", "zip code"),
    variables=("ESTAB", "EMP", "PAYANN", "PAYQTR1"),
    measures={
        "business_establishments": "ESTAB",
        "total_employment": "EMP",
        "annual_payroll": "PAYANN",
        "q1_payroll": "PAYQTR1",
        "avg_pay_per_employee": ratio("PAYANN", "EMP"),
    },
)
DATASETS = (HOUSEHOLDS, BUSINESS)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``header``, ``records``, ZIP column index and any ``failure`` reason."""
    zip_index_cases = " ".join(
        f"WHEN {literal(dataset.name)} THEN coalesce({', '.join(map(_place, dataset.zip_headers))})"
        for dataset in DATASETS
    )
    failure_expr = f"""CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN payload IS NULL THEN 'no_payload'
        WHEN document IS NULL OR exists(document, cells -> cells IS NULL) THEN 'unreadable'
        WHEN zip_place IS NULL THEN '{NO_ZIP_COLUMN}' END"""
    parsed_df = derive(
        parse_payload(pages, "ARRAY<ARRAY<STRING>>"), header="get(document, 0)"
    )
    return project(
        derive(parsed_df, zip_place=f"CASE dataset {zip_index_cases} END"),
        "response_id",
        "dataset",
        "survey_year",
        "http_status",
        "header",
        "zip_place",
        records="slice(document, 2, greatest(size(document), 0))",
        failure=failure_expr,
    )


def filter_study_pages(parsed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter pages or records to the given dataset and its study years."""
    year_filter = f"survey_year BETWEEN {dataset.years[0]} AND {dataset.years[-1]}"
    return parsed_df.filter(f"dataset = {literal(dataset.name)} AND {year_filter}")


def extract_page_records(parsed_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Explode a dataset's valid pages into records with numeric variables; bad ZIPs become null."""
    valid_df = parsed_df.filter(
        f"dataset = {literal(dataset.name)} AND failure IS NULL"
    )
    indexed_df = derive(
        valid_df,
        **{f"{variable}_place": _place(variable) for variable in dataset.variables},
    )
    records_df = indexed_df.selectExpr(
        "* EXCEPT (records, header)", "posexplode(records) AS (record, cells)"
    )

    def parse_variable(variable: str) -> str:
        value = parse_decimal(f"get(cells, {variable}_place)")
        return (
            value
            if dataset.no_estimate is None
            else f"nullif({value}, {dataset.no_estimate})"
        )

    return project(
        records_df,
        "survey_year",
        "response_id",
        "record",
        zip=normalize_zip("get(cells, zip_place)"),
        **{variable: parse_variable(variable) for variable in dataset.variables},
    )


def annual_measures(
    parsed_df: DataFrame, dataset: Dataset, zips: RowFilter = keep_all
) -> DataFrame:
    """Compute measures per ZIP and year for the ZIPs that pass the ``zips`` filter.

    Deduplicates by keeping the last record of the latest response.
    """
    records_df = extract_page_records(
        filter_study_pages(parsed_df, dataset), dataset
    ).filter("zip IS NOT NULL")
    latest_df = latest_per_key(
        zips(records_df), ["zip", "survey_year"], ["response_id", "record"]
    )
    return project(latest_df, "zip", year="survey_year", **dataset.measures)


def _place(name: str) -> str:
    """Return SQL for a column's 0-based index in the page header, or null if it is absent."""
    return f"int(nullif(array_position(header, {literal(name)}), 0) - 1)"
