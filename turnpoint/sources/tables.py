"""Input table schemas and the readers that enforce them."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from turnpoint.errors import DataError
from turnpoint.functions.literals import quoted
from turnpoint.operators.checks import match_columns, require_columns
from turnpoint.operators.frames import project
from turnpoint.storage.files import Folder

# Matches a month column of a wide index table: m2024_01_31, or the publishers' 2024-01-31.
MONTH_COLUMN_PATTERN = re.compile(r"m?([0-9]{4})[-_](0[1-9]|1[0-2])[-_][0-9]{2}")

# File extensions in order of preference, mapped to the separator of each text format.
SEPARATORS = {
    ".parquet": None,
    ".tsv": "\t",
    ".tsv.gz": "\t",
    ".csv": ",",
    ".csv.gz": ",",
}


@dataclass(frozen=True)
class TableSpec:
    """An input table's schema. Columns that are not ``required`` are read as null if absent."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    # ID column that is generated in read order if the file lacks it.
    row_number: str | None = None
    has_month_columns: bool = False


TRACKER_MEASURES = (
    "median_sale_price",
    "median_list_price",
    "median_ppsf",
    "median_list_ppsf",
    "homes_sold",
    "pending_sales",
    "new_listings",
    "inventory",
    "months_of_supply",
    "median_dom",
    "avg_sale_to_list",
    "sold_above_list",
    "price_drops",
    "off_market_in_two_weeks",
)
RATE_COLUMNS = ("pmms30", "pmms15", "pmms51", "pmms51spread")
TAX_AMOUNTS = ("n1", "a00100", "a00200", "a00300", "a00600")

MARKET_TRACKER = TableSpec(
    "market_tracker",
    {
        "line_id": "BIGINT",
        "period_begin": "STRING",
        "period_end": "STRING",
        "region_type": "STRING",
        "region_label": "STRING",
        "property_type": "STRING",
        **dict.fromkeys(TRACKER_MEASURES, "DOUBLE"),
        "last_updated": "TIMESTAMP",
    },
    required=("region_label", "region_type"),
    aliases={"region_label": ("region",)},
    row_number="line_id",
)
ZIP_UNIVERSE = TableSpec(
    "zip_universe",
    {"region_name": "STRING", "state_code": "STRING"},
    required=("region_name",),
    aliases={"region_name": ("zip", "regionname")},
)
HOME_VALUES, RENT_INDEX = (
    TableSpec(
        name,
        {"region_id": "BIGINT", "region_name": "STRING", "state_code": "STRING"},
        required=("region_name",),
        aliases={"region_id": ("regionid",), "region_name": ("regionname",)},
        row_number="region_id",
        has_month_columns=True,
    )
    for name in ("home_values", "rent_index")
)
MORTGAGE_RATES = TableSpec(
    "mortgage_rates",
    dict.fromkeys(("week_date", *RATE_COLUMNS), "STRING"),
    required=("week_date",),
    aliases={"week_date": ("date",), "pmms30": ("mortgage30us", "pmms")},
)
CENSUS_PAGES = TableSpec(
    "census_pages",
    {
        "response_id": "BIGINT",
        "dataset": "STRING",
        "survey_year": "INT",
        "http_status": "INT",
        "fetched_at": "TIMESTAMP",
        "payload": "STRING",
    },
    required=("response_id", "dataset", "survey_year", "http_status", "payload"),
)
TAX_RETURNS = TableSpec(
    "tax_returns",
    {
        "line_id": "BIGINT",
        "file_name": "STRING",
        "zipcode": "STRING",
        "agi_stub": "INT",
        **dict.fromkeys(TAX_AMOUNTS, "DOUBLE"),
    },
    required=("zipcode",),
    row_number="line_id",
)
ZIP_PLACES = TableSpec(
    "zip_places",
    {"line_id": "BIGINT", "zip": "STRING", "city": "STRING", "state_code": "STRING"},
    required=("zip", "city", "state_code"),
    aliases={"state_code": ("state",)},
    row_number="line_id",
)
BOUNDARY_FILES = TableSpec(
    "boundary_files",
    {"file_id": "BIGINT", "payload": "STRING"},
    required=("file_id", "payload"),
)
ZIP_SEGMENTS = TableSpec(
    "zip_segments",
    {"zip": "STRING", "cluster_id": "INT", "cluster_name": "STRING"},
    required=("zip", "cluster_id", "cluster_name"),
    aliases={"cluster_id": ("cluster",)},
)
ISSUED_SCORES = TableSpec(
    "issued_scores",
    {
        "zip": "STRING",
        "score_month": "DATE",
        "model_name": "STRING",
        "cluster_id": "INT",
        "cluster_name": "STRING",
        "prob_transition": "DOUBLE",
        "prob_down": "DOUBLE",
        "prob_stable": "DOUBLE",
        "prob_up": "DOUBLE",
        "drivers": "ARRAY<STRUCT<feature: STRING, phi: DOUBLE>>",
        "issued_at": "TIMESTAMP",
    },
    required=("zip", "score_month", "model_name", "prob_transition"),
)
MODEL_CARDS = TableSpec(
    "model_cards",
    {"card_id": "BIGINT", "saved_at": "TIMESTAMP", "payload": "STRING"},
    required=("card_id", "saved_at", "payload"),
)


def find_table_file(folder: Folder, table: TableSpec) -> str | None:
    """Return the name of the table's file or directory, or None if there is none."""
    return next(
        filter(folder.exists, (table.name + extension for extension in SEPARATORS)),
        None,
    )


def require_table_path(spark: SparkSession, data_dir: str, table: TableSpec) -> str:
    """Return the path of a required input, raising `DataError` if it is missing."""
    folder = Folder(spark, data_dir)
    name = find_table_file(folder, table)
    if name is None:
        raise DataError(f"input {table.name} is missing from {folder.root}")
    return folder.path(name)


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    """Read ``<name>.parquet``, ``.tsv`` or ``.csv`` with the declared schema."""
    return read_file(spark, require_table_path(spark, data_dir, table), table)


def read_file(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    """Read a file, or a directory of files that share a schema, as the given table.

    Only column names are inferred from the file; matching ignores case and surrounding whitespace.
    In text files, values that cannot be cast to the declared type become null.
    """
    source_columns = read_raw_file(spark, path).columns
    types, source_names = _resolve_columns(table, source_columns)
    if _get_separator(path):
        raw_df = read_raw_file(
            spark, path, ", ".join(f"{quoted(name)} STRING" for name in source_columns)
        )
    else:
        raw_df = read_raw_file(spark, path, _schema(types, source_names))
    return _conform_to_schema(raw_df, table, types, source_names)


def read_raw_file(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet, or delimited text with a header, keeping the source column names."""
    reader = spark.read.schema(schema) if schema else spark.read
    separator = _get_separator(path)
    if separator:
        return reader.csv(path, sep=separator, header=True, escape='"')
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``<name>.parquet`` as a stream with the declared schema."""
    path = require_table_path(spark, data_dir, table)
    if _get_separator(path):
        raise DataError(f"{path} must be landed as Parquet to be read as a stream")
    types, source_names = _resolve_columns(table, read_raw_file(spark, path).columns)
    require_columns(source_names, filter(None, [table.row_number]), table.name)
    reader = spark.readStream.schema(_schema(types, source_names))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream source needs a directory or a glob; using a glob also allows a single file.
    parent_dir, _, name = path.rpartition("/")
    return _conform_to_schema(
        reader.parquet(f"{parent_dir}/{{{name}}}"), table, types, source_names
    )


def create_empty_table(spark: SparkSession, table: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    return _conform_to_schema(spark.range(0), table, table.columns, {})


def _get_separator(path: str) -> str | None:
    return next(
        (sep for extension, sep in SEPARATORS.items() if path.endswith(extension)), None
    )


def _resolve_columns(
    table: TableSpec, source_columns: list[str]
) -> tuple[dict[str, str], dict[str, str]]:
    """Return the output column types and the source names of the columns found in the file."""
    types = dict(table.columns)
    source_names = {}
    for name in types:
        matches = match_columns(source_columns, (name, *table.aliases.get(name, ())))
        if matches:
            source_names[name] = next(iter(matches.values()))
    require_columns(source_names, table.required, table.name)
    if table.has_month_columns:
        month_columns = {
            name.strip(): name
            for name in source_columns
            if MONTH_COLUMN_PATTERN.fullmatch(name.strip())
        }
        if not month_columns:
            raise DataError(f"{table.name} has no month columns")
        types |= dict.fromkeys(month_columns, "DOUBLE")
        source_names |= month_columns
    return types, source_names


def _schema(types: Mapping[str, str], source_names: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(source_names[name])} {types[name]}" for name in source_names
    )


def _conform_to_schema(
    rows: DataFrame,
    table: TableSpec,
    types: Mapping[str, str],
    source_names: Mapping[str, str],
) -> DataFrame:
    source_types = dict(rows.dtypes)

    def build_column_expr(name: str) -> str:
        if name not in source_names:
            is_row_number = name == table.row_number
            return (
                "monotonically_increasing_id()"
                if is_row_number
                else f"cast(NULL AS {types[name]})"
            )
        needs_cast = (
            source_types[source_names[name]] == "string" and types[name] != "STRING"
        )
        column = quoted(source_names[name])
        return f"try_cast({column} AS {types[name]})" if needs_cast else column

    column_exprs = {name: build_column_expr(name) for name in types}
    schema_matches = rows.columns == list(types) and all(
        column_exprs[name] == quoted(name) for name in types
    )
    return rows if schema_matches else project(rows, **column_exprs)
