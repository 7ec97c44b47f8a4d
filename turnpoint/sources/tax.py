"""Annual income tax statistics by ZIP, from files whose schema varies by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from turnpoint.columns import TAX_MEASURES
from turnpoint.functions.literals import literal
from turnpoint.operators.frames import (
    derive,
    derive_once,
    project,
    summarize,
    union_all,
)
from turnpoint.operators.joins import RowFilter, keep_all
from turnpoint.sources.tables import (
    TAX_AMOUNTS,
    TAX_RETURNS,
    create_empty_table,
    find_table_file,
    read_file,
)
from turnpoint.sources.zips import with_clean_zip
from turnpoint.storage.files import Folder

_YEARLY_FILE_PATTERN = r"\Asoi_([0-9]{4})\.csv\z"


def read_tax_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tax returns table, falling back to CSV files in a directory of the same name."""
    folder = Folder(spark, data_dir)
    table_file = find_table_file(folder, TAX_RETURNS)
    if table_file:
        return read_file(spark, folder.path(table_file), TAX_RETURNS)
    return read_tax_files(spark, folder.path(TAX_RETURNS.name))


def read_tax_files(spark: SparkSession, path: str) -> DataFrame:
    """Union a directory's ``soi_*.csv`` files, reading each with its own header.

    Returns an empty DataFrame if no files match.
    """
    folder = Folder(spark, path)
    file_dfs = [
        derive(
            read_file(spark, folder.path(name), TAX_RETURNS), file_name=literal(name)
        )
        for name in folder.matching("soi_*.csv")
    ]
    return union_all(file_dfs) if file_dfs else create_empty_table(spark, TAX_RETURNS)


def compute_annual_totals(
    tax_df: DataFrame, zip_filter: RowFilter = keep_all
) -> DataFrame:
    """Compute totals per ZIP and year for the ZIPs that pass ``zip_filter``.

    If a file has total rows (bracket 0), only those are used; otherwise all its rows are summed.
    When summing brackets, an amount that is null in all of them becomes 0.
    """
    year_expr = (
        f"try_cast(regexp_extract(file_name, r'{_YEARLY_FILE_PATTERN}', 1) AS INT)"
    )
    dated_df = derive_once(tax_df, year=year_expr, is_total="agi_stub <=> 0").filter(
        "year IS NOT NULL"
    )
    # Safe to broadcast: at most one row per four-digit year.
    year_flags_df = summarize(
        dated_df, ["year"], has_totals="any(is_total)", bracketed="any(agi_stub != 0)"
    )

    group_keys = ("zip", "year", "is_total")
    filtered_df = zip_filter(with_clean_zip(dated_df, "zipcode"))
    deduped_df = project(filtered_df, *group_keys, "line_id", *TAX_AMOUNTS).distinct()
    sums_df = summarize(
        deduped_df, group_keys, **{amount: f"sum({amount})" for amount in TAX_AMOUNTS}
    )
    totals_df = sums_df.join(broadcast(year_flags_df), "year").filter(
        "is_total = has_totals"
    )
    measure_exprs = {
        measure: f"coalesce({amount}, IF(bracketed AND NOT has_totals, 0D, NULL))"
        for measure, amount in zip(TAX_MEASURES, TAX_AMOUNTS, strict=True)
    }
    return project(totals_df, "zip", "year", **measure_exprs)
