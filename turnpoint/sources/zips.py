"""Clean the study's ZIP universe and look up each ZIP's city and state."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnpoint.functions.parsing import normalize_zip
from turnpoint.operators.frames import derive, latest_per_key, project, summarize

# The study covers two states; ZIPs that start with 270 to 289 are in North Carolina.
STATE_FROM_ZIP_EXPR = "IF(left(zip, 3) BETWEEN '270' AND '289', 'NC', 'SC')"


def with_clean_zip(df: DataFrame, source_column: str) -> DataFrame:
    """Set ``zip`` to the normalized ``source_column`` and drop rows with an invalid ZIP."""
    return derive(df, zip=normalize_zip(source_column)).filter("zip IS NOT NULL")


def clean_universe(universe_df: DataFrame) -> DataFrame:
    """Return one row per valid study ZIP, with its input row count as ``source_rows``."""
    return summarize(
        with_clean_zip(universe_df, "region_name"), ["zip"], source_rows="count(*)"
    )


def get_place_names(places_df: DataFrame) -> DataFrame:
    """Return each ZIP's ``place`` as 'City, ST', using its last row in the lookup table."""
    place_names_df = project(
        with_clean_zip(places_df, "zip"),
        "zip",
        "line_id",
        place="concat(city, ', ', state_code)",
    )
    return latest_per_key(place_names_df, ["zip"], ["line_id"]).drop("line_id")


def with_location(df: DataFrame, places_df: DataFrame) -> DataFrame:
    """Add ``state`` and ``place`` (an empty string if unknown) to rows with normalized ZIPs."""
    joined_df = df.join(get_place_names(places_df), "zip", "left")
    return derive(joined_df, state=STATE_FROM_ZIP_EXPR, place="coalesce(place, '')")
