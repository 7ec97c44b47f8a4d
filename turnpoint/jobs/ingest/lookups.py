"""Load the study area, map boundaries, model cards and development samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnpoint.operators.bounded import create_local_dataframe
from turnpoint.plans.study import Source, Study
from turnpoint.session import map_concurrently
from turnpoint.sources import boundaries, tables
from turnpoint.sources.cards import summarize_cards
from turnpoint.storage import Store, materialize

__all__ = [
    "zip_universe_load",
    "boundary_load",
    "state_outlines",
    "model_card_summary",
    "table_samples",
]

SAMPLED_TABLES = (
    tables.ZIP_UNIVERSE,
    tables.HOME_VALUES,
    tables.RENT_INDEX,
    tables.MORTGAGE_RATES,
    tables.TAX_RETURNS,
    tables.ZIP_PLACES,
    tables.ZIP_SEGMENTS,
    tables.ISSUED_SCORES,
)


def zip_universe_load(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the list of study ZIPs used to filter every other source."""
    return Study.of(spark, source).universe


def boundary_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Parse the GeoJSON files into one boundary per ZIP and record any unreadable files."""
    files = Study.of(spark, source).table(tables.BOUNDARY_FILES)
    collections = materialize(boundaries.parse_collections(files))
    unreadable_files = collections.filter("features IS NULL").select("file_id")
    Store(spark, output_dir).write("unreadable_boundary_files", unreadable_files)
    return boundaries.zip_boundaries(collections)


def state_outlines(spark: SparkSession, source: Source) -> DataFrame:
    """Extract state boundaries from the GeoJSON files to overlay on the ZIP maps."""
    files = Study.of(spark, source).table(tables.BOUNDARY_FILES)
    return boundaries.state_boundaries(boundaries.parse_collections(files))


def model_card_summary(spark: SparkSession, source: Source) -> DataFrame:
    """List each readable model card's features, metrics and best model; flag the current card."""
    return summarize_cards(Study.of(spark, source).table(tables.MODEL_CARDS))


def table_samples(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    rows: int = 50,
) -> DataFrame:
    """Write the first rows of each flat input, unchanged, for development and documentation."""
    data_dir = Study.of(spark, source).data_dir
    store = Store(spark, output_dir)

    def write_sample(table: tables.TableSpec) -> tuple[str, int, int]:
        raw_df = tables.read_raw_file(
            spark, tables.require_table_path(spark, data_dir, table)
        )
        sample_df = store.write(
            table.name,
            spark.createDataFrame(raw_df.limit(rows).toArrow(), raw_df.schema),
        )
        return table.name, sample_df.count(), len(sample_df.columns)

    stats = map_concurrently(spark, write_sample, SAMPLED_TABLES)
    return create_local_dataframe(
        spark, stats, "table_name STRING, sample_rows BIGINT, n_columns INT"
    )
