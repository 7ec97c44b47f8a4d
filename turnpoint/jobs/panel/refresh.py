"""Run the full data pipeline, persisting each stage so an interrupted run can resume."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from turnpoint.columns import KEY
from turnpoint.functions.arithmetic import count_missing
from turnpoint.functions.literals import literal
from turnpoint.operators.checks import require_unique
from turnpoint.operators.frames import summarize, union_all
from turnpoint.plans.study import Source, Study
from turnpoint.sources import tables
from turnpoint.storage import Store
from turnpoint.storage.files import Folder

__all__ = ["full_refresh"]

log = logging.getLogger(__name__)

# Maps each output table to the Study attribute that produces it, in build order.
STAGES = {
    "price_index_long": "prices",
    "market_monthly": "market",
    "panel_build": "panel",
    "panel_zip_filter": "filtered_panel",
    "panel_impute": "imputed_panel",
    "feature_build": "features",
    "modeling_set": "modeling_set",
}
# Stages computed per ZIP. Bucketing preserves that partitioning for the next stage.
_PER_ZIP_STAGES = ("panel_build", "panel_zip_filter", "panel_impute", "feature_build")
INPUTS = (
    tables.ZIP_UNIVERSE,
    tables.HOME_VALUES,
    tables.RENT_INDEX,
    tables.MARKET_TRACKER,
    tables.MORTGAGE_RATES,
    tables.CENSUS_PAGES,
    tables.TAX_RETURNS,
)


def full_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    rebuild: bool = False,
) -> DataFrame:
    """Write every stage from the raw tables to the labelled set, and return a summary of each.

    A stage is up to date once it is fully written, has unique keys, and was built from the current
    versions of the input files and the previous stage. A rerun resumes at the first missing or
    stale stage; ``rebuild`` forces every stage to be rebuilt.
    """
    base_study = Study.of(spark, source)
    store = Store(spark, output_dir)
    stamp = _input_fingerprint(base_study)
    for name, stage in STAGES.items():
        if rebuild or store.stamp(name) != stamp:
            log.info("building stage %s", name)
            study = Study(
                spark,
                base_study.data_dir,
                store,
                base_study.property_type,
                outdated=[name],
            )
            check_unique = partial(require_unique, key=KEY, subject=f"stage {name}")
            bucket_by = "zip" if name in _PER_ZIP_STAGES else None
            store.write(
                name,
                getattr(study, stage),
                check=check_unique,
                stamp=stamp,
                bucket_by=bucket_by,
            )
        stamp = store.version(name)
    return union_all(_summarize_stage(name, store.read(name)) for name in STAGES)


def _input_fingerprint(study: Study) -> str:
    folder = Folder(study.spark, study.data_dir)
    files = [name for table in INPUTS for name in folder.matching(f"{table.name}*")]
    return " ".join([study.property_type, *map(folder.signature, files)])


def _summarize_stage(name: str, stage_df: DataFrame) -> DataFrame:
    zip_stats = summarize(
        stage_df,
        ["zip"],
        n_rows="count(*)",
        null_cells=f"sum({count_missing(stage_df.columns)})",
        first_month="min(month)",
        last_month="max(month)",
    )
    return summarize(
        zip_stats,
        [],
        stage=literal(name),
        n_rows="coalesce(sum(n_rows), 0)",
        n_zips="count(*)",
        null_cells="coalesce(sum(null_cells), 0)",
        first_month="min(first_month)",
        last_month="max(last_month)",
    )
