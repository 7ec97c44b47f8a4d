"""Weekly national mortgage rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from turnpoint.columns import MORTGAGE_MEASURES
from turnpoint.functions.parsing import parse_decimal, parse_iso_date
from turnpoint.operators.frames import derive, summarize
from turnpoint.sources.tables import RATE_COLUMNS


def monthly_rates(weekly_df: DataFrame) -> DataFrame:
    """Aggregate by month, counting weekly rows and averaging each rate's parseable values."""
    dated_df = derive(
        weekly_df, month=f"last_day({parse_iso_date('week_date')})"
    ).filter("month IS NOT NULL")
    avg_exprs = {
        measure: f"avg({parse_decimal(rate)})"
        for measure, rate in zip(MORTGAGE_MEASURES, RATE_COLUMNS, strict=True)
    }
    return summarize(dated_df, ["month"], n_rows="count(*)", **avg_exprs)
