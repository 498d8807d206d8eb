"""Annual yield trends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acrewise.functions.missing import is_finite


def compute_yield_trends(reports: DataFrame, by: Sequence[str], year: str) -> DataFrame:
    """Compute report totals, annual yield and the fitted linear trend value per group and year.

    Only reports with a non-null group and year, a finite production and a finite, positive area
    are included. Years are weighted equally in the trend, which is null for a single-year group.
    Reports are aggregated first, so each window partition holds only one row per year.
    """
    area = F.col("area")
    production = F.col("production")
    valid_df = reports.dropna(subset=[*by, year]).where(
        is_finite(production) & is_finite(area)
    )
    grouped = valid_df.where(area > 0).groupBy(*by, year)
    totals = grouped.agg(
        F.count("*").alias("n_reports"),
        F.sum(area).alias("total_area"),
        F.sum(production).alias("total_production"),
        (F.sum(production) / F.sum(area)).alias("annual_yield"),
    )
    w = Window.partitionBy(*by)
    trend_offset = F.regr_slope("annual_yield", year).over(w) * (
        F.col(year) - F.avg(year).over(w)
    )
    return totals.withColumn(
        "trend_yield", F.avg("annual_yield").over(w) + trend_offset
    )
