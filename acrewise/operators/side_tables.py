"""Enrichment of harvest reports with district rainfall, temperature and pesticide use.

All four tables have many rows per district and year. To avoid join fan-out, the side tables are
unioned and reduced to one row per district and year in a single aggregation before the join.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import alias_columns, all_of
from acrewise.functions.missing import nan_to_null, present
from acrewise.functions.numbers import parse_number
from acrewise.operators.lookup import LookupTable
from acrewise.schemas import DISTRICT_YEAR_KEYS

RAINFALL_TEXT_COLUMN = "average_rain_fall_mm_per_year"

# Pesticide amounts in any other unit, or another spelling of these, are excluded from totals.
UNITS_PER_TONNE = {"tonnes": 1, "kg": 1000}


def aggregate_district_conditions(
    rainfall: DataFrame, temperatures: DataFrame, pesticides: DataFrame
) -> DataFrame:
    """Compute mean `rainfall`, mean `temperature` and total `pesticide` tonnes per district-year."""
    per_tonne = F.coalesce(
        *(F.when(F.col("unit") == u, n) for u, n in UNITS_PER_TONNE.items())
    )
    readings = union_tables(
        [
            rainfall.select(
                *DISTRICT_YEAR_KEYS,
                parse_number(F.col(RAINFALL_TEXT_COLUMN)).alias("mm"),
            ),
            temperatures.select(
                *DISTRICT_YEAR_KEYS, nan_to_null(F.col("avg_temp")).alias("degrees")
            ),
            pesticides.select(
                *DISTRICT_YEAR_KEYS,
                (nan_to_null(F.col("use_value")) / per_tonne).alias("tonnes"),
            ),
        ]
    )
    return (
        readings.where(_has_keys(readings, DISTRICT_YEAR_KEYS))
        .groupBy(*DISTRICT_YEAR_KEYS)
        .agg(
            F.avg("mm").alias("rainfall"),
            F.avg("degrees").alias("temperature"),
            F.sum("tonnes").alias("pesticide"),
        )
    )


def with_district_conditions(reports: DataFrame, conditions: DataFrame) -> DataFrame:
    """Left join reports to the output of `aggregate_district_conditions` on district and year."""
    return LookupTable.store(conditions, DISTRICT_YEAR_KEYS).attach(reports)


def coverage(
    reports: DataFrame,
    side_tables: Mapping[str, DataFrame],
    by: Sequence[str],
    keys: Sequence[str] = DISTRICT_YEAR_KEYS,
) -> DataFrame:
    """Count, per group, the reports unmatched in each side table and those matched in all of them.

    `by` must be a subset of `keys`. Reports with a null in `by` are excluded, and null or empty
    keys never match. The counts are aggregated from a union of the tables, which avoids a join.
    """
    source_index = F.col("_origin")
    tables = [reports, *side_tables.values()]
    union_df = union_tables(
        t.select(*keys, F.lit(i).alias("_origin")) for i, t in enumerate(tables)
    )
    match_flags = {
        name: F.bool_or(source_index == i) & _has_keys(union_df, keys)
        for i, name in enumerate(side_tables, start=1)
    }
    key_coverage = (
        union_df.where(all_of(map(F.isnotnull, by)))
        .groupBy(*keys)
        .agg(F.count_if(source_index == 0).alias("_n"), *alias_columns(match_flags))
        .where("_n > 0")
    )

    def count_reports_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    return key_coverage.groupBy(*by).agg(
        F.sum("_n").alias("n_reports"),
        *(count_reports_if(~F.col(name)).alias(f"no_{name}") for name in side_tables),
        count_reports_if(all_of(map(F.col, side_tables))).alias("n_covered"),
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _has_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    return all_of(
        present(F.col(k), df.schema[k].dataType, [""]).isNotNull() for k in keys
    )
