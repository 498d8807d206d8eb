"""DuckDB reference SQL for the exact `preparation` queries."""

from acrewise.plans.common_sql import nan_to_null, percentile, union_all

CROP_DATA_TYPES = {
    "country": "string",
    "crop": "string",
    "crop_year": "int",
    "area": "double",
    "production": "double",
    "rainfall": "double",
    "temperature": "double",
    "pesticide": "double",
    "yield": "double",
}

_Q1 = percentile("yield", 25)
_Q3 = percentile("yield", 75)
_IQR_BOUNDS = f"""{_Q1} - 1.5 * ({_Q3} - {_Q1}) AS lower_bound,
             {_Q3} + 1.5 * ({_Q3} - {_Q1}) AS upper_bound"""
_WITHIN_IQR_BOUNDS = "yield > 0 AND yield BETWEEN lower_bound AND upper_bound"


def _value_or_null(column: str) -> str:
    return nan_to_null(column) if CROP_DATA_TYPES[column] == "double" else column


def _trim_percentiles(table: str, column: str) -> str:
    return f"""
    FROM {table} WHERE {column} > 0 AND {column}
        BETWEEN (SELECT {percentile(column, 5)} FROM {table})
        AND (SELECT {percentile(column, 95)} FROM {table})
    """


COLUMN_PROFILE = union_all(f"""
    SELECT '{name}' AS column_name, '{type_name}' AS type_name, count(*) AS n_rows,
        count(*) - count({name}) AS n_null, count({name}) - count({_value_or_null(name)}) AS n_nan,
        count({_value_or_null(name)}) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
        min(x) AS min_value, max(x) AS max_value
    FROM (SELECT *, {"NULL" if type_name == "string" else _value_or_null(name)}::DOUBLE AS x FROM crop_data)
    """ for name, type_name in CROP_DATA_TYPES.items())

MISSING_PATTERNS = f"""
SELECT concat_ws(',', {", ".join(f"if({_value_or_null(c)} IS NULL, '{c}', NULL)" for c in CROP_DATA_TYPES)})
        AS missing_columns,
    count(*) AS n_rows,
    missing_columns <> '' AS dropped_by_any,
    list_has_any(string_split(missing_columns, ','),
        ['country', 'crop', 'area', 'production', 'temperature', 'yield']) AS dropped_by_required
FROM crop_data GROUP BY missing_columns
"""

COMPLETE_ROWS = """
SELECT doc_id, production, area, temperature, country, crop, yield FROM crop_data
WHERE country IS NOT NULL AND crop IS NOT NULL
  AND NOT (isnan(production) OR isnan(area) OR isnan(temperature) OR isnan(yield))
"""

_TRIMMING_CTES = f"""
WITH step0 AS (FROM crop_data),
step1 AS ({COMPLETE_ROWS}),
step2 AS (SELECT step1.* FROM step1 JOIN (SELECT {_IQR_BOUNDS} FROM step1) ON {_WITHIN_IQR_BOUNDS}),
step3 AS ({_trim_percentiles("step2", "production")}),
step4 AS ({_trim_percentiles("step3", "area")}),
step5 AS ({_trim_percentiles("step4", "temperature")})
"""

_STEP_ROW_COUNTS = union_all(
    f"""
    SELECT {step_no} AS step_no, '{name}' AS step_name,
        (SELECT count(*) FROM step{step_no - 1}) AS n_before, (SELECT count(*) FROM step{step_no}) AS n_after
    """
    for step_no, name in enumerate(
        ["missing", "yield", "production", "area", "temperature"], start=1
    )
)

REMOVED_BY_STEP = f"""
{_TRIMMING_CTES}
SELECT step_no, step_name, n_before, n_before - n_after AS n_removed, n_after,
    100 * n_removed / nullif(n_before, 0) AS pct_removed
FROM ({_STEP_ROW_COUNTS})
"""

REMOVED_BY_CROP = f"""
{_TRIMMING_CTES}
SELECT step1.crop, count(*) AS n_rows,
    count(*) - count(step2.crop) AS lost_yield,
    count(step2.crop) - count(step3.crop) AS lost_production,
    count(step3.crop) - count(step4.crop) AS lost_area,
    count(step4.crop) - count(step5.crop) AS lost_temperature,
    count(step5.crop) AS n_kept
FROM step1 LEFT JOIN step2 USING (doc_id) LEFT JOIN step3 USING (doc_id)
    LEFT JOIN step4 USING (doc_id) LEFT JOIN step5 USING (doc_id)
GROUP BY step1.crop
"""

IQR_FILTERED_YIELDS = f"""
WITH yields AS (SELECT doc_id, yield FROM crop_data WHERE isfinite(yield))
FROM yields JOIN (SELECT {_IQR_BOUNDS} FROM yields) ON {_WITHIN_IQR_BOUNDS}
"""

IQR_FILTERED_YIELDS_BY_CROP = f"""
WITH yields AS (SELECT doc_id, crop, yield FROM crop_data WHERE isfinite(yield))
SELECT yields.*, lower_bound, upper_bound
FROM yields JOIN (SELECT crop, {_IQR_BOUNDS} FROM yields GROUP BY crop) fences
    ON yields.crop IS NOT DISTINCT FROM fences.crop AND {_WITHIN_IQR_BOUNDS}
"""

ITERATIVE_IQR_BOUNDS = f"""
WITH RECURSIVE survivors AS (
    SELECT 1 AS round_no, yield FROM crop_data WHERE isfinite(yield)
    UNION ALL
    SELECT round_no + 1, yield
    FROM survivors JOIN (SELECT round_no, {_IQR_BOUNDS} FROM survivors GROUP BY ALL) USING (round_no)
    QUALIFY {_WITHIN_IQR_BOUNDS} AND NOT bool_and({_WITHIN_IQR_BOUNDS}) OVER ()
)
SELECT round_no, count(*) AS n_before, lower_bound, upper_bound,
    count(*) FILTER (NOT ({_WITHIN_IQR_BOUNDS})) AS n_removed
FROM survivors JOIN (SELECT round_no, {_IQR_BOUNDS} FROM survivors GROUP BY ALL) USING (round_no)
GROUP BY ALL
"""

TRIMMED_FEATURES = f"""
WITH step0 AS (
    SELECT doc_id, production, area, temperature FROM crop_data
    WHERE NOT (isnan(production) OR isnan(area) OR isnan(temperature))
),
step1 AS ({_trim_percentiles("step0", "production")}),
step2 AS ({_trim_percentiles("step1", "area")})
{_trim_percentiles("step2", "temperature")}
"""

INCONSISTENT_YIELDS = """
SELECT doc_id, crop, production, area, yield, production / area AS implied_yield FROM crop_data
WHERE isfinite(production) AND isfinite(area) AND isfinite(yield) AND production > 0 AND area > 0
  AND (yield > 2 * implied_yield OR 2 * yield < implied_yield)
"""

SPLITS_AND_FOLDS = """
SELECT doc_id,
    if(('0x' || md5('42:' || doc_id)[:8])::BIGINT % 100 < 80, 'train', 'test') AS split,
    if(split = 'train', ('0x' || md5('fold42:' || doc_id)[:8])::BIGINT % 3, NULL)::INT AS fold
FROM crop_data
"""
