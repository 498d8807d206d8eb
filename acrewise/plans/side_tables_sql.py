"""DuckDB reference SQL for the `side_tables` queries."""

from acrewise.plans.common_sql import (
    marker_to_null,
    nan_to_null,
    parse_number,
    union_all,
)

_SHARED_COLUMNS = "row_id bigint, country string, district string, crop_year int, "
_TABLE_SPECIFIC_COLUMNS = {
    "yield_reports": "crop string, area double, production double, yield double",
    "rainfall_readings": "average_rain_fall_mm_per_year string",
    "temperature_readings": "avg_temp double, temp_error double",
    "pesticide_use": "domain_name string, substance string, unit string, use_value double",
}
_COLUMNS = [
    (table, column_no, *column.split())
    for table, specific_columns in _TABLE_SPECIFIC_COLUMNS.items()
    for column_no, column in enumerate(
        (_SHARED_COLUMNS + specific_columns).split(","), start=1
    )
]
_DISTRICT_YEAR_JOIN_CONDITION = """s.country = r.country AND s.district = r.district
    AND s.crop_year = r.crop_year AND s.country <> '' AND s.district <> ''"""

MISSING_VALUES = union_all(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {column_no} AS column_no,
        '{type_name}' AS type_name, count(*) AS n_rows,
        count(*) FILTER ({marker_to_null(f"{name}::VARCHAR")} IS NULL) AS n_missing,
        n_rows - n_missing AS n_present
    FROM {table}
    """ for table, column_no, name, type_name in _COLUMNS)

FIRST_AND_LAST_REPORTS = union_all(f"""
    SELECT '{side}' AS side, (row_number() OVER (ORDER BY row_id))::INT AS row_no, *
    FROM (FROM yield_reports ORDER BY row_id {direction} LIMIT 5)
    """ for side, direction in [("head", "ASC"), ("tail", "DESC")])

DISTINCT_COUNTS = union_all(
    f"""
    SELECT '{name}' AS column_name, count(value) AS n_values, count(DISTINCT value) AS n_distinct
    FROM (SELECT {nan_to_null(name) if type_name == "double" else name} AS value FROM {table})
    """
    for table, _, name, type_name in _COLUMNS
    if table == "pesticide_use" and name != "row_id"
)

LABELS_BY_FIRST_OCCURRENCE = union_all(f"""
    SELECT '{name}' AS column_name, row_number() OVER (ORDER BY min(row_id)) AS value_no,
        {name} AS label, min(row_id) AS first_row_id
    FROM pesticide_use GROUP BY {name}
    """ for name in ["domain_name", "unit", "district"])

UNPARSEABLE_RAINFALL = f"""
SELECT raw_text, count(*) AS n_rows, min(row_id) AS first_row_id,
    100 * count(*) / (SELECT count(*) FROM rainfall_readings) AS pct_rows
FROM (SELECT row_id, average_rain_fall_mm_per_year AS raw_text FROM rainfall_readings)
WHERE raw_text IS NOT NULL AND {parse_number("raw_text")} IS NULL
GROUP BY raw_text
"""

TEMPERATURES_IMPUTED_BY_DISTRICT = f"""
WITH means AS (
    SELECT row_id, {nan_to_null("avg_temp")} AS observed,
        if(country <> '' AND district <> '',
           avg(observed) OVER (PARTITION BY country, district), NULL) AS of_district,
        if(country <> '', avg(observed) OVER (PARTITION BY country), NULL) AS of_country,
        avg(observed) OVER () AS of_table
    FROM temperature_readings
)
SELECT row_id, coalesce(observed, of_district, of_country, of_table) AS avg_temp,
    CASE WHEN observed IS NOT NULL THEN 'observed'
         WHEN of_district IS NOT NULL THEN 'district'
         WHEN of_country IS NOT NULL THEN 'country'
         WHEN of_table IS NOT NULL THEN 'table'
         ELSE 'none' END AS filled_from
FROM means
"""

COVERAGE = f"""
WITH covered AS (
    SELECT country, crop_year,
        EXISTS (FROM rainfall_readings s WHERE {_DISTRICT_YEAR_JOIN_CONDITION}) AS rainfall,
        EXISTS (FROM temperature_readings s WHERE {_DISTRICT_YEAR_JOIN_CONDITION}) AS temperature,
        EXISTS (FROM pesticide_use s WHERE {_DISTRICT_YEAR_JOIN_CONDITION}) AS pesticide
    FROM yield_reports r WHERE country IS NOT NULL AND crop_year IS NOT NULL
)
SELECT country, crop_year, count(*) AS n_reports,
    count(*) FILTER (NOT rainfall) AS no_rainfall,
    count(*) FILTER (NOT temperature) AS no_temperature,
    count(*) FILTER (NOT pesticide) AS no_pesticide,
    count(*) FILTER (rainfall AND temperature AND pesticide) AS n_covered
FROM covered GROUP BY ALL
"""

REPORTS_WITH_CONDITIONS = f"""
SELECT row_id, country, district, crop, crop_year, area, production,
    (SELECT avg({parse_number("average_rain_fall_mm_per_year")})
     FROM rainfall_readings s WHERE {_DISTRICT_YEAR_JOIN_CONDITION}) AS rainfall,
    (SELECT avg({nan_to_null("avg_temp")})
     FROM temperature_readings s WHERE {_DISTRICT_YEAR_JOIN_CONDITION}) AS temperature,
    (SELECT sum({nan_to_null("use_value")} / CASE unit WHEN 'tonnes' THEN 1 WHEN 'kg' THEN 1000 END)
     FROM pesticide_use s WHERE {_DISTRICT_YEAR_JOIN_CONDITION}) AS pesticide,
    yield
FROM yield_reports r
"""

INDEXED_REPORTS = f"""
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_index, row_id,
    nullif(country, '') AS country, nullif(district, '') AS district, crop_year,
    nullif(crop, '') AS crop, {nan_to_null("area")} AS area, {nan_to_null("production")} AS production,
    {nan_to_null("yield")} AS yield
FROM yield_reports
"""

YIELD_TRENDS = """
WITH years AS (
    SELECT country, crop, crop_year, count(*) AS n_reports, sum(area) AS total_area,
        sum(production) AS total_production, total_production / total_area AS annual_yield
    FROM yield_reports
    WHERE country IS NOT NULL AND crop IS NOT NULL AND crop_year IS NOT NULL
      AND isfinite(production) AND isfinite(area) AND area > 0
    GROUP BY country, crop, crop_year
), lines AS (
    SELECT country, crop, regr_slope(annual_yield, crop_year) AS slope,
        regr_intercept(annual_yield, crop_year) AS intercept
    FROM years GROUP BY country, crop HAVING count(*) > 1
)
SELECT years.*, intercept + slope * crop_year AS trend_yield
FROM years LEFT JOIN lines USING (country, crop)
"""
