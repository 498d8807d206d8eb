"""DuckDB reference SQL for the `steps` queries."""

from acrewise.plans.common_sql import nan_to_null, parse_number
from acrewise.plans.deliveries_sql import (
    NORMALIZED_RECORDS,
    SPLIT_LINES,
    TRIMMED_RECORDS,
)
from acrewise.plans.preparation_sql import (
    COLUMN_PROFILE,
    COMPLETE_ROWS,
    CROP_DATA_TYPES,
)

_RAINFALL = "average_rain_fall_mm_per_year"

LINES_WITHOUT_HEADERS = f"""
SELECT file_name, line_no, line_text FROM ({SPLIT_LINES}) WHERE NOT is_header
"""

LINE_FIELDS = (
    f"SELECT file_name, line_no, coalesce(fields, []) AS fields FROM ({SPLIT_LINES})"
)

NINE_FIELD_LINES = (
    f"SELECT file_name, line_no, line_text FROM ({SPLIT_LINES}) WHERE n_fields = 9"
)

TRIMMED_FIELDS = f"SELECT * EXCLUDE (landed_at) FROM ({TRIMMED_RECORDS})"

WRITTEN_RECORDS = (
    f"SELECT * EXCLUDE (file_name, line_no, landed_at) FROM ({NORMALIZED_RECORDS})"
)

RAINFALL_WITHOUT_BLANKS = f"""
SELECT * REPLACE (nullif(country, '') AS country, nullif(district, '') AS district,
                  nullif({_RAINFALL}, '') AS {_RAINFALL})
FROM rainfall_readings
"""

NUMERIC_RAINFALL = f"SELECT * REPLACE ({parse_number(_RAINFALL)} AS {_RAINFALL}) FROM rainfall_readings"

IMPUTED_AMOUNTS = f"""
SELECT * REPLACE (
    coalesce({nan_to_null("use_value")}, avg({nan_to_null("use_value")}) OVER ()) AS use_value
)
FROM pesticide_use
"""

INTEGER_AMOUNTS = (
    f"SELECT * REPLACE (trunc(use_value)::BIGINT AS use_value) FROM ({IMPUTED_AMOUNTS})"
)

FIRST_READINGS = "FROM temperature_readings ORDER BY row_id LIMIT 5"

LAST_READINGS = "FROM temperature_readings ORDER BY row_id DESC LIMIT 5"

EXPORTED_PESTICIDES = f"""
SELECT row_id, nullif(country, '') AS country, nullif(district, '') AS district, crop_year,
    nullif(domain_name, '') AS domain_name, nullif(substance, '') AS substance,
    nullif(unit, '') AS unit, {nan_to_null("use_value")} AS use_value
FROM pesticide_use
"""

ROW_COUNT = "SELECT count(*) AS n_rows FROM crop_data"

NULL_COUNTS = (
    f"SELECT column_name, n_rows, n_null, n_nan, n_values FROM ({COLUMN_PROFILE})"
)

NON_NULL_COUNTS = f"""
SELECT column_name, list_position({list(CROP_DATA_TYPES)}, column_name) AS column_no, type_name,
    n_rows, n_null + n_nan AS n_missing, n_values AS n_present
FROM ({COLUMN_PROFILE})
"""

NUMERIC_COLUMNS = "SELECT * EXCLUDE (country, crop) FROM crop_data"

NUMERIC_STATISTICS = f"""
SELECT * EXCLUDE (type_name, n_rows, n_null, n_nan) FROM ({COLUMN_PROFILE})
WHERE type_name <> 'string'
"""

REQUIRED_COLUMNS = """
SELECT doc_id, production, area, temperature, country, crop, yield FROM crop_data
"""

ROWS_WITHOUT_MISSING_VALUES = """
FROM crop_data WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(COLUMNS(* EXCLUDE (country, crop)))
"""

ROWS_WITH_REQUIRED_VALUES = f"FROM crop_data SEMI JOIN ({COMPLETE_ROWS}) USING (doc_id)"

POSITIVE_ROWS = f"""
FROM crop_data WHERE {nan_to_null("COLUMNS('^(production|area|temperature|yield)$')")} > 0
"""

DOUBLE_COLUMNS = "SELECT * REPLACE (crop_year::DOUBLE AS crop_year) FROM crop_data"
