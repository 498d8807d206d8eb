"""DuckDB SQL reference implementations of the `deliveries` queries."""

from acrewise.plans.common_sql import parse_number

SPLIT_LINES = r"""
SELECT *,
    line_no = 0 AND contains(line_text, 'State') AS is_header,
    string_split(nullif(rtrim(line_text, ','), ''), ',') AS fields,
    coalesce(len(fields), 0)::INT AS n_fields,
    [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR field IN fields] AS f,
    NOT is_header AND n_fields = 9 AS is_kept
FROM record_lines
"""

TRIMMED_RECORDS = f"""
SELECT file_name, line_no, landed_at,
    f[1] AS state, f[2] AS district, f[3] AS crop_year, f[4] AS crop,
    f[5] AS area, f[6] AS production, f[7] AS rainfall, f[8] AS temperature, f[9] AS pesticide
FROM ({SPLIT_LINES}) WHERE is_kept
"""

NORMALIZED_RECORDS = f"""
SELECT file_name, line_no, landed_at, state, district, crop_year, crop,
    coalesce(nullif(COLUMNS('^(area|production|rainfall|temperature|pesticide)$'), ''), '0')
FROM ({TRIMMED_RECORDS})
"""

KEYS_AND_VALUES = f"""
SELECT file_name, line_no,
    concat_ws(',', state, district, crop_year, crop) AS record_key,
    concat_ws(',', area, production, rainfall, temperature, pesticide) AS record_value
FROM ({NORMALIZED_RECORDS})
"""

NUMBERED_RECORDS = f"""
SELECT row_number() OVER (ORDER BY encode(record_key), encode(record_value)) AS row_no,
    record_key, record_value
FROM ({KEYS_AND_VALUES})
"""

TYPED_RECORDS = f"""
SELECT file_name, line_no, nullif(state, '') AS state, nullif(district, '') AS district,
    if(regexp_full_match(crop_year, '[0-9]{{4}}'), try_cast(crop_year AS INT), NULL) AS crop_year,
    nullif(crop, '') AS crop,
    {parse_number("area")} AS area,
    {parse_number("production")} AS production,
    {parse_number("rainfall")} AS rainfall,
    {parse_number("temperature")} AS temperature,
    {parse_number("pesticide")} AS pesticide
FROM ({TRIMMED_RECORDS})
"""

REJECTED_LINES = f"""
SELECT file_name, line_no,
    CASE WHEN is_header THEN 'header'
         WHEN n_fields = 0 THEN 'no_fields'
         WHEN n_fields < 9 AND len(string_split(line_text, ',')) >= 9 THEN 'empty_last_field'
         WHEN n_fields < 9 THEN 'too_few_fields'
         ELSE 'too_many_fields' END AS reason,
    n_fields, line_text
FROM ({SPLIT_LINES}) WHERE NOT is_kept
"""

OUTCOME_COUNTS = """
    count(*) AS n_lines,
    count(*) FILTER (is_header) AS n_header,
    count(*) FILTER (NOT is_header AND n_fields < 9) AS n_short,
    count(*) FILTER (NOT is_header AND n_fields > 9) AS n_long,
    count(*) FILTER (is_kept) AS n_kept
"""

FILE_AUDIT = f"""
SELECT file_name, {OUTCOME_COUNTS},
    sum(if(is_kept, len([1 FOR field IN f[5:9] IF field = '']), 0))::BIGINT AS n_zero_filled,
    count(*) FILTER (is_kept AND list_contains(f[1:4], '')) AS n_blank_key
FROM ({SPLIT_LINES}) GROUP BY file_name
"""

DUPLICATE_KEYS = f"""
SELECT state, district, crop_year, crop,
    count(*) AS n_records,
    count(DISTINCT file_name) AS n_files,
    count(DISTINCT (area, production, rainfall, temperature, pesticide)) AS n_versions
FROM ({NORMALIZED_RECORDS}) GROUP BY ALL HAVING n_records > 1
"""

ZERO_FILL_BIAS = f"""
WITH cells AS (
    SELECT state, measure, text, {parse_number("text")} AS value
    FROM (UNPIVOT ({TRIMMED_RECORDS}) ON area, production, rainfall, temperature, pesticide
          INTO NAME measure VALUE text)
)
SELECT state, measure,
    count(value) AS n_numbers,
    count(*) FILTER (text = '') AS n_blank,
    count(*) FILTER (text <> '' AND value IS NULL) AS n_other,
    avg(value) AS mean_reported,
    avg(if(text = '', 0, value)) AS mean_zero_filled
FROM cells GROUP BY ALL
"""

LATEST_RECORDS = f"""
SELECT * EXCLUDE (landed_at) FROM ({NORMALIZED_RECORDS})
QUALIFY rank() OVER (PARTITION BY state, district, crop_year, crop
                     ORDER BY landed_at DESC, encode(file_name) DESC) = 1
"""
