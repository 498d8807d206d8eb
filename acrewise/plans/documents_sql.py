"""DuckDB SQL reference implementations of the `documents` queries."""

from acrewise.plans.common_sql import (
    parse_integer,
    marker_to_null,
    parse_number,
    union_all,
)

_MEASURES = ["area", "production", "rainfall", "temperature", "pesticide", "yield"]
_COLUMNS = ["country", "crop", "crop_year", *_MEASURES]
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'

SPLIT_CSV_LINES = f"""
SELECT *,
    regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1) AS raw,
    [if(text[1] = '"', replace(text[2:-2], '""', '"'), text) FOR text IN raw] AS unquoted,
    [{marker_to_null("text")} FOR text IN unquoted] AS f,
    CASE WHEN NOT regexp_full_match(line_text || ',', '(({_CSV_FIELD_PATTERN}),)+') THEN 'broken_quoting'
         WHEN len(raw) > 9 THEN 'too_many_fields' END AS flaw
FROM crop_csv_lines WHERE line_no <> 0 AND line_text <> ''
"""

PARSED_CSV_LINES = f"""
SELECT *, coalesce(flaw, if(list_count(f[3:9]) > list_count([crop_year, {", ".join(_MEASURES)}]),
                            'mistyped_value', NULL)) AS problem
FROM (
    SELECT *, f[1] AS country, f[2] AS crop, {parse_integer("f[3]", "INT")} AS crop_year,
        {", ".join(f"{parse_number(f'f[{i}]')} AS {name}" for i, name in enumerate(_MEASURES, 4))}
    FROM ({SPLIT_CSV_LINES})
)
"""

WELL_FORMED_CSV_ROWS = f"""
SELECT file_name, {", ".join(_COLUMNS)} FROM ({PARSED_CSV_LINES}) WHERE problem IS NULL
"""

COMPLETE_CSV_ROWS = f"FROM ({WELL_FORMED_CSV_ROWS}) WHERE COLUMNS(*) IS NOT NULL"

MALFORMED_CSV_LINES = f"""
SELECT file_name, line_no, problem, line_text FROM ({PARSED_CSV_LINES}) WHERE problem IS NOT NULL
"""

_CSV_VALUE_COUNTS = union_all(f"""
    SELECT {i} AS column_no, '{name}' AS column_name,
        count(*) - count(f[{i}]) AS n_missing,
        count({parse_integer(f"f[{i}]", "BIGINT")}) AS n_integer,
        count({parse_number(f"f[{i}]")}) - n_integer AS n_decimal,
        count(f[{i}]) - n_integer - n_decimal AS n_text
    FROM lines WHERE flaw IS NULL
    """ for i, name in enumerate(_COLUMNS, start=1))

CSV_COLUMN_TYPES = f"""
WITH lines AS ({SPLIT_CSV_LINES})
SELECT *, CASE WHEN n_text > 0 THEN 'string'
               WHEN n_decimal + n_missing > 0 THEN 'double'
               ELSE 'bigint' END AS inferred_type
FROM ({_CSV_VALUE_COUNTS})
"""

_DOCUMENT_VALUES = """
SELECT document_id, entry.key AS name, entry.type AS kind, entry.value ->> '$' AS text
FROM crop_documents, json_each(if(try(json_type(body)) = 'OBJECT', body, '{}')) entry
QUALIFY row_number() OVER (PARTITION BY document_id, entry.key ORDER BY entry.id DESC) = 1
"""

_DOCUMENT_MEASURES = ", ".join(
    f"any_value({parse_number('text')}) FILTER (name = '{name.title()}') AS {name}"
    for name in _MEASURES
)

TYPED_DOCUMENTS = f"""
SELECT document_id,
    any_value(text) FILTER (name = 'Country') AS country,
    any_value(text) FILTER (name = 'Crop') AS crop,
    any_value(try_cast(text AS INT)) FILTER (name = 'Year' AND kind LIKE '%BIGINT') AS crop_year,
    {_DOCUMENT_MEASURES}
FROM crop_documents LEFT JOIN ({_DOCUMENT_VALUES}) USING (document_id)
GROUP BY document_id
"""

DOCUMENT_FIELD_TYPES = f"""
SELECT name AS field_name, count(*) AS n_documents,
    count(*) FILTER (kind = 'NULL') AS n_null,
    count(*) FILTER (kind <> 'VARCHAR' AND regexp_full_match(text, '-?[0-9]+')) AS n_integer,
    count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) - n_integer AS n_decimal,
    count(*) FILTER (kind = 'BOOLEAN') AS n_boolean,
    count(*) FILTER (kind IN ('VARCHAR', 'ARRAY', 'OBJECT')) AS n_other,
    CASE n_documents - n_null
        WHEN 0 THEN 'null'
        WHEN n_integer THEN 'bigint'
        WHEN n_integer + n_decimal THEN 'double'
        WHEN n_boolean THEN 'boolean'
        ELSE 'string' END AS inferred_type
FROM ({_DOCUMENT_VALUES}) GROUP BY name
"""

DOCUMENTS_MISSING_FIELDS = f"""
WITH present AS (
    SELECT document_id, list(name) AS names
    FROM crop_documents LEFT JOIN ({_DOCUMENT_VALUES}) USING (document_id) GROUP BY document_id
), checked AS (
    SELECT document_id,
        [name FOR name IN ['Production', 'Area', 'Temperature', 'Country', 'Crop', 'Yield']
         IF NOT list_contains(names, name)] AS lacking
    FROM present
)
SELECT document_id, array_to_string(lacking, ',') AS missing_fields, len(lacking)::INT AS n_missing
FROM checked WHERE len(lacking) > 0
"""
