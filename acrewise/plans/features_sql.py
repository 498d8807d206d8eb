"""DuckDB SQL reference implementations of the `features` queries."""

from acrewise.plans.common_sql import USABLE_ROWS, union_all

_MEASURES = ["production", "area", "temperature"]
_CATEGORICAL_COLUMNS = ["country", "crop"]

_LABELS = union_all(f"""
    SELECT '{name}' AS column_name, {name} AS label,
        (row_number() OVER (ORDER BY count(*) DESC, encode({name})) - 1)::INT AS label_index,
        count(*) AS n_rows
    FROM fitted GROUP BY {name}
    """ for name in _CATEGORICAL_COLUMNS)

_SLOT_VALUE = """
CASE column_name
    WHEN 'production' THEN production
    WHEN 'area' THEN area
    WHEN 'temperature' THEN temperature
    WHEN 'country' THEN if(country = label, 1, 0)
    ELSE if(crop = label, 1, 0) END
"""


def _build_encoding_ctes(training_sql: str) -> str:
    """Build a WITH clause that defines the `fitted`, `labels`, `slots` and `statistics` CTEs."""
    return f"""
    WITH fitted AS ({training_sql}), labels AS ({_LABELS}),
    slots AS (
        SELECT unnest([0, 1, 2]) AS slot, unnest({_MEASURES}) AS column_name, NULL AS label
        UNION ALL
        SELECT (2 + row_number() OVER (ORDER BY column_name, label_index))::INT, column_name, label
        FROM labels
    ),
    statistics AS (
        SELECT *, (SELECT avg({_SLOT_VALUE}) FROM fitted) AS mean_value,
            (SELECT coalesce(stddev_samp({_SLOT_VALUE}), 0) FROM fitted) AS stddev_value
        FROM slots WHERE EXISTS (FROM fitted)
    )
    """


_SCALED_FEATURES = f"""
(SELECT list(if(stddev_value = 0, 0, ({_SLOT_VALUE} - mean_value) / stddev_value) ORDER BY slot)
 FROM statistics) AS features
"""

LABEL_INDEXES = f"{_build_encoding_ctes(USABLE_ROWS)} FROM labels"

SLOT_STATISTICS = f"{_build_encoding_ctes(USABLE_ROWS)} FROM statistics"

UNSEEN_LABELS = union_all(f"""
    SELECT '{name}' AS column_name, {name} AS label,
        count(DISTINCT request_id) AS n_requests, min(request_id) AS first_request_id
    FROM yield_requests ANTI JOIN ({USABLE_ROWS}) USING ({name})
    WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in _CATEGORICAL_COLUMNS)

ONE_HOT_REQUESTS = f"""
{_build_encoding_ctes(USABLE_ROWS)},
known AS (
    SELECT DISTINCT request_id, country, crop,
        ARRAY(SELECT label FROM slots WHERE column_name = 'country' ORDER BY slot) AS countries,
        ARRAY(SELECT label FROM slots WHERE column_name = 'crop' ORDER BY slot) AS crops
    FROM yield_requests
)
SELECT request_id,
    coalesce(list_position(countries, country) - 1, len(countries))::INT AS country_index,
    coalesce(list_position(crops, crop) - 1, len(crops))::INT AS crop_index,
    [if(label = country, 1, 0)::DOUBLE FOR label IN countries] AS country_vector,
    [if(label = crop, 1, 0)::DOUBLE FOR label IN crops] AS crop_vector
FROM known
"""

SPARSE_FEATURES = f"""
{_build_encoding_ctes(USABLE_ROWS)}
SELECT doc_id, (SELECT count(*) FROM slots)::INT AS n_slots,
    ARRAY(SELECT slot FROM slots WHERE {_SLOT_VALUE} <> 0 ORDER BY slot) AS slots,
    ARRAY(SELECT {_SLOT_VALUE} FROM slots WHERE {_SLOT_VALUE} <> 0 ORDER BY slot) AS slot_values
FROM crop_data WHERE NOT (isnan(production) OR isnan(area) OR isnan(temperature))
"""

SCALED_REQUESTS = f"""
{_build_encoding_ctes(USABLE_ROWS)}
SELECT request_id, {_SCALED_FEATURES} FROM (SELECT DISTINCT * FROM yield_requests)
WHERE isfinite(production) AND isfinite(area) AND isfinite(temperature)
"""

SCALED_TEST_ROWS = f"""
{_build_encoding_ctes(f"FROM ({USABLE_ROWS}) WHERE split = 'train'")}
SELECT doc_id, {_SCALED_FEATURES} FROM ({USABLE_ROWS}) WHERE split = 'test'
"""
