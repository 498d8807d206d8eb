"""DuckDB reference SQL for the output of the `streams` queries once all input is processed."""

from acrewise.plans.common_sql import USABLE_ROWS, nan_to_null, percentile, union_all
from acrewise.plans.deliveries_sql import (
    NORMALIZED_RECORDS,
    OUTCOME_COUNTS,
    SPLIT_LINES,
)

APPENDED_RECORDS = f"SELECT * EXCLUDE (landed_at) FROM ({NORMALIZED_RECORDS})"

DAILY_LINE_OUTCOMES = f"""
SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_day, {OUTCOME_COUNTS},
    100 * (n_short + n_long) / n_lines AS pct_malformed
FROM ({SPLIT_LINES}) GROUP BY landed_day
"""

PROFILE_BY_CROP = union_all(f"""
    SELECT crop, '{name}' AS column_name, count(*) AS n_rows, count(*) - count(x) AS n_missing,
        avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
        min(x) AS min_value, max(x) AS max_value
    FROM (SELECT crop, {nan_to_null(name)} AS x FROM crop_data) WHERE crop IS NOT NULL GROUP BY crop
    """ for name in ["production", "area", "temperature", "yield"])

_IN_TRAINING_RANGE = " AND ".join(
    f"""{name} BETWEEN (SELECT {percentile(name, 5)} FROM training)
               AND (SELECT {percentile(name, 95)} FROM training)"""
    for name in ["production", "area", "temperature"]
)

DAILY_REQUEST_DRIFT = f"""
WITH training AS ({USABLE_ROWS}),
requests AS (
    SELECT DISTINCT request_id, make_timestamp(epoch_us(requested_at))::DATE AS request_day,
        (isfinite(production) AND isfinite(area) AND isfinite(temperature)) IS TRUE AS scorable,
        (country IN (SELECT country FROM training)
         AND crop IN (SELECT crop FROM training)) IS TRUE AS seen,
        {_IN_TRAINING_RANGE} AS usual
    FROM yield_requests WHERE requested_at IS NOT NULL
)
SELECT request_day, count(*) AS n_requests,
    count(*) FILTER (NOT scorable) AS n_unscorable,
    count(*) FILTER (scorable AND NOT seen) AS n_unseen,
    count(*) FILTER (scorable AND NOT usual) AS n_outside
FROM requests GROUP BY request_day
"""
