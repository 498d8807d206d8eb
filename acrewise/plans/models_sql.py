"""DuckDB SQL for the one `models` query expressible in SQL. Fitted models are tested against NumPy."""

from acrewise.plans.common_sql import USABLE_ROWS

BASELINE_SCORES = f"""
WITH predicted AS (
    SELECT split, yield,
        avg(known) OVER () AS overall,
        coalesce(avg(known) OVER (PARTITION BY r.crop), overall) AS by_crop,
        coalesce(avg(known) OVER (PARTITION BY country, r.crop), by_crop) AS country_crop
    FROM (SELECT *, if(split = 'train', yield, NULL) AS known FROM ({USABLE_ROWS})) r
),
metrics AS (
    SELECT family, split, sqrt(avg((yield - prediction) ^ 2)) AS rmse,
        avg(abs(yield - prediction)) AS mae, 1 - rmse ^ 2 / nullif(var_pop(yield), 0) AS r2
    FROM (UNPIVOT predicted ON overall, by_crop AS crop, country_crop
          INTO NAME family VALUE prediction)
    GROUP BY family, split
)
SELECT family, train.rmse AS train_rmse, test.rmse AS test_rmse,
    train.mae AS train_mae, test.mae AS test_mae, train.r2 AS train_r2, test.r2 AS test_r2,
    test.rmse / nullif(train.rmse, 0) AS overfit_ratio,
    row_number() OVER (ORDER BY test.rmse NULLS LAST, place) = 1 AS is_best
FROM (VALUES (1, 'overall'), (2, 'crop'), (3, 'country_crop')) families (place, family)
    LEFT JOIN (FROM metrics WHERE split = 'train') train USING (family)
    LEFT JOIN (FROM metrics WHERE split = 'test') test USING (family)
"""
