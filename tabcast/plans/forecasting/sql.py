"""DuckDB reference queries for the forecasting outputs that do not depend on a fitted model."""

from tabcast.plans.sales.sql import WITH_SALES
from tabcast.plans.sql import correlations, table, union_all
from tabcast.sources.schemas import EXTERNAL_MODELS

CLIPPED_SUBMISSION_EXPORT = f"""
SELECT id, CASE WHEN model_0 < 0 THEN 0 WHEN model_0 > 20 THEN 20 ELSE model_0 END AS item_cnt_month
FROM forecast_keys LEFT JOIN {table("model_forecasts")} USING (id)
"""

_MONTH_SUMS = ", ".join(
    f"coalesce(sum(item_cnt_day) FILTER (date_block_num = {month}), 0) AS m_{month}"
    for month in range(34)
)

MONTHLY_COUNT_PIVOT = f"""
SELECT shop_id, item_id, {_MONTH_SUMS}
FROM {table("daily_sales")}
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num BETWEEN 0 AND 33
GROUP BY shop_id, item_id
"""

FORECAST_KEY_HISTORY = f"""
SELECT id, shop_id, item_id, {_MONTH_SUMS}
FROM forecast_keys LEFT JOIN {table("daily_sales")} USING (shop_id, item_id)
GROUP BY id, shop_id, item_id
"""

SEQUENCE_WINDOWS = f"""
SELECT id, step_no, months[step_no + 1] AS train_input, months[step_no + 2] AS forecast_input,
    months[34] AS train_label
FROM (
    SELECT id, unnest(range(33)) AS step_no,
        [{", ".join(f"m_{month}" for month in range(34))}] AS months
    FROM ({FORECAST_KEY_HISTORY})
)
"""

FORECAST_KEYS_ENRICHED = """
SELECT id, shop_id, item_id, shop_name, item_name, item_category_id, item_category_name,
    NULL::DOUBLE AS item_cnt_month
FROM forecast_keys
JOIN shops USING (shop_id)
JOIN item_catalog USING (item_id)
JOIN item_categories USING (item_category_id)
"""

_WITH_HISTORY = f"""{WITH_SALES},
keys AS ({FORECAST_KEYS_ENRICHED}),
history AS (FROM clean WHERE date_block_num IS NOT NULL),
restricted AS (
    FROM history
    WHERE shop_id IN (SELECT shop_id FROM keys) AND item_id IN (SELECT item_id FROM keys)
)"""

FORECAST_KEY_COVERAGE = _WITH_HISTORY + union_all(
    f"""SELECT '{name}' AS data_set, count(DISTINCT shop_id) AS shop_count,
        count(DISTINCT item_id) AS item_count
    FROM {name}""" for name in ("keys", "history", "restricted")
)

BOOSTED_TRAINING_TABLE = f"""{_WITH_HISTORY}
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS item_cnt_month
FROM restricted GROUP BY ALL
"""

_WITH_MATRIX = f"""
WITH forecasts AS {table("model_forecasts")},
matrix AS ({correlations("forecasts", EXTERNAL_MODELS[:10])})"""

MODEL_CORRELATION_MATRIX = f"""{_WITH_MATRIX}
SELECT column_a AS model_a, column_b AS model_b, pair_rows, correlation FROM matrix
"""

MODEL_SUBGROUPS = f"""{_WITH_MATRIX},
ranked AS (
    SELECT column_a AS model_name, avg(correlation) AS mean_correlation,
        row_number() OVER (ORDER BY round(avg(correlation), 9) DESC NULLS LAST, column_a)
            AS model_rank
    FROM matrix GROUP BY column_a
)
SELECT *, [1, 1, 1, 1, 2, 2, 3, 3, 4, 4][model_rank]::BIGINT AS subgroup FROM ranked
"""

MODEL_FORECAST_ERRORS = f"""
WITH scored AS (FROM ({FORECAST_KEY_HISTORY}) LEFT JOIN {table("model_forecasts")} USING (id))
""" + union_all(
    f"""SELECT '{model}' AS model_name, count({model}) AS scored_keys,
        count(*) - count({model}) AS unscored_keys, avg(({model} - m_33) ^ 2) AS mse,
        sqrt(mse) AS rmse
    FROM scored""" for model in EXTERNAL_MODELS
)

BLEND_SUBMISSION = f"""
SELECT id, abs((10 * a + 25 * b + 2 * c + 100 * d) / 137) AS item_cnt_month
FROM (
    SELECT id,
        (5 * model_2 + 5 * model_3 + 2 * model_6 + model_9) / 13 AS a,
        (model_4 + model_5) / 2 AS b,
        (2 * model_7 + model_8) / 3 AS c,
        (5 * model_0 + model_1) / 6 AS d
    FROM {table("model_forecasts")}
)
"""

MODEL_FORECAST_COPIES = f"""
WITH forecasts AS (
    SELECT id, name[7:]::INT AS number, value
    FROM (UNPIVOT {table("model_forecasts")} ON COLUMNS(* EXCLUDE id) INTO NAME name VALUE value)
), identical AS (
    SELECT later.number, earlier.number AS original, count(*) AS shared_rows
    FROM forecasts earlier JOIN forecasts later USING (id)
    WHERE earlier.number < later.number
    GROUP BY ALL HAVING bool_and(earlier.value = later.value)
)
SELECT 'model_' || number AS model_name, 'model_' || min(original) AS copy_of,
    arg_min(shared_rows, original) AS shared_rows
FROM range({len(EXTERNAL_MODELS)}) AS models(number) LEFT JOIN identical USING (number)
GROUP BY number
"""
