"""DuckDB reference queries that define the expected output of the sales jobs."""

from tabcast.plans.sales.profiles import RETAIL_TABLES
from tabcast.plans.sql import (
    column_summary_sql,
    correlations,
    day_first_date_sql,
    table,
    union_all,
)
from tabcast.sources.schemas import SCHEMAS, STRING

WITH_SALES = f"""
WITH sales AS {table("daily_sales")},
joined AS (
    SELECT sales.*, shop_name, item_name, item_category_id, item_category_name
    FROM sales
    JOIN shops USING (shop_id)
    JOIN item_catalog USING (item_id)
    JOIN item_categories USING (item_category_id)
),
peers AS (
    SELECT date_block_num, shop_id, item_id, count(*) AS peer_count, avg(item_price) AS peer_mean
    FROM joined WHERE item_price > 0 GROUP BY ALL
),
mended AS (
    SELECT joined.* REPLACE (
        CASE WHEN item_price < 0 THEN peer_mean ELSE item_price END AS item_price,
        CASE WHEN item_cnt_day < 0 THEN 0 ELSE item_cnt_day END AS item_cnt_day)
    FROM joined LEFT JOIN peers USING (date_block_num, shop_id, item_id)
),
clean AS (
    SELECT *, item_price * item_cnt_day AS revenue
    FROM mended WHERE item_price < 100000 AND item_cnt_day < 1000
)"""

_SALES_COLUMNS = "sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day"
_CLEAN_VALUES = "date_block_num, shop_id, item_id, item_category_id, item_price, item_cnt_day, revenue"
_NUMBERS = (
    "date_block_num",
    "shop_id",
    "item_id",
    "item_category_id",
    "item_price",
    "item_cnt_day",
)
_TEXTS = ("sale_date", "shop_name", "item_name", "item_category_name")
_NAMES_AND_IDS = ("shop_name", "shop_id", "item_category_name", "item_name", "item_id")

SALES_STAR_JOIN = f"{WITH_SALES} SELECT * FROM joined"

NEGATIVE_SALES_ROWS = f"""{WITH_SALES}
SELECT 'negative_price' AS reason, {_SALES_COLUMNS}, shop_name, item_category_name
FROM joined WHERE item_price < 0
UNION ALL
SELECT 'negative_count', {_SALES_COLUMNS}, shop_name, item_category_name
FROM joined WHERE item_cnt_day < 0
"""

NEGATIVE_PRICE_REPAIR = f"""{WITH_SALES}
SELECT {_SALES_COLUMNS}, coalesce(peer_count, 0) AS peer_count, peer_mean AS repaired_price
FROM joined LEFT JOIN peers USING (date_block_num, shop_id, item_id)
WHERE item_price < 0
"""

NEGATIVE_PRICE_PEERS = f"""{WITH_SALES}
SELECT {_SALES_COLUMNS}, peer_mean AS repaired_price
FROM joined
JOIN peers USING (date_block_num, shop_id, item_id)
SEMI JOIN (FROM joined WHERE item_price < 0) USING (date_block_num, shop_id, item_id)
WHERE item_price > 0
"""

SALES_DATE_VALIDATION = f"""
SELECT sale_date, date_block_num,
    {day_first_date_sql("sale_date")} AS parsed_date,
    12 * (year(parsed_date) - 2021) + month(parsed_date) - 1 AS date_month,
    CASE WHEN coalesce(sale_date, '') = '' THEN 'missing'
         WHEN parsed_date IS NULL THEN 'invalid'
         WHEN date_block_num IS DISTINCT FROM date_month THEN 'other_month'
         ELSE 'ok' END AS status,
    sales_rows
FROM (SELECT sale_date, date_block_num, count(*) AS sales_rows FROM daily_sales GROUP BY ALL)
"""

SALES_CLEANING_AUDIT = f"""{WITH_SALES},
stages (stage_no, stage, rows_changed, rows_left) AS (
    SELECT 0, 'raw', 0, count(*) FROM sales
    UNION ALL SELECT 1, 'item', NULL, count(*) FROM sales JOIN item_catalog USING (item_id)
    UNION ALL SELECT 2, 'category', NULL, count(*)
        FROM sales JOIN item_catalog USING (item_id) JOIN item_categories USING (item_category_id)
    UNION ALL SELECT 3, 'shop', NULL, count(*) FROM joined
    UNION ALL SELECT 4, 'price_repair', count(*) FILTER (item_price < 0), count(*) FROM joined
    UNION ALL SELECT 5, 'count_floor', count(*) FILTER (item_cnt_day < 0), count(*) FROM joined
    UNION ALL SELECT 6, 'price_trim', NULL, count(*) FROM mended WHERE item_price < 100000
    UNION ALL SELECT 7, 'count_trim', NULL, count(*) FROM clean
)
SELECT stage_no::BIGINT AS stage_no, stage,
    coalesce(rows_changed, lag(rows_left) OVER (ORDER BY stage_no) - rows_left) AS rows_affected,
    rows_left
FROM stages
"""

SALES_CLEAN_TABLE = f"""{WITH_SALES}
SELECT {day_first_date_sql("sale_date")} AS sale_date, {_CLEAN_VALUES} FROM clean
"""

SALES_CORRECTIONS_MERGE = f"""
WITH patches AS (
    FROM {table("sales_corrections")}
    WHERE fix_kind = 'patch' AND new_price IS NOT NULL
    QUALIFY correction_id = max(correction_id) OVER (PARTITION BY sale_date, shop_id, item_id)
)
SELECT sale_date, date_block_num, shop_id, item_id,
    coalesce(new_price, item_price) AS item_price, item_cnt_day, correction_id
FROM {table("daily_sales")}
ANTI JOIN (FROM sales_corrections WHERE fix_kind = 'drop') USING (sale_date, shop_id, item_id)
LEFT JOIN patches USING (sale_date, shop_id, item_id)
"""

SALES_CORRECTIONS_AUDIT = f"""
WITH judged AS (
    SELECT *, coalesce(fix_kind = 'drop', false) AS is_drop,
        coalesce(fix_kind = 'patch' AND new_price IS NOT NULL, false) AS is_patch
    FROM {table("sales_corrections")}
    LEFT JOIN (SELECT sale_date, shop_id, item_id, count(*) AS found FROM daily_sales GROUP BY ALL)
        USING (sale_date, shop_id, item_id)
)
SELECT correction_id, fix_kind, coalesce(found, 0) AS matched_rows,
    CASE WHEN sale_date IS NULL OR shop_id IS NULL OR item_id IS NULL OR NOT (is_drop OR is_patch)
              THEN 'unusable'
         WHEN found IS NULL THEN 'unmatched'
         WHEN is_drop THEN 'applied'
         WHEN bool_or(is_drop) OVER target
              OR correction_id < max(correction_id) FILTER (is_patch) OVER target THEN 'overridden'
         ELSE 'applied' END AS status
FROM judged
WINDOW target AS (PARTITION BY sale_date, shop_id, item_id)
"""

SALES_INPUTS_PROFILE = union_all(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name,
        {position}::BIGINT AS column_position, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, {len(SCHEMAS[name])}::BIGINT AS column_count,
        {column_summary_sql(field.name, field.dataType != STRING)}
    FROM {table(name)}"""
    for name in RETAIL_TABLES
    for position, field in enumerate(SCHEMAS[name])
)

JOINED_SALES_PROFILE = WITH_SALES + union_all(
    f"SELECT '{name}' AS column_name, {column_summary_sql(name, name in _NUMBERS)} FROM joined"
    for name in _NUMBERS + _TEXTS
)

SALES_CORRELATION_MATRIX = WITH_SALES + correlations("joined", _NUMBERS)

SALES_DISTINCT_VALUES = WITH_SALES + union_all(
    f"SELECT DISTINCT '{name}' AS column_name, {name}::VARCHAR AS value_text FROM joined"
    for name in _NAMES_AND_IDS
)

SALES_DISTINCT_COUNTS = WITH_SALES + union_all(
    f"SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_count FROM joined"
    for name in _NAMES_AND_IDS
)

_WITH_MEASURES = f"""{WITH_SALES},
measured AS (
    SELECT 'item_price' AS measure, item_price AS value, * FROM mended WHERE item_price IS NOT NULL
    UNION ALL
    SELECT 'item_cnt_day', item_cnt_day, * FROM mended
    WHERE item_price < 100000 AND item_cnt_day IS NOT NULL
),
bounds AS (
    SELECT measure, count(value) AS value_count, avg(value) AS mean_value,
        stddev_samp(value) AS std_value,
        mean_value - 3 * std_value AS lower_bound, mean_value + 3 * std_value AS upper_bound,
        min(value) AS min_value, max(value) AS max_value
    FROM (VALUES ('item_price'), ('item_cnt_day')) AS wanted (measure)
    LEFT JOIN measured USING (measure)
    GROUP BY measure
)"""

SALES_SIGMA_BOUNDS = f"{_WITH_MEASURES} SELECT * FROM bounds"

SALES_SIGMA_OUTLIERS = f"""{_WITH_MEASURES}
SELECT measure, {_SALES_COLUMNS}, upper_bound
FROM measured JOIN bounds USING (measure) WHERE value > upper_bound AND min_value < max_value
"""

SALES_BOX_STATS = f"""{_WITH_MEASURES},
boxes AS (
    SELECT measure, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
        quantile_cont(value, 0.75) AS p75,
        p25 - 1.5 * (p75 - p25) AS low_fence, p75 + 1.5 * (p75 - p25) AS high_fence
    FROM measured GROUP BY measure
)
SELECT measure, p25, p50, p75,
    min(value) FILTER (value >= low_fence) AS low_whisker,
    max(value) FILTER (value <= high_fence) AS high_whisker,
    count(*) FILTER (value < low_fence) AS low_outliers,
    count(*) FILTER (value > high_fence) AS high_outliers
FROM measured JOIN boxes USING (measure) GROUP BY ALL
"""

MONTHLY_ITEM_ROLLUP = f"""{WITH_SALES}
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS item_cnt_month,
    sum(revenue) AS revenue
FROM clean WHERE date_block_num IS NOT NULL GROUP BY ALL
"""


def _revenue_by_keys_sql(*keys: str) -> str:
    return f"""
    SELECT *, round(revenue, 2) = max(round(revenue, 2)) OVER () AS is_best
    FROM (
        SELECT {", ".join(keys)}, sum(revenue) AS revenue, count(*) AS sales_rows
        FROM clean WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)} GROUP BY ALL
    )"""


MONTHLY_REVENUE = WITH_SALES + _revenue_by_keys_sql("date_block_num")

SHOP_MONTH_REVENUE = WITH_SALES + _revenue_by_keys_sql("date_block_num", "shop_name")

CATEGORY_MONTH_REVENUE = WITH_SALES + _revenue_by_keys_sql(
    "date_block_num", "item_category_name"
)

SALES_REPORT = f"""{WITH_SALES}
SELECT 'month' AS scope, date_block_num, 'all' AS group_name, revenue
FROM ({_revenue_by_keys_sql("date_block_num")}) WHERE is_best
UNION ALL
SELECT 'shop', date_block_num, shop_name, revenue
FROM ({_revenue_by_keys_sql("date_block_num", "shop_name")}) WHERE is_best
UNION ALL
SELECT 'category', date_block_num, item_category_name, revenue
FROM ({_revenue_by_keys_sql("date_block_num", "item_category_name")}) WHERE is_best
"""

SALES_CALENDAR_COUNTS = f"""{WITH_SALES},
dated AS (SELECT {day_first_date_sql("sale_date")} AS sold_on FROM clean)
""" + union_all(
    f"""SELECT '{unit}' AS calendar_unit, {unit}(sold_on) AS unit_value, count(*) AS sales_rows
    FROM dated WHERE sold_on IS NOT NULL GROUP BY ALL"""
    for unit in ("year", "month", "day")
)

_WITH_SELLERS = f"""{WITH_SALES},
by_seller AS (
    SELECT 'category' AS scope, item_category_id AS group_id, * FROM clean
    UNION ALL
    SELECT 'shop', shop_id, * FROM clean
),
sellers AS (
    SELECT scope, group_id, count(*) AS sales_rows, avg(revenue) AS mean_revenue,
        1.96 * stddev_samp(revenue) / sqrt(count(*)) AS margin
    FROM by_seller GROUP BY scope, group_id
)"""

MEAN_REVENUE_INTERVALS = f"""{_WITH_SELLERS}
SELECT * EXCLUDE (margin), mean_revenue - margin AS ci_low, mean_revenue + margin AS ci_high
FROM sellers
"""

BEST_SELLER_ROWS = f"""{_WITH_SELLERS},
best AS (
    FROM sellers
    QUALIFY round(mean_revenue, 2) = max(round(mean_revenue, 2)) OVER (PARTITION BY scope)
)
SELECT scope, sale_date, {_CLEAN_VALUES} FROM by_seller SEMI JOIN best USING (scope, group_id)
"""

BEST_MONTH_ROWS = f"""{WITH_SALES},
best AS (FROM ({_revenue_by_keys_sql("date_block_num")}) WHERE is_best)
SELECT sale_date, {_CLEAN_VALUES} FROM clean SEMI JOIN best USING (date_block_num)
"""
