"""DuckDB reference queries for the expected output of the CSV jobs."""

from tabcast.plans.sql import day_first_date_sql
from tabcast.sources.schemas import SCHEMAS

_FIELD = '"(?:[^"]|"")*"|[^",]*'
_SPELLINGS = {
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
    "string": "(?s).*",
}

_WITH_FIELDS = f"""
WITH lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text, '({_FIELD})(,({_FIELD}))*') THEN [
            nullif(CASE WHEN field[2] = '"' THEN replace(field[3:-2], '""', '"')
                        ELSE field[2:] END, '')
            FOR field IN regexp_extract_all(',' || line_text, ',(?:{_FIELD})')
        ] END AS fields
    FROM csv_lines WHERE line_text <> ''
)"""


def _try_cast_sql(text: str, data_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '{_SPELLINGS[data_type]}') "
        f"THEN try_cast({text} AS {data_type}) END"
    )


def _parsed_lines_sql(feed: str, table_name: str) -> str:
    """Build a query that parses a feed's data lines; ``fits`` flags those matching the schema."""
    schema = SCHEMAS[table_name]
    cast_exprs = [
        f"{_try_cast_sql(f'fields[{pos}]', field.dataType.simpleString())} AS {field.name}"
        for pos, field in enumerate(schema, 1)
    ]
    type_checks = [
        f"(fields[{pos}] IS NULL OR {name} IS NOT NULL)"
        for pos, name in enumerate(schema.names, 1)
    ]
    return f"""
    SELECT line_id, feed, {", ".join(cast_exprs)},
        coalesce(len(fields) = {len(schema)} AND {" AND ".join(type_checks)}, false) AS fits
    FROM lines WHERE feed = '{feed}' AND line_no <> 1"""


def _null_unless_ok_sql(columns: list[str]) -> str:
    return ", ".join(
        f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for name in columns
    )


SALES_CSV_INGEST = f"""{_WITH_FIELDS},
judged AS (
    SELECT *, {day_first_date_sql("sale_date")} AS sold_on,
        CASE WHEN NOT fits THEN 'malformed'
             WHEN sale_date IS NOT NULL AND sold_on IS NULL THEN 'bad_date'
             ELSE 'ok' END AS status
    FROM ({_parsed_lines_sql("sales", "daily_sales")})
)
SELECT line_id, status, {_null_unless_ok_sql(SCHEMAS["daily_sales"].names)}
FROM (SELECT * REPLACE (sold_on AS sale_date) FROM judged)
"""

PASSENGER_CSV_INGEST = f"""{_WITH_FIELDS}
SELECT line_id, feed, CASE WHEN fits THEN 'ok' ELSE 'malformed' END AS status,
    {_null_unless_ok_sql(SCHEMAS["passengers_train"].names)}
FROM ({_parsed_lines_sql("train", "passengers_train")} UNION ALL BY NAME {_parsed_lines_sql("test", "passengers_test")})
"""

CSV_SCHEMA_INFERENCE = f"""{_WITH_FIELDS},
cells AS (
    SELECT file_name, line_no, len(fields) AS width,
        unnest(range(len(fields))) AS column_position, unnest(fields) AS text
    FROM lines
)
SELECT file_name, column_position, heading.text AS column_name,
    CASE WHEN count(body.text) = 0 THEN 'string'
         WHEN count({_try_cast_sql("body.text", "bigint")}) = count(body.text) THEN 'bigint'
         WHEN count({_try_cast_sql("body.text", "double")}) = count(body.text) THEN 'double'
         ELSE 'string' END AS inferred_type,
    count(body.text) AS non_null_count
FROM (FROM cells WHERE line_no = 1) AS heading
LEFT JOIN (FROM cells WHERE line_no <> 1) AS body USING (file_name, width, column_position)
GROUP BY file_name, column_position, heading.text
"""

CATALOG_CSV_EXPORT = """
SELECT item_id, nullif(item_name, '') AS item_name, item_category_id,
    nullif(item_category_name, '') AS item_category_name
FROM item_catalog LEFT JOIN item_categories USING (item_category_id)
"""
