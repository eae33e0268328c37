"""Declared schemas for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()

EXTERNAL_MODELS = tuple(f"model_{number}" for number in range(15))


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PASSENGER_FIELDS = {
    "pclass": BIGINT,
    "passenger_name": STRING,
    "sex": STRING,
    "age": DOUBLE,
    "sibsp": BIGINT,
    "parch": BIGINT,
    "ticket": STRING,
    "fare": DOUBLE,
    "cabin": STRING,
    "embarked": STRING,
}

SCHEMAS = {
    "daily_sales": build_schema(
        sale_date=STRING,
        date_block_num=BIGINT,
        shop_id=BIGINT,
        item_id=BIGINT,
        item_price=DOUBLE,
        item_cnt_day=DOUBLE,
    ),
    "shops": build_schema(shop_id=BIGINT, shop_name=STRING),
    "item_categories": build_schema(item_category_id=BIGINT, item_category_name=STRING),
    "item_catalog": build_schema(
        item_id=BIGINT, item_name=STRING, item_category_id=BIGINT
    ),
    "sales_corrections": build_schema(
        correction_id=BIGINT,
        sale_date=STRING,
        shop_id=BIGINT,
        item_id=BIGINT,
        fix_kind=STRING,
        new_price=DOUBLE,
    ),
    "forecast_keys": build_schema(id=BIGINT, shop_id=BIGINT, item_id=BIGINT),
    "model_forecasts": build_schema(
        id=BIGINT, **dict.fromkeys(EXTERNAL_MODELS, DOUBLE)
    ),
    "passengers_train": build_schema(
        passenger_id=BIGINT, survived=BIGINT, **_PASSENGER_FIELDS
    ),
    "passengers_test": build_schema(passenger_id=BIGINT, **_PASSENGER_FIELDS),
    "passenger_labels": build_schema(
        passenger_id=BIGINT, survived=DOUBLE, earlier_score=DOUBLE
    ),
    "csv_lines": build_schema(
        line_id=BIGINT, feed=STRING, file_name=STRING, line_no=BIGINT, line_text=STRING
    ),
    "training_log": build_schema(
        run_id=BIGINT, epoch_no=BIGINT, batch_no=BIGINT, loss=DOUBLE
    ),
}

# Shorter aliases that source files commonly use for these columns.
COLUMN_ALIASES = {
    "sale_date": "date",
    "passenger_name": "name",
    **{model: model.removeprefix("model_") for model in EXTERNAL_MODELS},
}
