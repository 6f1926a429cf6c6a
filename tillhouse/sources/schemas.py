"""Schemas of the raw tables. Keys can exceed 32 bits, and codes and bands are strings."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillhouse.codes import DEMOGRAPHIC_COLUMNS

INTEGER = LongType()
MONEY = DecimalType(18, 2)
TEXT = StringType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The eight source tables of the dimensional model.
SOURCE_SCHEMAS = {
    "transaction_data": _build_schema(
        household_key=INTEGER,
        basket_id=INTEGER,
        day=INTEGER,
        product_id=INTEGER,
        quantity=INTEGER,
        sales_value=MONEY,
        store_id=INTEGER,
        retail_disc=MONEY,
        trans_time=INTEGER,
        week_no=INTEGER,
        coupon_disc=MONEY,
        coupon_match_disc=MONEY,
    ),
    "causal_data": _build_schema(
        product_id=INTEGER, store_id=INTEGER, week_no=INTEGER, display=TEXT, mailer=TEXT
    ),
    "product": _build_schema(
        product_id=INTEGER,
        manufacturer=INTEGER,
        department=TEXT,
        brand=TEXT,
        commodity_desc=TEXT,
        sub_commodity_desc=TEXT,
        curr_size_of_product=TEXT,
    ),
    "hh_demographic": _build_schema(
        household_key=INTEGER, **dict.fromkeys(DEMOGRAPHIC_COLUMNS, TEXT)
    ),
    "campaign_desc": _build_schema(
        campaign=INTEGER, description=TEXT, start_day=INTEGER, end_day=INTEGER
    ),
    "campaign_table": _build_schema(
        description=TEXT, household_key=INTEGER, campaign=INTEGER
    ),
    "coupon": _build_schema(coupon_upc=INTEGER, product_id=INTEGER, campaign=INTEGER),
    "coupon_redempt": _build_schema(
        household_key=INTEGER, day=INTEGER, coupon_upc=INTEGER, campaign=INTEGER
    ),
}

# The source tables, plus two tables that store one whole file per row.
RAW_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "transaction_files": _build_schema(
        file_id=INTEGER, delivered_at=TimestampNTZType(), body=TEXT
    ),
    "model_documents": _build_schema(doc_id=INTEGER, body=TEXT),
}

# Columns that must not be null, by table.
REQUIRED_COLUMNS = {
    "transaction_data": tuple(
        field.name
        for field in SOURCE_SCHEMAS["transaction_data"]
        if field.dataType == INTEGER
    ),
    "causal_data": ("product_id", "store_id", "week_no"),
    "product": ("product_id",),
    "hh_demographic": ("household_key",),
    "campaign_desc": ("campaign", "start_day", "end_day"),
    "campaign_table": ("household_key", "campaign"),
    "coupon": ("coupon_upc", "product_id", "campaign"),
    "coupon_redempt": ("household_key", "day", "coupon_upc", "campaign"),
}

SALES_LINE_SCHEMA = SOURCE_SCHEMAS["transaction_data"]
