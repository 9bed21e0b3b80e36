"""Explicit schemas for the order data. Streams require them, and batch reads skip inference from file footers."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Partition column for tables that are loaded in batches.
BATCH_COLUMN = "load_batch"

_TEXT = StringType()
_INTEGER = LongType()
_NUMBER = DoubleType()
_DATE = DateType()
_INSTANT = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ORDER_DETAILS = {
    "country": _TEXT,
    "region": _TEXT,
    "product": _TEXT,
    "quantity": _INTEGER,
    "price": _NUMBER,
    "item_total": _NUMBER,
    "total_amount": _NUMBER,
}

LANDED_OBJECTS = _schema(
    object_name=_TEXT, updated_at=_INSTANT, size_bytes=_INTEGER, content=_TEXT
)
ORDERS = _schema(
    order_id=_INTEGER, customer_name=_TEXT, order_date=_DATE, **_ORDER_DETAILS
)
# Some shops use non-numeric order IDs, so rows from landed files keep order_id as a string.
LANDED_ORDERS = StructType([StructField("order_id", _TEXT), *ORDERS[1:]])
RESELLER_ORDERS = _schema(
    order_id=_TEXT,
    order_date=_DATE,
    product=_TEXT,
    customer_name=_TEXT,
    ship_to=_TEXT,
    channel=_TEXT,
    quantity=_NUMBER,
    price=_NUMBER,
    discount=_NUMBER,
    total_amount=_NUMBER,
)
ORDER_MESSAGES = _schema(
    message_id=_INTEGER,
    source=_TEXT,
    published_at=_INSTANT,
    order_id=_INTEGER,
    customer_name=_TEXT,
    ordered_at=_INSTANT,
    **_ORDER_DETAILS,
)
COUNTRIES = _schema(country_name=_TEXT, country_code=_TEXT, region=_TEXT)
PRODUCTS = _schema(product=_TEXT, category=_TEXT, price=_NUMBER)
HOLIDAYS = _schema(country_code=_TEXT, holiday_date=_DATE, holiday_name=_TEXT)
FORECAST = _schema(
    forecast_date=_DATE,
    forecasted_sales=_NUMBER,
    forecast_lower_bound=_NUMBER,
    forecast_upper_bound=_NUMBER,
)
FORECAST_RUNS = StructType(
    [*_schema(product=_TEXT, model=_TEXT, run_date=_DATE), *FORECAST]
)
