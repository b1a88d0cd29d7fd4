"""Declared schemas of the raw inputs and staged tables, and type conforming."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OMS_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
])

OMS_ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(18, 2)),
])

PRODUCT_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FEEDBACK_OBJECTS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

LOAD_MARKS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("last_load_timestamp", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

RAW_TABLES = {
    "oms_orders": OMS_ORDERS,
    "oms_order_items": OMS_ORDER_ITEMS,
    "product_responses": PRODUCT_RESPONSES,
    "feedback_objects": FEEDBACK_OBJECTS,
    "load_marks": LOAD_MARKS,
}

STAGED_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("total_amount", T.DecimalType(18, 2)),
    T.StructField("status", T.StringType()),
    T.StructField("last_updated", T.TimestampNTZType()),
    T.StructField("calculated_total", T.DecimalType(38, 2)),
    T.StructField("is_total_correct", T.BooleanType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("part_dt", T.DateType()),
])

STAGED_PRODUCT = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("valid_product", T.BooleanType()),
    T.StructField("valid_price", T.BooleanType()),
    T.StructField("part_dt", T.DateType()),
])

CURRENT_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("first_seen", T.DateType()),
    T.StructField("last_seen", T.DateType()),
])

STAGED_FEEDBACK = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("feedback_text", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("feedback_date", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("part_dt", T.DateType()),
])

FACT = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("in_stock", T.BooleanType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("feedback_text", T.StringType()),
])

#: The fact as kept up to date: with the run dates of an order's first and last change and the staged line that it shows.
UPKEPT_FACT = T.StructType([
    *FACT.fields,
    T.StructField("added_on", T.DateType()),
    T.StructField("changed_on", T.DateType()),
    T.StructField("line", T.StructType([f for f in STAGED_ORDERS if f.name not in ("calculated_total", "is_total_correct")])),
    T.StructField("order_block", T.LongType()),
])

STATE = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("watermark", T.DateType()),
])


def warehouse_type(dt: T.DataType) -> T.DataType:
    """The warehouse type a column lands as.

    The warehouse knows five types: integer, float, string, boolean and
    timestamp.  Decimals become floats, dates and zone-free times timestamps,
    and anything else is stored as text.
    """
    if isinstance(dt, T.IntegralType):
        return T.LongType()
    if isinstance(dt, (T.FractionalType, T.DecimalType)):
        return T.DoubleType()
    if isinstance(dt, T.BooleanType):
        return dt
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return T.TimestampType()
    return T.StringType()


def conform_types(df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
    """Cast a batch to the warehouse types, or to an existing table's schema.

    With ``schema`` every named column is cast to the table's type (columns
    the batch lacks become typed NULLs, extra batch columns are kept at the
    end).  Without it, each column maps to its warehouse type and nested
    values are rendered as JSON text.  One ``select`` of casts, so Catalyst
    folds it into the neighbouring projection.
    """
    if schema is not None:
        present = set(df.columns)
        cols = [
            (F.col(f.name).cast(f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
        named = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in named]
        return df.select(*cols)
    cols = []
    for f in df.schema.fields:
        target = warehouse_type(f.dataType)
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        elif target == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(target).alias(f.name))
    return df.select(*cols)
