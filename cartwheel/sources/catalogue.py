"""Catalogue API responses: classify fetches and flatten JSON bodies to rows.

A successful body is JSON in one of three shapes: an array of product
records, a column-oriented object (column -> index text -> value) or one
record.  Validity and shape come from JSON functions without a size limit.
Field values come from ``from_json``, with numbers given as ``price`` quoted
before, which keeps them as written (``1.10`` stays ``1.10``) and leaves
validation to a per-row numeric check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RECORD = ("product_id:bigint,name:string,category:string,price:string,in_stock:boolean")
ARRAY_SCHEMA = f"array<struct<{_RECORD}>>"
RECORD_SCHEMA = f"struct<{_RECORD}>"
COLUMNS_SCHEMA = ("struct<product_id:map<string,bigint>,name:map<string,string>,"
                  "category:map<string,string>,price:map<string,string>,in_stock:map<string,string>>")
PRODUCT_FIELDS = ["product_id", "name", "category", "price", "in_stock"]


def body_shape(body: Column) -> Column:
    """'array', 'columns', 'record' or NULL when the body is not one usable JSON value."""
    # The JSON functions read the first value of a text only; in brackets, all of it counts.
    is_single = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    is_array = is_single & F.json_array_length(body).isNotNull()
    is_object = is_single & F.json_object_keys(body).isNotNull()
    is_columns = F.lit(False)
    for name in PRODUCT_FIELDS:
        is_columns = is_columns | F.json_object_keys(F.get_json_object(body, f"$.{name}")).isNotNull()
    is_columns = is_object & is_columns
    return (F.when(is_array, F.lit("array"))
            .when(is_columns, F.lit("columns"))
            .when(is_object, F.lit("record")))


def _quoted_prices(body: Column) -> Column:
    """The body with each number given as a price in quotes, so that parsing keeps its digits."""
    return F.regexp_replace(body, r'("price"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"')


def _quoted_numbers(body: Column) -> Column:
    """The body with the numbers of all index-to-value objects in quotes."""
    return F.regexp_replace(body, r'("\d+"\s*:\s*)(-?\d[\d.eE+-]*)', '$1"$2"')


def _marked_booleans(body: Column) -> Column:
    """The body with the booleans of all index-to-value objects in a record of their own."""
    return F.regexp_replace(body, r'("\d+"\s*:\s*)(true|false)', '$1{"is":$2}')


def with_fetch_status(responses: DataFrame) -> DataFrame:
    """Add ``shape`` and ``reason`` (``http_<status>``, ``bad_json`` or NULL when usable)."""
    shaped = responses.withColumn(
        "shape", F.when(F.col("http_status") == 200, body_shape(F.col("body"))))
    reason = (F.when(F.col("http_status") != 200,
                     F.concat(F.lit("http_"), F.col("http_status").cast("string")))
              .when(F.col("shape").isNull(), F.lit("bad_json")))
    return shaped.withColumn("reason", reason)


def fetch_failures(responses: DataFrame) -> DataFrame:
    """Failed fetches, with ``recovered`` when a later fetch of the same url in
    the same load succeeded.  The window is per (url, run_date): a handful of
    retries each."""
    status = with_fetch_status(responses)
    w = Window.partitionBy("url", "run_date")
    last_good = F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).over(w)
    return (status.withColumn("__last_good", last_good)
            .where(F.col("reason").isNotNull())
            .select("response_id", "run_date", "url", "reason",
                    F.coalesce(F.col("__last_good") > F.col("fetched_at"), F.lit(False))
                    .alias("recovered")))


def flatten_payloads(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per product record of every usable 200 response.

    Columns: ``keep`` (default ``response_id, run_date``), ``product_id, name,
    category, price_text, in_stock``.  ``in_stock`` is the JSON boolean, any
    other value NULL; missing keys give NULL; duplicated fetches give
    duplicated rows.
    """
    keep = list(keep or ["response_id", "run_date"])
    usable = with_fetch_status(responses).where(F.col("reason").isNull())

    arrays = (usable.where(F.col("shape") == "array")
              .select(*keep, F.inline(F.from_json(_quoted_prices(F.col("body")), ARRAY_SCHEMA))))
    records = (usable.where(F.col("shape") == "record")
               .select(*keep, F.from_json(_quoted_prices(F.col("body")), RECORD_SCHEMA).alias("r"))
               .select(*keep, *[F.col(f"r.{c}").alias(c) for c in PRODUCT_FIELDS]))

    cols = (usable.where(F.col("shape") == "columns")
            .select(*keep, F.from_json("body", COLUMNS_SCHEMA).alias("m"),
                    F.from_json(_quoted_numbers(F.col("body")), "price map<string,string>").alias("written"),
                    F.from_json(_marked_booleans(F.col("body")), "in_stock map<string,string>").alias("marked")))
    empty = F.array().cast("array<string>")
    keys = F.array_distinct(F.concat(*[F.coalesce(F.map_keys(F.col(f"m.{c}")), empty) for c in PRODUCT_FIELDS]))
    stock = F.element_at(F.col("m.in_stock"), F.col("idx"))
    is_boolean = stock.isin("true", "false") & (stock != F.element_at(F.col("marked.in_stock"), F.col("idx")))
    columns = (cols.select(*keep, "m", "written", "marked", F.explode(keys).alias("idx"))
               .select(*keep,
                       F.element_at(F.col("m.product_id"), F.col("idx")).alias("product_id"),
                       F.element_at(F.col("m.name"), F.col("idx")).alias("name"),
                       F.element_at(F.col("m.category"), F.col("idx")).alias("category"),
                       F.element_at(F.col("written.price"), F.col("idx")).alias("price"),
                       F.when(is_boolean, stock == "true").alias("in_stock")))

    rows = arrays.unionByName(records).unionByName(columns)
    return rows.select(*keep, "product_id", "name", "category",
                       F.col("price").alias("price_text"), "in_stock")
