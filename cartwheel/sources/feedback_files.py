"""Daily feedback CSV objects: file selection and record parsing.

Each object row carries one whole CSV file in ``content``.  Records and
fields are split JVM-side with regular expressions that understand
double-quote quoting (doubled quotes, quoted commas and line breaks), so the
work stays inside whole-stage code generation and is spread over the
objects' partitions.  Columns are matched to the header by name, because
files differ in column order and some lack or add columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.numbers import number_value

# Name of a daily feedback object: feedback_YYYY_MM_DD.csv, nothing else.
FILE_NAME_PATTERN = r"^feedback_(\d{4})_(\d{2})_(\d{2})\.csv(?![\s\S])"

# Field values that mean "missing".
MISSING_TOKENS = ["", "N/A", "NA", "NULL", "null", "NaN", "nan", "None"]

# Columns of a feedback record, in staged order.
FEEDBACK_COLUMNS = ["order_id", "customer_id", "feedback_text", "rating", "feedback_date"]

# The text of one field.  Only a quote at its start opens a quoted section,
# which may hold commas and line breaks; any other quote is a plain character.
# Possessive quantifiers keep the regex engine from backtracking on long texts.
_VALUE = r'(?:"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+)'
# One CSV record: fields joined by commas, ended by a line break or the end of the text.
_RECORD = rf'({_VALUE}(?:,{_VALUE})*+)(?:\r\n|\r|\n|\z)'
# One field, preceded by a comma (a comma is prepended to every record).
_FIELD = rf',({_VALUE})'


def file_date(file_name: Column) -> Column:
    """Date in a correctly named feedback object, NULL for any other name."""
    def part(i: int) -> Column:
        return F.regexp_extract(file_name, FILE_NAME_PATTERN, i).cast("int")
    made = F.try_make_timestamp_ntz(part(1), part(2), part(3), F.lit(0), F.lit(0), F.lit(0))
    return F.when(file_name.rlike(FILE_NAME_PATTERN) & (part(1) >= 1), F.to_date(made))


def dated_objects(objects: DataFrame) -> DataFrame:
    """Objects named exactly ``feedback_YYYY_MM_DD.csv`` with their file date."""
    return (objects.withColumn("file_date", file_date(F.col("file_name")))
            .where(F.col("file_date").isNotNull()))


def window_start(run_date: dt.date, watermark: dt.date | None, max_days: int = 7) -> dt.date:
    """First file date a load reads: the day after the mark, at most ``max_days`` back."""
    floor = run_date - dt.timedelta(days=max_days)
    if watermark is None:
        return floor
    return max(watermark + dt.timedelta(days=1), floor)


def window_glob(run_date: dt.date, watermark: dt.date | None, max_days: int = 7) -> str:
    """File-name glob of exactly the daily names a load's window reads.

    Used as ``pathGlobFilter`` when reading files from storage, so only the
    window's files are listed and opened.
    """
    start = window_start(run_date, watermark, max_days)
    days = [start + dt.timedelta(days=i) for i in range((run_date - start).days + 1)]
    if not days:
        return "feedback_{}.csv"
    return "feedback_{" + ",".join(d.strftime("%Y_%m_%d") for d in days) + "}.csv"


def file_window(objects: DataFrame, run_date: dt.date, watermark: dt.date | None,
                max_days: int = 7) -> DataFrame:
    """Objects a load must read for ``run_date``: dated from the window start
    through ``run_date`` inclusive.  The date bounds are literals, so they
    prune by file date before any content is touched."""
    start = window_start(run_date, watermark, max_days)
    return (dated_objects(objects)
            .where(F.col("file_date").between(F.lit(start), F.lit(run_date))))


def _unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undo doubled quotes inside it."""
    pattern = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'
    inner, rest = (F.regexp_extract(field, pattern, i) for i in (1, 2))
    quoted = field.startswith('"') & field.rlike(pattern)
    return F.when(quoted, F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), 1),
                       _unquote)


def split_records(objects: DataFrame) -> DataFrame:
    """One row per CSV data record of each object.

    Output columns: the object columns (without content), ``row_no`` (data
    records numbered from 1 per file, blank lines skipped), ``raw`` (the
    record text as in the file), ``header`` and ``fields`` (unquoted values).
    """
    text = F.regexp_replace(F.col("content"), "^\ufeff", "")
    records = F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda r: r != "")
    keep = [c for c in objects.columns if c != "content"]
    # The header is read once per file, before its records become rows.  The outer form spares Spark a filter on
    # the number of records, for which it would split every text twice; its row for a file without any has no number.
    headed = objects.select(*keep, records.alias("records")).select(
        "*", F.transform(_fields(F.get("records", F.lit(0))), F.trim).alias("header"))
    exploded = (headed.select(*keep, "header", F.posexplode_outer("records").alias("row_no", "raw"))
                .where(F.col("row_no") > 0))
    return exploded.withColumn("fields", _fields(F.col("raw")))


def aligned_records(records: DataFrame) -> DataFrame:
    """Records of one file (``record_no``, ``raw``) with the ``header`` in record 0 and the unquoted ``fields``."""
    top = records.where("record_no = 0").select(F.transform(_fields(F.col("raw")), F.trim).alias("header")).first()
    header = F.array(*map(F.lit, top.header if top else [])).cast("array<string>")
    return records.where("record_no > 0").select("*", header.alias("header"), _fields(F.col("raw")).alias("fields"))


def _field_value(name: str) -> Column:
    idx = F.array_position(F.col("header"), name).cast("int")
    value = F.when(idx > 0, F.try_element_at(F.col("fields"), F.greatest(idx, F.lit(1))))
    return F.when(~value.isin(MISSING_TOKENS), value)


def with_values(records: DataFrame) -> DataFrame:
    """Add text values ``v_<column>`` for the feedback columns and the checks."""
    return records.select(
        "*",
        *[_field_value(c).alias(f"v_{c}") for c in FEEDBACK_COLUMNS],
        (F.size("fields") == F.size("header")).alias("well_formed"),
    )


def corrupt_reason() -> Column:
    """First failing check of a record, NULL for a well-formed record."""
    def bad(name: str, to: str) -> Column:
        v = F.col(f"v_{name}")
        return v.isNotNull() & (number_value(v) if to == "double" else v.try_cast(to)).isNull()
    return (F.when(~F.col("well_formed"), F.lit("field_count"))
            .when(bad("order_id", "bigint"), F.lit("bad_order_id"))
            .when(bad("customer_id", "bigint"), F.lit("bad_customer_id"))
            .when(bad("rating", "double"), F.lit("bad_rating")))


def typed_columns() -> list[Column]:
    return [
        F.col("v_order_id").try_cast("bigint").alias("order_id"),
        F.col("v_customer_id").try_cast("bigint").alias("customer_id"),
        F.col("v_feedback_text").alias("feedback_text"),
        number_value(F.col("v_rating")).alias("rating"),
        F.col("v_feedback_date").alias("feedback_date"),
    ]


def checked_records(objects: DataFrame) -> DataFrame:
    """Every record of correctly named objects with its text values and checks.

    ``good_records`` and ``corrupt_records`` both start from it, so a load
    that needs both parses each file once.
    """
    dated = objects if "file_date" in objects.columns else dated_objects(objects)
    return with_values(split_records(dated)).drop("header", "fields")


def good_records(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed rows of the checked records that have as many fields as their header."""
    return records.where("well_formed").select(
        "object_key",
        F.col("file_name").alias("filename"),
        F.col("row_no").cast("int").alias("row_no"),
        *typed_columns(),
        *list(extra or []),
    )


def corrupt_records(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The checked records that fail a check, with the first ``reason`` that applies."""
    return (records.select("object_key", "file_name", F.col("row_no").cast("int").alias("row_no"),
                           corrupt_reason().alias("reason"), "raw", *list(extra or []))
            .where(F.col("reason").isNotNull()))


def parse_feedback(objects: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Typed feedback rows of correctly named objects, aligned by header name.

    Records whose field count differs from the header's are left out; ids
    that are not integers and ratings that are not numbers become NULL.
    Returns ``object_key, filename, row_no`` and the five feedback columns,
    plus any object columns named in ``extra`` (such as ``file_date``).
    """
    return good_records(checked_records(objects), extra)


def corrupt_feedback(objects: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records of correctly named objects that cannot be read as a good row.

    A record is corrupt when its field count differs from the header's, or
    an id field is present but not an integer, or the rating field is present
    but not a number; ``reason`` names the first that applies.
    """
    return corrupt_records(checked_records(objects), extra)


def read_objects(spark, path: str, glob: str = "*", reader=None) -> DataFrame:
    """Feedback files on storage as object rows, one row per file.

    ``wholetext`` keeps each file in one row so quoted line breaks stay
    inside their record; the file's path, name and modification time come
    from Spark's ``_metadata`` column.  The result has the same columns as
    the recorded object table and feeds the same parser.  ``reader`` may be a
    stream reader with its own options.
    """
    files = ((reader or spark.read).option("pathGlobFilter", glob).option("recursiveFileLookup", True)
             .text(path, wholetext=True))
    return files.select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("uploaded_at"),
        F.col("value").alias("content"),
    )
