"""Jobs over the daily feedback CSV objects."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.feedback import (
    default_text,
    normalize_date,
    parse_feedback_date,
    rating_is_valid,
    script_of,
)
from cartwheel.operators import orders as ops
from cartwheel.operators.feedback import chain_watermarks, dedupe_first, latest_feedback, load_schedule
from cartwheel.operators.rating_model import train_and_score
from cartwheel.plans.loads import feedback_history, feedback_records
from cartwheel.session import prepare
from cartwheel.sources import tables
from cartwheel.sources.feedback_files import (
    corrupt_feedback,
    dated_objects,
    file_date,
    file_window,
    parse_feedback,
)


def weekly_runs(first: dt.date = dt.date(2024, 1, 9), last: dt.date = dt.date(2024, 4, 16),
                step_days: int = 7) -> list[dt.date]:
    """Run dates of a weekly feedback schedule."""
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=step_days)
    return out


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return tables.feedback_objects(prepare(spark), folder)


def feedback_file_window(spark: SparkSession, folder: str,
                         run_date: dt.date = dt.date(2024, 1, 16),
                         watermark: dt.date | None = dt.date(2024, 1, 9),
                         max_days: int = 7) -> DataFrame:
    """Objects a feedback load must read for a run date and watermark."""
    return file_window(_objects(spark, folder), run_date, watermark, max_days).select(
        "object_key", "file_name", "file_date")


def parse_feedback_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every correctly named object."""
    return parse_feedback(_objects(spark, folder))


def feedback_corrupt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be read as a well-formed row, with a reason."""
    return corrupt_feedback(_objects(spark, folder)).select("object_key", "row_no", "reason", "raw")


def clean_feedback_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's text with special characters and emoji removed."""
    recs = parse_feedback(_objects(spark, folder))
    return recs.select("object_key", "row_no", "feedback_text",
                       default_text(F.col("feedback_text")).alias("clean_text"))


def normalize_feedback_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's date text rewritten as YYYY-MM-DD, NULL when unreadable."""
    recs = parse_feedback(_objects(spark, folder))
    return recs.select("object_key", "row_no", "feedback_date",
                       normalize_date(F.col("feedback_date")).alias("feedback_date_std"))


def feedback_rating_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per object: records, valid ratings, voided ratings and missing ratings."""
    recs = parse_feedback(_objects(spark, folder))
    r = F.col("rating")
    return recs.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(rating_is_valid(r), 1)).alias("n_valid"),
        F.count(F.when(r.isNotNull() & ~rating_is_valid(r), 1)).alias("n_voided"),
        F.count(F.when(r.isNull(), 1)).alias("n_missing"))


def dedupe_feedback_first(spark: SparkSession, folder: str,
                          first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """First record per order in file-date and line order, before any cleaning."""
    recs = feedback_records(_objects(spark, folder))
    if first is not None:
        recs = recs.where(F.col("file_date") >= F.lit(first))
    if last is not None:
        recs = recs.where(F.col("file_date") <= F.lit(last))
    return dedupe_first(recs).select("order_id", "customer_id", "feedback_text", "rating",
                                     "feedback_date", "object_key", "row_no")


def duplicate_feedback_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with several feedback records across all files.

    One aggregation over the parsed records: distinct counts of wrapped
    values (a struct of NULL is itself a value, so NULL text counts as one)
    share a single scan and parse.  Two records agreeing in every parsed
    field make fewer distinct records than records.
    """
    recs = parse_feedback(_objects(spark, folder)).where(F.col("order_id").isNotNull())
    fields = ["customer_id", "feedback_text", "rating", "feedback_date"]
    agg = recs.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("object_key").alias("n_files"),
        F.countDistinct(F.struct("feedback_text")).alias("n_distinct_texts"),
        F.countDistinct(F.struct(*fields)).alias("__distinct_records"),
        F.min("filename").alias("first_file"), F.max("filename").alias("last_file"))
    return (agg.where(F.col("n_records") >= 2)
            .select("order_id", "n_records", "n_files", "n_distinct_texts",
                    (F.col("__distinct_records") < F.col("n_records")).alias("exact_repeat"),
                    "first_file", "last_file"))


def feedback_customer_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Feedback whose customer is not the order's, which the fact join drops."""
    recs = parse_feedback(_objects(spark, folder))
    orders = ops.require_order_keys(tables.oms_orders(spark, folder))
    customers = orders.select("order_id", "customer_id").distinct()
    first_customer = customers.groupBy("order_id").agg(F.min("customer_id").alias("order_customer"))
    matched = recs.join(first_customer, "order_id", "inner")
    hit = customers.select(F.col("order_id").alias("__oid"), F.col("customer_id").alias("__cid"),
                           F.lit(True).alias("__hit"))
    joined = matched.join(hit, (matched.order_id == hit["__oid"])
                          & (matched.customer_id == hit["__cid"]), "left")
    return (joined.where(F.col("__hit").isNull())
            .select("object_key", "row_no", "order_id",
                    F.col("customer_id").alias("feedback_customer"), "order_customer"))


def late_feedback_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records older than their file, or in files uploaded after their day."""
    recs = parse_feedback(_objects(spark, folder), extra=["file_date", "uploaded_at"])
    fdate = parse_feedback_date(F.col("feedback_date"))
    upload_day = F.to_date(F.col("uploaded_at"))
    out = recs.select("object_key", "row_no", "file_date", fdate.alias("feedback_date"),
                      upload_day.alias("__upload_day"))
    return (out.where((F.col("feedback_date") < F.col("file_date"))
                      | (F.col("__upload_day") > F.col("file_date")))
            .select("object_key", "row_no", "file_date", "feedback_date",
                    F.datediff("file_date", "feedback_date").cast("int").alias("days_late"),
                    F.datediff("__upload_day", "file_date").cast("int").alias("upload_days_late")))


def feedback_text_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cleaned feedback texts per script and file month."""
    recs = parse_feedback(_objects(spark, folder), extra=["file_date"])
    scripted = recs.select(F.trunc("file_date", "month").alias("month"),
                           script_of(default_text(F.col("feedback_text"))).alias("script"))
    counts = scripted.groupBy("month", "script").agg(F.count(F.lit(1)).alias("n_records"))
    month_total = F.sum("n_records").over(Window.partitionBy("month"))
    return counts.select("month", "script", "n_records",
                         (F.col("n_records") / month_total).cast("double").alias("share"))


def feedback_coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's valid orders that received any feedback."""
    orders = ops.valid_orders(tables.oms_orders(prepare(spark), folder))
    days = orders.groupBy("order_id").agg(F.min(F.to_date("order_date")).alias("order_day"))
    fb = (parse_feedback(_objects(spark, folder)).where(F.col("order_id").isNotNull())
          .select("order_id").distinct().withColumn("__fb", F.lit(1)))
    joined = days.join(fb, "order_id", "left")
    agg = joined.groupBy("order_day").agg(F.count(F.lit(1)).alias("n_orders"),
                                         F.count("__fb").alias("n_with_feedback"))
    return agg.select("order_day", "n_orders", "n_with_feedback",
                      (F.col("n_with_feedback") / F.col("n_orders")).cast("double").alias("share"))


def staged_feedback_history(spark: SparkSession, folder: str,
                            run_dates: Sequence[dt.date] | None = None,
                            max_days: int = 7) -> DataFrame:
    """Staged feedback of the weekly schedule, each run watermarked by the previous."""
    runs = chain_watermarks(run_dates or weekly_runs())
    return feedback_history(prepare(spark), _objects(spark, folder), runs, max_days)


def latest_feedback_job(spark: SparkSession, folder: str) -> DataFrame:
    """Current feedback per (order_id, customer_id) across the weekly loads."""
    return latest_feedback(staged_feedback_history(spark, folder))


def skipped_feedback_files(spark: SparkSession, folder: str,
                           run_dates: Sequence[dt.date] = (dt.date(2024, 1, 9), dt.date(2024, 2, 1)),
                           max_days: int = 7) -> DataFrame:
    """Objects no windowed load selected, and why (bad_name, too_old, after_last_run)."""
    objects = _objects(spark, folder).select("object_key", "file_name")
    runs = chain_watermarks(list(run_dates))
    schedule = load_schedule(spark, runs, max_days)
    dated = dated_objects(objects)
    read = dated.join(F.broadcast(schedule), "file_date", "left_semi").select("object_key")
    last_run = max(run_dates)
    skipped = objects.join(read, "object_key", "left_anti").withColumn(
        "file_date", file_date(F.col("file_name")))
    reason = (F.when(F.col("file_date").isNull(), F.lit("bad_name"))
              .when(F.col("file_date") > F.lit(last_run), F.lit("after_last_run"))
              .otherwise(F.lit("too_old")))
    return skipped.select("object_key", "file_name", reason.alias("reason"))



def rating_from_text(spark: SparkSession, folder: str, test_share: float = 0.2) -> DataFrame:
    """Every feedback record scored with a rating predicted from its cleaned text."""
    recs = parse_feedback(_objects(spark, folder))
    texts = recs.select("object_key", "row_no", default_text(F.col("feedback_text")).alias("clean_text"),
                        "rating")
    scored = train_and_score(texts, ["object_key", "row_no"], test_share)
    return scored.select("object_key", "row_no", "clean_text", "rating", "split", "predicted_rating")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named as the raw tables).  The parse is
# stated with RE2 regular expressions of the same CSV grammar.

PARSED_FEEDBACK_SQL = r"""
WITH obj AS (
  SELECT object_key, file_name, uploaded_at,
         regexp_replace(content, '^' || chr(65279), '') AS text
  FROM feedback_objects
  WHERE regexp_full_match(file_name, 'feedback_\d{4}_\d{2}_\d{2}\.csv')
    AND try_strptime(substr(file_name, 10, 10), '%Y_%m_%d') IS NOT NULL),
recs AS (
  SELECT object_key, file_name, uploaded_at,
         list_filter(regexp_extract_all(text, '((?:[^"\r\n]|"(?:[^"]|"")*")*)(?:\r?\n|$)', 1), lambda r: r <> '') AS records
  FROM obj),
fielded AS (
  SELECT object_key, file_name, uploaded_at,
         list_transform(regexp_extract_all(',' || records[1], ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: trim(x)) AS header,
         unnest(records[2:]) AS raw, generate_subscripts(records[2:], 1) AS row_no
  FROM recs),
vals AS (
  SELECT *, list_transform(regexp_extract_all(',' || raw, ',("(?:[^"]|"")*"|[^,]*)', 1),
              lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                        THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM fielded),
typed AS (
  SELECT object_key, file_name, uploaded_at, row_no, header, fields,
    CASE WHEN list_position(header, 'order_id') > 0 THEN fields[list_position(header, 'order_id')] END AS v_order_id,
    CASE WHEN list_position(header, 'customer_id') > 0 THEN fields[list_position(header, 'customer_id')] END AS v_customer_id,
    CASE WHEN list_position(header, 'feedback_text') > 0 THEN fields[list_position(header, 'feedback_text')] END AS v_text,
    CASE WHEN list_position(header, 'rating') > 0 THEN fields[list_position(header, 'rating')] END AS v_rating,
    CASE WHEN list_position(header, 'feedback_date') > 0 THEN fields[list_position(header, 'feedback_date')] END AS v_date
  FROM vals WHERE len(fields) = len(header)),
nulled AS (
  SELECT object_key, file_name, uploaded_at, row_no,
    CASE WHEN v_order_id NOT IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None') THEN v_order_id END AS o,
    CASE WHEN v_customer_id NOT IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None') THEN v_customer_id END AS c,
    CASE WHEN v_text NOT IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None') THEN v_text END AS t,
    CASE WHEN v_rating NOT IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None') THEN v_rating END AS r,
    CASE WHEN v_date NOT IN ('', 'N/A', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None') THEN v_date END AS d
  FROM typed)
SELECT object_key, file_name AS filename, CAST(row_no AS INTEGER) AS row_no,
       CAST(strptime(substr(file_name, 10, 10), '%Y_%m_%d') AS DATE) AS file_date, uploaded_at,
       try_cast(o AS BIGINT) AS order_id, try_cast(c AS BIGINT) AS customer_id,
       t AS feedback_text, try_cast(r AS DOUBLE) AS rating, d AS feedback_date
FROM nulled"""

PARSE_FEEDBACK_FILES_SQL = f"""
SELECT object_key, filename, row_no, order_id, customer_id, feedback_text, rating, feedback_date
FROM ({PARSED_FEEDBACK_SQL})"""

CLEAN_FEEDBACK_TEXT_SQL = rf"""
SELECT object_key, row_no, feedback_text,
       COALESCE(regexp_replace(feedback_text, '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x{{85}},.]', '', 'g'),
                'No feedback provided') AS clean_text
FROM ({PARSED_FEEDBACK_SQL})"""

FEEDBACK_DATE_SQL = r"""CASE
  WHEN regexp_full_match(feedback_date, '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(feedback_date, '%Y-%m-%d') AS DATE)
  WHEN regexp_full_match(feedback_date, '\d{4}/\d{1,2}/\d{1,2}') THEN CAST(try_strptime(feedback_date, '%Y/%m/%d') AS DATE)
  WHEN regexp_full_match(feedback_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(feedback_date, '%m/%d/%Y') AS DATE)
  WHEN regexp_full_match(feedback_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
    THEN CAST(try_strptime(feedback_date, '%Y-%m-%d %H:%M:%S') AS DATE) END"""

NORMALIZE_FEEDBACK_DATES_SQL = f"""
SELECT object_key, row_no, feedback_date, strftime({FEEDBACK_DATE_SQL}, '%Y-%m-%d') AS feedback_date_std
FROM ({PARSED_FEEDBACK_SQL})"""

FEEDBACK_RATING_CHECK_SQL = f"""
SELECT object_key, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS n_valid,
       COUNT(*) FILTER (WHERE rating IS NOT NULL AND NOT rating BETWEEN 1 AND 5) AS n_voided,
       COUNT(*) FILTER (WHERE rating IS NULL) AS n_missing
FROM ({PARSED_FEEDBACK_SQL}) GROUP BY object_key"""

DEDUPE_FEEDBACK_FIRST_SQL = f"""
SELECT order_id, customer_id, feedback_text, rating, feedback_date, object_key, row_no
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file_date, object_key, row_no) AS rn
      FROM ({PARSED_FEEDBACK_SQL})) WHERE rn = 1"""

FEEDBACK_FILE_WINDOW_SQL = r"""
SELECT object_key, file_name, CAST(strptime(substr(file_name, 10, 10), '%Y_%m_%d') AS DATE) AS file_date
FROM feedback_objects
WHERE regexp_full_match(file_name, 'feedback_\d{4}_\d{2}_\d{2}\.csv')
  AND CAST(try_strptime(substr(file_name, 10, 10), '%Y_%m_%d') AS DATE) BETWEEN DATE '2024-01-10' AND DATE '2024-01-16'"""

FEEDBACK_CUSTOMER_MISMATCH_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id FROM oms_orders
           WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
m AS (SELECT order_id, MIN(customer_id) AS order_customer FROM o GROUP BY order_id),
p AS ({PARSED_FEEDBACK_SQL})
SELECT p.object_key, p.row_no, p.order_id, p.customer_id AS feedback_customer, m.order_customer
FROM p JOIN m ON m.order_id = p.order_id
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.order_id = p.order_id AND o.customer_id = p.customer_id)"""

FEEDBACK_COVERAGE_DAILY_SQL = rf"""
WITH v AS (
  SELECT order_id, CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM oms_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    AND regexp_full_match(order_date, '\d{{4}}-\d{{1,2}}-\d{{1,2}} \d{{1,2}}:\d{{1,2}}:\d{{1,2}}')),
days AS (SELECT order_id, MIN(d) AS order_day FROM v WHERE d IS NOT NULL GROUP BY order_id),
fb AS (SELECT DISTINCT order_id FROM ({PARSED_FEEDBACK_SQL}) WHERE order_id IS NOT NULL)
SELECT order_day, COUNT(*) AS n_orders, COUNT(fb.order_id) AS n_with_feedback,
       COUNT(fb.order_id) / COUNT(*) AS share
FROM days LEFT JOIN fb ON fb.order_id = days.order_id GROUP BY order_day"""

LATE_FEEDBACK_ROWS_SQL = f"""
WITH p AS (SELECT *, {FEEDBACK_DATE_SQL} AS fd, CAST(uploaded_at AS DATE) AS up
           FROM ({PARSED_FEEDBACK_SQL}))
SELECT object_key, row_no, file_date, fd AS feedback_date,
       CAST(date_diff('day', fd, file_date) AS INTEGER) AS days_late,
       CAST(date_diff('day', file_date, up) AS INTEGER) AS upload_days_late
FROM p WHERE fd < file_date OR up > file_date"""

DUPLICATE_FEEDBACK_REPORT_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_FEEDBACK_SQL}) WHERE order_id IS NOT NULL),
same AS (SELECT order_id, MAX(n) AS max_same FROM (
           SELECT order_id, COUNT(*) AS n FROM p
           GROUP BY order_id, customer_id, feedback_text, rating, feedback_date) GROUP BY order_id),
texts AS (SELECT order_id, COUNT(*) AS n_distinct_texts FROM (
            SELECT DISTINCT order_id, feedback_text FROM p) GROUP BY order_id),
a AS (SELECT order_id, COUNT(*) AS n_records, COUNT(DISTINCT object_key) AS n_files,
             MIN(filename) AS first_file, MAX(filename) AS last_file FROM p GROUP BY order_id)
SELECT a.order_id, a.n_records, a.n_files, t.n_distinct_texts, s.max_same >= 2 AS exact_repeat,
       a.first_file, a.last_file
FROM a JOIN texts t USING (order_id) JOIN same s USING (order_id) WHERE a.n_records >= 2"""

FEEDBACK_TEXT_LANGUAGE_MIX_SQL = rf"""
WITH c AS (
  SELECT CAST(date_trunc('month', file_date) AS DATE) AS month,
         COALESCE(regexp_replace(feedback_text, '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x{{85}},.]', '', 'g'),
                  'No feedback provided') AS t
  FROM ({PARSED_FEEDBACK_SQL})),
s AS (SELECT month, CASE WHEN regexp_matches(t, '[\p{{Han}}\p{{Hiragana}}\p{{Katakana}}]') THEN 'cjk'
                         WHEN regexp_matches(t, '\p{{Latin}}') THEN 'latin'
                         WHEN regexp_matches(t, '\p{{L}}') THEN 'other' ELSE 'none' END AS script FROM c),
n AS (SELECT month, script, COUNT(*) AS n_records FROM s GROUP BY month, script)
SELECT month, script, n_records, n_records / SUM(n_records) OVER (PARTITION BY month) AS share FROM n"""

# Staged feedback of the weekly schedule (run dates 2024-01-09 .. 2024-04-16,
# each watermarked by the previous run): windows are contiguous, so each file
# date from 2024-01-02 belongs to the first run date on or after it.
STAGED_FEEDBACK_WEEKLY_SQL = rf"""
WITH p AS (
  SELECT *, DATE '2024-01-09' + INTERVAL (7 * CAST(ceil(greatest(date_diff('day', DATE '2024-01-09', file_date), 0) / 7.0) AS INTEGER)) DAY AS run
  FROM ({PARSED_FEEDBACK_SQL})
  WHERE file_date BETWEEN DATE '2024-01-02' AND DATE '2024-04-16'),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run, order_id ORDER BY file_date, object_key, row_no) AS rn
                     FROM p) WHERE rn = 1)
SELECT order_id, customer_id,
       COALESCE(regexp_replace(feedback_text, '[^\p{{L}}\p{{N}}_\p{{Z}}\x09-\x0D\x1C-\x1F\x{{85}},.]', '', 'g'),
                'No feedback provided') AS feedback_text,
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating,
       strftime({FEEDBACK_DATE_SQL}, '%Y-%m-%d') AS feedback_date,
       filename, CAST(run AS DATE) AS part_dt
FROM d"""

LATEST_FEEDBACK_SQL = f"""
SELECT order_id, customer_id, feedback_text, rating, feedback_date, filename, part_dt
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, customer_id ORDER BY part_dt DESC, filename) AS rn
      FROM ({STAGED_FEEDBACK_WEEKLY_SQL})) WHERE rn = 1"""

# Windows of the default schedule (2024-01-09 with no mark, then 2024-02-01
# with mark 2024-01-09, seven days back at most).
SKIPPED_FEEDBACK_FILES_SQL = r"""
WITH o AS (
  SELECT object_key, file_name,
         CASE WHEN regexp_full_match(file_name, 'feedback_\d{4}_\d{2}_\d{2}\.csv')
              THEN CAST(try_strptime(substr(file_name, 10, 10), '%Y_%m_%d') AS DATE) END AS d
  FROM feedback_objects)
SELECT object_key, file_name,
       CASE WHEN d IS NULL THEN 'bad_name' WHEN d > DATE '2024-02-01' THEN 'after_last_run'
            ELSE 'too_old' END AS reason
FROM o
WHERE d IS NULL OR NOT (d BETWEEN DATE '2024-01-02' AND DATE '2024-01-09'
                        OR d BETWEEN DATE '2024-01-25' AND DATE '2024-02-01')"""
