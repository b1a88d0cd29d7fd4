"""WARC archives of web pages in which a repeated payload is stored once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION, END = "WARC/1.1\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``id, digest, refers_to`` of each page whose payload a page with a smaller id has too.

    Only ids and digests are shuffled here; a payload that very many pages
    share is a join key that adaptive execution splits.
    """
    heads = pages.where(F.col("bytes") >= min_bytes).select("id", "digest")
    first = heads.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return heads.join(first.drop("n"), "digest").where("id > refers_to").select("id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, path: str, min_bytes: int = 100, key: str = "page_id", url: str = "url",
                   html: str = "html") -> None:
    """Write one record per page to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of ``min_bytes`` or more, that with the
    smallest id is stored as a response; the others become revisit records
    that name it and keep its HTTP header.  A null page is an empty payload,
    a page without id is always a response, and repeated rows of the smallest
    id are all responses.  A payload that, with the blank lines behind it, holds
    a line like the first one of a record is stored in base64.
    """
    pages = pages.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
                         F.coalesce(F.col(html), F.lit("")).alias("payload"))
    pages = pages.withColumns({"digest": F.sha2("payload", 256), "bytes": F.octet_length("payload")})
    revisits = resolve_revisits(pages, min_bytes)
    again = F.col("refers_to").isNotNull()
    coded = ~again & F.contains(F.concat("payload", F.lit(END)), F.lit(VERSION))
    address = F.regexp_replace(F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20"), r"WARC/1\.1$", "WARC/1%2E1")
    body = F.when(again, "").when(coded, F.base64("payload")).otherwise(F.col("payload"))

    def urn(name: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), line("Content-Type", "text/html; charset=utf-8"),
                    F.when(coded, line("Content-Encoding", "base64")).otherwise(""),
                    line("Content-Length", F.when(coded, F.octet_length("body")).otherwise(F.col("bytes")).cast("string")),
                    F.lit("\r\n"))
    record = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("id")), line("WARC-Target-URI", address),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(line("WARC-Refers-To", urn("refers_to")), line("WARC-Profile", PROFILE))).otherwise(""),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", (F.octet_length("http") + F.octet_length("body")).cast("string")),
        F.lit("\r\n"), "http", "body")
    (pages.join(revisits, ["id", "digest"], "left").withColumn("body", body).withColumn("http", http)
     .select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` of each record.

    Size and digest of a response are taken from its payload, those of a
    revisit, which has none, from the header that it keeps.
    """
    def rest(text: str, head: str) -> Column:
        return F.substr(F.col(text), F.length(head) + len(END) + 1)

    def value(head: str, name: str) -> Column:
        return F.regexp_extract(F.concat(F.lit("\r\n"), F.col(head)), rf"\r\n{name}: ([^\r]*)", 1)

    def page(name: str) -> Column:
        return F.regexp_extract(value("head", name), r"page:(-?\d+)", 1).try_cast("long")

    records = (spark.read.option("lineSep", VERSION).text(path).where("value != ''")
               .withColumn("head", F.substring_index("value", END, 1)).withColumn("block", rest("value", "head"))
               .withColumn("http", F.substring_index("block", END, 1)).withColumn("body", rest("block", "http"))
               .withColumn("body", F.substr("body", F.lit(1), F.length("body") - len(END))))
    payload = F.when(value("http", "Content-Encoding") == "base64", F.unbase64("body").cast("string")).otherwise(F.col("body"))
    revisit = F.col("record_type") == "revisit"
    return (records.withColumn("record_type", value("head", "WARC-Type")).withColumn("payload", F.when(~revisit, payload))
            .select(page("WARC-Record-ID").alias("id"), value("head", "WARC-Target-URI").alias("url"), "record_type",
                    page("WARC-Refers-To").alias("refers_to"),
                    F.when(revisit, value("http", "Content-Length").cast("long"))
                    .otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
                    F.when(revisit, F.substring_index(value("head", "WARC-Payload-Digest"), ":", -1))
                    .otherwise(F.sha2("payload", 256)).alias("payload_digest"), "payload"))
