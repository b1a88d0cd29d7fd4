"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``,
works on all documents that the one before kept, and returns a table with the
columns of ``documents``; the last returns the pieces of the packed sequences.
``docs`` is read from files, by whose rows the stages tell documents apart: ids
can be missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontaminate, packing, secrets, simhash, toxicity
from cartwheel.llm.common import small_batches, stored, table
from cartwheel.llm.queries import contaminated


def _keyed(docs: DataFrame) -> DataFrame:
    """Each stored document as ``doc``, with its ``text``, ``doc_id`` and ``row_key``.

    The key is unique to each row and the same in every scan: its file's number
    and its place there.
    """
    at = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    files = sorted(r.file for r in at.select("file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(zip(files, range(len(files)))), "file string, number long")
    return at.join(F.broadcast(numbers), "file").select(
        "doc", "doc.text", "doc.doc_id", (F.shiftleft("number", 40) + F.col("at")).alias("row_key"))


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose row key isn't among the ids of ``rejected``."""
    keys = stored(rejected.select(F.col("id").alias("row_key")), "rejected")
    return keyed.join(keys, "row_key", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    small_batches(spark)
    model, keyed = toxicity.fit(docs, table(spark, folder, "labels")), _keyed(docs)
    return _without(keyed, toxicity.score(keyed, model, key="row_key").where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(keyed, shingle=4, distance=4, key="row_key").select("id", "component")
    members = stored(groups.join(keyed.select(F.col("row_key").alias("id"), "doc_id"), "id"), "members")
    first = members.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("first"))
    return _without(keyed, members.join(first.select("first.id"), "id", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents of which at least a twentieth repeats benchmark passages."""
    keyed = _keyed(docs)
    found = decontaminate.find_passages(keyed, table(spark, folder, "benchmark"), key="row_key")
    return _without(keyed, found.where(contaminated()))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of each secret; every document stays."""
    small_batches(spark)
    clean = docs.withColumn("text", secrets.redactor()("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of at most 2048."""
    small_batches(spark)
    return packing.pack(docs, size=2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is written before the next begins."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
