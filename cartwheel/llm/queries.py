"""The operators of this subpackage applied to whole tables.

Each function takes ``(spark, folder)``, reads the tables it needs from
``<folder>/<name>.parquet`` and returns one row per document, page or query.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (best_fit, clusters, decontaminate, extract, language, neighbours, packing, perplexity, secrets,
                           simhash, toxicity, vector_codes, warc)
from cartwheel.llm.common import fold, stored, table
from cartwheel.session import run_folder


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, distance=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark passages of 13 words, and of which items."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def contaminated() -> Column:
    """A document of which at least a twentieth repeats benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(fold("doc_id", 5) != 0))
    return toxicity.score(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans."""
    spans = secrets.scan(table(spark, folder, "documents"))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    return spans.select(
        F.col("id").alias("doc_id"), *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    packed = packing.pack(table(spark, folder, "documents"), size=2048, keep_ids=False)
    return packed.drop("ids").withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract.extract(table(spark, folder, "pages")).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language.fit(docs.where(fold("doc_id", 4) != 2))
    return language.identify(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every web page to WARC archives that store repeats once, and list the records read back."""
    warc.write_archives(table(spark, folder, "pages"), path := run_folder(spark, "archives"), min_bytes=100)
    return warc.read_archives(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from nine tenths of them."""
    docs = table(spark, folder, "documents")
    model = perplexity.fit(docs.where(fold("doc_id", 10) != 0))
    return perplexity.score(docs, model).select(
        F.col("id").alias("doc_id"), (fold("id", 10) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), count=20).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def tightly_packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in as few sequences of 2048 tokens as best-fit decreasing needs."""
    packed = best_fit.pack(table(spark, folder, "documents"), size=2048, keep_ids=False)
    return packed.drop("ids").withColumnRenamed("id", "doc_id")


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-part code of every embedding, with the error it leaves by itself and over all embeddings of its label."""
    vectors = table(spark, folder, "embeddings")
    books = vector_codes.fit(vectors, parts=8, entries=16, rounds=6)
    coded = stored(vector_codes.encode(vectors, books), "codes")
    errors = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(_digest(books.ravel())).alias("codebooks_sha256"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding around 40 centroids, and how close the clusters are."""
    vectors = table(spark, folder, "embeddings")
    found, centroids = clusters.cluster(vectors, clusters.hashed_starts(vectors, 40, dims=64, seed=2), rounds=5)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame([(c, n, sum(inertia.values()), _digest(centroids[c])) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(  # one row per centroid
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _digest(numbers) -> str:
    return sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()
