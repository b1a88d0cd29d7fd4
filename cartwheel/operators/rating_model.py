"""Predict a feedback rating from its cleaned text with Spark ML.

Texts are tokenised on anything that is not a letter or digit (so accented
and CJK words survive), hashed into term frequencies, weighted by IDF and fed
to a linear regression.  Training and scoring are distributed Spark ML
stages; nothing is collected.  A deterministic hash of each record's
identity holds out a share of rated records for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.feedback import RATING_MAX, RATING_MIN, rating_is_valid
from cartwheel.session import run_folder


def held_out(keys: list[str], share: float) -> Column:
    """True for a stable ``share`` of records, by a hash of their identity."""
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(1_000_000))
    return bucket < F.lit(int(share * 1_000_000))


def rating_pipeline(num_features: int = 1 << 16, reg: float = 0.3) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="clean_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LinearRegression(featuresCol="features", labelCol="rating", predictionCol="raw_prediction",
                         regParam=reg, elasticNetParam=0.0, maxIter=50),
    ])


def fit_rating_model(labeled: DataFrame) -> PipelineModel:
    """Fit on records with a valid rating (column ``clean_text`` and ``rating``)."""
    return rating_pipeline().fit(labeled)


def score(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Add ``predicted_rating`` clipped to the rating scale."""
    out = model.transform(records)
    clipped = F.least(F.greatest(F.col("raw_prediction"), F.lit(RATING_MIN)), F.lit(RATING_MAX))
    return out.withColumn("predicted_rating", clipped).drop("tokens", "tf", "features",
                                                           "raw_prediction")


def train_and_score(records: DataFrame, keys: list[str], test_share: float = 0.2) -> DataFrame:
    """Train on rated records outside the held-out share and score every record.

    ``split`` is 'train', 'test' (held out, rated) or 'unrated'.  The marked
    records are stored first, since training reads them several times.
    """
    rated = rating_is_valid(F.col("rating"))
    marked = records.withColumn(
        "split", F.when(~F.coalesce(rated, F.lit(False)), F.lit("unrated"))
        .when(held_out(keys, test_share), F.lit("test")).otherwise(F.lit("train")))
    path = run_folder(records.sparkSession, "rating_records")
    marked.write.parquet(path)
    marked = records.sparkSession.read.schema(marked.schema).parquet(path)
    model = fit_rating_model(marked.where(F.col("split") == "train"))
    return score(model, marked)


def mean_absolute_error(scored: DataFrame, split: str = "test") -> float | None:
    row = (scored.where(F.col("split") == split)
           .agg(F.avg(F.abs(F.col("predicted_rating") - F.col("rating")))).first())
    return None if row is None else row[0]
