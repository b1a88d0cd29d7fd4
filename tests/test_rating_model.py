"""The rating model learns a rating that the text determines."""

import random

from pyspark.sql import functions as F

from cartwheel.operators.rating_model import mean_absolute_error, train_and_score

# Made-up feedback for the test: the rating follows the wording.
WORDS = {1.0: ["broken", "awful", "refund"], 3.0: ["okay", "average", "fine"],
         5.0: ["excellent", "perfect", "love"]}
FILLER = ["the", "item", "arrived", "box", "order", "día", "好"]


def made_up(spark, n=1500):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        rating = rng.choice(list(WORDS))
        text = " ".join(rng.sample(FILLER, 3) + [rng.choice(WORDS[rating])])
        rows.append((f"obj{i // 50}", i % 50 + 1, text, rating if i % 17 else None))
    return spark.createDataFrame(rows, "object_key string, row_no int, clean_text string, rating double")


def test_held_out_error_beats_mean(spark):
    scored = train_and_score(made_up(spark), ["object_key", "row_no"], test_share=0.25)
    model_mae = mean_absolute_error(scored, "test")
    mean = scored.where("split = 'train'").agg(F.avg("rating")).first()[0]
    base_mae = scored.where("split = 'test'").agg(F.avg(F.abs(F.col("rating") - F.lit(mean)))).first()[0]
    assert model_mae < 0.5 * base_mae
    assert scored.where("split = 'unrated'").count() > 0
    assert scored.where("predicted_rating IS NULL").count() == 0


def test_records_are_computed_once(spark):
    records, computed = made_up(spark, 300), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    scored = train_and_score(records.mapInPandas(count, records.schema), ["object_key", "row_no"])
    assert scored.count() == 300 and computed.value == 300
