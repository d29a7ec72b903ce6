"""Learning from landed reviews: predict a review's star rating from its text.

A Spark ML pipeline (tokenizer, stop-word removal, hashed term frequencies,
IDF, multinomial logistic regression) trains on reviews with a valid rating
(1 to 5) and text, each review counted once (its latest landing).  Reviews
are split into training and held-out sets by a hash of the review id, so
the split is stable across runs and machines.  The job scores the reviews
whose rating is missing or invalid.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.context import JobContext

HOLDOUT_PERCENT = 20


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Each review once: its row from the latest landed file."""
    from tillroll.plans.reports import latest_review_rows

    return latest_review_rows(reviews.where(F.col("review_id").isNotNull()))


def rating_pipeline(num_features: int = 1 << 16) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                           family="multinomial"),
    ])


def split(reviews: DataFrame):
    labelled = reviews.where(F.col("rating").between(1, 5) & (F.length(F.trim(F.col("review_text"))) > 0))
    bucket = F.pmod(F.xxhash64("review_id"), F.lit(100))
    data = labelled.select("review_id", F.col("review_text").alias("text"),
                           (F.col("rating") - 1).cast("double").alias("label"), bucket.alias("_b"))
    return data.where(F.col("_b") >= HOLDOUT_PERCENT), data.where(F.col("_b") < HOLDOUT_PERCENT)


def train(reviews: DataFrame) -> tuple[PipelineModel, float]:
    """Fit on the training split; return the model and its held-out accuracy."""
    training, held_out = split(reviews)
    model = rating_pipeline().fit(training)
    scored = model.transform(held_out)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).collect()[0]["a"]
    return model, float(acc) if acc is not None else float("nan")


def review_rating_model(spark, root) -> DataFrame:
    """Predicted star rating of every landed review whose rating is missing or invalid."""
    c = JobContext(spark, root)
    reviews = latest_reviews(c.reviews())
    model, accuracy = train(reviews)
    unrated = reviews.where(~F.coalesce(F.col("rating").between(1, 5), F.lit(False))).select(
        "review_id", "product_id", F.coalesce(F.col("review_text"), F.lit("")).alias("text")
    )
    scored = model.transform(unrated)
    return scored.select(
        "review_id", "product_id",
        (F.col("prediction") + 1).cast("int").alias("predicted_rating"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        F.lit(accuracy).alias("holdout_accuracy"),
    )
