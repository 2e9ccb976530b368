"""Review sentiment learned from the review text.

The marts classify a review only by its star rating.  This model learns the
same three classes from the title and body alone, so reviews without a
rating, or text that contradicts its rating, can be classified.  It is a
Spark ML pipeline (tokenizer, hashed word counts, multinomial logistic
regression): training and scoring are distributed and
run in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABELS = ("positive", "neutral", "negative")


def sentiment_label(rating: Column | str) -> Column:
    """Training label from stars: 4 and more positive, 3 neutral, 1-2
    negative; other or missing ratings are unlabelled (NULL)."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.when(r >= 4, "positive").when(r == 3, "neutral").when(r.isin(1, 2), "negative")


def review_text(reviews: DataFrame) -> DataFrame:
    """Title and body as one text column; a missing part counts as empty."""
    return reviews.withColumn(
        "text", F.concat_ws(" ", F.coalesce(F.col("review_title"), F.lit("")),
                            F.coalesce(F.col("review_body"), F.lit(""))))


def sentiment_pipeline(num_features: int = 1 << 18, reg_param: float = 0.01,
                       max_iter: int = 100) -> Pipeline:
    """Word counts (hashed) feeding a multinomial logistic regression.

    Review language is carried by which opinion words occur and how often, so
    plain counts beat rarer-word weighting here and keep the model small.
    """
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}']+",
                           toLowercase=True, minTokenLength=1)
    counts = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    label = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="skip")
    model = LogisticRegression(featuresCol="features", labelCol="label_index",
                               family="multinomial", regParam=reg_param,
                               elasticNetParam=0.0, maxIter=max_iter)
    return Pipeline(stages=[words, counts, label, model])


def train_sentiment_model(reviews: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on staged reviews that carry a usable rating."""
    labelled = (review_text(reviews).withColumn("label", sentiment_label("rating"))
                .where(F.col("label").isNotNull()))
    return sentiment_pipeline(**params).fit(labelled)


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted`` (one of the three labels) to staged reviews.  Every
    review gets a prediction, including those with an empty body."""
    indexer = model.stages[-2]
    to_label = IndexToString(inputCol="prediction", outputCol="predicted",
                             labels=indexer.labels)
    scored = model.transform(review_text(reviews).withColumn("label", F.lit(LABELS[0])))
    return to_label.transform(scored)


def score_reviews(train: DataFrame, score: DataFrame) -> DataFrame:
    """Train on ``train`` and classify ``score``: review_id, actual label
    (NULL when unrated) and predicted label."""
    model = train_sentiment_model(train)
    return (predict_sentiment(model, score)
            .select("review_id", sentiment_label("rating").alias("actual"), "predicted"))
