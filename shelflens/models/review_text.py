"""Predict sentiment labels and polarity scores from review text alone.

Both are linear models on hashed term frequencies, so no vocabulary is needed. A saved model accepts raw text,
so later scoring requires only ``PipelineModel.load`` and one of the ``predict_`` functions.
"""

from datetime import datetime

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.feeds.events import deduplicate_reviews
from shelflens.functions.numbers import clamp
from shelflens.functions.times import timestamp_ntz_literal
from shelflens.models.training import fit
from shelflens.reviews.scores import LABELS
from shelflens.sources.tables import read_table
from shelflens.storage.folders import materialize, output_folder

TRAINING_CUTOFF = datetime(2024, 6, 1)

# A term is a word, or a negation plus the following word, so that "not good" does not count as "good".
_TERM_PATTERN = r"(?:not|no|never) +\p{L}+|\p{L}++(?:['’](?<=\p{L}n.)t +\p{L}+)?"
_NUM_HASH_FEATURES = 2**18


def _fit_text_pipeline(
    estimator: Estimator, train_df: DataFrame, default_label: float
) -> PipelineModel:
    """Fit a pipeline on ``translated_review`` and ``label``. With no training rows, it predicts ``default_label``."""
    feature_stages = [
        RegexTokenizer(
            inputCol="translated_review",
            outputCol="terms",
            pattern=_TERM_PATTERN,
            gaps=False,
        ),
        HashingTF(inputCol="terms", outputCol="counts", numFeatures=_NUM_HASH_FEATURES),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    return fit(
        feature_stages,
        estimator,
        materialize(train_df.select("translated_review", "label")),
        default_label,
    )


def _split(
    feed: DataFrame, label: Column, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split reviews with text into deduplicated training (labelled, received before ``cutoff``) and scoring sets."""
    reviews = feed.filter("translated_review IS NOT NULL").withColumn("label", label)
    is_train = F.col("label").isNotNull() & (
        F.col("received_at") < timestamp_ntz_literal(cutoff)
    )
    columns = "translated_review", "sentiment", "label"
    return deduplicate_reviews(reviews.filter(is_train), *columns), deduplicate_reviews(
        reviews.filter(~is_train), *columns
    )


def train_label_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a classifier on ``translated_review``, where ``label`` is the sentiment's index in ``LABELS``."""
    estimator = LogisticRegression(family="multinomial", regParam=0.002, maxIter=20)
    return _fit_text_pipeline(estimator, train_df, float(LABELS.index("Neutral")))


def predict_labels(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` to reviews, which must have non-null text."""
    prediction = F.get(F.lit(list(LABELS)), F.col("prediction").cast("int"))
    return model.transform(reviews).select(
        *reviews.columns, prediction.alias("predicted_sentiment")
    )


def train_polarity_scorer(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression on ``translated_review``, where ``label`` is the polarity."""
    return _fit_text_pipeline(
        LinearRegression(regParam=0.002, solver="l-bfgs", maxIter=20), train_df, 0.0
    )


def predict_polarities(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_polarity``, clamped to [-1, 1], to reviews, which must have non-null text."""
    prediction = clamp(F.col("prediction"), -1, 1)
    return model.transform(reviews).select(
        *reviews.columns, prediction.alias("predicted_polarity")
    )


def sentiment_label_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a sentiment classifier on labelled reviews received before ``cutoff``, save it, and classify the rest."""
    position = F.array_position(F.lit(list(LABELS)), F.col("sentiment"))
    train_df, scoring_df = _split(
        read_table(spark, data_dir, "review_feed"),
        F.when(position > 0, position - 1.0),
        cutoff,
    )
    model = train_label_classifier(train_df)
    model.write().overwrite().save(output_folder(spark, output_dir, "label_classifier"))
    return predict_labels(model, scoring_df).select(
        "review_id", "sentiment", "predicted_sentiment"
    )


def polarity_scorer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a polarity model on labelled reviews received before ``cutoff``, save it, and score the rest."""
    polarity = F.col("sentiment_polarity")
    feed = read_table(spark, data_dir, "review_feed")
    train_df, scoring_df = _split(
        feed, F.when(polarity.between(-1, 1), polarity), cutoff
    )
    model = train_polarity_scorer(train_df)
    model.write().overwrite().save(output_folder(spark, output_dir, "polarity_scorer"))
    return predict_polarities(model, scoring_df).selectExpr(
        "review_id", "label AS known_polarity", "predicted_polarity"
    )
