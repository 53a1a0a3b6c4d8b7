"""Review counts and sentiment per genre and posting day."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelflens.catalogue.listings import app_genres
from shelflens.functions.numbers import is_finite
from shelflens.functions.times import interval_literal
from shelflens.operators.skew import is_small
from shelflens.sources.feeds import replay_feed
from shelflens.sources.schemas import FEED_REVIEW
from shelflens.sources.tables import read_table
from shelflens.storage.folders import materialize, output_folder, temporary_folder
from shelflens.storage.keyed_table import KeyedTable
from shelflens.streaming.runtime import (
    append_to_parquet,
    apply_updates,
    await_all,
    deduplicate_review_stream,
)

MAX_DELAY = timedelta(weeks=1)

_KEY = ["genre", "posted_day"]
_TOTALS = ("review_count", "negative_count", "polarity_sum")


def _open_table(spark: SparkSession, folder: str) -> KeyedTable:
    schema = "genre string, posted_day date, review_count bigint, negative_count bigint, polarity_sum double"
    return KeyedTable(spark, f"{folder}/daily_genre_sentiment", schema, _KEY)


def _aggregate_totals(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in _TOTALS), F.max("is_new").alias("is_new")
    )


def start(
    reviews: DataFrame, apps: DataFrame, folder: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Aggregate on-time scored reviews by genre and day, and write late reviews to a separate table.

    Lateness is based on ``received_at - posted_at``, not a watermark, so batch size cannot affect the result.
    Each batch is pre-aggregated by app and day before the catalogue join to reduce skew from popular apps.
    """
    genres = materialize(app_genres(apps))
    table = _open_table(apps.sparkSession, folder)
    is_late = F.col("received_at") - F.col("posted_at") > interval_literal(MAX_DELAY)
    on_time_reviews = deduplicate_review_stream(
        reviews.filter(~is_late & is_finite("sentiment_polarity")),
        "app",
        F.to_date("posted_at").alias("posted_day"),
        F.col("sentiment_polarity").alias("polarity_sum"),
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        increments = batch_df.selectExpr(
            "*",
            "1L AS review_count",
            "bigint(polarity_sum < 0) AS negative_count",
            "true AS is_new",
        )
        with temporary_folder(batch_df.sparkSession, "batch") as temp_dir:
            app_totals = _aggregate_totals(increments, "app", "posted_day")
            # Materializing provides size statistics, so a small batch can be joined without shuffling a large catalogue.
            deltas = (
                app_totals if is_small(genres) else materialize(app_totals, temp_dir)
            ).join(genres, "app")
            merged_totals = _aggregate_totals(
                deltas.unionByName(table.read(), allowMissingColumns=True), *_KEY
            )
            table.upsert(batch_id, merged_totals.filter("is_new"))

    late_reviews = reviews.filter(is_late).dropDuplicates(["review_id"])
    return [
        apply_updates(
            on_time_reviews, process_batch, f"{folder}/checkpoint/daily", interval
        ),
        append_to_parquet(
            late_reviews,
            f"{folder}/late_reviews",
            f"{folder}/checkpoint/late",
            interval,
        ),
    ]


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily review counts and average polarity for each genre."""
    totals = _open_table(spark, folder).read()
    return totals.selectExpr(
        *_KEY,
        "review_count",
        "negative_count",
        "polarity_sum / review_count AS average_polarity",
    )


def read_late_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late reviews that were excluded from the daily totals."""
    return spark.read.schema(FEED_REVIEW).parquet(f"{folder}/late_reviews")


def stream_daily_genre_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream daily review counts and sentiment per genre, storing reviews more than a week late separately."""
    folder = output_folder(spark, output_dir, "stream_daily_genre_sentiment")
    reviews = replay_feed(spark, data_dir, "review_feed", folder)
    await_all(*start(reviews, read_table(spark, data_dir, "apps"), folder))
    return read(spark, folder)
