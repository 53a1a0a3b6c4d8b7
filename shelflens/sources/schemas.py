"""Field names for listings and reviews, and the schemas of their source files and tables."""

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LISTING_FIELDS = (
    "app",
    "category",
    "rating",
    "reviews",
    "app_size",
    "installs",
    "app_type",
    "price",
    "content_rating",
    "genres",
    "last_updated",
    "current_ver",
    "android_ver",
)
LISTING_DETAILS = LISTING_FIELDS[1:]

REVIEW_TEXTS = ("app", "translated_review", "sentiment")
REVIEW_SCORES = ("sentiment_polarity", "sentiment_subjectivity")
REVIEW_FIELDS = REVIEW_TEXTS + REVIEW_SCORES


def _text_schema(
    column_names: Iterable[str], doubles: Collection[str] = ()
) -> StructType:
    return StructType(
        [
            StructField(name, DoubleType() if name in doubles else StringType())
            for name in column_names
        ]
    )


RAW_LISTING = _text_schema(LISTING_FIELDS)
RATED_LISTING = _text_schema(LISTING_FIELDS, doubles=["rating"])
RAW_REVIEW = _text_schema(REVIEW_FIELDS)
SCORED_REVIEW = _text_schema(REVIEW_FIELDS, doubles=REVIEW_SCORES)

CSV_LINE = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

RECEIPT = StructType(
    [
        StructField("receipt_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

CRAWL = StructType(
    [
        StructField("crawl_id", LongType()),
        StructField("crawled_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("removed", BooleanType()),
        *RAW_LISTING,
    ]
)

FEED_REVIEW = StructType(
    [
        StructField("review_id", LongType()),
        StructField("posted_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *SCORED_REVIEW,
    ]
)

TABLES = {
    "apps": RAW_LISTING,
    "app_reviews": RAW_REVIEW,
    "app_csv_lines": CSV_LINE,
    "review_csv_lines": CSV_LINE,
    "csv_receipts": RECEIPT,
    "app_feed": CRAWL,
    "review_feed": FEED_REVIEW,
}
