"""All jobs and queries that run on a directory of tables, each called as ``query(spark, data_dir)``.

Jobs that write output also accept ``output_dir``. If it is omitted, they use a temporary directory under
``spark.checkpoint.dir`` that is kept until the application ends.
"""

from shelflens.catalogue.genre_pairs import genre_pair_lift
from shelflens.catalogue.market import (
    install_concentration,
    paid_revenue_by_genre,
    price_outliers,
)
from shelflens.catalogue.rankings import top_apps_per_genre, weighted_rating_ranking
from shelflens.catalogue.ratings import (
    catalogue_cube,
    free_paid_rating_gap,
    rating_band_table,
)
from shelflens.catalogue.technical import (
    catalogue_in_true_units,
    os_version_reach,
    update_recency,
)
from shelflens.exports.by_genre import genre_partitioned_export
from shelflens.exports.enriched_reviews import enriched_reviews_export
from shelflens.exports.review_exchange import delimited_review_export
from shelflens.feeds.consistency import contradictory_crawls
from shelflens.feeds.current_catalogue import catalogue_upsert
from shelflens.feeds.daily_table import daily_sentiment_backfill
from shelflens.feeds.freshness import recrawl_queue
from shelflens.feeds.history import listing_history, price_changes
from shelflens.feeds.life_cycle import listing_survival, trending_apps
from shelflens.feeds.monitoring import (
    review_feed_lateness,
    review_sample_per_app,
    rolling_app_sentiment,
)
from shelflens.feeds.rising_words import rising_complaint_words
from shelflens.feeds.sentiment_totals import incremental_sentiment_merge
from shelflens.feeds.shifts import sentiment_shifts
from shelflens.feeds.snapshots import monthly_genre_metrics
from shelflens.feeds.versions import (
    price_change_impact,
    release_impact,
    sentiment_by_version,
)
from shelflens.ingest.delivery_checks import csv_delivery_check, csv_schema_inference
from shelflens.ingest.delivery_diff import catalogue_delivery_diff
from shelflens.ingest.drift import catalogue_delivery_drift
from shelflens.ingest.landing import catalogue_csv_ingest, review_csv_ingest
from shelflens.ingest.overlap import review_delivery_overlap
from shelflens.models.app_outcomes import million_install_prediction, rating_imputation
from shelflens.models.coverage_weights import review_coverage_weights
from shelflens.models.review_text import polarity_scorer, sentiment_label_classifier
from shelflens.models.segments import app_segments
from shelflens.models.topics import review_topics
from shelflens.models.volume_forecast import review_volume_forecast
from shelflens.models.weekly_trend import mix_adjusted_sentiment_trend
from shelflens.plans.best_apps import best_apps_export
from shelflens.plans.catalogue_sentiment import catalogue_sentiment_export
from shelflens.plans.clean_catalogue import clean_catalogue
from shelflens.plans.genre_metrics import genre_metrics_export, stored_genre_metrics
from shelflens.plans.refresh import refresh_all_outputs
from shelflens.plans.sentiment_report import average_sentiment_report
from shelflens.quality.duplicates import (
    catalogue_one_row_per_app,
    duplicate_listing_conflicts,
)
from shelflens.quality.funnel import genre_metrics_funnel
from shelflens.quality.profiling import (
    catalogue_column_profile,
    cleaning_loss_audit,
    review_label_audit,
)
from shelflens.quality.reconciliation import (
    orphan_review_matches,
    reconciled_app_sentiment,
    review_coverage,
)
from shelflens.quality.repair import repaired_catalogue
from shelflens.quality.spellings import spelling_variants
from shelflens.quality.validation import catalogue_validation
from shelflens.reviews.bootstrap import genre_sentiment_bootstrap
from shelflens.reviews.per_app import (
    app_sentiment_profile,
    best_apps_with_bad_reviews,
    extreme_reviews_per_app,
    repeat_free_app_sentiment,
)
from shelflens.reviews.per_genre import (
    genre_polarity_quartiles,
    rating_sentiment_correlation,
    weighted_genre_metrics,
)
from shelflens.reviews.reliability import (
    genre_sentiment_influence,
    shrunk_app_sentiment,
)
from shelflens.reviews.rings import copied_review_rings
from shelflens.reviews.wording import genre_complaint_words, word_sentiment
from shelflens.sketches.distinct_counts import (
    approx_genre_distinct_counts,
    approx_reviewed_apps_by_period,
)
from shelflens.sketches.distributions import (
    approx_app_polarity_quantiles,
    approx_complaint_phrases,
)
from shelflens.streaming.app_sentiment import stream_app_sentiment
from shelflens.streaming.best_apps import stream_best_apps
from shelflens.streaming.catalogue_files import stream_clean_catalogue
from shelflens.streaming.daily_genres import stream_daily_genre_sentiment
from shelflens.streaming.genre_metrics import stream_genre_metrics
from shelflens.streaming.negative_bursts import stream_negative_bursts
from shelflens.streaming.removals import stream_reviews_around_removal
from shelflens.streaming.review_archive import stream_review_archive
from shelflens.warehouse.maintenance import review_store_maintenance
from shelflens.warehouse.publishing import gated_catalogue_publish
from shelflens.warehouse.star_schema import review_warehouse_load

__all__ = [
    "average_sentiment_report",
    "best_apps_export",
    "clean_catalogue",
    "catalogue_sentiment_export",
    "genre_metrics_export",
    "refresh_all_outputs",
    "stored_genre_metrics",
    "catalogue_csv_ingest",
    "review_csv_ingest",
    "csv_schema_inference",
    "csv_delivery_check",
    "catalogue_delivery_diff",
    "catalogue_delivery_drift",
    "review_delivery_overlap",
    "catalogue_column_profile",
    "cleaning_loss_audit",
    "catalogue_validation",
    "review_label_audit",
    "review_coverage",
    "orphan_review_matches",
    "reconciled_app_sentiment",
    "duplicate_listing_conflicts",
    "spelling_variants",
    "catalogue_one_row_per_app",
    "repaired_catalogue",
    "genre_metrics_funnel",
    "catalogue_in_true_units",
    "top_apps_per_genre",
    "weighted_rating_ranking",
    "catalogue_cube",
    "rating_band_table",
    "paid_revenue_by_genre",
    "install_concentration",
    "free_paid_rating_gap",
    "update_recency",
    "genre_pair_lift",
    "price_outliers",
    "os_version_reach",
    "repeat_free_app_sentiment",
    "app_sentiment_profile",
    "weighted_genre_metrics",
    "genre_polarity_quartiles",
    "rating_sentiment_correlation",
    "best_apps_with_bad_reviews",
    "extreme_reviews_per_app",
    "word_sentiment",
    "genre_complaint_words",
    "copied_review_rings",
    "shrunk_app_sentiment",
    "genre_sentiment_influence",
    "genre_sentiment_bootstrap",
    "enriched_reviews_export",
    "genre_partitioned_export",
    "delimited_review_export",
    "gated_catalogue_publish",
    "review_warehouse_load",
    "review_store_maintenance",
    "catalogue_upsert",
    "listing_history",
    "incremental_sentiment_merge",
    "daily_sentiment_backfill",
    "price_changes",
    "sentiment_by_version",
    "release_impact",
    "price_change_impact",
    "rolling_app_sentiment",
    "sentiment_shifts",
    "rising_complaint_words",
    "monthly_genre_metrics",
    "trending_apps",
    "listing_survival",
    "recrawl_queue",
    "contradictory_crawls",
    "review_feed_lateness",
    "review_sample_per_app",
    "stream_app_sentiment",
    "stream_clean_catalogue",
    "stream_best_apps",
    "stream_genre_metrics",
    "stream_daily_genre_sentiment",
    "stream_review_archive",
    "stream_negative_bursts",
    "stream_reviews_around_removal",
    "approx_genre_distinct_counts",
    "approx_app_polarity_quantiles",
    "approx_complaint_phrases",
    "approx_reviewed_apps_by_period",
    "mix_adjusted_sentiment_trend",
    "review_coverage_weights",
    "app_segments",
    "sentiment_label_classifier",
    "polarity_scorer",
    "rating_imputation",
    "million_install_prediction",
    "review_volume_forecast",
    "review_topics",
]
