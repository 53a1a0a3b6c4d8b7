"""Run a streaming job on its input directories: ``python -m shelflens.streaming JOB INPUT... OUT``."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelflens.cli import add_session_options, job_session, preview
from shelflens.sources.csv_files import read_csv_stream
from shelflens.sources.feeds import read_feed_stream
from shelflens.sources.schemas import RAW_LISTING
from shelflens.streaming import (
    app_sentiment,
    best_apps,
    catalogue_files,
    daily_genres,
    genre_metrics,
    negative_bursts,
    removals,
    review_archive,
)
from shelflens.streaming.runtime import await_all


class _JobInput(NamedTuple):
    argument: str
    help: str
    read: Callable[[SparkSession, str], DataFrame]


_CRAWLS = _JobInput(
    "crawls_dir",
    "where crawls arrive as Parquet",
    partial(read_feed_stream, name="app_feed"),
)
_REVIEWS = _JobInput(
    "reviews_dir",
    "where reviews arrive as Parquet",
    partial(read_feed_stream, name="review_feed"),
)
_FILES = _JobInput(
    "catalogue_dir",
    "where listings arrive as CSV",
    partial(read_csv_stream, schema=RAW_LISTING),
)
_APPS = _JobInput(
    "apps_path",
    "the stored catalogue",
    lambda spark, path: spark.read.schema(RAW_LISTING).parquet(path),
)

_JOBS = {
    "app_sentiment": (app_sentiment, [_REVIEWS]),
    "best_apps": (best_apps, [_CRAWLS]),
    "catalogue_files": (catalogue_files, [_FILES]),
    "daily_genres": (daily_genres, [_REVIEWS, _APPS]),
    "genre_metrics": (genre_metrics, [_CRAWLS, _REVIEWS]),
    "negative_bursts": (negative_bursts, [_REVIEWS]),
    "removals": (removals, [_CRAWLS, _REVIEWS]),
    "review_archive": (review_archive, [_REVIEWS]),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelflens-stream", description="Keep a table current from arriving files."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, (job, inputs) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.start.__doc__
        )
        for source in inputs:
            job_parser.add_argument(source.argument, help=source.help)
        job_parser.add_argument(
            "output_dir",
            help=f"tables and checkpoints are kept in its subfolder live_{name}",
        )
        job_parser.add_argument(
            "--interval",
            help='such as "1 minute"; without it, the job catches up and ends',
        )
        add_session_options(job_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    job, inputs = _JOBS[args.job]
    folder = f"{args.output_dir}/live_{args.job}"
    with job_session(f"shelflens-stream-{args.job}", args.conf) as spark:
        input_dfs = [
            source.read(spark, getattr(args, source.argument)) for source in inputs
        ]
        queries = job.start(*input_dfs, folder, args.interval)
        await_all(*(queries if isinstance(queries, list) else [queries]))
        preview(job.read(spark, folder))


if __name__ == "__main__":
    main()
