"""Shared helpers for the command-line entry points."""

import argparse
import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelflens.storage.sinks import WriteError

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_PATH_HELP = {
    "catalogue_path": "catalogue CSV file, or a folder of them",
    "reviews_path": "review CSV file, or a folder of them",
    "output_dir": "folder below which the job stores its output",
}


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form KEY=VALUE")
    return key, value


def add_session_options(parser: argparse.ArgumentParser) -> None:
    """Add the ``--conf`` option for Spark settings, which :func:`job_session` applies."""
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )


@contextmanager
def job_session(
    name: str, conf: Sequence[tuple[str, str]] = ()
) -> Iterator[SparkSession]:
    """Yield a SparkSession for a command; the master and resources come from ``spark-submit`` or ``conf``.

    Progress is logged to stderr. If a write fails, the command exits with the error message and a non-zero status.
    """
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelflens").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    options = _SESSION_DEFAULTS | dict(conf)
    spark = (
        active_session
        or SparkSession.builder.appName(name).config(map=options).getOrCreate()
    )
    try:
        yield spark
    except WriteError as error:
        sys.exit(f"{name}: {error}")
    finally:
        if active_session is None:
            spark.stop()


def preview(df: DataFrame) -> None:
    """Print a DataFrame's schema and first rows without truncating values."""
    df.printSchema()
    df.show(truncate=False)


def run_job(
    name: str,
    job: Callable[..., DataFrame],
    path_params: Sequence[str],
    argv: Sequence[str] | None,
) -> None:
    """Parse a job's ``path_params`` from the command line, run the job and preview its result."""
    parser = argparse.ArgumentParser(prog=name, description=job.__doc__)
    for param in path_params:
        parser.add_argument(param, help=_PATH_HELP[param])
    if "output_dir" in path_params:
        parser.add_argument(
            "--single-file", action="store_true", help="write each output as one file"
        )
    add_session_options(parser)
    args = vars(parser.parse_args(argv))
    with job_session(name, args.pop("conf")) as spark:
        preview(job(spark, **args))
