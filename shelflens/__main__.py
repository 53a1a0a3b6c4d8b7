"""Run any query by name: ``python -m shelflens QUERY DATA_DIR [--output-dir DIR]``."""

import argparse
import inspect
from collections.abc import Sequence

from shelflens import queries
from shelflens.cli import add_session_options, job_session, preview
from shelflens.storage.sinks import write_parquet


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelflens", description="Run a query over a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="query", metavar="QUERY", required=True)
    for name in queries.__all__:
        description = inspect.getdoc(getattr(queries, name))
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the raw tables")
        subparser.add_argument(
            "--output-dir",
            help="folder below which the result is kept; else it is only previewed",
        )
        add_session_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    query = getattr(queries, args.query)
    with job_session(f"shelflens-{args.query}", args.conf) as spark:
        if "output_dir" in inspect.signature(query).parameters:
            result = query(spark, args.data_dir, args.output_dir)
        else:
            result = query(spark, args.data_dir)
            if args.output_dir:
                path = f"{args.output_dir}/{args.query}"
                write_parquet(result, path)
                result = spark.read.parquet(path)
        preview(result)


if __name__ == "__main__":
    main()
