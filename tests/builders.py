"""Builders for test rows, DataFrames and table directories. All data is synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflens.sources.schemas import LISTING_DETAILS, TABLES
from shelflens.sources.tables import table_path

START = datetime(2024, 1, 1)


def at(**offset: float) -> datetime:
    """Return the feed start time plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def listing(app: str | None, **overrides) -> dict:
    """Build a complete, valid listing, then apply any ``overrides``."""
    return {
        "app": app,
        "category": "TOOLS",
        "rating": "4.5",
        "reviews": "100",
        "app_size": "10M",
        "installs": "1,000+",
        "app_type": "Free",
        "price": "0",
        "content_rating": "Everyone",
        "genres": "Tools",
        "last_updated": "March 7, 2023",
        "current_ver": "1.0",
        "android_ver": "4.1 and up",
    } | overrides


def review(
    app: str | None,
    polarity: str | None = "0.5",
    text: str | None = "fine",
    **overrides,
) -> dict:
    """Build a row of the review dump."""
    return {
        "app": app,
        "translated_review": text,
        "sentiment": "Positive",
        "sentiment_polarity": polarity,
        "sentiment_subjectivity": "0.5",
    } | overrides


def crawl(
    crawl_id: int,
    app: str | None,
    crawled_at: datetime,
    removed: bool = False,
    **overrides,
) -> dict:
    """Build a crawl event with no arrival delay, unless ``received_at`` is given."""
    payload = dict.fromkeys(LISTING_DETAILS) | {"app": app} if removed else listing(app)
    event = {
        "crawl_id": crawl_id,
        "crawled_at": crawled_at,
        "received_at": crawled_at,
        "removed": removed,
    }
    return event | payload | overrides


def feed_review(
    review_id: int,
    app: str | None,
    posted_at: datetime | None,
    polarity: float | None = 0.5,
    **overrides,
) -> dict:
    """Build a review event with no arrival delay, unless ``received_at`` is given."""
    timestamps = {"posted_at": posted_at, "received_at": posted_at or START}
    scores = {"sentiment_polarity": polarity, "sentiment_subjectivity": 0.5}
    return {"review_id": review_id} | timestamps | review(app) | scores | overrides


def archived_lines(lines_by_file: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build CSV archive rows from a mapping of file names to lines."""
    lines = [
        (name, line_no, text)
        for name, file_lines in lines_by_file.items()
        for line_no, text in enumerate(file_lines, 1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(lines, 1)
    ]


def as_arrow(name: str, rows: Iterable[dict]) -> pa.Table:
    """Create an Arrow table with the schema of the raw table ``name``."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[name]))


def as_table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the raw table ``name``."""
    return spark.createDataFrame(as_arrow(name, rows), TABLES[name])


def as_frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_store(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all raw tables to ``data_dir``. Tables that are not provided are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            as_arrow(name, tables.get(name, ())), table_path(str(data_dir), name)
        )
    return str(data_dir)


def data_files(base_dir: Path) -> dict[Path, int]:
    """Recursively list the data files under ``base_dir`` with their modification times."""
    return {file: file.stat().st_mtime_ns for file in sorted(base_dir.rglob("part-*"))}


def append_data_file(data_dir: Path, name: str, rows: list[dict]) -> str:
    """Write the rows to a new Parquet file in the table's directory and return that directory."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        as_arrow(name, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(table_dir)
