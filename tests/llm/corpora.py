"""Test data and helpers for the corpus operators. All content is synthetic."""

import random
import zlib
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.functions.names import named
from shelflens.sources.tables import table_path
from tests.builders import as_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  spaces   before, between and after \n\n",
    "it's 1,234.50 o'clock; THEY'LL say we've",
    "ÉCOLE İstanbul Straße ΟΔΟΣ café ́alone",
    "no break wide\x1cseparator\x85next\x00nul",
    "日本語のテキスト 👩‍👩‍👧 𝔘𝔫𝔦",
    "<|endoftext|> stands in a text <|startoftext|>",
    "12345 !!! ...",
]

# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "rank variant _rank _VARIANT _found _cut _kept _salt _guess _both _features start size words bucket count "
    "component place shard block number written a.b tick`name"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) tuples."""
    return as_frame(spark, "doc_id long, text string", rows).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each holding its own name, and a map column that Spark cannot hash."""
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("tags")
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the result is non-empty and the string columns from :func:`with_conflicting_columns` are intact."""
    assert set(result_df.select(*map(named, CONFLICTING_COLUMN_NAMES)).collect()) == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def count_python_plan_nodes(df: DataFrame) -> int:
    """Count the physical plan nodes that send rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum(
        plan.count(node_name) for node_name in ("EvalPython", "InArrow", "InPandas")
    )
