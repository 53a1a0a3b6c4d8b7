"""Readers for CSV files with a header row. Fields map to columns by position, not by header name.

Spark's CSV source splits the lines and skips each file's header. As with archived lines, fields are parsed by
:mod:`shelflens.functions.csv_line`, because Spark's parser deviates from the deliveries' CSV dialect on stray
quotes and backslashes. Both LF and CRLF line endings are supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from shelflens.functions.csv_line import value_at, with_fields
from shelflens.operators.cleaning import drop_malformed, parse_numbers

# Lines never contain LF, so using it as the delimiter, quote and escape keeps them intact on read and write.
WHOLE_LINE_OPTIONS = {
    "header": True,
    "sep": "\n",
    "quote": "\n",
    "escape": "\n",
    "lineSep": "\n",
}

_LINE_SCHEMA = "line string"


def _split(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    line = F.expr(
        r"if(endswith(line, '\r'), string(left(binary(line), octet_length(line) - 1)), line)"
    )
    field_exprs = (
        f"{value_at(position)} AS `{name}`"
        for position, name in enumerate(column_names)
    )
    return with_fields(lines, line).selectExpr(*field_exprs)


def infer_schema(spark: SparkSession, path: str, **options) -> StructType:
    """Infer the schema of CSV files, taking column names from the header and types from all records."""
    return spark.read.options(**options).csv(path, header=True, inferSchema=True).schema


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    reject_malformed: bool = False,
    **options,
) -> DataFrame:
    """Read CSV files with ``schema``. Missing fields are null and extra fields are ignored.

    A malformed double becomes null, or its record is dropped if ``reject_malformed`` is set.
    Doubles are parsed here because Spark's CSV reader accepts ``4.5f`` and ``Inf`` as numbers, and its
    DROPMALFORMED mode also drops short records and does not validate columns pruned from the query.
    ``options`` are passed to the reader. If any of them overrides the dialect, Spark splits the fields
    instead; for example, ``escape='"'`` reads doubled quotes as one.
    """
    reader = spark.read.options(**options)
    if options.keys() & WHOLE_LINE_OPTIONS.keys():
        records = reader.csv(
            path, ", ".join(f"`{name}` string" for name in schema.names), header=True
        )
    else:
        records = _split(
            reader.options(**WHOLE_LINE_OPTIONS).csv(path, _LINE_SCHEMA), schema.names
        )
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    fields_to_cast = [
        field for field in schema if field.dataType not in (DoubleType(), StringType())
    ]
    records = records.withColumns(
        {
            field.name: F.col(field.name).try_cast(field.dataType)
            for field in fields_to_cast
        }
    )
    return parse_numbers(
        drop_malformed(records, double_columns) if reject_malformed else records,
        double_columns,
    )


def read_csv_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream CSV files from a folder and its subfolders as string columns, skipping each file's header."""
    reader = spark.readStream.options(
        **WHOLE_LINE_OPTIONS,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    return _split(reader.csv(folder, _LINE_SCHEMA), schema.names)
