"""Readers for Parquet tables: the raw app store data and the exports published by jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job over the Parquet footers."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables."""
    return [read_table(spark, data_dir, name) for name in names]


def as_schema(schema: StructType | str) -> StructType:
    """Return ``schema`` as a StructType, accepting DDL strings as Spark's readers do."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty and can prune from joins and unions."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_schema(schema)
    )
    return spark.range(1).limit(0).select(*null_columns)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a published export and lowercase its column names to match the library's convention."""
    df = spark.read.parquet(path)
    return df.toDF(*(name.lower() for name in df.columns))
