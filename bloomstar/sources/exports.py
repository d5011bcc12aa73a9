"""Readers for the raw exports, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bloomstar.sources.schemas import CUSTOMER_MASTER, EXPORTS, ORDER_LINES, PRODUCT_MASTER


def export_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def _nullable(schema: T.StructType) -> T.StructType:
    # Readers declare types only; required-ness is enforced by validation, and
    # a non-nullable read schema would make Spark trust data it has not checked.
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet export ``{source_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(_nullable(EXPORTS[name])).parquet(export_path(source_dir, name))


# A code point that Unicode reserves and no text holds: with it as the NULL
# text, an empty field is NULL and a quoted empty field is an empty text.
NO_TEXT = "\ufdd0"


def _read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = NO_TEXT) -> DataFrame:
    # Header row, comma separated, quotes doubled inside quotes, spaces and
    # line breaks kept.  A value that does not fit the declared type becomes
    # NULL instead of failing the load.  As quoted text may hold line breaks,
    # each file is read by one task: deliver large exports as several files.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one CSV export, a file or a folder of files named ``{source_dir}/{name}.csv``, with its declared schema."""
    return _read_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv", _nullable(EXPORTS[name]))


def load_customers(spark: SparkSession, path: str, null_value: str = NO_TEXT) -> DataFrame:
    """Customer CSV export -> raw customers."""
    return _read_csv(spark, path, CUSTOMER_MASTER, null_value)


def load_products(spark: SparkSession, path: str, null_value: str = NO_TEXT) -> DataFrame:
    """Product CSV export -> raw products; ``True``/``False`` read as booleans."""
    return _read_csv(spark, path, PRODUCT_MASTER, null_value)


def load_orders(spark: SparkSession, path: str, null_value: str = NO_TEXT) -> DataFrame:
    """Order-line CSV export -> raw order lines; order_date stays text."""
    return _read_csv(spark, path, ORDER_LINES, null_value)


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def with_columns_of(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to the columns of ``schema``, in that order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
