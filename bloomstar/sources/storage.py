"""Path-based tables on any Hadoop-compatible file system.

Tables are Parquet folders.  Jobs that must publish several tables together
write them into a fresh version folder and then switch a small pointer file,
so readers see either every old table or every new one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CURRENT_POINTER = "_CURRENT"
#: Stored tables are large and mostly text, which zstd packs tighter than Parquet's usual snappy.
COMPRESSION = "zstd"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a sibling and renaming it over ``path``."""
    fs, target = _jvm_path(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    options = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    options[0] = hadoop.fs.Options.Rename.OVERWRITE
    # One step, so a reader finds the old file or the new one at any time.
    hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(tmp), fs.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def new_version_name() -> str:
    """Sortable, unique name for a version folder."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the published version under ``root``, or None before the first publish."""
    name = read_text(spark, f"{root.rstrip('/')}/{CURRENT_POINTER}")
    return f"{root.rstrip('/')}/{name.strip()}" if name else None


def publish_version(spark: SparkSession, root: str, version_name: str) -> None:
    write_text_atomically(spark, f"{root.rstrip('/')}/{CURRENT_POINTER}", version_name)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a work folder that the calling job wrote itself."""
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as the whole content of the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)


# -- tables by path or by catalog name ------------------------------------------
#
# A table argument is either a folder path (anything with '/' or a scheme) or
# a name in the session catalog (``db.table`` or ``table``).


def is_catalog_table(table: str) -> bool:
    return "/" not in table and ":" not in table


def table_exists(spark: SparkSession, table: str) -> bool:
    if is_catalog_table(table):
        return bool(spark.catalog.tableExists(table))
    return path_exists(spark, table)


def read_table(spark: SparkSession, table: str, schema=None) -> DataFrame:
    if is_catalog_table(table):
        return spark.table(table)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    # Rows lie in the folder itself and in one folder for each load.
    return reader.option("recursiveFileLookup", True).parquet(table)


def write_table(df: DataFrame, table: str, mode: str = "recreate") -> None:
    """Replace a table's rows.

    ``recreate`` drops the table and creates it from ``df``'s schema;
    ``truncate`` keeps the existing definition (columns, types, location)
    and replaces only its rows, matching columns by name.
    """
    spark = df.sparkSession
    if mode not in ("recreate", "truncate"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "truncate" and table_exists(spark, table):
        existing = read_table(spark, table).schema
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in existing.fields])
        if is_catalog_table(table):
            df.write.insertInto(table, overwrite=True)
            return
    if is_catalog_table(table):
        df.write.mode("overwrite").format("parquet").saveAsTable(table)
    else:
        df.write.mode("overwrite").parquet(table, compression=COMPRESSION)


def append_table(df: DataFrame, table: str) -> None:
    if is_catalog_table(table):
        df.write.mode("append").format("parquet").saveAsTable(table)
    else:
        df.write.mode("append").parquet(table)


def write_load(df: DataFrame, table: str, load_id: str) -> None:
    """Append ``df`` as the rows of one load; a repeat of the load replaces its rows.

    A catalog table has no folder for each load, so there a repeat appends again.
    """
    if is_catalog_table(table):
        append_table(df, table)
    else:
        df.write.mode("overwrite").parquet(f"{table}/load={load_id}")


def recreate_empty_table(spark: SparkSession, table: str, schema) -> None:
    """Drop ``table`` if present and create it empty with ``schema``."""
    if is_catalog_table(table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, source="parquet", schema=schema)
    else:
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(table)
