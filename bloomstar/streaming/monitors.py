"""Running figures over the stream of submitted forms.

Each micro-batch re-reads the exports, validates its forms and adds its own
figures to the totals stored by the micro-batch before it.  The new totals go
to a folder of their own and a pointer is switched to it last, so readers
always find whole totals, and a replayed micro-batch counts nothing twice.
Totals are small: a row for each outcome or hour, or a single row.  No form
is too late to count.

An output folder belongs to one checkpoint: give a new stream a new folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bloomstar.functions import line_sales
from bloomstar.operators import validation as v
from bloomstar.plans.intake import validate
from bloomstar.sources.exports import read_export
from bloomstar.sources.storage import current_version, publish_version, replace_table

REJECTION_COUNTS = "error_code string, n_submissions bigint"
HOURLY_INTAKE = "window_start timestamp_ntz, n_forms bigint, units bigint, sales decimal(38,2)"
RUNNING_KPIS = "n_forms bigint, n_orders bigint, units bigint, sales decimal(38,2)"
ORDERS_SEEN = "order_id string, n_forms bigint, units bigint, sales decimal(38,2), batch bigint"


def read_totals(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The totals after the latest micro-batch; no rows before the first."""
    current = current_version(spark, out_dir)
    return spark.read.schema(schema).parquet(current) if current else spark.createDataFrame([], schema)


def _start(stream: DataFrame, exports_dir: str, out_dir: str, checkpoint: str, available_now: bool,
           new_totals: Callable[[DataFrame, int], DataFrame]) -> StreamingQuery:
    """Store ``new_totals(validated forms, batch id)`` in every micro-batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"batch-{batch_id:012d}"
        current = current_version(spark, out_dir)
        if current and current.rsplit("/", 1)[1] >= name:
            return  # a replay of a micro-batch that is already counted
        validated = validate(batch, read_export(spark, exports_dir, "customer_master"),
                             read_export(spark, exports_dir, "product_master"))
        replace_table(new_totals(validated, batch_id).coalesce(1), f"{out_dir}/{name}")
        publish_version(spark, out_dir, name)

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _sales_figures() -> list:
    return [F.count("*").alias("n_forms"), F.sum("quantity").cast("bigint").alias("units"),
            F.sum(line_sales("quantity", "unit_price")).cast("decimal(38,2)").alias("sales")]


def start_rejection_counts(spark: SparkSession, stream: DataFrame, exports_dir: str, out_dir: str,
                           checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Forms per validation outcome; NULL is accepted."""

    def new_totals(validated: DataFrame, batch_id: int) -> DataFrame:
        both = read_rejection_counts(validated.sparkSession, out_dir).unionByName(v.rejection_summary(validated))
        return both.groupBy("error_code").agg(F.sum("n_submissions").alias("n_submissions"))

    return _start(stream, exports_dir, out_dir, checkpoint, available_now, new_totals)


def read_rejection_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_totals(spark, out_dir, REJECTION_COUNTS)


def start_hourly_intake(spark: SparkSession, stream: DataFrame, exports_dir: str, out_dir: str,
                        checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Accepted forms, units and sales per hour of arrival time; every hour stays open for good."""

    def new_totals(validated: DataFrame, batch_id: int) -> DataFrame:
        c = F.col("received_at")
        hour = F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
        mine = v.accepted_rows(validated).groupBy(hour.alias("window_start")).agg(*_sales_figures())
        both = read_hourly_intake(validated.sparkSession, out_dir).unionByName(mine)
        return both.groupBy("window_start").agg(
            F.sum("n_forms").alias("n_forms"), F.sum("units").alias("units"),
            F.sum("sales").cast("decimal(38,2)").alias("sales"))

    return _start(stream, exports_dir, out_dir, checkpoint, available_now, new_totals)


def read_hourly_intake(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_totals(spark, out_dir, HOURLY_INTAKE)


def start_running_kpis(spark: SparkSession, stream: DataFrame, exports_dir: str, out_dir: str,
                       checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """One row: accepted forms, distinct trimmed order ids, units and sales.

    The order ids of each micro-batch are stored, and an id counts only if no
    earlier micro-batch had it.  Looking that up reads the stored ids but
    shuffles them only once a micro-batch is too large to broadcast.
    """
    orders = f"{out_dir}/_orders"

    def new_totals(validated: DataFrame, batch_id: int) -> DataFrame:
        session = validated.sparkSession
        replace_table(v.accepted_rows(validated).groupBy("order_id").agg(*_sales_figures()),
                      f"{orders}/batch={batch_id}")
        stored = session.read.schema(ORDERS_SEEN).parquet(orders)
        mine = stored.where(F.col("batch") == F.lit(batch_id))
        seen = stored.where(F.col("batch") < F.lit(batch_id)).join(mine.select("order_id"), "order_id", "left_semi")
        both = read_running_kpis(session, out_dir).unionByName(
            mine.select("n_forms", F.lit(1).cast("bigint").alias("n_orders"), "units", "sales")
        ).unionByName(
            seen.select("order_id").distinct().select(
                F.lit(0).cast("bigint").alias("n_forms"), F.lit(-1).cast("bigint").alias("n_orders"),
                F.lit(0).cast("bigint").alias("units"), F.lit(0).cast("decimal(38,2)").alias("sales")))
        return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in (
            ("n_forms", "bigint"), ("n_orders", "bigint"), ("units", "bigint"), ("sales", "decimal(38,2)"))])

    return _start(stream, exports_dir, out_dir, checkpoint, available_now, new_totals)


def read_running_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_totals(spark, out_dir, RUNNING_KPIS)
