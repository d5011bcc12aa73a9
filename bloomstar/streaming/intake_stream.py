"""Continuous order intake over a stream of submitted forms.

Each micro-batch re-reads the customer and product exports and is one load of
``plans.intake``: accepted forms go to the web-order table, with ids that
continue there, and the others to the rejects table.  Its load id is made of
a name kept beside the stream's checkpoint and the number of the micro-batch,
so stopping, restarting or replaying neither loses, repeats nor renumbers any
row.  Batch loads may run between two runs of the stream.  Forms must arrive
in seq order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bloomstar.plans.intake import intake_batch_load, read_web_orders
from bloomstar.sources.exports import read_export
from bloomstar.sources.schemas import ORDER_SUBMISSIONS
from bloomstar.sources.storage import new_version_name, path_exists, read_text, write_text_atomically


def submissions_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of submitted forms from the Parquet files in ``folder``.

    ``file_glob`` restricts the files read (for a folder shared with other
    tables); ``max_files_per_trigger`` bounds the size of a micro-batch.
    Files must arrive in seq order.
    """
    reader = spark.readStream.schema(ORDER_SUBMISSIONS)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """A name that lasts as long as the checkpoint."""
    path = f"{checkpoint}/intake_name"
    if not path_exists(spark, path):
        write_text_atomically(spark, path, f"stream-{new_version_name()}")
    return read_text(spark, path)


def intake_batch_writer(exports_dir: str, web_orders: str, rejects: str, name: str):
    """foreachBatch function running intake on one micro-batch of the stream ``name``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        intake_batch_load(spark, batch, read_export(spark, exports_dir, "customer_master"),
                          read_export(spark, exports_dir, "product_master"), web_orders, rejects,
                          work_dir=f"{web_orders}/_loads", load_id=f"{name}-{batch_id}")

    return process


def start_intake_stream(spark: SparkSession, exports_dir: str, web_orders: str, rejects: str,
                        checkpoint: str, submissions_folder: str | None = None,
                        file_glob: str | None = "order_submissions*.parquet",
                        max_files_per_trigger: int | None = None,
                        available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start intake over the stream; ``available_now`` processes what exists and stops.

    Forms are read from ``submissions_folder`` (default: the exports folder).
    """
    stream = submissions_stream(spark, submissions_folder or exports_dir, file_glob, max_files_per_trigger)
    return stream_intake(stream, exports_dir, web_orders, rejects, checkpoint, processing_time,
                         available_now)


def stream_intake(stream: DataFrame, exports_dir: str, web_orders: str, rejects: str,
                  checkpoint: str, processing_time: str | None = None,
                  available_now: bool = False) -> StreamingQuery:
    """Run intake over an already defined stream of forms (see ``start_intake_stream``)."""
    name = stream_name(stream.sparkSession, checkpoint)
    writer = (stream.writeStream.foreachBatch(intake_batch_writer(exports_dir, web_orders, rejects, name))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def stream_appended_orders(spark: SparkSession, web_orders: str, checkpoint: str) -> DataFrame:
    """Every web order that the stream appended so far."""
    return read_web_orders(spark, web_orders, load_prefix=f"{stream_name(spark, checkpoint)}-")
