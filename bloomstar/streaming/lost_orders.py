"""Web orders that never got through, reported while forms stream in.

An order is all forms with the same trimmed order_id.  It opens when its
earliest form was received and closes a day later.  If every form received
while it was open was rejected, the customer gave up, and the order is reported
once, with what was wrong last.

Forms may arrive up to 21 days late, so an order is settled when the stream has
come that far past its close.  Until then its state holds the forms of its day;
afterwards only a mark that it is settled, by which later forms are ignored.
These marks stay for good: keep streaming state in RocksDB, as
``session.build_session`` does, so that they need not fit in memory.

Time moves on with the forms.  When no more come in, ``move_clock`` settles the
orders that are still waiting.  Customers and products are those of the exports
when the stream was started.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bloomstar.functions import strip_text
from bloomstar.plans.intake import validate
from bloomstar.sources.exports import read_export

OPEN_FOR = dt.timedelta(hours=24)
#: The latest that a form may arrive.
LATENESS = dt.timedelta(days=21)

LOST_ORDERS = "order_id string, opened_at timestamp_ntz, n_forms bigint, customer_id string, error_code string"
_CLOCK = "received_at timestamp_ntz"
_STATE = "settled boolean, forms array<struct<at:bigint,seq:bigint,customer_id:string,error_code:string>>"
_DAY = OPEN_FOR // dt.timedelta(microseconds=1)


def while_open(forms: list[tuple]) -> list[tuple]:
    """The forms (microsecond, seq, ...) received within a day of the earliest."""
    opened = min(f[0] for f in forms)
    return [f for f in forms if f[0] <= opened + _DAY]


def _follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add an order's new forms to its state, or settle it once its time is up."""
    settled, forms = state.get if state.exists else (False, [])
    if key[0] is None or settled:
        return
    if state.hasTimedOut:
        state.update((True, []))
        if all(f[3] is not None for f in forms):
            opened, last = min(f[0] for f in forms), max(forms, key=lambda f: (f[0], f[1]))
            yield pd.DataFrame({"order_id": [key[0]], "opened_at": [pd.Timestamp(opened, unit="us")], "n_forms": [len(forms)],
                                "customer_id": [last[2]], "error_code": [last[3]]})
        return
    forms = [tuple(f) for f in forms]
    for batch in batches:
        new = zip(batch["at"].tolist(), batch["seq"].tolist(), batch["customer_id"].tolist(), batch["error_code"].tolist())
        forms = while_open([*forms, *new])
    state.update((False, forms))
    closed = (min(f[0] for f in forms) + _DAY) // 1000 + 1
    state.setTimeoutTimestamp(max(closed, state.getCurrentWatermarkMs() + 1))


def move_clock(spark: SparkSession, clock: str, now: dt.datetime | None) -> None:
    """Tell the stream that reads the folder ``clock`` that it is ``now``, though no form came in."""
    spark.createDataFrame([(now,)] if now else [], _CLOCK).write.mode("append").parquet(clock)


def start_lost_orders(spark: SparkSession, forms: DataFrame, exports_dir: str, clock: str, out: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Report lost orders of the stream ``forms`` in the folder ``out``, which belongs to one checkpoint.

    ``clock`` is a folder that ``move_clock`` has written to.
    """
    outcomes = validate(forms, read_export(spark, exports_dir, "customer_master"), read_export(spark, exports_dir, "product_master"))
    outcomes = outcomes.select("received_at", strip_text("order_id").alias("order_id"), "seq",
                               strip_text("customer_id").alias("customer_id"), "error_code").where("order_id <> ''")
    ticks = spark.readStream.schema(_CLOCK).parquet(clock)
    # The same moment in every session time zone.
    moment = F.expr("make_timestamp(year(received_at), month(received_at), day(received_at), hour(received_at), "
                    "minute(received_at), extract(SECOND FROM received_at), 'UTC')")
    orders = (outcomes.unionByName(ticks, allowMissingColumns=True)
              .select("order_id", "seq", "customer_id", "error_code", moment.alias("moment"), F.unix_micros(moment).alias("at"))
              .withWatermark("moment", f"{LATENESS.days} days 1 second")
              .groupBy("order_id")
              .applyInPandasWithState(_follow, LOST_ORDERS, _STATE, "append", GroupStateTimeout.EventTimeTimeout))
    writer = orders.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_lost_orders(spark: SparkSession, out: str) -> DataFrame:
    """The lost orders reported so far."""
    return spark.read.schema(LOST_ORDERS).parquet(out)
