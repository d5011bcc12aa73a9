"""Next month's sales per channel and category from the monthly history.

Method (all of it Spark aggregates and windows over the monthly series):

* the history ends with the month of ``history_end`` (by default the latest
  month there is); later lines, such as those with mistyped future years, are
  not part of it and are counted in ``later_lines``;
* the forecast for a series is the same month one year earlier, scaled by
  the series' year-over-year growth over the last ``trend_months`` months
  (seasonal naive with growth); a series without last year's month falls
  back to the mean of its last ``trend_months`` months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomstar.functions import order_month
from bloomstar.session import materialize


def monthly_sales(fact_with_category: DataFrame) -> DataFrame:
    """(channel, category, order_month, sales) for lines with a known date."""
    return (
        fact_with_category.where(F.col("order_date").isNotNull())
        .groupBy("channel", "category", order_month("order_date").alias("order_month"))
        .agg(F.sum("total_sales").alias("sales"), F.count("*").alias("lines"))
    )


def forecast_next_month(fact_with_category: DataFrame, history_end=None,
                        trend_months: int = 3) -> DataFrame:
    """One row per (channel, category): forecast_month, forecast_sales, method, history_months, later_lines.

    The monthly series (one row per channel, category and month) is stored
    once, since the horizon and the forecast both read it.
    """
    monthly = materialize(monthly_sales(fact_with_category), "monthly-sales")
    last_month = monthly.agg(F.max("order_month")).scalar() if history_end is None \
        else F.trunc(F.lit(history_end).cast("date"), "month")
    target = F.add_months(last_month, 1)

    in_history = F.col("order_month") <= last_month
    months_back = F.months_between(last_month, F.col("order_month")).cast("int")
    recent = months_back.between(0, trend_months - 1)
    year_before = (months_back >= 12) & (months_back < 12 + trend_months)
    seasonal = months_back == 11  # the target month, one year earlier
    per_series = monthly.groupBy("channel", "category").agg(
        F.sum(F.when(recent, F.col("sales"))).alias("recent_sales"),
        F.sum(F.when(year_before, F.col("sales"))).alias("year_before_sales"),
        F.sum(F.when(seasonal, F.col("sales"))).alias("same_month_last_year"),
        F.count_if(in_history).alias("history_months"),
        F.coalesce(F.sum(F.when(~in_history, F.col("lines"))), F.lit(0)).alias("later_lines"),
    )
    growth = F.col("recent_sales").cast("double") / F.col("year_before_sales").cast("double")
    seasonal_forecast = F.col("same_month_last_year").cast("double") * growth
    fallback = F.coalesce(F.col("recent_sales").cast("double"), F.lit(0.0)) / F.lit(float(trend_months))
    use_seasonal = (
        F.col("same_month_last_year").isNotNull() & (F.col("year_before_sales") > 0)
        & F.col("recent_sales").isNotNull()
    )
    return per_series.select(
        "channel", "category", target.alias("forecast_month"),
        F.round(F.when(use_seasonal, seasonal_forecast).otherwise(fallback), 2)
        .cast("decimal(38,2)").alias("forecast_sales"),
        F.when(use_seasonal, F.lit("seasonal_yoy")).otherwise(F.lit("recent_mean")).alias("method"),
        F.col("history_months").cast("int").alias("history_months"),
        "later_lines",
    )

