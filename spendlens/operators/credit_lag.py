"""How long after their impressions conversions arrive, and what each attribution buffer would credit.

The lag of a conversion is the number of days between the impression's day and
its own.  A buffer of ``b`` days credits every conversion with a lag of at most
``b``, so one histogram of lags answers all buffers with running sums: each log
is read once, however many buffers are compared.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import RunSpec
from spendlens.functions.numeric import safe_div
from spendlens.operators.calendar import in_bid_window
from spendlens.operators.joins import broadcast_if_small


def _day(dt: str):
    return F.try_to_date(F.substring(dt, 1, 10), "yyyy-MM-dd")


def lag_histogram(impressions: DataFrame, campaigns: DataFrame, conversions: DataFrame, spec: RunSpec, max_days: int) -> DataFrame:
    """goal_type, lag, impressions, events: what becomes credited when the buffer grows to ``lag`` days.

    ``campaigns`` has ``campaign_id`` and ``goal_type``; ``conversions`` has
    ``dt``, ``campaign_id``, ``trans_id`` and ``weight``.  ``impressions`` counts
    the impression rows whose first conversion has this lag; ``events`` sums the
    weight of all conversions with it, once for every impression row of their
    transaction.  Rows without a transaction or without a valid day match nothing.
    """
    shown = (
        impressions.where(in_bid_window(F.col("dt"), spec) & F.col("trans_id").isNotNull())
        .join(broadcast_if_small(campaigns), "campaign_id")
        .groupBy("goal_type", "campaign_id", "trans_id", _day("dt").alias("shown_on"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    last_day = spec.end_date + timedelta(days=max_days)
    arrived = (
        conversions.where(F.col("trans_id").isNotNull() & F.col("dt").between(f"{spec.start_date.isoformat()}-00", f"{last_day.isoformat()}-23"))
        .groupBy("campaign_id", "trans_id", _day("dt").alias("arrived_on"))
        .agg(F.sum("weight").alias("weight"))
    )
    # A transaction has at most one row per day on either side, so the join stays small for any of them.
    pairs = shown.join(arrived, ["campaign_id", "trans_id"]).withColumn("lag", F.datediff("arrived_on", "shown_on"))
    pairs = pairs.where(F.col("lag").between(0, max_days))
    same = Window.partitionBy("campaign_id", "trans_id", "shown_on")
    return (
        pairs.withColumn("first", F.col("lag") == F.min("lag").over(same))
        .groupBy("goal_type", "lag")
        .agg(F.sum(F.when(F.col("first"), F.col("n")).otherwise(0)).alias("impressions"), F.sum(F.col("n") * F.col("weight")).alias("events"))
    )



def buffer_sweep(histogram: DataFrame, goal_types: tuple[str, ...], max_days: int) -> DataFrame:
    """One row per goal type and buffer from 0 to ``max_days`` days: what that buffer credits.

    ``pct_of_longest`` compares a buffer's events with those of the longest one;
    it is null when even that credits none.
    """
    spark = histogram.sparkSession
    goals = spark.createDataFrame([(g,) for g in goal_types], "goal_type string")
    buffers = goals.select("goal_type", F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("buffer_days"))
    # At most one row per goal type and day of lag.
    lags = F.broadcast(histogram.withColumnRenamed("lag", "buffer_days"))
    by_goal = Window.partitionBy("goal_type")
    upto = by_goal.orderBy("buffer_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = buffers.join(lags, ["goal_type", "buffer_days"], "left").select(
        "goal_type",
        "buffer_days",
        F.coalesce(F.sum("impressions").over(upto), F.lit(0)).cast("long").alias("credited_impressions"),
        F.coalesce(F.sum("events").over(upto), F.lit(0.0)).cast("double").alias("credited_events"),
    )
    longest = F.max(F.when(F.col("buffer_days") == max_days, F.col("credited_events"))).over(by_goal)
    return swept.select("*", safe_div(F.lit(100.0) * F.col("credited_events"), longest).alias("pct_of_longest"))
