"""A new budget for every segment of the campaigns whose spend is to be cut."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.numeric import safe_div


def segment_budget_plan(eligible: DataFrame, cuts: DataFrame, segment_columns: list[str]) -> DataFrame:
    """Current and planned spend and events per (campaign, app, key) of every campaign in ``cuts``.

    A cut segment gives up its share; the campaign's other segments receive the
    savings in proportion to what they spend today, and each segment keeps its
    cost per event.  Rows without an app form their own group, which is never cut.
    """
    keys = ["campaign_id", "app_id", *segment_columns]
    sized = cuts.select(*keys, F.col("recommended_cut_pct").alias("cut_pct"))
    now = (
        eligible.join(sized.select("campaign_id").distinct(), "campaign_id", "left_semi")
        .groupBy(*keys)
        .agg(F.sum("spend").alias("current_spend"), F.sum("goal_events").alias("current_events"))
        .join(sized, keys, "left")
    )
    spend, cut = F.col("current_spend"), F.coalesce(F.col("cut_pct"), F.lit(0)) / F.lit(100.0)
    # One row per campaign: what the cuts free for each unit of spend that stays.
    raised = now.groupBy("campaign_id").agg(
        safe_div(F.sum(spend * cut), F.sum(F.when(F.col("cut_pct").isNull(), spend))).alias("raise")
    )
    factor = F.when(F.col("cut_pct").isNull(), F.lit(1.0) + F.coalesce("raise", F.lit(0.0))).otherwise(F.lit(1.0) - cut)
    return now.join(raised, "campaign_id").select(
        *keys,
        "current_spend",
        "current_events",
        F.coalesce("cut_pct", F.lit(0)).cast("int").alias("cut_pct"),
        (spend * factor).alias("planned_spend"),
        (F.col("current_events") * factor).alias("planned_events"),
    )
