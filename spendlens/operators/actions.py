"""Spend-cut proposals for flagged segments and their campaigns.

Each flagged segment gets a cut size from the strength of its evidence, a
projection of cutting alone and of reallocating the savings to the rest of the
campaign, and evidence text.  Campaign plans remove all flagged segments at
once, so a campaign's lift is not the sum of its segments' lifts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import Rules, Thresholds
from spendlens.functions.numeric import is_true, rank_value, safe_div, shortest_decimal_text
from spendlens.functions.text import segment_label


def _key(segment_columns: list[str]) -> list[str]:
    return ["campaign_id", "app_id", *segment_columns]


def flagged_segments(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("robust_underperf"))


def cut_sizing(flagged: DataFrame, t: Thresholds, rules: Rules) -> DataFrame:
    """Adds ``recommended_cut_pct``: high, medium or default cut by evidence."""
    c = F.col
    high = is_true(
        (c("cpa_ratio") >= F.lit(rules.high_cpa_ratio))
        & (c("smoothed_rate_ratio") <= F.lit(rules.high_max_smoothed_ratio))
        & (c("event_to_spend_share_ratio") <= F.lit(rules.high_max_share_ratio))
    )
    medium = is_true(
        (c("cpa_ratio") >= F.lit(rules.medium_cpa_ratio))
        & (c("smoothed_rate_ratio") <= F.lit(rules.medium_max_smoothed_ratio))
        & (c("bad_days") >= F.lit(t.min_bad_days))
    )
    pct = (
        F.when(high, F.lit(t.high_cut_pct))
        .when(medium, F.lit(t.medium_cut_pct))
        .otherwise(F.lit(t.default_cut_pct))
        .cast("int")
    )
    return flagged.withColumn("recommended_cut_pct", pct)


def segment_cut_projection(cuts: DataFrame) -> DataFrame:
    """Adds the cut-only and reallocation projections of each segment's cut.

    Reallocated spend buys events at the CPA of the rest of the campaign; when
    the segment holds all the campaign's events nothing is regained.
    """
    c = F.col
    cut = c("recommended_cut_pct") / F.lit(100.0)
    saved = cut * c("attr_spend")
    lost = cut * c("attr_evs")
    spend_after = c("camp_spend") - saved
    events_after = c("camp_evs") - lost
    good_spend = c("camp_spend") - c("attr_spend")
    good_events = c("camp_evs") - c("attr_evs")
    good_cpa = safe_div(good_spend, good_events)
    regained = safe_div(saved, good_cpa)
    events_realloc = c("camp_evs") - lost + F.coalesce(regained, F.lit(0.0))
    cpa_realloc = safe_div(c("camp_spend"), events_realloc)
    return cuts.select(
        "*",
        saved.alias("saved_spend_cut_only"),
        lost.alias("lost_events_cut_only"),
        spend_after.alias("campaign_spend_after_cut_only"),
        events_after.alias("campaign_events_after_cut_only"),
        safe_div(spend_after, events_after).alias("campaign_cpa_after_cut_only"),
        good_spend.alias("good_spend"),
        good_events.alias("good_events"),
        good_cpa.alias("good_cpa"),
        regained.alias("regained_events_if_reallocated"),
        events_realloc.alias("campaign_events_after_realloc"),
        cpa_realloc.alias("campaign_cpa_after_realloc"),
        safe_div(F.lit(100.0) * (c("camp_cpa") - cpa_realloc), c("camp_cpa")).alias("cpa_improvement_pct_realloc"),
    )


def evidence_columns() -> list[Column]:
    """``proof`` and ``action`` text of a sized cut."""
    proof = F.concat(
        F.lit("spend_share="),
        shortest_decimal_text(F.col("spend_share_pct"), 1),
        F.lit("%, event_share="),
        shortest_decimal_text(F.col("event_share_pct"), 1),
        F.lit("%, cpa_ratio="),
        shortest_decimal_text(F.col("cpa_ratio"), 2),
        F.lit("x, smoothed_rate_ratio="),
        shortest_decimal_text(F.col("smoothed_rate_ratio"), 2),
        F.lit("x, bad_days="),
        F.col("bad_days").cast("long").cast("string"),
        F.lit("/"),
        F.col("observed_days").cast("long").cast("string"),
    )
    action = F.concat(F.lit("Decrease segment spend by "), F.col("recommended_cut_pct").cast("string"), F.lit("%"))
    return [proof.alias("proof"), action.alias("action")]


EXPERIMENT_MEASURES = [
    "attr_spend",
    "attr_evs",
    "segment_cpa",
    "camp_cpa",
    "cpa_ratio",
    "spend_share_pct",
    "event_share_pct",
    "bad_days",
    "observed_days",
    "saved_spend_cut_only",
    "lost_events_cut_only",
    "campaign_cpa_after_cut_only",
    "campaign_cpa_after_realloc",
    "cpa_improvement_pct_realloc",
]


def segment_rank(segment_columns: list[str]) -> list[Column]:
    """Experiment rank: lift, then saved spend (both descending, nulls last), then key."""
    return [
        rank_value("cpa_improvement_pct_realloc").desc_nulls_last(),
        rank_value("saved_spend_cut_only").desc_nulls_last(),
        F.col("campaign_id").asc_nulls_last(),
        F.col("app_id").asc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in segment_columns],
    ]


def experiment_segments(projection: DataFrame, segment_columns: list[str]) -> DataFrame:
    """The ranked experiment table: one row per flagged segment."""
    return projection.select(*_key(segment_columns), *evidence_columns(), *EXPERIMENT_MEASURES).orderBy(
        *segment_rank(segment_columns)
    )


def segment_values(flagged: DataFrame, segment_columns: list[str], rules: Rules) -> DataFrame:
    """Per campaign: flagged row count and its first distinct labels in code-point order.

    Labels are ranked inside each campaign with a top-k window that Spark
    pre-limits before the shuffle, so a campaign with very many flagged
    segments never gathers them all in one task.
    """
    labels = flagged.select("campaign_id", segment_label(segment_columns).alias("label")).distinct()
    first = labels.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("campaign_id").orderBy(F.col("label").asc()))
    ).where(F.col("_rank") <= F.lit(rules.max_segment_labels))
    joined = first.groupBy("campaign_id").agg(
        F.array_join(F.array_sort(F.collect_list("label")), ", ").alias("segment_values")
    )
    counts = flagged.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_segments"))
    return counts.join(joined, "campaign_id", "inner").select("campaign_id", "n_segments", "segment_values")


CAMPAIGN_PLAN_COLUMNS = [
    "campaign_id",
    "n_segments",
    "segment_values",
    "total_spend",
    "total_events",
    "current_cpa",
    "targeted_spend",
    "targeted_events",
    "saved_spend",
    "lost_events",
    "targeted_spend_pct",
    "targeted_event_pct",
    "targeted_cpa",
    "spend_reduction_pct",
    "event_loss_pct_cut_only",
    "cpa_after_cut_only",
    "remaining_spend",
    "remaining_events",
    "remaining_cpa",
    "regained_events_if_reallocated",
    "events_after_realloc",
    "cpa_after_realloc",
    "cpa_improvement_pct_realloc",
]


def campaign_rank() -> list[Column]:
    return [
        rank_value("cpa_improvement_pct_realloc").desc_nulls_last(),
        rank_value("saved_spend").desc_nulls_last(),
        F.col("campaign_id").asc_nulls_last(),
    ]


def experiment_campaigns(projection: DataFrame, values: DataFrame) -> DataFrame:
    """Per campaign with flagged segments: cut all of them together and project."""
    c = F.col
    sums = projection.groupBy("campaign_id").agg(
        F.max("camp_spend").alias("total_spend"),
        F.max("camp_evs").alias("total_events"),
        F.max("camp_cpa").alias("current_cpa"),
        F.sum("attr_spend").alias("targeted_spend"),
        F.sum("attr_evs").alias("targeted_events"),
        F.sum("saved_spend_cut_only").alias("saved_spend"),
        F.sum("lost_events_cut_only").alias("lost_events"),
    )
    joined = sums.join(values.select("campaign_id", "n_segments", "segment_values"), "campaign_id", "inner")
    remaining_spend = c("total_spend") - c("targeted_spend")
    remaining_events = c("total_events") - c("targeted_events")
    remaining_cpa = safe_div(remaining_spend, remaining_events)
    regained = safe_div(c("saved_spend"), remaining_cpa)
    events_after = c("total_events") - c("lost_events") + F.coalesce(regained, F.lit(0.0))
    cpa_after = safe_div(c("total_spend"), events_after)
    out = joined.select(
        "*",
        safe_div(F.lit(100.0) * c("targeted_spend"), c("total_spend")).alias("targeted_spend_pct"),
        safe_div(F.lit(100.0) * c("targeted_events"), c("total_events")).alias("targeted_event_pct"),
        safe_div(c("targeted_spend"), c("targeted_events")).alias("targeted_cpa"),
        safe_div(F.lit(100.0) * c("saved_spend"), c("total_spend")).alias("spend_reduction_pct"),
        safe_div(F.lit(100.0) * c("lost_events"), c("total_events")).alias("event_loss_pct_cut_only"),
        safe_div(c("total_spend") - c("saved_spend"), c("total_events") - c("lost_events")).alias("cpa_after_cut_only"),
        remaining_spend.alias("remaining_spend"),
        remaining_events.alias("remaining_events"),
        remaining_cpa.alias("remaining_cpa"),
        regained.alias("regained_events_if_reallocated"),
        events_after.alias("events_after_realloc"),
        cpa_after.alias("cpa_after_realloc"),
        safe_div(F.lit(100.0) * (c("current_cpa") - cpa_after), c("current_cpa")).alias("cpa_improvement_pct_realloc"),
    )
    return out.select(*CAMPAIGN_PLAN_COLUMNS).orderBy(*campaign_rank())
