"""Segment scoring against the campaign baseline.

Each segment (campaign × app × segment key) is judged against its own campaign:
cost per action, spend and event shares, an event rate shrunk toward the
campaign rate, and how many of its days were bad.  All aggregates are keyed
group-bys with partial aggregation; no window spans a whole campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import Rules, Thresholds
from spendlens.functions.numeric import POS_INF, is_true, safe_div

# Relative difference below which two computed rates count as equal.
ROUNDING = 1e-12


def campaign_baseline(eligible: DataFrame, t: Thresholds) -> DataFrame:
    """Per campaign over all its eligible rows (null apps too): totals, CPA, event rate."""
    agg = eligible.groupBy("campaign_id").agg(
        F.sum("spend").alias("camp_spend"),
        F.sum("goal_events").alias("camp_evs"),
        F.sum("impressions").cast("long").alias("camp_imps"),
        F.sum("imp_devices").cast("long").alias("camp_devices"),
        F.count_distinct("day").cast("long").alias("camp_active_days"),
    )
    kept = agg.where((F.col("camp_spend") >= F.lit(t.min_campaign_spend)) & (F.col("camp_evs") >= F.lit(t.min_events_campaign)))
    return kept.select(
        "*",
        safe_div("camp_spend", "camp_evs").alias("camp_cpa"),
        safe_div("camp_evs", "camp_imps").alias("camp_ev_rate"),
    )


def segment_totals(eligible: DataFrame, baseline: DataFrame, segment_columns: list[str], weeks_first: bool = False) -> DataFrame:
    """Per (campaign, app, key) totals with the campaign baseline attached.

    Rows without an app count in the baseline only.  Campaigns failing the
    baseline minimums drop out through the inner join.  ``weeks_first`` sums each
    week before the whole run: rows that are already dealt by segment then need
    no further shuffle to count distinct days and weeks.
    """
    keys = ["campaign_id", "app_id", *segment_columns]
    rows = eligible.where(F.col("app_id").isNotNull())
    days, weeks = F.count_distinct("day"), F.count_distinct("week")
    if weeks_first:
        sums = [F.sum(c).alias(c) for c in ("spend", "goal_events", "impressions", "imp_devices")]
        rows = rows.groupBy(*keys, "week").agg(*sums, days.alias("days"))
        days, weeks = F.sum("days"), F.count("week")
    totals = rows.groupBy(*keys).agg(
        F.sum("spend").alias("attr_spend"),
        F.sum("goal_events").alias("attr_evs"),
        F.sum("impressions").cast("long").alias("attr_imps"),
        F.sum("imp_devices").cast("long").alias("attr_devices"),
        days.cast("long").alias("active_days"),
        weeks.cast("long").alias("active_weeks"),
    )
    base = baseline.select("campaign_id", "camp_spend", "camp_evs", "camp_imps", "camp_cpa", "camp_ev_rate")
    return totals.join(base, "campaign_id", "inner").select(
        *keys,
        "attr_spend",
        "attr_evs",
        "attr_imps",
        "attr_devices",
        "active_days",
        "active_weeks",
        "camp_spend",
        "camp_evs",
        "camp_imps",
        "camp_cpa",
        "camp_ev_rate",
    )


EFFICIENCY_COLUMNS = [
    "segment_cpa",
    "cpa_ratio",
    "spend_share_pct",
    "event_share_pct",
    "event_to_spend_share_ratio",
    "raw_ev_rate",
    "smoothed_ev_rate",
    "smoothed_rate_ratio",
    "expected_events_at_campaign_rate",
    "event_gap_vs_campaign_rate",
    "excess_spend_vs_campaign_cpa",
]


def segment_efficiency(totals: DataFrame, t: Thresholds) -> DataFrame:
    """Adds CPA, shares, raw and smoothed event rates and the shortfall measures.

    A segment with spend but no events has an infinite CPA (and CPA ratio).
    """
    k = F.lit(float(t.k_attr_imps))
    spend, evs, imps = F.col("attr_spend"), F.col("attr_evs"), F.col("attr_imps")
    segment_cpa = F.when((evs == 0) & (spend > 0), F.lit(POS_INF)).otherwise(safe_div(spend, evs))
    spend_share = safe_div(F.lit(100.0) * spend, F.col("camp_spend"))
    event_share = safe_div(F.lit(100.0) * evs, F.col("camp_evs"))
    smoothed = (evs + k * F.col("camp_ev_rate")) / (imps + k)
    expected = imps * F.col("camp_ev_rate")
    return totals.select(
        "*",
        segment_cpa.alias("segment_cpa"),
        safe_div(segment_cpa, F.col("camp_cpa")).alias("cpa_ratio"),
        spend_share.alias("spend_share_pct"),
        event_share.alias("event_share_pct"),
        safe_div(event_share, spend_share).alias("event_to_spend_share_ratio"),
        safe_div(evs, imps).alias("raw_ev_rate"),
        smoothed.alias("smoothed_ev_rate"),
        safe_div(smoothed, F.col("camp_ev_rate")).alias("smoothed_rate_ratio"),
        expected.alias("expected_events_at_campaign_rate"),
        (expected - evs).alias("event_gap_vs_campaign_rate"),
        (spend - evs * F.col("camp_cpa")).alias("excess_spend_vs_campaign_cpa"),
    )


def segment_days(eligible: DataFrame, segment_columns: list[str]) -> DataFrame:
    """Per (day, campaign, key), all apps and null apps together: spend, events, impressions."""
    return eligible.groupBy("day", "campaign_id", *segment_columns).agg(
        F.sum("spend").alias("day_spend"),
        F.sum("goal_events").alias("day_evs"),
        F.sum("impressions").cast("long").alias("day_imps"),
    )


def campaign_day_rates(days: DataFrame) -> DataFrame:
    """Per (day, campaign), null apps included: spend, events, impressions, event rate.

    Summed from the segment-day totals, which are already far fewer rows than
    the eligible rollup rows.
    """
    return days.groupBy("day", "campaign_id").agg(
        F.sum("day_spend").alias("camp_day_spend"),
        F.sum("day_evs").alias("camp_day_evs"),
        F.sum("day_imps").cast("long").alias("camp_day_imps"),
    ).select("*", safe_div("camp_day_evs", "camp_day_imps").alias("camp_day_ev_rate"))


def segment_day_flags(
    days: DataFrame, day_rates: DataFrame, segment_columns: list[str], t: Thresholds, rules: Rules
) -> DataFrame:
    """Per (day, campaign, key), all apps together: is the smoothed rate well below the campaign's?

    A day needs ``rules.min_day_imps`` impressions to be bad; a campaign day
    without events (rate 0) or with an unknown rate is never bad.
    """
    k = F.lit(float(t.k_attr_imps))
    rates = day_rates.select("day", "campaign_id", "camp_day_ev_rate")
    joined = days.join(rates, ["day", "campaign_id"], "left")
    smoothed = (F.col("day_evs") + k * F.col("camp_day_ev_rate")) / (F.col("day_imps") + k)
    # A day exactly at the limit is not bad, whatever the rounding of either side.
    limit = F.col("camp_day_ev_rate") * F.lit(t.max_smoothed_rate_ratio * (1 - ROUNDING))
    bad = (F.col("day_imps") >= F.lit(rules.min_day_imps)) & (smoothed < limit)
    return joined.select(
        "day",
        "campaign_id",
        *segment_columns,
        "day_spend",
        "day_evs",
        "day_imps",
        "camp_day_ev_rate",
        smoothed.alias("day_smoothed_ev_rate"),
        is_true(bad).alias("bad_day"),
    )


def segment_consistency(day_flags: DataFrame, segment_columns: list[str], approx_median: bool = False) -> DataFrame:
    """Per (campaign, key): observed days, bad days, median day spend, bad-day share.

    The exact median keeps at most one value per day of the run per group, so
    its memory is bounded by the run length, not by the data volume.
    """
    median = (
        F.percentile_approx("day_spend", 0.5, 10000) if approx_median else F.median("day_spend")
    )
    return day_flags.groupBy("campaign_id", *segment_columns).agg(
        F.count(F.lit(1)).cast("long").alias("observed_days"),
        F.count_if(F.col("bad_day")).cast("long").alias("bad_days"),
        median.cast("double").alias("median_day_spend"),
    ).select("*", safe_div("bad_days", "observed_days").alias("bad_day_share"))


def score_segments(
    efficiency: DataFrame, consistency: DataFrame, segment_columns: list[str], t: Thresholds
) -> DataFrame:
    """The segments result table: metrics, consistency and ``robust_underperf``.

    The flag needs enough volume, a CPA ratio at the minimum (infinity passes),
    a low smoothed rate or a low event-to-spend share ratio, enough bad days in
    a high enough share, and spend above what the campaign CPA would justify.
    A comparison with a null side is false; the flag is never null.
    """
    cons = consistency.select("campaign_id", *segment_columns, "observed_days", "bad_days", "median_day_spend", "bad_day_share")
    joined = efficiency.join(cons, ["campaign_id", *segment_columns], "left")
    c = F.col
    volume = (
        is_true(c("attr_spend") >= F.lit(t.min_segment_spend))
        & is_true(c("attr_imps") >= F.lit(t.min_segment_imps))
        & is_true(c("spend_share_pct") >= F.lit(t.min_spend_share_pct))
        & is_true(c("active_days") >= F.lit(t.min_active_days))
    )
    rate_bad = is_true(c("smoothed_rate_ratio") <= F.lit(t.max_smoothed_rate_ratio))
    share_bad = is_true(
        (c("event_to_spend_share_ratio") <= F.lit(t.max_event_to_spend_share_ratio))
        & (c("spend_share_pct") >= F.lit(t.min_spend_share_pct))
    )
    performance = is_true(c("cpa_ratio") >= F.lit(t.min_cpa_ratio)) & (rate_bad | share_bad)
    observed = F.coalesce(c("observed_days"), F.lit(0)).cast("long")
    bad_days = F.coalesce(c("bad_days"), F.lit(0)).cast("long")
    bad_share = F.coalesce(c("bad_day_share"), F.lit(0.0))
    repeated = is_true(bad_days >= F.lit(t.min_bad_days)) & is_true(bad_share >= F.lit(t.min_bad_days_ratio))
    excess = is_true(c("excess_spend_vs_campaign_cpa") > F.lit(0.0))
    keep = [x for x in efficiency.columns]
    return joined.select(
        *keep,
        observed.alias("observed_days"),
        bad_days.alias("bad_days"),
        c("median_day_spend"),
        bad_share.alias("bad_day_share"),
        (volume & performance & repeated & excess).alias("robust_underperf"),
    )
