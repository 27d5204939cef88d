"""Summaries and report data: weekly shares, run funnel, drill-down and chart data.

Small result tables (top campaigns, one-row totals) are the only broadcast
sides here, and each has a bound set by a parameter or by being a global
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.config import Rules, RunSpec
from spendlens.functions.numeric import rank_value, safe_div
from spendlens.functions.text import count_text, efficiency_text, money_text, percent_text, segment_label
from spendlens.operators.actions import campaign_rank


def paid_rows_flagged(eligible: DataFrame, scored: DataFrame, segment_columns: list[str]) -> DataFrame:
    """Eligible paid rows with ``flag`` = their segment's robust_underperf (false if none)."""
    keys = ["campaign_id", "app_id", *segment_columns]
    flags = scored.select(*keys, F.col("robust_underperf").alias("_flag"))
    joined = eligible.join(flags, keys, "left")
    return joined.select(
        "day",
        "week",
        "campaign_id",
        "app_id",
        *segment_columns,
        "spend",
        "goal_events",
        F.coalesce(F.col("_flag"), F.lit(False)).alias("flag"),
    )


def _when_nonempty(df: DataFrame, witness: DataFrame) -> DataFrame:
    """``df`` when ``witness`` has at least one row, else empty (no driver round trip)."""
    one = witness.select(F.lit(1).alias("_one")).limit(1)
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one", "left_semi").drop("_one")


def weekly_summary(flagged_rows: DataFrame, scored: DataFrame, by: tuple[str, ...] = ("week",)) -> DataFrame:
    """Per Monday week, or any other key: total and flagged spend and events with flagged percentages."""
    under = F.col("flag")
    weeks = flagged_rows.groupBy(*by).agg(
        F.sum("spend").alias("total_spend"),
        F.sum("goal_events").alias("total_events"),
        F.sum(F.when(under, F.col("spend")).otherwise(F.lit(0.0))).alias("under_spend"),
        F.sum(F.when(under, F.col("goal_events")).otherwise(F.lit(0.0))).alias("under_events"),
    )
    out = weeks.select(
        "*",
        safe_div(F.lit(100.0) * F.col("under_spend"), F.col("total_spend")).alias("pct_spend_under"),
        safe_div(F.lit(100.0) * F.col("under_events"), F.col("total_events")).alias("pct_events_under"),
    )
    return _when_nonempty(out, scored).orderBy(*by)


def run_summary(raw: DataFrame, eligible: DataFrame, scored: DataFrame, spec: RunSpec) -> DataFrame:
    """One row: parameters, row funnel, segment counts and flagged totals.

    The three inputs are tagged and unioned so that a single global aggregate
    computes every count and sum in one job.
    """
    null_long = F.lit(None).cast("long")
    null_double = F.lit(None).cast("double")
    parts = (
        raw.select(F.lit(0).alias("_t"), null_long.alias("cid"), null_double.alias("s"), null_double.alias("e"), F.lit(False).alias("f"))
        .unionByName(eligible.select(F.lit(1).alias("_t"), F.col("campaign_id").alias("cid"), null_double.alias("s"), null_double.alias("e"), F.lit(False).alias("f")))
        .unionByName(
            scored.select(
                F.lit(2).alias("_t"),
                F.col("campaign_id").alias("cid"),
                F.col("attr_spend").alias("s"),
                F.col("attr_evs").alias("e"),
                F.col("robust_underperf").alias("f"),
            )
        )
    )
    t, f = F.col("_t"), F.col("f")
    seg, flagged = t == 2, (t == 2) & f
    agg = parts.agg(
        F.count_if(t == 0).alias("raw_rows"),
        F.count_if(t == 1).alias("paid_rows_after_cleaning"),
        F.count_distinct(F.when(t == 1, F.col("cid"))).alias("campaigns"),
        F.count_if(seg).alias("segments"),
        F.count_if(flagged).alias("flagged_segments"),
        F.count_distinct(F.when(flagged, F.col("cid"))).alias("flagged_campaigns"),
        F.coalesce(F.sum(F.when(seg, F.col("s"))), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.sum(F.when(seg, F.col("e"))), F.lit(0.0)).alias("total_events"),
        F.coalesce(F.sum(F.when(flagged, F.col("s"))), F.lit(0.0)).alias("flagged_spend"),
        F.coalesce(F.sum(F.when(flagged, F.col("e"))), F.lit(0.0)).alias("flagged_events"),
    )
    c = F.col
    return agg.select(
        F.lit(spec.dimension_name).alias("dimension_name"),
        F.lit(spec.dimension_label).alias("dimension_label"),
        F.lit(spec.goal_type).alias("goal_type"),
        F.lit(spec.include_country_code).alias("include_country_code"),
        F.lit(spec.start_date).alias("start_date"),
        F.lit(spec.end_date).alias("end_date"),
        *[c(n).cast("long").alias(n) for n in ("raw_rows", "paid_rows_after_cleaning", "campaigns", "segments", "flagged_segments", "flagged_campaigns")],
        c("total_spend"),
        c("total_events"),
        c("flagged_spend"),
        c("flagged_events"),
        safe_div(F.lit(100.0) * c("flagged_spend"), c("total_spend")).alias("flagged_spend_pct"),
        safe_div(F.lit(100.0) * c("flagged_events"), c("total_events")).alias("flagged_event_pct"),
        c("flagged_segments").cast("long").alias("experiment_rows"),
    )


def top_campaigns(plans: DataFrame, rules: Rules) -> DataFrame:
    """The campaigns with the largest projected gains (at most ``rules.top_campaigns`` rows)."""
    return plans.orderBy(*campaign_rank()).limit(rules.top_campaigns)


def worst_campaign_drilldown(scored: DataFrame, top: DataFrame, segment_columns: list[str]) -> DataFrame:
    """Every segment of the top campaigns, cut candidates first."""
    rows = scored.join(F.broadcast(top.select("campaign_id")), "campaign_id", "left_semi")
    flag = F.when(F.col("robust_underperf"), F.lit("recommended_cut")).otherwise(F.lit("other_segment"))
    out = rows.select(
        "campaign_id",
        "app_id",
        *segment_columns,
        flag.alias("flag"),
        "attr_spend",
        "attr_evs",
        "segment_cpa",
        "camp_cpa",
        "cpa_ratio",
        "spend_share_pct",
        "event_share_pct",
        "event_to_spend_share_ratio",
        "smoothed_rate_ratio",
        "bad_days",
        "observed_days",
        "bad_day_share",
        "robust_underperf",
    )
    return out.drop("robust_underperf").orderBy(*drilldown_rank(segment_columns))


def drilldown_rank(segment_columns: list[str]) -> list[Column]:
    """Order of the drill-down: cut candidates first, then by campaign and share of spend."""
    return [
        (F.col("flag") == "recommended_cut").desc(),
        F.col("campaign_id").asc(),
        rank_value("spend_share_pct").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in segment_columns],
        F.col("app_id").asc_nulls_last(),
    ]


def top_segments_per_campaign(scored: DataFrame, top: DataFrame, segment_columns: list[str], rules: Rules) -> DataFrame:
    """Chart data: each top campaign's largest segments by spend share."""
    rows = scored.join(F.broadcast(top.select("campaign_id")), "campaign_id", "left_semi")
    order = [
        rank_value("spend_share_pct").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in segment_columns],
        F.col("app_id").asc_nulls_last(),
    ]
    ranked = rows.withColumn("segment_rank", F.row_number().over(Window.partitionBy("campaign_id").orderBy(*order)))
    kept = ranked.where(F.col("segment_rank") <= F.lit(rules.top_segments_per_campaign))
    figures = top.select("campaign_id", "targeted_spend_pct", "targeted_event_pct", "cpa_improvement_pct_realloc")
    suffix = F.when(F.col("robust_underperf"), F.lit(" *")).otherwise(F.lit(""))
    return kept.join(F.broadcast(figures), "campaign_id").select(
        "campaign_id",
        "app_id",
        *segment_columns,
        F.col("segment_rank").cast("int").alias("segment_rank"),
        segment_label(segment_columns, suffix).alias("label"),
        "spend_share_pct",
        F.coalesce(F.col("event_share_pct"), F.lit(0.0)).alias("event_share_pct"),
        "targeted_spend_pct",
        "targeted_event_pct",
        "cpa_improvement_pct_realloc",
    ).orderBy("campaign_id", "segment_rank")


def share_scatter_data(scored: DataFrame, top: DataFrame, segment_columns: list[str], rules: Rules) -> DataFrame:
    """Chart data: spend share against event share for every segment of the top campaigns."""
    rows = scored.join(F.broadcast(top.select("campaign_id")), "campaign_id", "left_semi").select(
        "campaign_id",
        "app_id",
        *segment_columns,
        "attr_spend",
        "spend_share_pct",
        F.coalesce(F.col("event_share_pct"), F.lit(0.0)).alias("event_share_pct"),
        F.col("robust_underperf").alias("flagged"),
    )
    # Global maxima: one row, joined on a constant key.
    extremes = rows.agg(
        F.greatest(F.coalesce(F.max("attr_spend"), F.lit(0.0)), F.lit(1e-9)).alias("_max_spend"),
        F.greatest(F.max("spend_share_pct"), F.max("event_share_pct")).alias("axis_limit"),
    ).withColumn("_one", F.lit(1))
    size = F.lit(rules.max_marker_size) * F.col("attr_spend") / F.col("_max_spend")
    clipped = F.least(F.greatest(size, F.lit(rules.min_marker_size)), F.lit(rules.max_marker_size))
    return rows.withColumn("_one", F.lit(1)).join(F.broadcast(extremes), "_one").select(
        "campaign_id",
        "app_id",
        *segment_columns,
        "spend_share_pct",
        "event_share_pct",
        "flagged",
        clipped.alias("marker_size"),
        "axis_limit",
    )


def proposal_table(plans: DataFrame, rules: Rules) -> DataFrame:
    """The first campaign proposals in rank order, as display text."""
    first = plans.orderBy(*campaign_rank()).limit(rules.proposal_rows)
    ranked = first.withColumn("proposal_rank", F.row_number().over(Window.orderBy(*campaign_rank())).cast("int"))
    no_events_with_spend = (F.col("targeted_spend") > 0) & (F.coalesce(F.col("targeted_events"), F.lit(0.0)) == 0)
    return ranked.select(
        "proposal_rank",
        F.col("campaign_id").cast("string").alias("campaign"),
        F.col("segment_values").alias("segments"),
        F.lit("Cut recommended segments").alias("action"),
        money_text(F.col("targeted_spend")).alias("segment_spend"),
        count_text(F.col("targeted_events")).alias("segment_events"),
        efficiency_text(F.col("targeted_cpa"), no_events_with_spend).alias("segment_cpa"),
        money_text(F.col("saved_spend")).alias("saved_spend"),
        count_text(F.col("lost_events")).alias("reduced_events"),
        efficiency_text(F.col("current_cpa")).alias("current_cpa"),
        percent_text(F.col("cpa_improvement_pct_realloc")).alias("est_lift"),
    ).orderBy("proposal_rank")


def findings_row(summary: DataFrame) -> DataFrame:
    """Headline findings of a run as display text."""
    return summary.select(
        count_text(F.col("flagged_segments")).alias("flagged_segments"),
        count_text(F.col("flagged_campaigns")).alias("flagged_campaigns"),
        money_text(F.col("flagged_spend")).alias("flagged_spend"),
        percent_text(F.col("flagged_spend_pct")).alias("flagged_spend_pct"),
        percent_text(F.col("flagged_event_pct")).alias("flagged_event_pct"),
    )
