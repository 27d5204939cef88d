"""Experiments on many single dimensions at once, and the combination of their cuts.

A separate run for each dimension would read and join the impression log once
for each.  Here every impression meets its conversions once and then counts in
the rollup of every dimension.  The analysis tells the runs apart by its
campaign key: a campaign within one run is a struct of goal type, dimension and
campaign id, so each run is judged exactly as if it stood alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.config import RunSpec
from spendlens.functions.dimensions import Dimension
from spendlens.functions.numeric import safe_div
from spendlens.functions.text import strip_white_space
from spendlens.operators.attribution import attach_credit, impression_cost, impressions_in_run
from spendlens.operators.joins import broadcast_if_small

# The segment key of all runs together: the value of whichever dimension a run is about.
VALUE = "dimension_value"
RUN = ["goal_type", "dimension_name"]


def combined_spec(spec: RunSpec) -> RunSpec:
    """The run parameters with the common segment key in place of their dimensions."""
    return replace(spec, dimensions=(VALUE,), include_country_code=False, own_dimensions=(Dimension(VALUE, VALUE),))


def _tagged_values(dimensions: Sequence[Dimension]) -> Column:
    """All (dimension_name, value) pairs of the array ``values``; a missing value has none."""
    pairs = F.array(*[F.struct(F.lit(d.name).alias("dimension_name"), F.get("values", i).alias(VALUE)) for i, d in enumerate(dimensions)])
    return F.filter(pairs, lambda pair: pair[VALUE].isNotNull())


def single_dimension_rollups(
    impressions: DataFrame, campaigns: DataFrame, credits: DataFrame, spec: RunSpec, dimensions: Sequence[Dimension]
) -> DataFrame:
    """The daily rollups of one run per goal type and dimension, as input of one analysis.

    ``campaigns`` has ``campaign_id`` and ``goal_type``, ``credits`` the column
    ``credit`` per batch, campaign and transaction.  Distinct devices are not
    counted (``imp_devices`` is 0): no flag, cut or total of a run depends on them.
    """
    known = broadcast_if_small(campaigns)
    rows = impressions_in_run(impressions, known, spec).select(
        "dt",
        "batch_number",
        F.substring("dt", 1, 10).alias("day"),
        "campaign_id",
        "app_id",
        "trans_id",
        "device_id",
        F.when(F.col("trans_id").isNotNull(), True).alias("counted"),
        impression_cost().alias("cost"),
        F.to_json(F.array(*[d.value() for d in dimensions])).alias("values"),
    )
    # Impressions of one day, campaign and app meet in one partition before each becomes a row per dimension,
    # so those rows are summed where they arise and never shuffled.
    credited = attach_credit(rows, credits, "credit").select("day", "campaign_id", "app_id", "counted", "cost", "credit", "values")
    placed = credited.repartition("day", "campaign_id", "app_id").withColumn("values", F.from_json("values", "array<string>"))
    each = placed.select(
        "day", "campaign_id", "app_id", "counted", "cost", "credit", F.inline(_tagged_values(dimensions))
    )
    sums = each.groupBy("dimension_name", "day", VALUE, "campaign_id", "app_id").agg(
        F.sum("cost").alias("spend"), F.sum("credit").alias("goal_events"), F.count("counted").alias("impressions")
    )
    return sums.join(known, "campaign_id").select(
        "day",
        VALUE,
        F.struct("goal_type", "dimension_name", "campaign_id").alias("campaign_id"),
        "app_id",
        "spend",
        "goal_events",
        "impressions",
        F.lit(0).cast("long").alias("imp_devices"),
    )


def run_comparison(runs: DataFrame, raw: DataFrame, eligible: DataFrame, scored: DataFrame, projection: DataFrame) -> DataFrame:
    """One row per run of ``runs`` (goal_type, dimension_name): its funnel, flagged totals and projected savings.

    The other tables come from the analysis of all runs together.  A run
    without segments has zeros, and null percentages.
    """
    of = lambda df: df.select(F.col("campaign_id.goal_type"), F.col("campaign_id.dimension_name"), "*")
    flag = F.col("robust_underperf")
    total = lambda c, when: F.sum(F.when(when, F.col(c)))
    # Each side has at most one row per run.
    sides = [
        of(raw).groupBy(*RUN).agg(F.count(F.lit(1)).alias("raw_rows")),
        of(eligible).groupBy(*RUN).agg(
            F.count(F.lit(1)).alias("paid_rows_after_cleaning"), F.count_distinct("campaign_id").alias("campaigns")
        ),
        of(scored).groupBy(*RUN).agg(
            F.count(F.lit(1)).alias("segments"),
            F.count_if(flag).alias("flagged_segments"),
            F.count_distinct(F.when(flag, F.col("campaign_id"))).alias("flagged_campaigns"),
            F.sum("attr_spend").alias("total_spend"),
            F.sum("attr_evs").alias("total_events"),
            total("attr_spend", flag).alias("flagged_spend"),
            total("attr_evs", flag).alias("flagged_events"),
        ),
        of(projection).groupBy(*RUN).agg(F.sum("saved_spend_cut_only").alias("saved_spend"), F.sum("lost_events_cut_only").alias("lost_events")),
    ]
    out = runs
    for side in sides:
        out = out.join(F.broadcast(side), RUN, "left")
    out = out.fillna(0)
    return out.select(
        *RUN,
        "raw_rows",
        "paid_rows_after_cleaning",
        "campaigns",
        "segments",
        "flagged_segments",
        "flagged_campaigns",
        "total_spend",
        "total_events",
        "flagged_spend",
        "flagged_events",
        safe_div(F.lit(100.0) * F.col("flagged_spend"), F.col("total_spend")).alias("flagged_spend_pct"),
        safe_div(F.lit(100.0) * F.col("flagged_events"), F.col("total_events")).alias("flagged_event_pct"),
        "saved_spend",
        "lost_events",
    )


def combined_cuts(
    impressions: DataFrame, campaign_ids: DataFrame, credits: DataFrame, cuts: DataFrame, spec: RunSpec, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Per campaign: what the cuts of all dimensions save together when each impression is cut once.

    ``cuts`` are the sized cuts of :func:`single_dimension_rollups` analysed for
    one goal type.  An impression in several flagged segments takes the largest
    of their cuts; ``saved_spend_separate`` adds up all of them instead.
    """
    flat = cuts.select(
        F.col("campaign_id.campaign_id").alias("campaign_id"), "app_id", F.col("campaign_id.dimension_name").alias("dimension_name"), VALUE, "recommended_cut_pct"
    )
    # A flagged segment holds a minimum share of its campaign's spend, which bounds the entries of a map.
    entry = F.struct(F.concat("dimension_name", F.lit(":"), VALUE), "recommended_cut_pct")
    of_app = flat.groupBy("campaign_id", "app_id").agg(F.map_from_entries(F.collect_list(entry)).alias("cuts"))
    rows = (
        impressions_in_run(impressions, campaign_ids, spec)
        .withColumn("cost", impression_cost())
        .where(F.col("cost") > 0)
        .join(of_app, ["campaign_id", "app_id"])
    )
    keys = F.array(*[F.concat(F.lit(f"{d.name}:"), strip_white_space(d.value())) for d in dimensions])
    rows = rows.select(
        "dt", "batch_number", "campaign_id", "app_id", "trans_id", "device_id", "cost", F.array_compact(F.transform(keys, lambda k: F.try_element_at("cuts", k))).alias("met")
    ).where(F.size("met") > 0)
    credited = attach_credit(rows, credits, "credit")
    cut = F.array_max("met") / F.lit(100.0)
    every = F.aggregate("met", F.lit(0), lambda a, b: a + b) / F.lit(100.0)
    saved = credited.groupBy("campaign_id").agg(
        F.sum(F.col("cost") * cut).alias("saved_spend"),
        F.sum(F.coalesce(F.col("credit"), F.lit(0.0)) * cut).alias("lost_events"),
        F.sum(F.col("cost") * every).alias("saved_spend_separate"),
    )
    flagged = flat.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n_segments"), F.count_distinct("dimension_name").alias("n_dimensions"))
    out = flagged.join(saved, "campaign_id", "left").fillna(0.0, ["saved_spend", "lost_events", "saved_spend_separate"])
    return out.select("campaign_id", "n_segments", "n_dimensions", "saved_spend", "lost_events", "saved_spend_separate")
