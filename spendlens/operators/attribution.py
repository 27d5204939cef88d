"""Conversion credit: weighted goal events or installs per batch and transaction.

Conversions are aggregated to one row per (batch_number, campaign_id, trans_id)
*before* they meet the impressions, so an impression with several conversions
still counts its spend once.  Credit only ever goes to an impression of the
same campaign, so results do not depend on how campaigns are sharded.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.config import RunSpec
from spendlens.operators.calendar import (
    bid_batch,
    in_any_conversion_window,
    in_bid_window,
    with_conversion_batches,
)
from spendlens.operators.joins import broadcast_if_small


def _subset_window(df: DataFrame, spec: RunSpec, batches: list[int] | None, conversions: bool) -> DataFrame:
    """Narrow the dt range to the given batches so the scan can skip the rest."""
    if not batches:
        return df
    lo = spec.batch_bounds(min(batches))[0]
    _, bid_end, event_end = spec.batch_bounds(max(batches))
    # Impressions up to the start of the next batch belong to this one, whatever their hour says.
    upper = F.col("dt") <= f"{event_end.isoformat()}-23" if conversions else F.col("dt") < f"{(bid_end + timedelta(days=1)).isoformat()}-00"
    return df.where((F.col("dt") >= f"{lo.isoformat()}-00") & upper)


def weighted_conversions(
    app_events: DataFrame, weights: DataFrame, spec: RunSpec, batches: list[int] | None = None
) -> DataFrame:
    """batch_number, campaign_id, trans_id, event_total (weight sum), n_events.

    An event counts for every batch whose conversion window holds its dt when
    its trans_id is known and its kind has a non-null weight for its campaign.
    Repeated rows all count.
    """
    goals = broadcast_if_small(weights.where(F.col("weight").isNotNull()).select("campaign_id", "event_id", "weight"))
    events = (
        _subset_window(app_events.where(in_any_conversion_window(F.col("dt"), spec)), spec, batches, True)
        .where(F.col("trans_id").isNotNull() & F.col("event_id").isNotNull())
        .select("dt", "campaign_id", "trans_id", "event_id")
        .join(goals, ["campaign_id", "event_id"], "inner")
    )
    credited = with_conversion_batches(events, spec)
    if batches:
        credited = credited.where(F.col("batch_number").isin(batches))
    return credited.groupBy("batch_number", "campaign_id", "trans_id").agg(
        F.sum("weight").alias("event_total"), F.count(F.lit(1)).alias("n_events")
    )


def install_counts(
    installs: DataFrame, campaign_ids: DataFrame, spec: RunSpec, batches: list[int] | None = None
) -> DataFrame:
    """batch_number, campaign_id, trans_id, install_total (rows with a known install time)."""
    rows = (
        _subset_window(installs.where(in_any_conversion_window(F.col("dt"), spec)), spec, batches, True)
        .where(F.col("install_created").isNotNull() & F.col("trans_id").isNotNull())
        .select("dt", "campaign_id", "trans_id")
        .join(broadcast_if_small(campaign_ids.select("campaign_id")), "campaign_id", "left_semi")
    )
    credited = with_conversion_batches(rows, spec)
    if batches:
        credited = credited.where(F.col("batch_number").isin(batches))
    return credited.groupBy("batch_number", "campaign_id", "trans_id").agg(
        F.count(F.lit(1)).cast("long").alias("install_total")
    )


def impression_cost() -> F.Column:
    """Cost of one impression: price per thousand plus fee; null if either is null."""
    return F.col("impression_price") * (F.lit(1.0) + F.col("fee")) / F.lit(1000.0)


def impressions_in_run(
    impressions: DataFrame, campaign_ids: DataFrame | None, spec: RunSpec, batches: list[int] | None = None
) -> DataFrame:
    """Impressions whose dt lies in the run, with ``batch_number`` from their day."""
    rows = _subset_window(impressions.where(in_bid_window(F.col("dt"), spec)), spec, batches, False)
    if campaign_ids is not None:
        rows = rows.join(broadcast_if_small(campaign_ids.select("campaign_id")), "campaign_id", "left_semi")
    rows = rows.withColumn("batch_number", bid_batch(F.col("dt"), spec))
    if batches:
        rows = rows.where(F.col("batch_number").isin(batches))
    return rows


def attach_credit(rows: DataFrame, credits: DataFrame, credit: str) -> DataFrame:
    """Left-join per-transaction credit onto impression rows.

    Every impression sharing (batch_number, campaign_id, trans_id) gets the full
    credit.  Rows that cannot match (no trans_id or no batch) take a spread-out
    stand-in key, so they neither match nor pile up in one shuffle partition.
    """
    attributable = F.col("trans_id").isNotNull() & F.col("batch_number").isNotNull()
    stand_in = F.xxhash64("dt", "device_id", "app_id", "campaign_id").cast("string")
    keyed = rows.select(
        "*",
        attributable.alias("_match"),
        F.coalesce(F.col("batch_number"), F.lit(-1)).alias("_jb"),
        F.when(attributable, F.col("trans_id")).otherwise(stand_in).alias("_jt"),
    )
    right = credits.select(
        F.lit(True).alias("_match"),
        F.col("batch_number").alias("_jb"),
        F.col("campaign_id"),
        F.col("trans_id").alias("_jt"),
        F.col(credit),
    )
    return keyed.join(right, ["_match", "_jb", "campaign_id", "_jt"], "left").drop("_match", "_jb", "_jt")


def attributed_impressions(
    impressions: DataFrame, campaign_ids: DataFrame, conversions: DataFrame, spec: RunSpec
) -> DataFrame:
    """Every in-run impression of the given campaigns with its batch's weighted conversions."""
    rows = impressions_in_run(impressions, campaign_ids, spec).select(
        "batch_number", "dt", "campaign_id", "app_id", "trans_id", "device_id", impression_cost().alias("cost")
    )
    joined = attach_credit(rows, conversions.select("batch_number", "campaign_id", "trans_id", "event_total"), "event_total")
    return joined.select("batch_number", "dt", "campaign_id", "app_id", "trans_id", "device_id", "cost", "event_total")


def unattributed_credit(impressions: DataFrame, credit_rows: DataFrame, campaign_ids: DataFrame, spec: RunSpec) -> DataFrame:
    """Per campaign, credit rows (dt, campaign_id, trans_id, w) that credit no impression.

    A row is credited when an in-run impression of the same campaign and
    trans_id belongs to a batch whose conversion window holds the row's dt.
    Identical (dt, campaign, trans_id) rows share one fate, so rows are first
    collapsed to those keys with their counts; no per-row identity is needed.
    """
    rows = credit_rows.groupBy("dt", "campaign_id", "trans_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("w")
    )
    seen = (
        impressions_in_run(impressions, campaign_ids, spec)
        .where(F.col("trans_id").isNotNull() & F.col("batch_number").isNotNull())
        .select("batch_number", "campaign_id", "trans_id")
    )
    credited = (
        with_conversion_batches(rows.select("dt", "campaign_id", "trans_id"), spec)
        .join(seen, ["batch_number", "campaign_id", "trans_id"], "left_semi")
        .select("dt", "campaign_id", "trans_id")
        .distinct()
    )
    return (
        rows.join(credited, ["dt", "campaign_id", "trans_id"], "left_anti")
        .groupBy("campaign_id")
        .agg(F.sum("n").cast("long").alias("unmatched"), F.sum("w").alias("unmatched_weight"))
    )


def unattributed_conversions(
    impressions: DataFrame, app_events: DataFrame, campaign_ids: DataFrame, weights: DataFrame, spec: RunSpec
) -> DataFrame:
    """Per CPA campaign, goal events (and their weight) that credit no impression."""
    goals = broadcast_if_small(weights.where(F.col("weight").isNotNull()).select("campaign_id", "event_id", "weight"))
    events = (
        app_events.where(in_any_conversion_window(F.col("dt"), spec))
        .where(F.col("trans_id").isNotNull() & F.col("event_id").isNotNull())
        .join(goals, ["campaign_id", "event_id"], "inner")
        .select("dt", "campaign_id", "trans_id", F.col("weight").alias("w"))
    )
    out = unattributed_credit(impressions, events, campaign_ids, spec)
    return out.select("campaign_id", F.col("unmatched").alias("unmatched_events"), "unmatched_weight")


def unattributed_installs(impressions: DataFrame, installs: DataFrame, campaign_ids: DataFrame, spec: RunSpec) -> DataFrame:
    """Per CPI campaign, installs with a known install time that credit no impression."""
    ids = broadcast_if_small(campaign_ids.select("campaign_id"))
    rows = (
        installs.where(in_any_conversion_window(F.col("dt"), spec))
        .where(F.col("install_created").isNotNull() & F.col("trans_id").isNotNull())
        .join(ids, "campaign_id", "left_semi")
        .select("dt", "campaign_id", "trans_id", F.lit(1.0).alias("w"))
    )
    out = unattributed_credit(impressions, rows, ids, spec)
    return out.select("campaign_id", F.col("unmatched").alias("unmatched_installs"))
