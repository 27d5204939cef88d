"""Cleaning of a daily rollup into paid rows, and the multi-segment campaign gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.numeric import zero_if_null
from spendlens.functions.text import is_blank_key, strip_white_space


def paid_rows(raw: DataFrame, segment_columns: list[str]) -> DataFrame:
    """Rollup rows with a parsed day, their Monday week and cleaned key text.

    Key values are trimmed of any white space; country is also upper-cased.
    Rows whose key is null, empty or 'nan' (any case) are dropped, as are rows
    without positive spend (their events go with them).  Null or NaN spend and
    events count as 0.
    """
    day = F.try_to_date(F.col("day").cast("string"), "yyyy-MM-dd")
    keys = [
        strip_white_space(F.upper(F.col(c)) if c == "country_code" else F.col(c)).alias(c) for c in segment_columns
    ]
    cleaned = raw.select(
        day.alias("day"),
        F.date_trunc("week", day).cast("date").alias("week"),
        *keys,
        "campaign_id",
        "app_id",
        zero_if_null("spend").alias("spend"),
        zero_if_null("goal_events").alias("goal_events"),
        "impressions",
        "imp_devices",
    )
    keep = F.col("spend") > 0
    for c in segment_columns:
        keep = keep & ~is_blank_key(F.col(c))
    return cleaned.where(keep)


def campaign_segment_counts(paid: DataFrame, segment_columns: list[str]) -> DataFrame:
    """campaign_id, n_segments: distinct segment keys among a campaign's paid rows."""
    return (
        paid.select("campaign_id", *segment_columns)
        .distinct()
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("n_segments"))
    )


def removed_campaigns(counts: DataFrame, min_segments: int) -> DataFrame:
    """Campaigns with fewer segments than the minimum; they leave the analysis."""
    return counts.where(F.col("n_segments") < F.lit(min_segments)).select("campaign_id", "n_segments")


def eligible_rows(paid: DataFrame, counts: DataFrame, min_segments: int) -> DataFrame:
    """Paid rows of campaigns with enough segments.

    The kept-campaign list is one row per campaign; adaptive execution turns
    this semi join into a broadcast when that list is small and splits the hot
    campaign's partition otherwise.
    """
    kept = counts.where(F.col("n_segments") >= F.lit(min_segments)).select("campaign_id")
    return paid.join(kept, "campaign_id", "left_semi").select(*paid.columns)
