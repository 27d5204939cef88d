"""Threshold backtest: sweep a grid of thresholds over the scored segments.

The grid is a fixed product of parameter axes (216 points by default), so it is
broadcast with a proven size bound.  Whether a segment meets a grid point is
decided axis by axis, so the backtest first reduces each segment to one bit
mask per axis (which of that axis's values it passes) and sums segments with
the same masks within a campaign.  Only these few rows per campaign are
matched against the grid, so the work does not multiply the segment count by
the grid size; segments that fail even the loosest grid point are dropped
before anything else.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.config import Rules, Thresholds
from spendlens.functions.numeric import is_true, rank_value

GRID_COLUMNS = ["min_cpa_ratio", "max_smoothed_rate_ratio", "min_imps", "min_spend_share_pct", "min_bad_day_share"]

GRID_SCHEMA = T.StructType(
    [
        T.StructField("grid_id", T.IntegerType(), False),
        T.StructField("min_cpa_ratio", T.DoubleType(), False),
        T.StructField("max_smoothed_rate_ratio", T.DoubleType(), False),
        T.StructField("min_imps", T.LongType(), False),
        T.StructField("min_spend_share_pct", T.DoubleType(), False),
        T.StructField("min_bad_day_share", T.DoubleType(), False),
    ]
)


def threshold_grid(spark: SparkSession, rules: Rules) -> DataFrame:
    """All grid points numbered from 0, the first axis varying slowest."""
    points = product(
        rules.grid_min_cpa_ratio,
        rules.grid_max_smoothed_rate_ratio,
        rules.grid_min_imps,
        rules.grid_min_spend_share_pct,
        rules.grid_min_bad_day_share,
    )
    rows = [(i, float(a), float(b), int(c), float(d), float(e)) for i, (a, b, c, d, e) in enumerate(points)]
    return spark.createDataFrame(rows, GRID_SCHEMA)


def threshold_candidates(scored: DataFrame, grid: DataFrame, segment_columns: list[str], t: Thresholds, rules: Rules) -> DataFrame:
    """(grid point, segment) pairs where the segment meets that point's thresholds.

    Looser than the flag: minimum spend, active days and bad-day count are not
    applied, so a match need not be flagged.
    """
    c = F.col
    loosest = (
        is_true(c("attr_imps") >= F.lit(min(rules.grid_min_imps)))
        & is_true(c("spend_share_pct") >= F.lit(min(rules.grid_min_spend_share_pct)))
        & is_true(c("bad_day_share") >= F.lit(min(rules.grid_min_bad_day_share)))
        & is_true(c("excess_spend_vs_campaign_cpa") > F.lit(0.0))
        & is_true(c("cpa_ratio") >= F.lit(min(rules.grid_min_cpa_ratio)))
    )
    segments = scored.where(loosest).select(
        "campaign_id",
        "app_id",
        *segment_columns,
        "attr_spend",
        "attr_evs",
        "attr_imps",
        "spend_share_pct",
        "bad_day_share",
        "cpa_ratio",
        "smoothed_rate_ratio",
        "event_to_spend_share_ratio",
    )
    match = (
        is_true(c("attr_imps") >= c("min_imps"))
        & is_true(c("spend_share_pct") >= c("min_spend_share_pct"))
        & is_true(c("bad_day_share") >= c("min_bad_day_share"))
        & is_true(c("cpa_ratio") >= c("min_cpa_ratio"))
        & (
            is_true(c("smoothed_rate_ratio") <= c("max_smoothed_rate_ratio"))
            | is_true(c("event_to_spend_share_ratio") <= F.lit(t.max_event_to_spend_share_ratio))
        )
    )
    pairs = segments.join(F.broadcast(grid), match, "inner")
    return pairs.select("grid_id", "campaign_id", "app_id", *segment_columns, "attr_spend", "attr_evs")


def backtest_rank() -> list:
    """Feasible first, then saving (rounded, so summation order cannot reorder ties), then grid_id."""
    return [F.col("feasible").desc(), rank_value("spend_saved_pct").desc_nulls_last(), F.col("grid_id").asc()]


def _pass_mask(values, passes) -> Column:
    """Bit i is set when the segment passes the axis's i-th value."""
    bits = [F.when(is_true(passes(v)), F.lit(1 << i)).otherwise(F.lit(0)) for i, v in enumerate(values)]
    out = bits[0]
    for b in bits[1:]:
        out = out + b
    return out


def _axis_masks(scored: DataFrame, t: Thresholds, rules: Rules) -> DataFrame:
    c = F.col
    loose_share = is_true(c("event_to_spend_share_ratio") <= F.lit(t.max_event_to_spend_share_ratio))
    return scored.where(is_true(c("excess_spend_vs_campaign_cpa") > F.lit(0.0))).select(
        "campaign_id",
        "attr_spend",
        "attr_evs",
        _pass_mask(rules.grid_min_cpa_ratio, lambda v: c("cpa_ratio") >= F.lit(v)).alias("m_cpa"),
        _pass_mask(
            rules.grid_max_smoothed_rate_ratio, lambda v: (c("smoothed_rate_ratio") <= F.lit(v)) | loose_share
        ).alias("m_rate"),
        _pass_mask(rules.grid_min_imps, lambda v: c("attr_imps") >= F.lit(v)).alias("m_imps"),
        _pass_mask(rules.grid_min_spend_share_pct, lambda v: c("spend_share_pct") >= F.lit(v)).alias("m_share"),
        _pass_mask(rules.grid_min_bad_day_share, lambda v: c("bad_day_share") >= F.lit(v)).alias("m_bad"),
    )


def _has_bit(mask: str, index: str) -> Column:
    return F.expr(f"(({mask} >> {index}) & 1) = 1")


def _indexed_grid(grid: DataFrame, rules: Rules) -> DataFrame:
    """The grid with each point's index on every axis (grid_id is a mixed-radix number)."""
    sizes = [
        len(rules.grid_min_cpa_ratio),
        len(rules.grid_max_smoothed_rate_ratio),
        len(rules.grid_min_imps),
        len(rules.grid_min_spend_share_pct),
        len(rules.grid_min_bad_day_share),
    ]
    names = ["i_cpa", "i_rate", "i_imps", "i_share", "i_bad"]
    cols, stride = [], 1
    for name, size in reversed(list(zip(names, sizes))):
        cols.append(((F.col("grid_id") / F.lit(stride)).cast("int") % F.lit(size)).alias(name))
        stride *= size
    return grid.select("*", *cols)


def threshold_backtest(
    scored: DataFrame, grid: DataFrame, segment_columns: list[str], t: Thresholds, rules: Rules
) -> DataFrame:
    """One row per grid point: segments and campaigns caught, spend saved and events lost.

    Savings assume a flat cut of every matched segment, as shares of the total
    over all scored segments.  Grid points that match nothing stay, as zeros.
    """
    masks = ["m_cpa", "m_rate", "m_imps", "m_share", "m_bad"]
    grouped = (
        _axis_masks(scored, t, rules)
        .where((F.col("m_cpa") > 0) & (F.col("m_rate") > 0) & (F.col("m_imps") > 0) & (F.col("m_share") > 0) & (F.col("m_bad") > 0))
        .groupBy("campaign_id", *masks)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("attr_spend").alias("_s"), F.sum("attr_evs").alias("_e"))
    )
    points = _indexed_grid(grid, rules)
    match = (
        _has_bit("m_cpa", "i_cpa") & _has_bit("m_rate", "i_rate") & _has_bit("m_imps", "i_imps")
        & _has_bit("m_share", "i_share") & _has_bit("m_bad", "i_bad")
    )
    per_point = grouped.join(F.broadcast(points.select("grid_id", "i_cpa", "i_rate", "i_imps", "i_share", "i_bad")), match).groupBy(
        "grid_id"
    ).agg(
        F.sum("_n").alias("n_segments"),
        F.count_distinct("campaign_id").alias("n_campaigns"),
        F.sum("_s").alias("_spend"),
        F.sum("_e").alias("_evs"),
    )
    # A single row of totals: a proven one-row side, joined on a constant key.
    totals = scored.agg(
        F.greatest(F.coalesce(F.sum("attr_spend"), F.lit(0.0)), F.lit(1e-9)).alias("_total_spend"),
        F.greatest(F.coalesce(F.sum("attr_evs"), F.lit(0.0)), F.lit(1e-9)).alias("_total_evs"),
    ).withColumn("_one", F.lit(1))
    cut = F.lit(rules.backtest_cut)
    scored_grid = (
        grid.join(per_point, "grid_id", "left")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(totals), "_one")
    )
    loss = F.lit(100.0) * (cut * F.coalesce(F.col("_evs"), F.lit(0.0))) / F.col("_total_evs")
    return scored_grid.select(
        "grid_id",
        *GRID_COLUMNS,
        F.coalesce(F.col("n_segments"), F.lit(0)).cast("long").alias("n_segments"),
        F.coalesce(F.col("n_campaigns"), F.lit(0)).cast("long").alias("n_campaigns"),
        (F.lit(100.0) * (cut * F.coalesce(F.col("_spend"), F.lit(0.0))) / F.col("_total_spend")).alias("spend_saved_pct"),
        loss.alias("event_loss_pct"),
        (loss <= F.lit(t.max_event_loss_pct)).alias("feasible"),
    ).orderBy(*backtest_rank())


def recommended_thresholds(backtest: DataFrame) -> DataFrame:
    """The feasible grid point that saves the most (ties to the lowest grid_id); may be empty."""
    return backtest.where(F.col("feasible")).orderBy(*backtest_rank()).limit(1)


def holdout_backtest(
    scored: DataFrame, later: DataFrame, grid: DataFrame, segment_columns: list[str], t: Thresholds, rules: Rules
) -> DataFrame:
    """The backtest of ``scored`` beside what the same matches would have saved in ``later`` paid rows.

    The later rows only replace what a segment spends and earns, so they never
    change which segments match.  ``feasible`` judges the later loss.
    """
    keys = ["campaign_id", "app_id", *segment_columns]
    after = later.groupBy(*keys).agg(F.sum("spend").alias("later_spend"), F.sum("goal_events").alias("later_evs"))
    moved = scored.join(after, keys, "left")
    moved = moved.withColumns({c: F.coalesce(F.col(n), F.lit(0.0)) for c, n in (("attr_spend", "later_spend"), ("attr_evs", "later_evs"))})
    learned = threshold_backtest(scored, grid, segment_columns, t, rules)
    held = threshold_backtest(moved, grid, segment_columns, t, rules).select(
        "grid_id", F.col("spend_saved_pct").alias("holdout_saved_pct"), F.col("event_loss_pct").alias("holdout_loss_pct"), F.col("feasible").alias("lasting")
    )
    # One row per grid point on either side.
    return learned.join(F.broadcast(held), "grid_id").select(
        "grid_id",
        *GRID_COLUMNS,
        "n_segments",
        F.col("spend_saved_pct").alias("learned_saved_pct"),
        F.col("event_loss_pct").alias("learned_loss_pct"),
        "holdout_saved_pct",
        "holdout_loss_pct",
        F.col("lasting").alias("feasible"),
    )
