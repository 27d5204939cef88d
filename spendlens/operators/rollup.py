"""Daily rollup of impressions by segment key, campaign and app.

This is the heavy half of a run: it reads the impression log once, attaches
conversion credit with one shuffled join on (batch, campaign, trans_id), and
aggregates with map-side partial aggregation.  Everything downstream works on
the much smaller rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from spendlens.config import RunSpec
from spendlens.functions.dimensions import COUNTRY, all_dimension_values, segment_dimensions
from spendlens.operators.attribution import attach_credit, impression_cost, impressions_in_run
from spendlens.operators.calendar import bid_batch
from spendlens.session import ensure_checkpoint_dir


def impression_segments(impressions: DataFrame, spec: RunSpec) -> DataFrame:
    """Every in-run impression with its cost, day and all dimensions as stored."""
    rows = impressions.where(
        F.col("dt").between(f"{spec.start_date.isoformat()}-00", f"{spec.end_date.isoformat()}-23")
    )
    return rows.select(
        "dt",
        F.substring("dt", 1, 10).alias("day"),
        "trans_id",
        "campaign_id",
        "app_id",
        "device_id",
        impression_cost().alias("cost"),
        COUNTRY.value(),
        *all_dimension_values(),
    )


def _device_count(approx: bool) -> Column:
    if approx:
        # A sketch of few devices is a short list; it grows to 2^14 registers (0.8% standard deviation) with their number.
        devices = F.when(F.col("device_id").isNotNull(), F.xxhash64("device_id"))
        return F.hll_sketch_estimate(F.hll_sketch_agg(devices, F.lit(14))).cast("long")
    return F.count_distinct(F.col("device_id")).cast("long")


def daily_rollup(
    impressions: DataFrame,
    campaign_ids: DataFrame,
    credits: DataFrame,
    spec: RunSpec,
    *,
    approx_devices: bool = False,
    batches: list[int] | None = None,
    keep_batch: bool = False,
) -> DataFrame:
    """Rollup rows: day, segment key, campaign_id, app_id and the measures.

    ``credits`` is weighted conversions (CPA, column ``event_total``) or install
    counts (CPI, column ``install_total``).  Rows lacking a required dimension
    are dropped; null key values otherwise form their own groups.
    CPA gives ``goal_events`` (null when nothing matched); CPI gives
    ``total_installs`` (0 when nothing matched).
    """
    dims = segment_dimensions(spec.dimensions, spec.include_country_code, spec.own_dimensions)
    rows = impressions_in_run(impressions, campaign_ids, spec, batches).select(
        "dt",
        "batch_number",
        F.substring("dt", 1, 10).alias("day"),
        *[d.value() for d in dims],
        "campaign_id",
        "app_id",
        "trans_id",
        "device_id",
        impression_cost().alias("cost"),
    )
    return aggregate_rollup(rows, credits, spec, approx_devices=approx_devices, keep_batch=keep_batch)


def aggregate_rollup(
    rows: DataFrame, credits: DataFrame, spec: RunSpec, *, approx_devices: bool = False, keep_batch: bool = False
) -> DataFrame:
    """Aggregate projected impression rows (day, key, ids, trans_id, device_id, cost,
    batch_number) into rollup rows, attaching per-transaction credit first."""
    dims = segment_dimensions(spec.dimensions, spec.include_country_code, spec.own_dimensions)
    credit = "event_total" if spec.goal_type == "CPA" else "install_total"
    for d in dims:
        if d.required:
            rows = rows.where(F.col(d.name).isNotNull())
    joined = attach_credit(rows, credits.select("batch_number", "campaign_id", "trans_id", credit), credit)
    if spec.goal_type == "CPA":
        goal = F.sum(credit).alias("goal_events")
    else:
        goal = F.coalesce(F.sum(credit), F.lit(0)).cast("long").alias("total_installs")
    keys = (["batch_number"] if keep_batch else []) + ["day", *[d.name for d in dims], "campaign_id", "app_id"]
    return joined.groupBy(*keys).agg(
        F.sum("cost").alias("spend"),
        goal,
        F.count("trans_id").alias("impressions"),
        _device_count(approx_devices).alias("imp_devices"),
    )


def batch_export_order(rollup: DataFrame, spec: RunSpec, partitions: int | None = None) -> DataFrame:
    """Rollup rows with batch_number and 1-based row_in_batch in export order.

    Within a batch rows go by day, campaign, spend descending (nulls last), then
    the segment key and app.  The rows are range-partitioned and sorted on that
    order and checkpointed, so a hot campaign-day is split across tasks like
    any other range; each row's position is its index inside its range
    partition plus the rows of the same batch in earlier partitions, taken
    from a small table of per-partition counts.
    """
    seg_cols = spec.segment_columns
    with_batch = rollup.withColumn("batch_number", bid_batch(F.concat("day", F.lit("-00")), spec))
    order = [
        F.col("batch_number").asc_nulls_last(),
        F.col("day").asc_nulls_last(),
        F.col("campaign_id").asc_nulls_last(),
        F.col("spend").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in seg_cols],
        F.col("app_id").asc_nulls_last(),
    ]
    n = partitions or int(rollup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = with_batch.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ensure_checkpoint_dir(rollup.sparkSession)
    indexed = ranged.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))).alias("_local"),
    ).checkpoint(eager=True)
    # One row per (range partition, batch): at most partitions × batches rows.
    counts = indexed.groupBy("_pid", "batch_number").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy("batch_number").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "batch_number", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    joined = indexed.join(F.broadcast(offsets), ["_pid", "batch_number"])
    position = F.col("_before") + (F.col("_local") - F.col("_first")) + F.lit(1)
    return joined.select(
        "batch_number",
        position.cast("long").alias("row_in_batch"),
        *[c for c in rollup.columns],
    )
