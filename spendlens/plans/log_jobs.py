"""Jobs over the raw ad-delivery logs: campaigns, conversions and daily rollups.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the log tables
``campaigns``, ``impressions``, ``app_events`` and ``installs`` as Parquet, and
runs over the two-week run described by :data:`LOG_RUN` (7-day batches, a
7-day conversion buffer) unless its docstring says otherwise.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import GOAL_TYPES, RunSpec
from spendlens.functions.dimensions import DIMENSIONS
from spendlens.operators import attribution, campaigns as camp, calendar, credit_lag, rollup
from spendlens.operators.joins import broadcast_if_small
from spendlens.plans.analysis import SegmentAnalysis
from spendlens.session import ensure_checkpoint_dir
from spendlens.sources import export
from spendlens.sources.logs import LogTables, rollup_schema

# The raw-log run: CPA by source, two weeks, 7-day batches and buffer, 2 shards.
LOG_RUN = RunSpec(
    dimensions=("source_id",),
    goal_type="CPA",
    include_country_code=False,
    start_date=date(2026, 3, 2),
    end_date=date(2026, 3, 15),
    attribution_buffer_days=7,
    batch_days=7,
    campaign_shards=2,
)
CPI_RUN = replace(LOG_RUN, goal_type="CPI")


def logs(spark: SparkSession, data_dir: str) -> LogTables:
    return LogTables.from_folder(spark, data_dir)


def credits_for(tables: LogTables, spec: RunSpec, shard=None, batches: list[int] | None = None):
    """(campaign ids, per-transaction credit) of a run's goal, optionally one shard."""
    shards = spec.campaign_shards if shard is not None else None
    ids = broadcast_if_small(camp.valid_campaigns(tables.campaigns, spec.goal_type, shards, shard))
    if spec.goal_type == "CPA":
        weights = camp.goal_weights(tables.campaigns, shards, shard)
        return ids, attribution.weighted_conversions(tables.app_events, weights, spec, batches)
    return ids, attribution.install_counts(tables.installs, ids, spec, batches)


def build_rollup(
    tables: LogTables,
    spec: RunSpec,
    *,
    shard=None,
    batches: list[int] | None = None,
    approx_devices: bool = False,
    keep_batch: bool = False,
) -> DataFrame:
    """The daily rollup of a run from raw logs (optionally some shards or some batches)."""
    ids, credits = credits_for(tables, spec, shard, batches)
    return rollup.daily_rollup(
        tables.impressions, ids, credits, spec, approx_devices=approx_devices, batches=batches, keep_batch=keep_batch
    )


def campaign_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPA campaigns of shard 1 of 2."""
    return camp.campaign_scan(logs(spark, data_dir).campaigns, "CPA", 2, 1)


def goal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event kinds and weights of each valid CPA campaign's goal list."""
    return camp.goal_weights(logs(spark, data_dir).campaigns)


def goal_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPA campaigns whose goal list is unusable or partly ignored, one row per problem."""
    return camp.goal_list_problems(logs(spark, data_dir).campaigns, "CPA")


def attribution_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches of 10 days over the run, with the log rows each batch reads."""
    spec = replace(LOG_RUN, batch_days=10)
    tables = logs(spark, data_dir)
    in_window = calendar.in_any_conversion_window(F.col("dt"), spec)
    imps = calendar.with_bid_batch(tables.impressions.select("dt").where(calendar.in_bid_window(F.col("dt"), spec)), spec).groupBy("batch_number").agg(
        F.count(F.lit(1)).alias("imp_rows")
    )
    events = calendar.with_conversion_batches(tables.app_events.select("dt").where(in_window), spec).groupBy("batch_number").agg(
        F.count(F.lit(1)).alias("event_rows")
    )
    installs = calendar.with_conversion_batches(tables.installs.select("dt").where(in_window), spec).groupBy("batch_number").agg(
        F.count(F.lit(1)).alias("install_rows")
    )
    # The calendar has one row per batch, a bound fixed by the run parameters.
    cal = calendar.calendar_frame(spark, spec)
    out = cal.join(imps, "batch_number", "left").join(events, "batch_number", "left").join(installs, "batch_number", "left")
    return out.select(
        "batch_number",
        "bid_start",
        "bid_end",
        "event_end",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("imp_rows", "event_rows", "install_rows")],
    ).orderBy("batch_number")


def impression_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-run impression with its cost and all dimensions as stored."""
    return rollup.impression_segments(logs(spark, data_dir).impressions, LOG_RUN)


def weighted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted goal events per batch, campaign and transaction."""
    tables = logs(spark, data_dir)
    return attribution.weighted_conversions(tables.app_events, camp.goal_weights(tables.campaigns), LOG_RUN)


def install_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installs per batch, campaign and transaction for CPI campaigns."""
    tables = logs(spark, data_dir)
    return attribution.install_counts(tables.installs, camp.valid_campaigns(tables.campaigns, "CPI"), CPI_RUN)


def attributed_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CPA impression with the weighted conversions of its own batch window."""
    tables = logs(spark, data_dir)
    ids, credits = credits_for(tables, LOG_RUN)
    return attribution.attributed_impressions(tables.impressions, ids, credits, LOG_RUN)


def unattributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CPA campaign: goal events that credit no impression."""
    tables = logs(spark, data_dir)
    return attribution.unattributed_conversions(
        tables.impressions,
        tables.app_events,
        camp.valid_campaigns(tables.campaigns, "CPA"),
        camp.goal_weights(tables.campaigns),
        LOG_RUN,
    )


def unattributed_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CPI campaign: installs that credit no impression (orphans, other campaigns, late rows)."""
    tables = logs(spark, data_dir)
    return attribution.unattributed_installs(
        tables.impressions, tables.installs, camp.valid_campaigns(tables.campaigns, "CPI"), CPI_RUN
    )


# The longest buffer that the sweep compares.
LONGEST_BUFFER_DAYS = 30


def attribution_buffer_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every attribution buffer from 0 to 30 days would credit, for both goals, so that a run's buffer can be chosen."""
    tables = logs(spark, data_dir)
    cpa, cpi = (camp.valid_campaigns(tables.campaigns, goal).withColumn("goal_type", F.lit(goal)) for goal in GOAL_TYPES)
    weights = broadcast_if_small(camp.goal_weights(tables.campaigns).where("weight is not null"))
    events = tables.app_events.join(weights, ["campaign_id", "event_id"]).select("dt", "campaign_id", "trans_id", "weight")
    installs = tables.installs.where("install_created is not null").select("dt", "campaign_id", "trans_id", F.lit(1.0).alias("weight"))
    conversions = events.unionByName(installs.join(broadcast_if_small(cpi.select("campaign_id")), "campaign_id", "left_semi"))
    lags = credit_lag.lag_histogram(tables.impressions, cpa.unionByName(cpi), conversions, LOG_RUN, LONGEST_BUFFER_DAYS)
    return credit_lag.buffer_sweep(lags, GOAL_TYPES, LONGEST_BUFFER_DAYS)


def rollup_cpa_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPA rollup by source, written as one folder per date batch."""
    rows = build_rollup(logs(spark, data_dir), LOG_RUN, keep_batch=True)
    path = f"{export.new_output_folder(spark, 'rollup_cpa_source')}/rollup"
    rows.write.partitionBy("batch_number").parquet(path)
    schema = rollup_schema(LOG_RUN.segment_columns, "CPA", with_batch=True)
    return spark.read.schema(schema).parquet(path).drop("batch_number")


def rollup_cpi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPI rollup by source."""
    return build_rollup(logs(spark, data_dir), CPI_RUN)


COUNTRY_SOURCE_INSTL = replace(LOG_RUN, dimensions=("source_id", "instl"), include_country_code=True)


def rollup_cpa_country_source_instl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPA rollup by country, source and interstitial flag."""
    return build_rollup(logs(spark, data_dir), COUNTRY_SOURCE_INSTL)


def rollup_cpi_country_source_instl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPI rollup by country, source and interstitial flag."""
    return build_rollup(logs(spark, data_dir), replace(COUNTRY_SOURCE_INSTL, goal_type="CPI"))


def rollup_cpa_country_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPA rollup by country and creative width."""
    return build_rollup(logs(spark, data_dir), replace(LOG_RUN, dimensions=("wait",), include_country_code=True))


def rollup_cpa_skippable_rewarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPA rollup by rewarded and skippable flags (missing skippable is 'false')."""
    return build_rollup(logs(spark, data_dir), replace(LOG_RUN, dimensions=("rewarded", "skippable")))


def rollup_cpa_geo_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPA rollup by zip, region, device type and network type."""
    spec = replace(LOG_RUN, dimensions=("zip", "region_code", "device_type", "network_type"))
    return build_rollup(logs(spark, data_dir), spec)


def rollup_cpa_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily CPA rollup by country and all sixteen dimensions."""
    spec = replace(LOG_RUN, dimensions=tuple(DIMENSIONS), include_country_code=True)
    return build_rollup(logs(spark, data_dir), spec)


def rollup_cpa_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rollup with one-day batches: every impression day gets the same lag."""
    return build_rollup(logs(spark, data_dir), replace(LOG_RUN, batch_days=1))


def rollup_cpa_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rollup of campaign shard 1 of 2."""
    return build_rollup(logs(spark, data_dir), LOG_RUN, shard=1)


def rollup_cpa_approx_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rollup with HyperLogLog device counts (1% relative standard deviation)."""
    return build_rollup(logs(spark, data_dir), LOG_RUN, approx_devices=True)


def rollup_batch_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CPA source rollup with each row's position in its batch's export order.

    The positioned rows stay range-partitioned in export order, so they are
    also written one folder per batch, each batch's files holding its rows in
    that order (day, campaign, spend descending, key, app), without another sort.
    """
    positioned = rollup.batch_export_order(build_rollup(logs(spark, data_dir), LOG_RUN), LOG_RUN)
    path = f"{export.new_output_folder(spark, 'rollup_batch_order')}/rollup"
    positioned.sortWithinPartitions("batch_number", "row_in_batch").write.partitionBy("batch_number").parquet(path)
    return positioned


def segments_scored_cpi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments table of a CPI source run from raw logs; installs act as goal events."""
    ensure_checkpoint_dir(spark)
    # The analysis uses the rollup several times; the logs are read once.
    rollup_rows = rollup_cpi_source(spark, data_dir).checkpoint()
    raw = rollup_rows.withColumn("goal_events", F.col("total_installs").cast("double"))
    return SegmentAnalysis(raw, CPI_RUN).scored
