"""End-to-end experiment runs: rollup into a resumable store, analyse, write results.

A run from raw logs builds the daily rollup into a :class:`RollupStore` unit by
unit (date batch × campaign shard), then analyses the stored rollup and writes
the result tables and the run parameters into a fresh run folder.  A run from a
stored rollup skips the logs entirely.  Run folders and stores live under the
cluster's shared folder (``spark.checkpoint.dir``); nothing is overwritten.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendlens.config import RunSpec, Thresholds
from spendlens.functions.dimensions import Dimension
from spendlens.operators.actions import segment_rank
from spendlens.operators.cleaning import paid_rows
from spendlens.operators.history import flag_history, rows_by_run
from spendlens.plans.analysis import SegmentAnalysis, analysis_input
from spendlens.plans.log_jobs import COUNTRY_SOURCE_INSTL, LOG_RUN, build_rollup, rollup_cpa_country_source_instl
from spendlens.plans.stored_jobs import CPI_STORED_RUN, SEGMENT_KEY, STORED_BATCHES, STORED_RUN, stored_analysis, stored_rollup
from spendlens.session import content_version, ensure_checkpoint_dir, shared_folder
from spendlens.sources import export
from spendlens.sources.daily_store import DailyRollupStore, changes_since
from spendlens.sources.logs import SCHEMAS, LogTables
from spendlens.sources.rollup_store import RollupStore
from spendlens.sources.stored_rollup import read_stored_rollup, reload_batches


# Result tables written at the same time by one run.
WRITE_THREADS = 4


@dataclass(frozen=True)
class RunResult:
    """Where a run wrote its tables, and the format it used."""

    folder: str
    fmt: str = "parquet"

    def table_path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared folder."""
    return export.new_output_folder(spark, name)


def store_for(spark: SparkSession, spec: RunSpec, data_dir: str, root: str | None = None) -> RollupStore:
    """The rollup store of a run over ``data_dir`` (under the shared folder unless ``root`` is given)."""
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    version = content_version(spark, [f"{data_dir}/{name}.parquet" for name in SCHEMAS])
    return RollupStore(spark, root or shared_folder(spark), spec, source=f"{source} {version}")


def rollup_into_store(spark: SparkSession, tables: LogTables, spec: RunSpec, store: RollupStore) -> DataFrame:
    """Build missing store units from the logs, recording each date batch as it finishes, and return all stored rows."""
    build = lambda batches, shards: build_rollup(tables, spec, shard=shards, batches=batches, keep_batch=True)
    store.build(build, batches_per_job=1)
    return store.read()


def write_results(analysis: SegmentAnalysis, result: RunResult) -> None:
    """Write the eight result tables and the run parameters.

    The rollup already comes from a stored table; the segments table is written
    first and read back, so every later table starts from stored scores
    instead of recomputing them, and the lineage of each later job is short.
    """
    spark = analysis.spark
    fmt = result.fmt
    scored = analysis.scored
    export.write_table(scored, result.table_path("segments"), fmt)
    analysis.use_scores(export.read_table(spark, result.table_path("segments"), scored.schema, fmt))
    tables = {name: df for name, df in analysis.result_tables().items() if name != "segments"}
    # The remaining tables are independent, mostly small jobs: submit them
    # together so the scheduler can run them side by side.
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = [pool.submit(export.write_table, df, result.table_path(name), fmt) for name, df in tables.items()]
        futures.append(pool.submit(export.write_provenance, spark, analysis.spec, result.table_path("run_parameters")))
        for future in futures:
            future.result()


def run_from_logs(
    spark: SparkSession, data_dir: str, spec: RunSpec, name: str, fmt: str = "parquet", store_root: str | None = None
) -> RunResult:
    """Whole experiment from a folder of raw logs: stored rollup per batch and shard, analysis, results."""
    return run_from_tables(spark, LogTables.from_folder(spark, data_dir), spec, name, store_for(spark, spec, data_dir, store_root), fmt)


def run_from_tables(
    spark: SparkSession, tables: LogTables, spec: RunSpec, name: str, store: RollupStore | None = None, fmt: str = "parquet"
) -> RunResult:
    """Whole experiment from log tables of any origin.

    Without a ``store`` the run builds its rollup in a new one; give a store to
    resume or reuse a rollup of the same input.
    """
    store = store or RollupStore(spark, shared_folder(spark), spec, source=uuid.uuid4().hex)
    stored = rollup_into_store(spark, tables, spec, store)
    result = RunResult(new_run_folder(spark, name), fmt)
    write_results(SegmentAnalysis(analysis_input(stored, spec), spec), result)
    return result


def run_from_stored_rollup(
    spark: SparkSession, rollup_path: str, spec: RunSpec, batches: tuple[int, ...], name: str, fmt: str = "parquet"
) -> RunResult:
    """The analysis half only, from stored rollup batches with the segment key and goal of ``spec`` (a missing batch is an error)."""
    stored = reload_batches(read_stored_rollup(spark, rollup_path, spec.segment_columns, spec.goal_type), batches)
    result = RunResult(new_run_folder(spark, name), fmt)
    write_results(SegmentAnalysis(analysis_input(stored, spec), spec), result)
    return result


def experiment_segments_of(spark: SparkSession, result: RunResult, spec: RunSpec) -> DataFrame:
    """A run's experiment table (Parquet carries its schema), read back in rank order."""
    table = spark.read.parquet(result.table_path("experiment_segments"))
    return table.orderBy(*segment_rank(spec.segment_columns))


# The configured runs.
CPA_SOURCE_RUN = LOG_RUN
CPI_COUNTRY_SOURCE_INSTL_RUN = replace(COUNTRY_SOURCE_INSTL, goal_type="CPI")
CPA_COUNTRY_WAIT_RUN = replace(LOG_RUN, dimensions=("wait",), include_country_code=True)
CPI_SOURCE_RUN = replace(LOG_RUN, goal_type="CPI")
# The operating system is no catalogue dimension: a run adds it as an expression with a default.
OPERATING_SYSTEM = Dimension("os", "lower(try_element_at(bid_request_info, 'os'))", default="unknown", is_expression=True)
CPA_SOURCE_OS_RUN = replace(LOG_RUN, dimensions=("source_id", "os"), own_dimensions=(OPERATING_SYSTEM,))


def experiment_run_cpa_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CPA experiment by source from raw logs; returns its experiment table."""
    result = run_from_logs(spark, data_dir, CPA_SOURCE_RUN, "cpa_source")
    return experiment_segments_of(spark, result, CPA_SOURCE_RUN)


def experiment_run_cpi_country_source_instl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CPI experiment by country, source and interstitial flag from raw logs."""
    result = run_from_logs(spark, data_dir, CPI_COUNTRY_SOURCE_INSTL_RUN, "cpi_country_source_instl")
    return experiment_segments_of(spark, result, CPI_COUNTRY_SOURCE_INSTL_RUN)


def experiment_run_cpa_country_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CPA experiment by country and creative width from raw logs."""
    result = run_from_logs(spark, data_dir, CPA_COUNTRY_WAIT_RUN, "cpa_country_wait")
    return experiment_segments_of(spark, result, CPA_COUNTRY_WAIT_RUN)


def experiment_run_cpi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CPI experiment by source from raw logs; installs are the goal events."""
    result = run_from_logs(spark, data_dir, CPI_SOURCE_RUN, "cpi_source")
    return experiment_segments_of(spark, result, CPI_SOURCE_RUN)


def experiment_run_from_stored_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis half only, from the stored rollup batches; returns the experiment table."""
    result = run_from_stored_rollup(spark, f"{data_dir}/rollup_batches.parquet", STORED_RUN, STORED_BATCHES, "stored_rollup")
    return experiment_segments_of(spark, result, STORED_RUN)


def run_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parameters stored beside the results of the CPA source run."""
    result = run_from_logs(spark, data_dir, CPA_SOURCE_RUN, "cpa_source")
    return export.read_provenance(spark, result.table_path("run_parameters"))


def rollup_store_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country, source and interstitial CPA rollup, built unit by unit into its store."""
    tables = LogTables.from_folder(spark, data_dir)
    spec = COUNTRY_SOURCE_INSTL
    stored = rollup_into_store(spark, tables, spec, store_for(spark, spec, data_dir))
    return stored


def refresh_daily_rollup(store: DailyRollupStore, tables: LogTables, start_date: date, end_date: date, log_end: str) -> int:
    """Bring a store of daily rollups up to date with the logs up to hour key ``log_end``; returns the refresh's number."""
    build = lambda spec, batches, hour: build_rollup(tables.until(hour), spec, batches=batches, keep_batch=True)
    return store.refresh(build, start_date, end_date, log_end)


# The last day whose logs had arrived when the stored daily rollup was first built.
FIRST_LOG_DAY = date(2026, 3, 12)


def rollup_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily source rollup built while conversions were still arriving, then refreshed from the full logs.

    Only days whose conversion window was still open are computed again.
    Returns the refreshed rows with each day's state and the goal events first counted.
    """
    tables, spec = LogTables.from_folder(spark, data_dir), LOG_RUN
    store = DailyRollupStore(spark, new_run_folder(spark, "rollup_late_refresh"), spec)
    first = refresh_daily_rollup(store, tables, spec.start_date, FIRST_LOG_DAY, f"{FIRST_LOG_DAY.isoformat()}-23")
    refresh_daily_rollup(store, tables, spec.start_date, spec.end_date, f"{spec.last_event_day.isoformat()}-23")
    return changes_since(store, first)


def result_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined rollup and the eight result tables of the stored run as CSV,
    then report for each whether it reads back without loss."""
    raw = reload_batches(stored_rollup(spark, data_dir), STORED_BATCHES)
    analysis = SegmentAnalysis(raw, STORED_RUN)
    folder = new_run_folder(spark, "csv_export")
    # Scores are written once in Parquet and reused, so later tables do not recompute them.
    scores_path = f"{folder}/_segment_scores"
    export.write_table(analysis.scored, scores_path, "parquet")
    analysis.use_scores(spark.read.parquet(scores_path))
    tables = {"rollup": raw, **analysis.result_tables()}
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = [pool.submit(export.write_table, df, f"{folder}/{name}", "csv") for name, df in tables.items()]
        for future in futures:
            future.result()
    reports = [export.round_trip_report(spark, name, df, f"{folder}/{name}", "csv") for name, df in tables.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out



def experiment_run_custom_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CPA experiment by source and operating system, from logs read as named tables; returns its segments table."""
    names = {name: f"parquet.`{data_dir}/{name}.parquet`" for name in SCHEMAS}
    result = run_from_tables(spark, LogTables.from_names(spark, names), CPA_SOURCE_OS_RUN, "cpa_source_os")
    return spark.read.parquet(result.table_path("segments"))


def adopt_thresholds(t: Thresholds, row: Row | None) -> Thresholds:
    """The thresholds with those of a backtest row in place of their own; unchanged without a row."""
    if row is None:
        return t
    return replace(
        t,
        min_cpa_ratio=row.min_cpa_ratio,
        max_smoothed_rate_ratio=row.max_smoothed_rate_ratio,
        min_segment_imps=row.min_imps,
        min_spend_share_pct=row.min_spend_share_pct,
        min_bad_days_ratio=row.min_bad_day_share,
    )


def experiment_rerun_recommended_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored CPI run judged again with the thresholds its own backtest recommends.

    Returns every scored segment with its flag in both runs and the ``grid_id``
    of the recommendation (null when none is feasible; both runs are then equal).
    """
    spec, path = CPI_STORED_RUN, f"{data_dir}/cpi_rollup_batches.parquet"
    first = run_from_stored_rollup(spark, path, spec, STORED_BATCHES, "cpi_default_thresholds")
    chosen = spark.read.parquet(first.table_path("recommended_thresholds")).first()
    again = replace(spec, thresholds=adopt_thresholds(spec.thresholds, chosen))
    second = run_from_stored_rollup(spark, path, again, STORED_BATCHES, "cpi_recommended_thresholds")
    keys = ["campaign_id", "app_id", *spec.segment_columns]
    before = spark.read.parquet(first.table_path("segments")).alias("before")
    after = spark.read.parquet(second.table_path("segments")).alias("after")
    same = [F.col(f"before.{k}").eqNullSafe(F.col(f"after.{k}")) for k in keys]
    return before.join(after, same).select(
        *[f"before.{c}" for c in (*keys, "attr_spend", "attr_evs", "cpa_ratio", "spend_share_pct")],
        F.lit(chosen and chosen.grid_id).cast("int").alias("recommended_grid_id"),
        F.col("before.robust_underperf").alias("flagged_default"),
        F.col("after.robust_underperf").alias("flagged_recommended"),
    )


def flagged_segment_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored segment of the stored run with what it spent and earned in the two weeks of logs after it.

    Shows whether flagged segments go on wasting spend.  A segment's later cost
    per event is set against its campaign's; it is infinite for spend without events.
    """
    ensure_checkpoint_dir(spark)
    rows = paid_rows(rollup_cpa_country_source_instl(spark, data_dir), STORED_RUN.segment_columns)
    sums = {"later_spend": "spend", "later_evs": "goal_events", "later_imps": "impressions"}
    later = rows.groupBy(*SEGMENT_KEY).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()]).checkpoint()
    totals = later.groupBy("campaign_id").agg(F.sum("later_spend").alias("s"), F.sum("later_evs").alias("e"))
    totals = totals.select("campaign_id", F.when(F.col("e") != 0, F.col("s") / F.col("e")).alias("later_camp_cpa"))
    earlier = stored_analysis(spark, data_dir).scored.select(
        *SEGMENT_KEY, F.col("robust_underperf").alias("earlier_flag"), F.col("cpa_ratio").alias("earlier_cpa_ratio")
    )
    spend, events, usual = F.col("later_spend"), F.col("later_evs"), F.col("later_camp_cpa")
    ratio = F.when(events != 0, spend / events / usual).otherwise(F.lit(float("inf")))
    return (
        earlier.join(later, SEGMENT_KEY, "left")
        .fillna(0, list(sums))
        .join(totals, "campaign_id", "left")
        .select(
            *SEGMENT_KEY,
            "earlier_flag",
            "earlier_cpa_ratio",
            *sums,
            "later_camp_cpa",
            F.when((spend != 0) & usual.isNotNull(), ratio).alias("later_cpa_ratio"),
            (spend - events * usual).alias("later_excess_spend"),
        )
    )


# Experiments of two weeks each, from the first stored day to the last one built from the logs.
HISTORY_STARTS = [STORED_RUN.start_date + timedelta(days=7 * i) for i in range(5)]
HISTORY_DAYS = 14


def rolling_experiment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment repeated every Monday over two weeks of stored and newly built rollups: when segments get flagged and recover."""
    stored = reload_batches(stored_rollup(spark, data_dir), STORED_BATCHES).drop("batch_number")
    rows = rows_by_run(stored.unionByName(rollup_cpa_country_source_instl(spark, data_dir)), HISTORY_STARTS, HISTORY_DAYS)
    ensure_checkpoint_dir(spark)
    analysis = SegmentAnalysis(rows.checkpoint(), STORED_RUN)
    return flag_history(analysis.scored, HISTORY_STARTS, STORED_RUN.segment_columns)
