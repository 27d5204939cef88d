"""Streaming jobs: conversions and the daily rollup maintained as logs arrive.

Each job takes ``(spark, data_dir)``, reads the log tables of ``data_dir`` as
unbounded streams (campaigns stay static), runs until the available input is
consumed, and returns the maintained result.  State, sinks and checkpoints
live under the cluster's shared folder, keyed by the input and the run, so a
stopped job started again resumes from its checkpoint without losing or
double counting rows.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.config import RunSpec
from spendlens.functions.dimensions import segment_dimensions
from spendlens.operators import campaigns as camp
from spendlens.operators.attribution import install_counts, weighted_conversions
from spendlens.operators.rollup import aggregate_rollup
from spendlens.plans.log_jobs import CPI_RUN, LOG_RUN
from spendlens.session import path_exists, shared_folder, stable_key
from spendlens.sources.logs import APP_EVENTS_SCHEMA, IMPRESSIONS_SCHEMA, INSTALLS_SCHEMA, read_table, rollup_schema
from spendlens.sources.rollup_store import RollupStore
from spendlens.streaming.conversions import ArrivalSums, read_table_stream, staged_impressions, start_file_sink

CREDIT_KEYS = ["batch_number", "campaign_id", "trans_id"]
WEIGHTED_SCHEMA = T.StructType(
    [
        T.StructField("batch_number", T.IntegerType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("event_total", T.DoubleType()),
        T.StructField("n_events", T.LongType()),
    ]
)
INSTALL_SCHEMA = T.StructType([*WEIGHTED_SCHEMA.fields[:3], T.StructField("install_total", T.LongType())])


def stream_root(spark: SparkSession, job: str, data_dir: str, spec: RunSpec) -> str:
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    key = stable_key({**spec.rollup_key(), "source": source, "job": job, "layout": 4})
    return f"{shared_folder(spark)}/spendlens_streams/{job}_{key}"


def maintain_weighted_conversions(spark: SparkSession, data_dir: str, spec: RunSpec, root: str) -> DataFrame:
    """Read the event rows that are new and return the weighted conversions of all rows so far."""
    weights = camp.goal_weights(read_table(spark, data_dir, "campaigns"))
    events = read_table_stream(spark, data_dir, "app_events", APP_EVENTS_SCHEMA)
    return _maintain(spark, events, lambda rows: weighted_conversions(rows, weights, spec), WEIGHTED_SCHEMA, root)


def maintain_install_counts(spark: SparkSession, data_dir: str, spec: RunSpec, root: str) -> DataFrame:
    """Read the install rows that are new and return the install counts of all rows so far."""
    ids = camp.valid_campaigns(read_table(spark, data_dir, "campaigns"), "CPI")
    installs = read_table_stream(spark, data_dir, "installs", INSTALLS_SCHEMA)
    return _maintain(spark, installs, lambda rows: install_counts(rows, ids, spec), INSTALL_SCHEMA, root)


def _maintain(spark: SparkSession, rows: DataFrame, summed, schema: T.StructType, root: str) -> DataFrame:
    sums = ArrivalSums(f"{root}/sums", schema, CREDIT_KEYS)
    sums.start(rows, summed, f"{root}/checkpoint").awaitTermination()
    sums.compact(spark)
    return sums.total(spark)


def stream_weighted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted goal events per batch, campaign and transaction, maintained from the event stream."""
    root = stream_root(spark, "weighted_conversions", data_dir, LOG_RUN)
    return maintain_weighted_conversions(spark, data_dir, LOG_RUN, root)


def stream_install_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Install counts per batch, campaign and transaction, maintained from the install stream."""
    root = stream_root(spark, "install_counts", data_dir, CPI_RUN)
    return maintain_install_counts(spark, data_dir, CPI_RUN, root)


def arrived_rows(staged: DataFrame, credits: DataFrame, spec: RunSpec) -> dict[int, tuple[int, int]]:
    """For each batch, how many impressions and conversions have arrived (one row per batch)."""
    n_credits = "n_events" if spec.goal_type == "CPA" else "install_total"
    both = staged.select("batch_number", F.lit(1).alias("shown"), F.lit(0).cast("long").alias("credited")).unionByName(
        credits.select("batch_number", F.lit(0).alias("shown"), F.col(n_credits).alias("credited"))
    )
    counts = both.groupBy("batch_number").agg(F.sum("shown").alias("shown"), F.sum("credited").alias("credited")).collect()
    return {r.batch_number: (r.shown, r.credited) for r in counts}


def maintain_rollup(spark: SparkSession, data_dir: str, spec: RunSpec, root: str) -> DataFrame:
    """Stage streaming impressions exactly once and roll them up against maintained credit.

    The rollup rows of a date batch are stored and used again until more
    impressions or conversions of that batch arrive; then that batch alone is
    rolled up anew.  Rows count however late they arrive.
    """
    ids = camp.valid_campaigns(read_table(spark, data_dir, "campaigns"), spec.goal_type)
    dims = segment_dimensions(spec.dimensions, spec.include_country_code, spec.own_dimensions)
    impressions = read_table_stream(spark, data_dir, "impressions", IMPRESSIONS_SCHEMA)
    staging = f"{root}/impressions"
    start_file_sink(staged_impressions(impressions, ids, spec, dims), staging, f"{root}/impressions_checkpoint").awaitTermination()
    maintain = maintain_weighted_conversions if spec.goal_type == "CPA" else maintain_install_counts
    credits = maintain(spark, data_dir, spec, f"{root}/credit")
    schema = staged_impressions(read_table(spark, data_dir, "impressions"), ids, spec, dims).schema
    staged = spark.read.schema(schema).parquet(staging) if path_exists(spark, staging) else spark.createDataFrame([], schema)

    def rolled_up(batches: list[int], _shards: list[int]) -> DataFrame:
        of_batches = F.col("batch_number").isin(batches)
        return aggregate_rollup(staged.where(of_batches), credits.where(of_batches), spec, keep_batch=True)

    rollup = spark.createDataFrame([], rollup_schema(spec.segment_columns, spec.goal_type))
    for batch, arrived in sorted(arrived_rows(staged, credits, spec).items()):
        store = batch_store(spark, root, spec, batch, arrived)
        store.build(rolled_up, only_batches=[batch])
        rollup = rollup.unionByName(store.read().select(rollup.columns))
    return rollup


def batch_store(spark: SparkSession, root: str, spec: RunSpec, batch: int, arrived: tuple[int, int]) -> RollupStore:
    """Where the rollup rows of one date batch are stored for what has arrived of it."""
    return RollupStore(spark, root, replace(spec, campaign_shards=1), source=f"batch {batch} with {arrived}")


def stream_rollup_cpa_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily CPA source rollup maintained from the impression and event streams."""
    return maintain_rollup(spark, data_dir, LOG_RUN, stream_root(spark, "rollup_cpa_source", data_dir, LOG_RUN))


def stream_rollup_cpi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily CPI source rollup maintained from the impression and install streams."""
    return maintain_rollup(spark, data_dir, CPI_RUN, stream_root(spark, "rollup_cpi_source", data_dir, CPI_RUN))
