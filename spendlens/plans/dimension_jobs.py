"""Jobs that compare experiments on all catalogue dimensions, from raw logs.

Every job takes ``(spark, data_dir)`` with the log tables as Parquet and covers
the run dates of :data:`spendlens.plans.log_jobs.LOG_RUN`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import GOAL_TYPES
from spendlens.functions.dimensions import DIMENSIONS
from spendlens.operators import dimension_runs, scoring
from spendlens.operators.campaigns import valid_campaigns
from spendlens.operators.joins import broadcast_if_small
from spendlens.plans.analysis import SegmentAnalysis
from spendlens.plans.log_jobs import LOG_RUN, credits_for, logs
from spendlens.session import ensure_checkpoint_dir
from spendlens.sources.logs import LogTables


def _credits(tables: LogTables, goal_types: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(campaign_id and goal_type, credit per batch and transaction) of the given goals."""
    campaigns, credits = [], []
    for goal in goal_types:
        _, found = credits_for(tables, replace(LOG_RUN, goal_type=goal))
        total = "event_total" if goal == "CPA" else "install_total"
        campaigns.append(valid_campaigns(tables.campaigns, goal).withColumn("goal_type", F.lit(goal)))
        credits.append(found.select("batch_number", "campaign_id", "trans_id", F.col(total).cast("double").alias("credit")))
    for more in campaigns[1:]:
        campaigns[0] = campaigns[0].unionByName(more)
    for more in credits[1:]:
        credits[0] = credits[0].unionByName(more)
    return campaigns[0], credits[0]


def _analysis(tables: LogTables, campaigns: DataFrame, credits: DataFrame) -> SegmentAnalysis:
    """One analysis of a run per goal type and dimension; rollup and scores are computed once."""
    ensure_checkpoint_dir(campaigns.sparkSession)
    rollups = dimension_runs.single_dimension_rollups(tables.impressions, campaigns, credits, LOG_RUN, list(DIMENSIONS.values()))
    analysis = SegmentAnalysis(rollups.checkpoint(), dimension_runs.combined_spec(LOG_RUN))
    # Tables with one row per run and campaign go to the rollup rows, which then need one shuffle by segment.
    analysis.segment_counts = broadcast_if_small(analysis.segment_counts.checkpoint())
    analysis.baseline = broadcast_if_small(analysis.baseline.checkpoint())
    judged = analysis.eligible.join(analysis.baseline.select("campaign_id"), "campaign_id", "left_semi")
    analysis.day_rates = broadcast_if_small(scoring.campaign_day_rates(scoring.segment_days(judged, [])).checkpoint())
    by_segment = judged.repartition("campaign_id", *analysis.keys)
    analysis.segment_totals = scoring.segment_totals(by_segment, analysis.baseline, analysis.keys, weeks_first=True)
    analysis.segment_days = scoring.segment_days(by_segment, analysis.keys)
    analysis.use_scores(analysis.scored.checkpoint())
    return analysis


def dimension_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single dimension and both goals side by side: what each experiment flags and would save."""
    tables = logs(spark, data_dir)
    analysis = _analysis(tables, *_credits(tables, GOAL_TYPES))
    runs = spark.createDataFrame([(goal, name) for goal in GOAL_TYPES for name in DIMENSIONS], "goal_type string, dimension_name string")
    return dimension_runs.run_comparison(runs, analysis.raw, analysis.eligible, analysis.scored, analysis.projection)


def combined_dimension_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: the saving of all single-dimension CPA experiments together, each impression cut once."""
    tables = logs(spark, data_dir)
    campaigns, credits = _credits(tables, ("CPA",))
    cuts = _analysis(tables, campaigns, credits).cuts
    return dimension_runs.combined_cuts(tables.impressions, campaigns.select("campaign_id"), credits, cuts, LOG_RUN, list(DIMENSIONS.values()))
