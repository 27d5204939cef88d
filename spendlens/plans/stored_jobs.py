"""Jobs over a stored CPA rollup (segment key country, source, interstitial flag).

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds
``rollup_batches.parquet``, and returns one table of the analysis of the
stored run described by :data:`STORED_RUN`.  Jobs read every stored row
(rows stored twice count twice), except :func:`stored_rollup_reload`, which
checks that each requested batch exists.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import RunSpec
from spendlens.operators.actions import campaign_rank, evidence_columns, segment_rank
from spendlens.operators import backtest, budget
from spendlens.operators.backtest import GRID_COLUMNS, backtest_rank
from spendlens.operators.cleaning import paid_rows as cleaned_paid_rows
from spendlens.operators.reports import drilldown_rank, weekly_summary as summarised
from spendlens.operators.scoring import EFFICIENCY_COLUMNS
from spendlens.plans.analysis import SegmentAnalysis, analysis_input
from spendlens.session import ensure_checkpoint_dir
from spendlens.sources.export import write_and_reload
from spendlens.sources.stored_rollup import duplicate_keys, read_stored_rollup, reload_batches

# The stored run: CPA, country plus source and interstitial flag, four 7-day batches.
STORED_RUN = RunSpec(
    dimensions=("source_id", "instl"),
    include_country_code=True,
    goal_type="CPA",
    start_date=date(2026, 2, 2),
    end_date=date(2026, 3, 1),
)
# The stored CPI run: country and creative width, the same four batches.
CPI_STORED_RUN = replace(STORED_RUN, dimensions=("wait",), goal_type="CPI")
STORED_BATCHES = (0, 1, 2, 3)
STORED_KEY = STORED_RUN.segment_columns
SEGMENT_KEY = ["campaign_id", "app_id", *STORED_KEY]


def _written(spark: SparkSession, df: DataFrame, table: str, order: list | None = None) -> DataFrame:
    """Write a result table of the stored run into a fresh folder and return the stored rows."""
    return write_and_reload(spark, df, "stored_run_tables", table, order)


def stored_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stored_rollup(spark, f"{data_dir}/rollup_batches.parquet", STORED_KEY)


def stored_analysis(spark: SparkSession, data_dir: str) -> SegmentAnalysis:
    return SegmentAnalysis(stored_rollup(spark, data_dir), STORED_RUN)


def stored_rollup_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the requested stored batches; a missing batch is an error."""
    return reload_batches(stored_rollup(spark, data_dir), STORED_BATCHES)


def stored_rollup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollup keys stored more than once, and whether their copies agree."""
    keys = ["batch_number", "day", *STORED_KEY, "campaign_id", "app_id"]
    return duplicate_keys(stored_rollup(spark, data_dir), keys)


def paid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned paid rollup rows: parsed day, Monday week, trimmed keys, positive spend."""
    return stored_analysis(spark, data_dir).paid


def campaign_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign with paid rows: its number of distinct segment keys (the campaign gate's input)."""
    return stored_analysis(spark, data_dir).segment_counts


def removed_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns left out of the analysis for having fewer than two segments."""
    return stored_analysis(spark, data_dir).removed_campaigns


def campaign_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible campaign: totals, CPA and event rate that segments are judged against."""
    return stored_analysis(spark, data_dir).baseline


def segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (campaign, app, key): totals, active days and weeks, with the campaign baseline."""
    return stored_analysis(spark, data_dir).segment_totals


def segment_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment: CPA, shares, raw and smoothed event rates, and shortfall measures."""
    return stored_analysis(spark, data_dir).efficiency.select(*SEGMENT_KEY, *EFFICIENCY_COLUMNS)


def campaign_day_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, campaign): spend, events, impressions and the event rate."""
    return stored_analysis(spark, data_dir).day_rates


def segment_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (day, campaign, key): whether the smoothed event rate fell well below the campaign's."""
    return stored_analysis(spark, data_dir).day_flags


def segment_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (campaign, key): observed and bad days, exact median day spend, bad-day share."""
    return stored_analysis(spark, data_dir).consistency()


def segment_consistency_approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """As segment_consistency with an approximate median day spend."""
    return stored_analysis(spark, data_dir).consistency(approx_median=True)


def segments_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segments result table: metrics, consistency and the robust underperformance flag (written)."""
    return _written(spark, stored_analysis(spark, data_dir).scored, "segments")


def flagged_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments flagged as robustly underperforming, with the evidence measures."""
    return stored_analysis(spark, data_dir).flagged.select(
        *SEGMENT_KEY,
        "attr_spend",
        "attr_evs",
        "attr_imps",
        "spend_share_pct",
        "event_share_pct",
        "cpa_ratio",
        "smoothed_rate_ratio",
        "event_to_spend_share_ratio",
        "excess_spend_vs_campaign_cpa",
        "bad_days",
        "observed_days",
        "bad_day_share",
    )


def cut_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged segments with the recommended cut size from the strength of their evidence."""
    return stored_analysis(spark, data_dir).cuts.select(
        *SEGMENT_KEY, "cpa_ratio", "smoothed_rate_ratio", "event_to_spend_share_ratio", "bad_days", "recommended_cut_pct"
    )


def segment_cut_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged segment's cut alone: savings, losses, CPA after cutting or reallocating."""
    return stored_analysis(spark, data_dir).projection.select(
        *SEGMENT_KEY,
        "recommended_cut_pct",
        "saved_spend_cut_only",
        "lost_events_cut_only",
        "campaign_spend_after_cut_only",
        "campaign_events_after_cut_only",
        "campaign_cpa_after_cut_only",
        "good_spend",
        "good_events",
        "good_cpa",
        "regained_events_if_reallocated",
        "campaign_events_after_realloc",
        "campaign_cpa_after_realloc",
        "cpa_improvement_pct_realloc",
    )


def evidence_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evidence and action text for each flagged segment."""
    return stored_analysis(spark, data_dir).cuts.select(*SEGMENT_KEY, *evidence_columns())


def experiment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked experiment table of flagged segments with evidence and projections (written)."""
    table = stored_analysis(spark, data_dir).experiment_segments
    return _written(spark, table, "experiment_segments", segment_rank(STORED_KEY))


def segment_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: flagged row count and its first twelve segment labels."""
    return stored_analysis(spark, data_dir).segment_values


def experiment_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: all flagged segments cut together, with savings and CPA projections (written)."""
    return _written(spark, stored_analysis(spark, data_dir).experiment_campaigns, "experiment_campaigns", campaign_rank())


def paid_rows_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible paid rows marked with their segment's flag, for weekly shares."""
    return stored_analysis(spark, data_dir).paid_rows_flagged


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week: total and flagged spend and events, with flagged percentages (written)."""
    return _written(spark, stored_analysis(spark, data_dir).weekly_summary, "weekly_summary", [F.col("week")])


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: run parameters, row funnel, segment counts and flagged totals (written)."""
    return _written(spark, stored_analysis(spark, data_dir).run_summary, "run_summary")


def weekly_summary_by_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, campaign and app of the stored CPI run: total and flagged spend and installs."""
    spec = CPI_STORED_RUN
    stored = read_stored_rollup(spark, f"{data_dir}/cpi_rollup_batches.parquet", spec.segment_columns, spec.goal_type)
    analysis = SegmentAnalysis(analysis_input(stored, spec), spec)
    return summarised(analysis.paid_rows_flagged, analysis.scored, ("week", "campaign_id", "app_id"))


def threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid points the backtest sweeps over the stored rollup, in grid order."""
    return backtest.threshold_grid(spark, stored_analysis(spark, data_dir).rules).select("grid_id", *GRID_COLUMNS).orderBy("grid_id")


def threshold_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (grid point, scored segment) pair the segment satisfies."""
    return stored_analysis(spark, data_dir).threshold_candidates


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid point: segments and campaigns caught, spend saved and events lost (written)."""
    return _written(spark, stored_analysis(spark, data_dir).threshold_backtest, "threshold_backtest", backtest_rank())


def recommended_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feasible grid point saving the most spend, none when nothing is feasible (written)."""
    return _written(spark, stored_analysis(spark, data_dir).recommended_thresholds, "recommended_thresholds")


def worst_campaign_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment of the fifteen campaigns with the largest projected gains (written)."""
    analysis = stored_analysis(spark, data_dir)
    order = drilldown_rank(analysis.keys)
    return _written(spark, analysis.worst_campaign_segment_summary, "worst_campaign_segment_summary", order)


def top_segments_per_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: the eight largest segments of each top campaign."""
    return stored_analysis(spark, data_dir).top_segments_per_campaign


def share_scatter_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: spend share against event share for the top campaigns' segments."""
    return stored_analysis(spark, data_dir).share_scatter_data


def proposal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five campaign proposals as display text."""
    return stored_analysis(spark, data_dir).proposal_table


def findings_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run's headline findings as display text."""
    return stored_analysis(spark, data_dir).findings_row


def segment_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new budget for every segment of the campaigns with flagged segments: savings move to those that stay (written)."""
    analysis = stored_analysis(spark, data_dir)
    return _written(spark, budget.segment_budget_plan(analysis.eligible, analysis.cuts, STORED_KEY), "segment_budget_plan")


# The stored run's first two weeks choose segments, the other two test the choice.
LEARNING_END = date(2026, 2, 15)


def threshold_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every threshold combination learned on the stored run's first two weeks and tested on the two after them."""
    ensure_checkpoint_dir(spark)
    stored = stored_rollup(spark, data_dir)
    learning = F.try_to_date("day", "yyyy-MM-dd") <= F.lit(LEARNING_END)
    spec = replace(STORED_RUN, end_date=LEARNING_END)
    analysis = SegmentAnalysis(stored.where(learning), spec)
    analysis.use_scores(analysis.scored.checkpoint())
    later = cleaned_paid_rows(stored.where(~learning), STORED_KEY)
    return backtest.holdout_backtest(analysis.scored, later, analysis.grid, STORED_KEY, analysis.t, analysis.rules)
