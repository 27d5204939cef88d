"""The analysis half of a run: from a daily rollup to the result tables.

:class:`SegmentAnalysis` builds every table lazily and builds each one once,
so asking for one table plans only what it needs while a full run shares its
intermediates.  Nothing is collected to the driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.config import Rules, RunSpec, Thresholds
from spendlens.operators import actions, backtest, cleaning, reports, scoring

RESULT_TABLES = (
    "segments",
    "experiment_segments",
    "experiment_campaigns",
    "weekly_summary",
    "worst_campaign_segment_summary",
    "threshold_backtest",
    "recommended_thresholds",
    "run_summary",
)


def analysis_input(stored: DataFrame, spec: RunSpec) -> DataFrame:
    """Stored rollup rows as analysis input; for CPI the installs are the goal events."""
    raw = stored.drop("batch_number", "shard")
    if spec.goal_type == "CPI":
        raw = raw.withColumn("goal_events", F.col("total_installs").cast("double"))
    return raw


class SegmentAnalysis:
    """Segment scoring and spend-cut planning over one daily rollup.

    ``raw`` has ``day`` (text or date), the segment key columns as text,
    ``campaign_id``, ``app_id``, ``spend``, ``goal_events`` (for CPI, the
    install count), ``impressions`` and ``imp_devices``.
    """

    def __init__(self, raw: DataFrame, spec: RunSpec, rules: Rules | None = None):
        self.raw = raw
        self.spec = spec
        self.t: Thresholds = spec.thresholds
        self.rules = rules or Rules()
        self.keys = spec.segment_columns

    @property
    def spark(self) -> SparkSession:
        return self.raw.sparkSession

    # Cleaning and the campaign gate
    @cached_property
    def paid(self) -> DataFrame:
        return cleaning.paid_rows(self.raw, self.keys)

    @cached_property
    def segment_counts(self) -> DataFrame:
        return cleaning.campaign_segment_counts(self.paid, self.keys)

    @cached_property
    def removed_campaigns(self) -> DataFrame:
        return cleaning.removed_campaigns(self.segment_counts, self.t.min_campaign_segments)

    @cached_property
    def eligible(self) -> DataFrame:
        return cleaning.eligible_rows(self.paid, self.segment_counts, self.t.min_campaign_segments)

    # Scoring
    @cached_property
    def baseline(self) -> DataFrame:
        return scoring.campaign_baseline(self.eligible, self.t)

    @cached_property
    def segment_totals(self) -> DataFrame:
        return scoring.segment_totals(self.eligible, self.baseline, self.keys)

    @cached_property
    def efficiency(self) -> DataFrame:
        return scoring.segment_efficiency(self.segment_totals, self.t)

    @cached_property
    def segment_days(self) -> DataFrame:
        return scoring.segment_days(self.eligible, self.keys)

    @cached_property
    def day_rates(self) -> DataFrame:
        return scoring.campaign_day_rates(self.segment_days)

    @cached_property
    def day_flags(self) -> DataFrame:
        return scoring.segment_day_flags(self.segment_days, self.day_rates, self.keys, self.t, self.rules)

    def consistency(self, approx_median: bool = False) -> DataFrame:
        return scoring.segment_consistency(self.day_flags, self.keys, approx_median)

    @cached_property
    def scored(self) -> DataFrame:
        return scoring.score_segments(self.efficiency, self.consistency(), self.keys, self.t)

    # Actions
    @cached_property
    def flagged(self) -> DataFrame:
        return actions.flagged_segments(self.scored)

    @cached_property
    def cuts(self) -> DataFrame:
        return actions.cut_sizing(self.flagged, self.t, self.rules)

    @cached_property
    def projection(self) -> DataFrame:
        return actions.segment_cut_projection(self.cuts)

    @cached_property
    def experiment_segments(self) -> DataFrame:
        return actions.experiment_segments(self.projection, self.keys)

    @cached_property
    def segment_values(self) -> DataFrame:
        return actions.segment_values(self.flagged, self.keys, self.rules)

    @cached_property
    def experiment_campaigns(self) -> DataFrame:
        return actions.experiment_campaigns(self.projection, self.segment_values)

    # Backtest
    @cached_property
    def grid(self) -> DataFrame:
        return backtest.threshold_grid(self.spark, self.rules)

    @cached_property
    def threshold_candidates(self) -> DataFrame:
        return backtest.threshold_candidates(self.scored, self.grid, self.keys, self.t, self.rules)

    @cached_property
    def threshold_backtest(self) -> DataFrame:
        return backtest.threshold_backtest(self.scored, self.grid, self.keys, self.t, self.rules)

    @cached_property
    def recommended_thresholds(self) -> DataFrame:
        return backtest.recommended_thresholds(self.threshold_backtest)

    # Summaries and report data
    @cached_property
    def paid_rows_flagged(self) -> DataFrame:
        return reports.paid_rows_flagged(self.eligible, self.scored, self.keys)

    @cached_property
    def weekly_summary(self) -> DataFrame:
        return reports.weekly_summary(self.paid_rows_flagged, self.scored)

    @cached_property
    def run_summary(self) -> DataFrame:
        return reports.run_summary(self.raw, self.eligible, self.scored, self.spec)

    @cached_property
    def top_campaigns(self) -> DataFrame:
        return reports.top_campaigns(self.experiment_campaigns, self.rules)

    @cached_property
    def worst_campaign_segment_summary(self) -> DataFrame:
        return reports.worst_campaign_drilldown(self.scored, self.top_campaigns, self.keys)

    @cached_property
    def top_segments_per_campaign(self) -> DataFrame:
        return reports.top_segments_per_campaign(self.scored, self.top_campaigns, self.keys, self.rules)

    @cached_property
    def share_scatter_data(self) -> DataFrame:
        return reports.share_scatter_data(self.scored, self.top_campaigns, self.keys, self.rules)

    @cached_property
    def proposal_table(self) -> DataFrame:
        return reports.proposal_table(self.experiment_campaigns, self.rules)

    @cached_property
    def findings_row(self) -> DataFrame:
        return reports.findings_row(self.run_summary)

    # Tables computed from the segment scores; they are rebuilt after use_scores.
    _FROM_SCORES = (
        "flagged",
        "cuts",
        "projection",
        "experiment_segments",
        "segment_values",
        "experiment_campaigns",
        "threshold_candidates",
        "threshold_backtest",
        "recommended_thresholds",
        "paid_rows_flagged",
        "weekly_summary",
        "run_summary",
        "top_campaigns",
        "worst_campaign_segment_summary",
        "top_segments_per_campaign",
        "share_scatter_data",
        "proposal_table",
        "findings_row",
    )

    def use_scores(self, scored: DataFrame) -> None:
        """Continue from stored segment scores (e.g. read back after writing them)."""
        self.__dict__["scored"] = scored
        for name in self._FROM_SCORES:
            self.__dict__.pop(name, None)

    def result_tables(self) -> dict[str, DataFrame]:
        """The eight result tables of a run, by name."""
        return {
            "segments": self.scored,
            "experiment_segments": self.experiment_segments,
            "experiment_campaigns": self.experiment_campaigns,
            "weekly_summary": self.weekly_summary,
            "worst_campaign_segment_summary": self.worst_campaign_segment_summary,
            "threshold_backtest": self.threshold_backtest,
            "recommended_thresholds": self.recommended_thresholds,
            "run_summary": self.run_summary,
        }
