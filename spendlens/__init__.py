"""spendlens: find ad-campaign segments that waste spend, and size cuts for them, on Spark.

The main entry points:

* :class:`spendlens.config.RunSpec` and :class:`spendlens.config.Thresholds`
  describe a run.
* :func:`spendlens.plans.runs.run_from_logs` builds the daily rollup from raw
  logs into a resumable store, analyses it and writes every result table;
  :func:`spendlens.plans.runs.run_from_stored_rollup` analyses a stored rollup.
* :class:`spendlens.plans.analysis.SegmentAnalysis` gives any single table of
  the analysis as a lazy DataFrame.
"""
from spendlens.plans.analysis import SegmentAnalysis
from spendlens.plans.runs import run_from_logs, run_from_stored_rollup

__all__ = [ "SegmentAnalysis", "run_from_logs", "run_from_stored_rollup"]
