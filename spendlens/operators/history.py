"""Repeated experiments over a moving window of days, judged in one pass.

Each rollup row is copied into every run that covers its day, and the analysis
tells the runs apart by its campaign key, a struct of run start and campaign id.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_by_run(rollup: DataFrame, starts: list[date], days: int) -> DataFrame:
    """``rollup`` once for each run of ``days`` days that covers the row's day, with the run in ``campaign_id``."""
    day = F.try_to_date(F.col("day").cast("string"), "yyyy-MM-dd")
    runs = F.array(*[F.lit(start) for start in starts])
    covering = F.filter(runs, lambda start: (start <= day) & (day < F.date_add(start, days)))
    rows = rollup.withColumn("run_start", F.explode(covering))
    return rows.withColumn("campaign_id", F.struct("run_start", "campaign_id")).drop("run_start")


def flag_history(scored: DataFrame, starts: list[date], segment_columns: list[str]) -> DataFrame:
    """Every scored segment of every run, with how many runs in a row have flagged it and what changed.

    A run that does not score the segment ends the streak.  ``change`` is
    'new', 'continued', 'recovered' (flagged by the run before) or 'none'.
    """
    keys = ["campaign_id", "app_id", *segment_columns]
    number = F.array_position(F.array(*[F.lit(start) for start in starts]), F.col("run_start"))
    rows = scored.withColumn("run_start", F.col("campaign_id.run_start")).withColumn("campaign_id", F.col("campaign_id.campaign_id"))
    rows = rows.withColumn("run", number)
    # A segment has one row per run, so its window is as short as the list of runs.
    so_far = Window.partitionBy(*keys).orderBy("run")
    flag = F.col("robust_underperf")
    # Runs flagged without a gap share the difference between their number and the count of flags so far.
    streak = F.when(flag, F.col("run") - F.sum(flag.cast("int")).over(so_far))
    rows = rows.withColumn("streak", streak).withColumn(
        "was_flagged", (F.lag("run").over(so_far) == F.col("run") - 1) & F.lag("robust_underperf").over(so_far)
    )
    in_streak = Window.partitionBy(*keys, "streak").orderBy("run")
    rows = rows.withColumn("runs_flagged", F.when(flag, F.row_number().over(in_streak)).otherwise(0))
    change = (
        F.when(F.col("runs_flagged") == 1, "new")
        .when(F.col("runs_flagged") > 1, "continued")
        .when(F.col("was_flagged"), "recovered")
        .otherwise("none")
    )
    return rows.select("run_start", *keys, "attr_spend", "attr_evs", "cpa_ratio", "robust_underperf", "runs_flagged", change.alias("change"))
