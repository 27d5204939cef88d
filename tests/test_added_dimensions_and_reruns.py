"""Runs with the caller's own dimensions, hour keys without a valid day, and jobs that judge a run a second time."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F
from spendlens.operators.rollup import batch_export_order
from spendlens.plans import log_jobs, runs, stored_jobs
from spendlens.sources.logs import LogTables
from spendlens.sources.rollup_store import RollupStore


def test_own_dimension_splits_the_source_rollup(spark, data_root):
    folder = f"{data_root}/odd"
    tables = LogTables.from_names(spark, {n: f"parquet.`{folder}/{n}.parquet`" for n in ("campaigns", "impressions", "app_events", "installs")})
    split = log_jobs.build_rollup(tables, runs.CPA_SOURCE_OS_RUN).cache()
    keys = ["day", "source_id", "campaign_id", "app_id"]
    sums = [F.sum("spend").alias("spend"), F.sum("impressions").alias("impressions")]
    whole, again = (rows.groupBy(*keys).agg(*sums).orderBy(*keys).toPandas() for rows in (log_jobs.rollup_cpa_source(spark, folder), split))
    pd.testing.assert_frame_equal(whole, again)
    systems = {r.os for r in split.select("os").distinct().collect()}
    assert "unknown" in systems and None not in systems and all(s == s.lower() for s in systems)


def test_hour_keys_without_a_valid_day_count_everywhere(spark, data_root, scratch):
    tables = LogTables.from_folder(spark, f"{data_root}/sf0.001")
    spec = log_jobs.LOG_RUN
    good = tables.impressions.where("source_id is not null and trans_id is not null")
    good = good.join(tables.campaigns.where("goal_type = 'CPA'").select(F.col("id").alias("campaign_id")), "campaign_id").limit(1)
    # Made-up hour keys: no such day, a valid day with an impossible hour, and a text in the second batch.
    odd = [good.withColumn("dt", F.lit(dt)) for dt in ("2026-03-0x-07", "2026-03-08-99", "2026-03-1")]
    rows = tables.impressions
    for one in odd:
        rows = rows.unionByName(one)
    changed = replace(tables, impressions=rows)
    direct = log_jobs.build_rollup(changed, spec).cache()
    assert direct.agg(F.sum("impressions")).first()[0] == log_jobs.build_rollup(tables, spec).agg(F.sum("impressions")).first()[0] + 3
    stored = runs.rollup_into_store(spark, changed, spec, RollupStore(spark, scratch, spec, "made up"))
    keys = ["day", "source_id", "campaign_id", "app_id", "impressions", "imp_devices"]
    assert stored.count() == direct.count()
    assert stored.select(keys).exceptAll(direct.select(keys)).isEmpty()
    ordered = batch_export_order(direct, spec)
    assert ordered.count() == direct.count()
    assert {r.day: r.batch_number for r in ordered.where("day in ('2026-03-0x', '2026-03-1')").collect()} == {"2026-03-0x": 1, "2026-03-1": 1}


def test_weekly_summary_by_app_splits_the_weekly_summary(spark, data_root):
    by_app = stored_jobs.weekly_summary_by_app(spark, f"{data_root}/sf0.1").toPandas()
    spec, path = stored_jobs.CPI_STORED_RUN, f"{data_root}/sf0.1/cpi_rollup_batches.parquet"
    result = runs.run_from_stored_rollup(spark, path, spec, stored_jobs.STORED_BATCHES, "weekly")
    weekly = spark.read.parquet(result.table_path("weekly_summary")).toPandas().set_index("week").sort_index()
    measures = ["total_spend", "total_events", "under_spend", "under_events"]
    assert by_app.groupby("week")[measures].sum().sort_index().to_numpy() == pytest.approx(weekly[measures].to_numpy())
    assert not by_app.duplicated(["week", "campaign_id", "app_id"]).any()
    flagged = spark.read.parquet(result.table_path("segments")).where("robust_underperf").select("campaign_id", "app_id").distinct().collect()
    wasteful = by_app[by_app.under_spend > 0]
    assert len(wasteful) and set(zip(wasteful.campaign_id, wasteful.app_id)) == {tuple(r) for r in flagged}


def test_followup_adds_up_the_later_rows_of_each_segment(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = runs.flagged_segment_followup(spark, folder).toPandas()
    keys = stored_jobs.SEGMENT_KEY
    later = runs.paid_rows(log_jobs.rollup_cpa_country_source_instl(spark, folder), stored_jobs.STORED_KEY).toPandas()
    assert len(found) == stored_jobs.segments_scored(spark, folder).count() and not found.duplicated(keys).any()
    own = later.dropna(subset=["app_id"]).groupby(keys)[["spend", "goal_events"]].sum()
    total = later.groupby("campaign_id")[["spend", "goal_events"]].sum()
    for row in found.itertuples():
        key = tuple(getattr(row, k) for k in keys)
        spend, events = own.loc[key] if key in own.index else (0, 0)
        assert (row.later_spend, row.later_evs) == pytest.approx((spend, events))
        camp = total.loc[row.campaign_id] if row.campaign_id in total.index else None
        if camp is None or not camp.goal_events:
            assert row.later_camp_cpa != row.later_camp_cpa and row.later_cpa_ratio != row.later_cpa_ratio
            continue
        usual = camp.spend / camp.goal_events
        assert row.later_excess_spend == pytest.approx(spend - events * usual)
        if not spend:
            assert row.later_cpa_ratio != row.later_cpa_ratio
        else:
            assert row.later_cpa_ratio == pytest.approx(spend / events / usual if events else float("inf"))
