"""Properties that must hold whatever the data: conservation, shares and monotonicity."""

import pytest
from pyspark.sql import functions as F
from spendlens.operators.attribution import impression_cost, impressions_in_run
from spendlens.operators.campaigns import valid_campaigns
from spendlens.plans import log_jobs, stored_jobs
from spendlens.sources.logs import LogTables

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_shares_add_to_100_per_campaign(spark, data_root, folder):
    analysis = stored_jobs.stored_analysis(spark, f"{data_root}/{folder}")
    null_app = analysis.eligible.where(F.col("app_id").isNull()).select("campaign_id").distinct()
    shares = analysis.scored.groupBy("campaign_id").agg(F.sum("spend_share_pct").alias("total"))
    full = shares.join(null_app, "campaign_id", "left_anti")
    assert full.where(F.abs(F.col("total") - 100.0) > 1e-6).count() == 0
    assert shares.where(F.col("total") > 100.0 + 1e-6).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_rollup_keeps_spend_and_impression_counts(spark, data_root, folder):
    tables = LogTables.from_folder(spark, f"{data_root}/{folder}")
    spec = log_jobs.LOG_RUN
    rollup = log_jobs.build_rollup(tables, spec)
    rows = impressions_in_run(tables.impressions, valid_campaigns(tables.campaigns, "CPA"), spec).where(
        F.col("source_id").isNotNull()
    )
    got = rollup.agg(F.sum("spend"), F.sum("impressions")).first()
    want = rows.agg(F.sum(impression_cost()), F.count("trans_id")).first()
    assert got[0] == pytest.approx(want[0], rel=1e-9)
    assert got[1] == want[1]
