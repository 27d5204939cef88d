"""Approximate jobs within their tolerances, run invariance, and streaming resume."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import frames_equal

from spendlens.plans import log_jobs, runs, stored_jobs
from spendlens.plans.analysis import SegmentAnalysis
from spendlens.sources.logs import LogTables
from spendlens.sources.rollup_store import RollupStore
from spendlens.streaming import jobs as stream_jobs
from spendlens.streaming.conversions import ArrivalSums


def _close(name: str):
    e, a = F.col(f"e.{name}"), F.col(f"a.{name}")
    return e.eqNullSafe(a) | (F.abs(e - a) <= 1e-9 * F.greatest(F.lit(1.0), F.abs(e)))


def test_approximate_device_counts_within_tolerance(spark, data_root):
    folder = f"{data_root}/sf0.01"
    keys = ["day", "source_id", "campaign_id", "app_id"]
    exact = log_jobs.rollup_cpa_source(spark, folder)
    approx = log_jobs.rollup_cpa_approx_devices(spark, folder)
    joined = exact.alias("e").join(approx.alias("a"), [F.col(f"e.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys], "full")
    err = F.abs(F.col("a.imp_devices") - F.col("e.imp_devices"))
    stats = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("e.imp_devices").isNull() | F.col("a.imp_devices").isNull()).alias("unmatched"),
        F.count_if(err <= F.greatest(F.lit(2.0), F.col("e.imp_devices") * 0.10)).alias("within_10"),
        F.count_if(err <= F.col("e.imp_devices") * 0.05).alias("within_5"),
        F.count_if(
            _close("spend") & _close("goal_events") & (F.col("e.impressions") == F.col("a.impressions"))
        ).alias("same_other"),
    ).first()
    assert stats["unmatched"] == 0
    assert stats["within_10"] == stats["n"] == stats["same_other"]
    assert stats["within_5"] >= 0.99 * stats["n"]


def test_approximate_median_is_a_middle_value(spark, data_root):
    analysis = stored_jobs.stored_analysis(spark, f"{data_root}/sf0.01")
    keys = ["campaign_id", *stored_jobs.STORED_KEY]
    approx = analysis.consistency(approx_median=True)
    exact = analysis.consistency()
    days = analysis.day_flags.select(*keys, "day_spend")
    check = days.join(approx.select(*keys, "median_day_spend"), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("day_spend") <= F.col("median_day_spend")).alias("at_or_below"),
        F.count_if(F.col("day_spend") >= F.col("median_day_spend")).alias("at_or_above"),
        F.min("day_spend").alias("lo"),
        F.max("day_spend").alias("hi"),
        F.first("median_day_spend").alias("m"),
    )
    bad = check.where(
        (F.col("m") < F.col("lo")) | (F.col("m") > F.col("hi"))
        | (F.col("at_or_below") < 0.4 * F.col("n")) | (F.col("at_or_above") < 0.4 * F.col("n"))
    )
    assert bad.count() == 0
    other = ["observed_days", "bad_days", "bad_day_share"]
    assert approx.select(*keys, *other).exceptAll(exact.select(*keys, *other)).count() == 0


def test_shards_together_give_the_whole_rollup(spark, data_root):
    tables = LogTables.from_folder(spark, f"{data_root}/sf0.01")
    whole = log_jobs.build_rollup(tables, log_jobs.LOG_RUN)
    parts = log_jobs.build_rollup(tables, log_jobs.LOG_RUN, shard=0).unionByName(
        log_jobs.build_rollup(tables, log_jobs.LOG_RUN, shard=1)
    )
    ok, message = frames_equal(whole, parts)
    assert ok, message


def test_run_results_do_not_depend_on_shards_or_job_size(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    spec = runs.CPA_SOURCE_RUN
    one_shard = replace(spec, campaign_shards=1)
    first = runs.run_from_logs(spark, folder, spec, "invariance", store_root=f"{scratch}/a")
    second = runs.run_from_logs(spark, folder, one_shard, "invariance", store_root=f"{scratch}/b")
    a = spark.read.parquet(first.table_path("segments"))
    b = spark.read.parquet(second.table_path("segments"))
    assert a.count() > 0
    ok, message = frames_equal(a, b)
    assert ok, message


def test_stream_resumes_without_loss_or_double_counting(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    feed = f"{scratch}/feed"
    spark.read.parquet(f"{source}/campaigns.parquet").write.parquet(f"{feed}/campaigns.parquet")
    events = spark.read.parquet(f"{source}/app_events.parquet")
    cut = "2026-03-09-12"
    events.where(F.col("dt") < cut).write.parquet(f"{feed}/app_events.parquet")
    root = f"{scratch}/stream"
    partial = stream_jobs.maintain_weighted_conversions(spark, feed, log_jobs.LOG_RUN, root).count()
    events.where(F.col("dt") >= cut).write.mode("append").parquet(f"{feed}/app_events.parquet")
    final = stream_jobs.maintain_weighted_conversions(spark, feed, log_jobs.LOG_RUN, root)
    again = stream_jobs.maintain_weighted_conversions(spark, feed, log_jobs.LOG_RUN, root)
    expected = log_jobs.weighted_conversions(spark, source)
    assert 0 < partial < expected.count()
    for got in (final, again):
        ok, message = frames_equal(got.select(*expected.columns), expected)
        assert ok, message


def test_stored_run_fails_on_a_missing_batch(spark, data_root):
    from spendlens.sources.stored_rollup import MissingBatchError, reload_batches

    stored = stored_jobs.stored_rollup(spark, f"{data_root}/sf0.001")
    with pytest.raises(MissingBatchError):
        reload_batches(stored, [0, 1, 2, 3, 4])


def test_cpi_rollup_scores_installs(spark, data_root):
    raw = log_jobs.rollup_cpi_source(spark, f"{data_root}/sf0.01")
    scored = log_jobs.segments_scored_cpi_source(spark, f"{data_root}/sf0.01")
    direct = SegmentAnalysis(
        raw.withColumn("goal_events", F.col("total_installs").cast("double")), log_jobs.CPI_RUN
    ).scored
    assert scored.count() == direct.count() > 0


def test_arrival_sums_count_every_micro_batch_once(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    sums = ArrivalSums(f"{scratch}/sums", schema, ["k"], compact_every=2)
    frame = lambda rows: spark.createDataFrame(rows, schema)
    assert sums.total(spark).collect() == []
    sums.add(frame([("a", 1), ("b", 1)]), 0, 0)
    sums.add(frame([("a", 2)]), 1, 1)
    # The second micro-batch runs again after a failure.
    sums.add(frame([("a", 2)]), 1, 1)
    assert not sums.compact(spark)
    sums.add(frame([("c", 5)]), 2, 2)
    assert sums.compact(spark) and len(sums.current_parts(spark)) == 1
    sums.add(frame([("b", 7)]), 3, 3)
    assert sorted(tuple(r) for r in sums.total(spark).collect()) == [("a", 3), ("b", 8), ("c", 5)]


@pytest.mark.parametrize("goal", ["CPA", "CPI"])
def test_streams_count_rows_however_late_they_arrive(spark, data_root, scratch, goal):
    source, feed = f"{data_root}/sf0.01", f"{scratch}/feed"
    spec = replace(log_jobs.LOG_RUN, goal_type=goal)
    names = ("impressions", "app_events" if goal == "CPA" else "installs")
    spark.read.parquet(f"{source}/campaigns.parquet").write.parquet(f"{feed}/campaigns.parquet")
    half = F.crc32(F.concat_ws("|", "dt", "trans_id")) % 2
    maintain = stream_jobs.maintain_weighted_conversions if goal == "CPA" else stream_jobs.maintain_install_counts
    for part in (0, 1):
        # Either half covers all dates, so most of the second one comes days late.
        for name in names:
            spark.read.parquet(f"{source}/{name}.parquet").where(half == part).write.mode("append").parquet(f"{feed}/{name}.parquet")
        credit = maintain(spark, feed, spec, f"{scratch}/credit")
        rollup = stream_jobs.maintain_rollup(spark, feed, spec, f"{scratch}/rollup")
        tables = LogTables.from_folder(spark, source)
        if part == 0:
            assert 0 < rollup.count() < log_jobs.build_rollup(tables, spec).count()
    _, expected = log_jobs.credits_for(tables, spec)
    for got, wanted in ((credit, expected), (rollup, log_jobs.build_rollup(tables, spec))):
        ok, message = frames_equal(got.select(*wanted.columns), wanted)
        assert ok, message


def test_streamed_rollup_keeps_batches_without_new_rows(spark, data_root, scratch, monkeypatch):
    source, feed = f"{data_root}/sf0.01", f"{scratch}/feed"
    spark.read.parquet(f"{source}/campaigns.parquet").write.parquet(f"{feed}/campaigns.parquet")
    spark.read.parquet(f"{source}/app_events.parquet").write.parquet(f"{feed}/app_events.parquet")
    impressions = spark.read.parquet(f"{source}/impressions.parquet")
    built = []
    write = RollupStore._write_units
    monkeypatch.setattr(RollupStore, "_write_units", lambda self, build, batches, shards: built.append(batches) or write(self, build, batches, shards))
    for rows in (impressions.where("dt < '2026-03-12-00'"), impressions.where("dt >= '2026-03-12-00'")):
        rows.write.mode("append").parquet(f"{feed}/impressions.parquet")
        rollup = stream_jobs.maintain_rollup(spark, feed, log_jobs.LOG_RUN, f"{scratch}/rollup")
    assert built == [[0], [1], [1]]
    ok, message = frames_equal(rollup, log_jobs.rollup_cpa_source(spark, source))
    assert ok, message
