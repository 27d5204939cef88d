"""Reuse of stored rollups, goal lists with unusual white space and ids, future-dated events, and table order."""

import shutil
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from spendlens.operators import campaigns
from spendlens.plans import log_jobs, runs, stored_jobs
from spendlens.session import content_version
from spendlens.sources import export
from spendlens.sources.logs import LogTables
from spendlens.streaming import jobs as stream_jobs


def totals(df):
    return df.count(), round(df.agg(F.sum("spend")).first()[0], 6)


@pytest.fixture()
def log_folder(data_root, scratch):
    """A copy of the small log tables that a test may add files to."""
    import os

    for name in ("campaigns", "impressions", "app_events", "installs"):
        source, target = f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/logs/{name}.parquet"
        os.makedirs(target)
        for file in [source] if os.path.isfile(source) else [f"{source}/{f}" for f in os.listdir(source)]:
            shutil.copyfile(file, f"{target}/{os.path.basename(file)}")
    return f"{scratch}/logs"


def test_store_is_not_reused_for_other_shards_or_new_files(spark, log_folder, scratch):
    tables = LogTables.from_folder(spark, log_folder)

    def rollup(shards):
        spec = replace(runs.COUNTRY_SOURCE_INSTL, campaign_shards=shards)
        return totals(runs.rollup_into_store(spark, tables, spec, runs.store_for(spark, spec, log_folder, f"{scratch}/store")))

    first = rollup(1)
    assert rollup(2) == first and rollup(4) == first and rollup(1) == first
    more = tables.impressions.where("dt between '2026-03-03-00' and '2026-03-03-23'").withColumn("campaign_id", F.col("campaign_id"))
    more.coalesce(1).write.mode("append").parquet(f"{scratch}/more")
    import glob

    for file in glob.glob(f"{scratch}/more/*.parquet"):
        shutil.copyfile(file, f"{log_folder}/impressions.parquet/more.parquet")
    tables = LogTables.from_folder(spark, log_folder)
    assert rollup(1)[1] > first[1]


def test_goal_lists_with_json_white_space_and_whole_number_ids(spark):
    texts = ['\n\t [{"event_id": 3.0, "weight": 1}]', '[{"event_id": "7", "weight": 2}]', '[{"event_id": 3.5, "weight": 1}]', '{"event_id": 1}']
    rows = [(i, 1, "CPA", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, application_id bigint, goal_type string, goal_events string")
    found = sorted((r.campaign_id, r.event_id, r.weight) for r in campaigns.goal_weights(df).collect() if r.event_id is not None)
    assert found == [(0, 3, 1.0), (1, 7, 2.0)]


def test_a_future_dated_event_does_not_close_stream_windows(spark, log_folder, scratch):
    # The event is made up; its file is read first.
    events = spark.read.parquet(f"{log_folder}/app_events.parquet")
    events.limit(1).withColumn("dt", F.lit("2030-01-01-00")).coalesce(1).write.parquet(f"{scratch}/future")
    import glob
    import os

    target = f"{log_folder}/app_events.parquet/future.parquet"
    shutil.copyfile(glob.glob(f"{scratch}/future/*.parquet")[0], target)
    os.utime(target, (datetime(2020, 1, 1).timestamp(),) * 2)
    streamed = stream_jobs.maintain_weighted_conversions(spark, log_folder, log_jobs.LOG_RUN, f"{scratch}/stream")
    batch = log_jobs.weighted_conversions(spark, log_folder)
    assert streamed.agg(F.sum("n_events")).first()[0] == batch.agg(F.sum("n_events")).first()[0]


def test_csv_keeps_line_breaks_and_texts_like_the_null_mark(spark, scratch):
    rows = [("a\nb", 1), ('"\n"', 2), ("", 3), (None, 4), ("\\N", 5), ("\\\\N", 6), ("x\\N", 7), ("\\", 8)]
    df = spark.createDataFrame(rows, "t string, n int")
    export.write_table(df, f"{scratch}/csv", "csv")
    assert sorted(export.read_table(spark, f"{scratch}/csv", df.schema, "csv").collect(), key=lambda r: r.n) == df.collect()


def test_drilldown_keeps_its_order_and_grid_reads_no_rows(spark, data_root):
    flags = [(r.flag != "recommended_cut", r.campaign_id) for r in stored_jobs.worst_campaign_drilldown(spark, f"{data_root}/sf0.01").collect()]
    assert flags == sorted(flags)
    assert [r.grid_id for r in stored_jobs.threshold_grid(spark, f"{data_root}/sf0.01").collect()] == list(range(216))


def test_the_input_version_depends_on_files_only(spark, log_folder):
    import os

    folder = f"{log_folder}/installs.parquet"
    before = content_version(spark, [folder])
    os.utime(folder, (1, 1))
    assert content_version(spark, [folder]) == before
    shutil.copyfile(f"{folder}/{os.listdir(folder)[0]}", f"{folder}/more.parquet")
    assert content_version(spark, [folder]) != before
