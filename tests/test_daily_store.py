"""The store of daily rollups: which days a refresh computes, and what it leaves alone."""

from datetime import date

from compare import frames_equal
from spendlens.plans import log_jobs, runs
from spendlens.sources.daily_store import DailyRollupStore, changes_since
from spendlens.sources.logs import LogTables

START, END = date(2026, 3, 2), date(2026, 3, 15)


def files_below(spark, path):
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return {(r.path, r.modificationTime, r.length) for r in found.select("path", "modificationTime", "length").collect()}


def test_refresh_computes_only_days_with_open_windows(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    tables = LogTables.from_folder(spark, folder)
    store = DailyRollupStore(spark, scratch, log_jobs.LOG_RUN)
    first = runs.refresh_daily_rollup(store, tables, START, date(2026, 3, 12), "2026-03-12-23")
    final = {r.stored_day for r in store.history().where("final").collect()}
    assert first == 1 and final == {f"2026-03-0{d}" for d in range(2, 6)}
    before, early = files_below(spark, store.rows_path), store.read().collect()

    second = runs.refresh_daily_rollup(store, tables, START, END, "2026-03-22-23")
    again = {r.stored_day for r in store.history().where("refresh = 2").collect()}
    assert second == 2 and again == {f"2026-03-{d:02}" for d in range(6, 16)}
    after = files_below(spark, store.rows_path)
    assert before < after
    assert sorted(map(repr, store.read(as_of=1).collect())) == sorted(map(repr, early))

    # All windows have ended: nothing is left to do, also with later logs or fewer days.
    assert runs.refresh_daily_rollup(store, tables, START, END, "2026-04-14-23") == 2
    assert runs.refresh_daily_rollup(store, tables, START, date(2026, 3, 4), "2026-03-12-23") == 2
    assert files_below(spark, store.rows_path) == after
    ok, message = frames_equal(store.read().drop("stored_day"), log_jobs.rollup_cpa_daily_batches(spark, folder))
    assert ok, message


def test_a_refresh_that_stops_leaves_the_store_readable(spark, data_root, scratch):
    tables = LogTables.from_folder(spark, f"{data_root}/sf0.001")
    store = DailyRollupStore(spark, scratch, log_jobs.LOG_RUN)
    build = lambda spec, batches, hour: log_jobs.build_rollup(tables.until(hour), spec, batches=batches, keep_batch=True)
    calls = []

    def stops_at_third_job(spec, batches, hour):
        calls.append(batches)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return build(spec, batches, hour)

    try:
        store.refresh(stops_at_third_job, START, date(2026, 3, 7), "2026-03-22-23", days_per_job=2)
    except RuntimeError:
        pass
    assert {r.stored_day for r in store.history().collect()} == {f"2026-03-0{d}" for d in range(2, 6)}
    store.refresh(build, START, date(2026, 3, 7), "2026-03-22-23")
    assert store.history().count() == 6
    assert store.read().groupBy("day", "source_id", "campaign_id", "app_id").count().where("count > 1").count() == 0


def test_installs_and_empty_logs(spark, data_root, scratch):
    tables = LogTables.from_folder(spark, f"{data_root}/sf0.001")
    store = DailyRollupStore(spark, scratch, log_jobs.CPI_RUN)
    assert store.read().count() == 0
    none = LogTables(tables.campaigns, tables.impressions.limit(0), tables.app_events, tables.installs)
    assert runs.refresh_daily_rollup(store, none, START, END, "2026-03-12-23") == 1
    assert changes_since(store, 1).count() == 0
    runs.refresh_daily_rollup(store, tables, START, END, "2026-03-22-23")
    states = {r.state: r.n for r in changes_since(store, 1).groupBy("state").agg({"first_goal_events": "count"}).toDF("state", "n").collect()}
    # The first logs were empty, but the windows of the earliest days had ended.
    assert states == {"recomputed": 0}
