"""Edge cases of goal lists, key cleaning, formats, calendars and attribution.

All rows here are made up for the tests.
"""

from datetime import date

import pytest
from pyspark.sql import functions as F
from spendlens.functions.numeric import shortest_decimal_text
from spendlens.functions.text import count_text, efficiency_text, money_text, percent_text
from spendlens.operators import attribution, campaigns, cleaning
from spendlens.sources.logs import CAMPAIGNS_SCHEMA


def test_goal_lists(spark):
    rows = [
        (1, 10, "CPA", '[{"event_id": 3, "weight": 1.0}, {"event_id": "7", "weight": "0.5", "label": "x"}]'),
        (2, 10, "CPA", '[{"event_id": 4}, {"weight": 2.0}]'),
        (3, 10, "CPA", '[{"event_id": 5, "weight": 1.0}, {"event_id": "5", "weight": 2.0}]'),
        (4, 10, "CPA", "[]"),
        (5, 10, "CPA", None),
        (6, 10, "CPA", "not json"),
        (7, 10, "CPA", '{"event_id": 1, "weight": 1.0}'),
        (8, 10, "cpa", '[{"event_id": 9, "weight": 1.0}]'),
        (9, 10, "CPI", '[{"event_id": 9, "weight": 1.0}, {"event_id": 9, "weight": 1.0}]'),
    ]
    df = spark.createDataFrame(rows, CAMPAIGNS_SCHEMA)
    weights = sorted(tuple(r) for r in campaigns.goal_weights(df).collect())
    assert weights == [(1, 3, 1.0), (1, 7, 0.5), (2, 4, None)]
    problems = sorted(tuple(r) for r in campaigns.goal_list_problems(df).collect())
    assert problems == [
        (2, "entry_without_id"),
        (2, "entry_without_weight"),
        (3, "repeated_event_id"),
        (4, "no_entries"),
        (5, "no_entries"),
        (6, "unparseable"),
        (7, "unparseable"),
    ]
    cpa = sorted(r["campaign_id"] for r in campaigns.valid_campaigns(df, "CPA").collect())
    assert cpa == [1, 2, 4, 5, 6, 7]
    assert [r["campaign_id"] for r in campaigns.valid_campaigns(df, "CPI").collect()] == [9]
    shard = sorted(r["campaign_id"] for r in campaigns.campaign_scan(df, "CPA", 2, 1).collect())
    assert shard == [1, 3, 5, 7]


def test_paid_rows_clean_keys(spark):
    schema = "day string, country_code string, source_id string, campaign_id bigint, app_id bigint, spend double, goal_events double, impressions bigint, imp_devices bigint"
    rows = [
        ("2024-01-05", " us ", "007", 1, 2, 1.0, None, 10, 1),
        ("2024-01-05", "\tca ", "1", 1, 2, 1.0, 1.0, 10, 1),
        ("2024-01-05", "NA", "1", 1, 2, 1.0, 1.0, 10, 1),
        ("2024-01-05", "NONE", "1", 1, 2, 1.0, 1.0, 10, 1),
        ("2024-01-05", "nan", "1", 1, 2, 1.0, 1.0, 10, 1),
        ("2024-01-05", " NaN", "1", 1, 2, 1.0, 1.0, 10, 1),
        ("2024-01-05", "", "1", 1, 2, 1.0, 1.0, 10, 1),
        ("2024-01-05", None, "1", 1, 2, 1.0, 1.0, 10, 1),
        ("2024-01-05", "US", " ", 1, 2, 1.0, 1.0, 10, 1),
        ("2024-01-05", "US", "1", 1, 2, 0.0, 5.0, 10, 1),
        ("2024-01-05", "US", "1", 1, 2, -1.0, 5.0, 10, 1),
        ("2024-01-05", "US", "1", 1, 2, None, 5.0, 10, 1),
        ("2024-01-05", "US", "1", 1, 2, float("nan"), 5.0, 10, 1),
    ]
    paid = cleaning.paid_rows(spark.createDataFrame(rows, schema), ["country_code", "source_id"]).collect()
    assert sorted((r["country_code"], r["source_id"]) for r in paid) == [
        ("CA", "1"), ("NA", "1"), ("NONE", "1"), ("US", "007")
    ]
    us = [r for r in paid if r["country_code"] == "US"][0]
    assert us["goal_events"] == 0.0 and us["week"] == date(2024, 1, 1) and us["day"] == date(2024, 1, 5)


@pytest.mark.parametrize(
    "value,digits,text",
    [(16.666, 1, "16.7"), (0.0, 1, "0.0"), (3.5, 2, "3.5"), (0.09, 2, "0.09"), (0.125, 2, "0.12"),
     (float("inf"), 2, "inf"), (None, 2, "nan"), (12345678.912, 2, "12345678.91"), (100.0, 1, "100.0")],
)
def test_shortest_decimal_text(spark, value, digits, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(shortest_decimal_text(F.col("x"), digits)).first()[0] == text


def test_display_formats(spark):
    df = spark.createDataFrame(
        [(1234.5, 1234.5, 1234.5, 12.25), (1235.5, -0.3, float("inf"), None), (None, None, None, 1234.56)],
        "m double, c double, e double, p double",
    )
    out = df.select(money_text(F.col("m")), count_text(F.col("c")), efficiency_text(F.col("e")), percent_text(F.col("p")))
    assert [tuple(r) for r in out.collect()] == [
        ("$1,234", "1,234", "$1,234.50", "12.2%"),
        ("$1,236", "0", "Inf", "0.0%"),
        ("$0", "0", "$0.00", "1234.6%"),
    ]


def _impression(dt, trans, campaign, source=1, price=1000.0, fee=0.0, device="d1", instl="1"):
    return (dt, trans, campaign, 500, device, source, price, fee, {"ctry2": "US"}, {"instl": instl}, {}, {})


def test_store_resumes_only_missing_units(spark, scratch):
    from spendlens.plans.log_jobs import build_rollup
    from spendlens.plans.runs import COUNTRY_SOURCE_INSTL
    from spendlens.sources.logs import LogTables
    from spendlens.sources.rollup_store import RollupStore
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = LogTables.from_folder(spark, data)
    spec = COUNTRY_SOURCE_INSTL
    calls = []

    def build(batches, shards):
        calls.append((tuple(batches), tuple(shards)))
        return build_rollup(tables, spec, shard=shards, batches=batches, keep_batch=True)

    def crash_on_second_batch(batches, shards):
        if 1 in batches:
            raise RuntimeError("stopped")
        return build(batches, shards)

    interrupted = RollupStore(spark, f"{scratch}/a", spec, source=data)
    with pytest.raises(RuntimeError):
        interrupted.build(crash_on_second_batch, batches_per_job=1)
    assert interrupted.completed_units() == {(0, 0), (0, 1)}
    calls.clear()
    assert interrupted.build(build) == [(1, 0), (1, 1)]
    assert calls == [((1,), (0, 1))]
    assert interrupted.build(build) == []

    fresh = RollupStore(spark, f"{scratch}/b", spec, source=data)
    fresh.build(build)
    a, b = interrupted.read(), fresh.read()
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    whole = build_rollup(tables, spec).count()
    assert a.count() == whole


def test_csv_round_trip_keeps_text_and_infinity(spark, scratch):
    from spendlens.sources import export

    df = spark.createDataFrame(
        [(" us ", "", 1.5, float("inf")), (None, "007", None, float("nan")), ("a,b", '"q"', -0.0, 1e-300)],
        "a string, b string, x double, y double",
    )
    export.write_table(df, f"{scratch}/t", "csv")
    report = export.round_trip_report(spark, "t", df, f"{scratch}/t", "csv").first()
    assert report["lossless"] and report["rows_read"] == 3


def test_plan_pushes_dt_filter_and_avoids_python(spark, data_root):
    from spendlens.plans import log_jobs
    from spendlens.sources.logs import LogTables

    df = log_jobs.build_rollup(LogTables.from_folder(spark, f"{data_root}/sf0.01"), log_jobs.LOG_RUN)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-03-02-00)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stored_rollup_csv_keeps_text(spark, scratch):
    from spendlens.sources import export
    from spendlens.sources.logs import rollup_schema
    from spendlens.sources.stored_rollup import read_stored_rollup

    schema = rollup_schema(["country_code", "source_id", "instl"], "CPA", with_batch=True)
    rows = [(0, "2026-02-02", "NA", "007", "1", 5, 6, 1.5, None, 10, 3), (1, "2026-02-09", " us ", "", None, 5, None, 2.0, 1.0, 4, 1)]
    df = spark.createDataFrame(rows, schema)
    export.write_table(df, f"{scratch}/batches", "csv")
    back = read_stored_rollup(spark, f"{scratch}/batches", fmt="csv")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
