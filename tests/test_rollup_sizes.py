"""What rollups send between tasks stays small, and their results exact, whatever the values hold."""

from pyspark.sql import functions as F

from spendlens.functions.dimensions import Dimension
from spendlens.operators import dimension_runs, rollup
from spendlens.plans.log_jobs import LOG_RUN

IMPRESSION = "dt string, trans_id string, campaign_id long, app_id long, device_id string, impression_price double, fee double, a string, b string"


def _rollups(spark, rows):
    impressions = spark.createDataFrame(rows, IMPRESSION)
    campaigns = spark.createDataFrame([(1, "CPA")], "campaign_id long, goal_type string")
    credits = spark.createDataFrame([(0, 1, "t1", 2.5)], "batch_number int, campaign_id long, trans_id string, credit double")
    return dimension_runs.single_dimension_rollups(impressions, campaigns, credits, LOG_RUN, [Dimension("a", "a"), Dimension("b", "b")])


def test_rows_per_dimension_are_summed_without_a_shuffle(spark):
    plan = _rollups(spark, [("2026-03-02-01", "t1", 1, 5, "d", 1000.0, 0.0, "x", "y")])._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Generate inline")]
    assert "Exchange hashpartitioning" not in above


def test_values_of_any_text_keep_their_dimension(spark):
    texts = [None, "", 'a"b', "x,y", "[null]", "\\", "line\nbreak", " \U0001f600", "null"]
    rows = [("2026-03-02-01", "t1" if i == 2 else None, 1, 5, "d", 1000.0, 0.0, text, f"b{i}") for i, text in enumerate(texts)]
    found = {(r.campaign_id.dimension_name, r.dimension_value): (r.spend, r.goal_events, r.impressions) for r in _rollups(spark, rows).collect()}
    expected = {("a", text): i for i, text in enumerate(texts) if text is not None} | {("b", f"b{i}"): i for i in range(len(texts))}
    assert found == {key: (1.0, 2.5, 1) if i == 2 else (1.0, None, 0) for key, i in expected.items()}


def test_approximate_device_counts_use_a_sketch_that_grows_with_the_devices(spark):
    devices = spark.range(40_000).select(F.when(F.col("id") % 7 > 0, F.concat(F.lit("d"), "id")).alias("device_id"), F.when(F.col("id") < 20_000, -1).otherwise(F.col("id") % 2_000).alias("k"))
    counted = devices.groupBy("k").agg(rollup._device_count(True).alias("n"), F.count_distinct("device_id").alias("exact"))
    assert "hll_sketch_agg" in counted._jdf.queryExecution().executedPlan().toString()
    for row in counted.collect():
        assert abs(row.n - row.exact) <= (0.05 * row.exact if row.k < 0 else 0)
    nothing = spark.createDataFrame([(None,), ("",)], "device_id string")
    assert [r.n for r in nothing.groupBy("device_id").agg(rollup._device_count(True).alias("n")).orderBy("device_id").collect()] == [0, 1]
