"""A store of daily rollups that later logs bring up to date.

Conversions arrive days after their impressions, so the rollup of a day is final
only once its conversion window has ended.  The store records up to which hour
each day's logs had been read.  A refresh computes the days that are missing and
those whose window held more hours since, and leaves all others as they are.

Every refresh writes into a folder of its own and then records its days, so
nothing is overwritten: a refresh that stops halfway changes nothing that is
read, and the store can still be read as an earlier refresh left it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.config import RunSpec
from spendlens.session import path_exists, stable_key
from spendlens.sources.logs import rollup_schema

_DAYS_SCHEMA = "stored_day string, refresh int, attempt string, read_until string, final boolean"

# Builds rollup rows, with batch_number, for some one-day batches of a run from the log rows up to an hour key.
DayBuilder = Callable[[RunSpec, list[int], str], DataFrame]


class DailyRollupStore:
    """Daily rollups with the segment key, goal and buffer of ``spec``, whose dates and batches play no part."""

    def __init__(self, spark: SparkSession, root: str, spec: RunSpec):
        self.spark = spark
        self.spec = replace(spec, batch_days=1)
        parameters = {k: v for k, v in self.spec.rollup_key().items() if k not in ("start_date", "end_date")}
        self.path = f"{root}/daily_rollup_{stable_key(parameters)}"
        self.rows_path = f"{self.path}/rows"
        self.days_path = f"{self.path}/days"

    def history(self) -> DataFrame:
        """One row for each day and refresh that computed it: ``read_until`` is the last hour of its logs,
        ``final`` whether its conversion window had ended by then."""
        if not path_exists(self.spark, self.days_path):
            return self.spark.createDataFrame([], _DAYS_SCHEMA)
        return self.spark.read.schema(_DAYS_SCHEMA).parquet(self.days_path)

    def _current(self, as_of: int | None = None) -> DataFrame:
        """The latest record of every day, or the latest up to refresh ``as_of``."""
        history = self.history() if as_of is None else self.history().where(F.col("refresh") <= as_of)
        latest = F.max_by(F.struct("refresh", "attempt", "read_until", "final"), F.struct("refresh", "attempt"))
        return history.groupBy("stored_day").agg(latest.alias("last")).select("stored_day", "last.*")

    def refresh(self, build: DayBuilder, start_date: date, end_date: date, log_end: str, days_per_job: int | None = None) -> int:
        """Bring the days from ``start_date`` to ``end_date`` up to date with the log rows up to hour key ``log_end``.

        Returns the number of the refresh, which is that of the last one if no
        day had to be computed.  All days are computed in one job unless
        ``days_per_job`` asks for more restart points.
        """
        spec = replace(self.spec, start_date=start_date, end_date=end_date)
        # One small row for each stored day.
        known = {r.stored_day: r for r in self._current().collect()}
        number = max((r.refresh for r in known.values()), default=0)
        stale = []
        for batch in range(spec.n_batches):
            day, _, window_end = spec.batch_bounds(batch)
            last_hour = f"{window_end.isoformat()}-23"
            read_until = min(log_end, last_hour)
            stored = known.get(day.isoformat())
            if stored is None or stored.read_until < read_until:
                stale.append((batch, day.isoformat(), read_until, read_until == last_hour))
        step = days_per_job or max(len(stale), 1)
        for i in range(0, len(stale), step):
            days = stale[i : i + step]
            self._write(build(spec, [batch for batch, *_ in days], log_end), spec, days, number + 1)
        return number + 1 if stale else number

    def _write(self, rows: DataFrame, spec: RunSpec, days: list[tuple[int, str, str, bool]], number: int) -> None:
        attempt = uuid.uuid4().hex
        stored_day = F.date_format(F.date_add(F.lit(spec.start_date), F.col("batch_number")), "yyyy-MM-dd")
        rows = rows.withColumn("stored_day", stored_day).drop("batch_number")
        rows.write.partitionBy("stored_day").parquet(f"{self.rows_path}/attempt={attempt}")
        records = [(day, number, attempt, read_until, final) for _, day, read_until, final in days]
        self.spark.createDataFrame(records, _DAYS_SCHEMA).coalesce(1).write.mode("append").parquet(self.days_path)

    def read(self, as_of: int | None = None) -> DataFrame:
        """The rollup rows with their ``stored_day``, now or as refresh ``as_of`` left them."""
        base = rollup_schema(self.spec.segment_columns, self.spec.goal_type)
        schema = T.StructType([*base.fields, T.StructField("attempt", T.StringType()), T.StructField("stored_day", T.StringType())])
        if not path_exists(self.spark, self.days_path):
            return self.spark.createDataFrame([], schema).drop("attempt")
        # One small row for each stored day: the join prunes the folders that are read.
        current = F.broadcast(self._current(as_of).select("attempt", "stored_day"))
        rows = self.spark.read.schema(schema).parquet(self.rows_path)
        return rows.join(current, ["attempt", "stored_day"], "left_semi").select(*base.fieldNames(), "stored_day")


def changes_since(store: DailyRollupStore, refresh: int) -> DataFrame:
    """All rows of a store with what has happened to them since an earlier refresh.

    ``state`` tells whether the row's day was 'kept', 'recomputed' or 'added';
    ``first_goal_events`` is what the same key had then, null if it had nothing.
    """
    goal = "goal_events" if store.spec.goal_type == "CPA" else "total_installs"
    keys = ["day", *store.spec.segment_columns, "campaign_id", "app_id"]
    days = store.history().groupBy("stored_day").agg(F.min("refresh").alias("first"), F.max("refresh").alias("last"))
    state = F.when(F.col("first") > refresh, "added").when(F.col("last") > refresh, "recomputed").otherwise("kept")
    now = store.read().join(F.broadcast(days.select("stored_day", state.alias("state"))), "stored_day").alias("now")
    then = store.read(as_of=refresh).select(*keys, F.col(goal).alias("first_goal_events")).alias("then")
    same = [F.col(f"now.{k}").eqNullSafe(F.col(f"then.{k}")) for k in keys]
    return now.join(then, same, "left").drop("stored_day").select("now.*", "then.first_goal_events")
