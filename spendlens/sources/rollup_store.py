"""A resumable store of daily rollup rows, one unit per (date batch, campaign shard).

Each job writes its units into a fresh attempt folder and then records them as
complete, naming that attempt, even when a unit holds no rows.  A run
that stops anywhere and starts again recomputes only units that are not
recorded; an attempt written but never recorded is ignored, so no unit is read
twice and nothing is ever overwritten or deleted.  The store's
folder is keyed by the rollup parameters, the number of shards and the input
(its location and what it held), so changing analysis thresholds reuses it while
new log files or a change of dates, dimensions, goal, buffer, batch size or
shards use a separate store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.config import RunSpec
from spendlens.session import path_exists, stable_key
from spendlens.sources.logs import rollup_schema

STORE_LAYOUT_VERSION = 2

_UNIT_SCHEMA = T.StructType(
    [
        T.StructField("batch_number", T.IntegerType(), False),
        T.StructField("shard", T.IntegerType(), False),
        T.StructField("attempt", T.StringType(), False),
    ]
)

# Builds rollup rows, with batch_number, for the given batches and shards.
UnitBuilder = Callable[[list[int], list[int]], DataFrame]


class RollupStore:
    def __init__(self, spark: SparkSession, root: str, spec: RunSpec, source: str):
        self.spark = spark
        self.spec = spec
        key = stable_key({**spec.rollup_key(), "shards": spec.campaign_shards, "source": source, "layout": STORE_LAYOUT_VERSION})
        self.path = f"{root}/rollup_store/{spec.goal_type.lower()}_{spec.dimension_name}_{key}"
        self.rows_path = f"{self.path}/rows"
        self.units_path = f"{self.path}/units"

    @property
    def schema(self) -> T.StructType:
        """Stored row schema: batch_number, shard, then the rollup columns."""
        base = rollup_schema(self.spec.segment_columns, self.spec.goal_type)
        return T.StructType([*_UNIT_SCHEMA.fields[:2], *base.fields])

    def _units(self) -> DataFrame:
        """One recorded attempt per unit (the smallest id if a unit was recorded twice)."""
        recorded = self.spark.read.schema(_UNIT_SCHEMA).parquet(self.units_path)
        return recorded.groupBy("batch_number", "shard").agg(F.min("attempt").alias("attempt"))

    def completed_units(self) -> set[tuple[int, int]]:
        """Recorded units; at most batches × shards small rows reach the driver."""
        if not path_exists(self.spark, self.units_path):
            return set()
        return {(r["batch_number"], r["shard"]) for r in self._units().collect()}

    def build(
        self, build_units: UnitBuilder, batches_per_job: int | None = None, only_batches: list[int] | None = None
    ) -> list[tuple[int, int]]:
        """Compute and record every unit not yet recorded; returns the units computed.

        Missing units are grouped by their set of missing shards, and each group
        is computed in one Spark job over up to ``batches_per_job`` batches
        (all of them by default), so the logs are scanned once per job rather
        than once per unit.  Smaller jobs give finer restart points.
        """
        done = self.completed_units()
        by_shards: dict[tuple[int, ...], list[int]] = {}
        for batch in range(self.spec.n_batches):
            if only_batches is not None and batch not in only_batches:
                continue
            missing = tuple(s for s in range(self.spec.campaign_shards) if (batch, s) not in done)
            if missing:
                by_shards.setdefault(missing, []).append(batch)
        computed: list[tuple[int, int]] = []
        for shards, batches in by_shards.items():
            step = batches_per_job or len(batches)
            for i in range(0, len(batches), step):
                computed += self._write_units(build_units, batches[i : i + step], list(shards))
        return computed

    def _write_units(self, build_units: UnitBuilder, batches: list[int], shards: list[int]) -> list[tuple[int, int]]:
        attempt = uuid.uuid4().hex
        rows = build_units(batches, shards).select(
            F.col("batch_number").cast("int").alias("batch_number"),
            (F.col("campaign_id") % F.lit(self.spec.campaign_shards)).cast("int").alias("shard"),
            *[c for c in self.schema.fieldNames() if c not in ("batch_number", "shard")],
        )
        rows.write.partitionBy("batch_number", "shard").parquet(f"{self.rows_path}/attempt={attempt}")
        units = [(b, s, attempt) for b in batches for s in shards]
        self.spark.createDataFrame(units, _UNIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.units_path)
        return [(b, s) for b in batches for s in shards]

    def read(self) -> DataFrame:
        """Rows of recorded units with batch_number and shard (empty with full schema when none).

        The unit list has at most batches × shards rows, a bound set by the
        run parameters, so it is broadcast.
        """
        if not path_exists(self.spark, self.rows_path) or not path_exists(self.spark, self.units_path):
            return self.spark.createDataFrame([], self.schema)
        file_schema = T.StructType([_UNIT_SCHEMA.fields[2], *self.schema.fields])
        stored = self.spark.read.schema(file_schema).parquet(self.rows_path)
        recorded = stored.join(F.broadcast(self._units()), ["attempt", "batch_number", "shard"], "left_semi")
        return recorded.select(*self.schema.fieldNames())
