"""Streaming conversion credit and impression staging.

Conversions may arrive weeks after their impressions and in any order, so no
row is dropped for being late.  Every micro-batch is summed per batch, campaign
and transaction with the same operators as a batch run, and its sums are added
to an :class:`ArrivalSums` table; the current credit is the total of what has
arrived.  No state is held between micro-batches.

Impressions are staged with an exactly-once Parquet file sink and rolled up
against the maintained credit.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlens.config import RunSpec
from spendlens.operators.attribution import impression_cost
from spendlens.operators.calendar import bid_batch, in_bid_window
from spendlens.operators.joins import broadcast_if_small
from spendlens.session import path_exists, path_is_folder


def read_table_stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A log table read as an unbounded stream.

    ``<folder>/<name>.parquet`` may be a folder that receives new files (each
    new file is new input) or a single file, streamed through a file-name
    filter on its folder.
    """
    path = f"{folder}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if path_is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


class ArrivalSums:
    """Sums per key over everything that has arrived, kept as one part for each micro-batch.

    A part is recorded after it is written.  A micro-batch that runs again
    after a failure holds the same rows, and only one of its parts is read, so
    nothing is lost or counted twice and nothing is overwritten.  Every
    ``compact_every`` micro-batches all parts so far are added up in a new one.
    """

    _RECORDED = "part string, first_epoch bigint, last_epoch bigint"

    def __init__(self, path: str, schema: T.StructType, keys: list[str], compact_every: int = 50):
        self.path = path
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every

    def add(self, sums: DataFrame, first_epoch: int, last_epoch: int) -> None:
        """Write and record the sums of the micro-batches from ``first_epoch`` to ``last_epoch``."""
        part = uuid.uuid4().hex
        sums.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/parts/{part}")
        record = sums.sparkSession.createDataFrame([(part, first_epoch, last_epoch)], self._RECORDED)
        record.coalesce(1).write.mode("append").parquet(f"{self.path}/recorded")

    def start(self, rows: DataFrame, summed: Callable[[DataFrame], DataFrame], checkpoint: str) -> StreamingQuery:
        """Add ``summed(rows)`` for every micro-batch of the available input."""
        return (
            rows.writeStream.foreachBatch(lambda batch, epoch: self.add(summed(batch), epoch, epoch))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def current_parts(self, spark: SparkSession) -> dict[tuple[int, int], str]:
        """The parts that together cover every micro-batch once, by first and last one (one small record each)."""
        if not path_exists(spark, f"{self.path}/recorded"):
            return {}
        records = spark.read.schema(self._RECORDED).parquet(f"{self.path}/recorded").collect()
        parts, after = {}, -1
        # The longest part from a micro-batch on comes first; repeated ones are passed over.
        for record in sorted(records, key=lambda r: (r.first_epoch, -r.last_epoch, r.part)):
            if record.first_epoch > after:
                parts[record.first_epoch, record.last_epoch] = record.part
                after = record.last_epoch
        return parts

    def total(self, spark: SparkSession) -> DataFrame:
        """The sums per key over all micro-batches (empty before any)."""
        parts = self.current_parts(spark)
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*[f"{self.path}/parts/{part}" for part in parts.values()])
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*sums)

    def compact(self, spark: SparkSession) -> bool:
        """Add all parts up in one when there are more than ``compact_every``."""
        parts = self.current_parts(spark)
        if len(parts) <= self.compact_every:
            return False
        self.add(self.total(spark), min(parts)[0], max(parts)[1])
        return True


def staged_impressions(impressions: DataFrame, campaign_ids: DataFrame, spec: RunSpec, dims) -> DataFrame:
    """Stateless projection of the run's impressions, batch or streaming, onto the rollup's inputs."""
    rows = impressions.where(in_bid_window(F.col("dt"), spec)).join(
        broadcast_if_small(campaign_ids.select("campaign_id")), "campaign_id", "left_semi"
    )
    return rows.select(
        "dt",
        bid_batch(F.col("dt"), spec).alias("batch_number"),
        F.substring("dt", 1, 10).alias("day"),
        *[d.value() for d in dims],
        "campaign_id",
        "app_id",
        "trans_id",
        "device_id",
        impression_cost().alias("cost"),
    )


def start_file_sink(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append rows exactly once to a Parquet table (the sink keeps its own commit log)."""
    return (
        rows.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
