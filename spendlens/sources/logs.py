"""Declared schemas and readers for the ad-delivery logs and stored rollups.

Every table is read with an explicit schema, so no inference pass runs and
Parquet column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_MAP = T.MapType(T.StringType(), T.StringType())

CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("application_id", T.LongType()),
        T.StructField("goal_type", T.StringType()),
        T.StructField("goal_events", T.StringType()),
    ]
)

IMPRESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("impression_price", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("bid_request_info", _TEXT_MAP),
        T.StructField("impression_args", _TEXT_MAP),
        T.StructField("req_info", _TEXT_MAP),
        T.StructField("bid_imp_info", _TEXT_MAP),
    ]
)

APP_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("event_id", T.IntegerType()),
    ]
)

INSTALLS_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("campaign_id", T.LongType()),
        T.StructField("trans_id", T.StringType()),
        T.StructField("install_created", T.TimestampType()),
    ]
)

SCHEMAS = {
    "campaigns": CAMPAIGNS_SCHEMA,
    "impressions": IMPRESSIONS_SCHEMA,
    "app_events": APP_EVENTS_SCHEMA,
    "installs": INSTALLS_SCHEMA,
}


def rollup_schema(segment_columns: list[str], goal_type: str = "CPA", with_batch: bool = False) -> T.StructType:
    """Schema of a daily rollup: day, segment key as text, ids and measures."""
    fields = [T.StructField("batch_number", T.IntegerType())] if with_batch else []
    fields.append(T.StructField("day", T.StringType()))
    fields += [T.StructField(c, T.StringType()) for c in segment_columns]
    fields += [
        T.StructField("campaign_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("goal_events", T.DoubleType())
        if goal_type == "CPA"
        else T.StructField("total_installs", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("imp_devices", T.LongType()),
    ]
    return T.StructType(fields)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one log table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


@dataclass(frozen=True)
class LogTables:
    """The raw log tables, from one folder, from named warehouse tables or as any DataFrames with their columns."""

    campaigns: DataFrame
    impressions: DataFrame
    app_events: DataFrame
    installs: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "LogTables":
        return cls(**{name: read_table(spark, folder, name) for name in SCHEMAS})

    @classmethod
    def from_names(cls, spark: SparkSession, names: dict[str, str]) -> "LogTables":
        """Read warehouse tables by name, one for each of campaigns, impressions, app_events and installs."""
        return cls(**{table: spark.table(names[table]) for table in SCHEMAS})

    def until(self, hour: str) -> "LogTables":
        """The same tables as they were when logs had arrived up to an hour key."""
        arrived = {name: getattr(self, name).where(F.col("dt") <= hour) for name in SCHEMAS if name != "campaigns"}
        return replace(self, **arrived)
