"""Result sinks: tables as Parquet or CSV with a header, and run provenance as JSON.

CSV is written so that it reads back without loss under the table's own
schema: doubles in round-trip form, infinities and NaN spelled out, and empty
text ("") kept apart from null, which is written as backslash-N (a text that
looks the same is written with one more backslash).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.config import RunSpec
from spendlens.session import shared_folder

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "nullValue": "\\N",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "dateFormat": "yyyy-MM-dd",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text_columns(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to every text column."""
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[change(F.col(f"`{c}`")).alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])


def mark_null_text(df: DataFrame) -> DataFrame:
    """Text that looks like the null mark gets one more backslash, however many it has."""
    return _text_columns(df, lambda c: F.when(c.rlike(r"^\\+N$"), F.concat(F.lit("\\"), c)).otherwise(c))


def unmark_null_text(df: DataFrame) -> DataFrame:
    return _text_columns(df, lambda c: F.when(c.rlike(r"^\\\\+N$"), F.substring(c, 2, 2**31 - 1)).otherwise(c))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write one result table into a new folder (an existing folder is an error)."""
    if fmt == "csv":
        mark_null_text(df).write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    else:
        df.write.mode("errorifexists").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    if fmt == "csv":
        return unmark_null_text(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path))
    return spark.read.schema(schema).parquet(path)


def round_trip_report(spark: SparkSession, name: str, original: DataFrame, path: str, fmt: str) -> DataFrame:
    """One row comparing a written table with what reads back, as multisets of rows.

    Both sides are tagged, unioned and grouped on every column (nulls and NaN
    compare equal), so the comparison is one distributed aggregation.
    """
    back = read_table(spark, path, original.schema, fmt)
    cols = original.columns
    both = original.select(*cols, F.lit(1).alias("_w"), F.lit(0).alias("_r")).unionByName(
        back.select(*cols, F.lit(0).alias("_w"), F.lit(1).alias("_r"))
    )
    per_row = both.groupBy(*cols).agg(F.sum("_w").alias("_w"), F.sum("_r").alias("_r"))
    return per_row.agg(
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("rows_written"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("rows_read"),
        (F.count_if(F.col("_w") != F.col("_r")) == 0).alias("lossless"),
    ).select(
        F.lit(name).alias("table"), F.lit(fmt).alias("format"), F.lit(path).alias("path"), "rows_written", "rows_read", "lossless"
    )


PROVENANCE_SCHEMA = T.StructType(
    [
        T.StructField("dimension_names", T.ArrayType(T.StringType())),
        T.StructField("goal_type", T.StringType()),
        T.StructField("include_country_code", T.BooleanType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("attribution_buffer_days", T.IntegerType()),
        T.StructField("batch_days", T.IntegerType()),
        T.StructField("campaign_shards", T.IntegerType()),
        T.StructField("thresholds", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def provenance_frame(spark: SparkSession, spec: RunSpec) -> DataFrame:
    """The run parameters as one row."""
    row = (
        list(spec.dimensions),
        spec.goal_type,
        spec.include_country_code,
        spec.start_date,
        spec.end_date,
        spec.attribution_buffer_days,
        spec.batch_days,
        spec.campaign_shards,
        spec.thresholds.as_map(),
    )
    return spark.createDataFrame([row], PROVENANCE_SCHEMA)


def write_provenance(spark: SparkSession, spec: RunSpec, path: str) -> None:
    provenance_frame(spark, spec).coalesce(1).write.mode("errorifexists").json(path)


def read_provenance(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PROVENANCE_SCHEMA).json(path).select(
        *[F.col(f.name) for f in PROVENANCE_SCHEMA.fields]
    )


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs under the cluster's shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    return f"{shared_folder(spark)}/spendlens_runs/{name}/{stamp}_{uuid.uuid4().hex[:8]}"


def write_and_reload(spark: SparkSession, df: DataFrame, job: str, table: str, order: list | None = None) -> DataFrame:
    """Write a job's result table into a fresh folder and return the stored rows.

    Returning the stored copy means later use reads the written table instead
    of recomputing the job; ``order`` restores a ranking after reading.
    """
    path = f"{new_output_folder(spark, job)}/{table}"
    write_table(df, path)
    stored = spark.read.parquet(path)
    return stored.orderBy(*order) if order else stored
