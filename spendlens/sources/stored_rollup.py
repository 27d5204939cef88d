"""Stored daily rollups: reload requested batches and find keys stored twice.

A stored rollup keeps its dimension values as text exactly as written, so
'NA', leading spaces and leading zeros survive the round trip.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.sources.export import read_table
from spendlens.sources.logs import rollup_schema

ROLLUP_KEY_COLUMNS = ["country_code", "source_id", "instl"]


class MissingBatchError(LookupError):
    """A requested rollup batch has no stored rows."""


def read_stored_rollup(
    spark: SparkSession,
    path: str,
    segment_columns: list[str] = ROLLUP_KEY_COLUMNS,
    goal_type: str = "CPA",
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stored rollup with its dimensions as text (Parquet, or CSV with a header).

    The schema is declared, so CSV values such as 'NA', '007' or ' us ' stay
    text exactly as written instead of being inferred as null or numbers.
    """
    schema = rollup_schema(segment_columns, goal_type, with_batch=True)
    return read_table(spark, path, schema, fmt)


def reload_batches(stored: DataFrame, batches: Iterable[int]) -> DataFrame:
    """Union of the requested stored batches, repeated rows kept.

    Raises :class:`MissingBatchError` when a requested batch has no stored row.
    Only one small aggregate (one row per requested batch) reaches the driver.
    """
    wanted = sorted(set(int(b) for b in batches))
    selected = stored.where(F.col("batch_number").isin(wanted))
    present = {r["batch_number"] for r in selected.groupBy("batch_number").count().collect()}
    missing = [b for b in wanted if b not in present]
    if missing:
        raise MissingBatchError(f"stored rollup has no rows for batches {missing}")
    return selected


def duplicate_keys(stored: DataFrame, key_columns: list[str]) -> DataFrame:
    """Group keys stored more than once, and whether all their copies are identical.

    Keys compare exactly as stored, nulls equal to each other.  ``identical``
    is true when every column of every copy agrees (nulls equal).
    """
    all_columns = stored.columns
    variants = stored.groupBy(*all_columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        variants.groupBy(*key_columns)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("n_rows") > 1)
        .select(*key_columns, "n_rows", (F.col("_variants") == 1).alias("identical"))
    )
