"""Attribution calendar: date batches and their conversion windows.

A run's dates split into consecutive batches of ``batch_days`` from the start
date, the last one clipped at the end date.  Batch ``b`` bids from
``bid_start`` to ``bid_end``; its conversions count from ``bid_start`` hour 00
to ``event_end = bid_end + buffer`` hour 23.  Hour keys compare as text.

The batch of a log row is computed arithmetically from its day, then checked
against the exact text window, so no join to the calendar is needed and the
cost per row does not grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.config import RunSpec

_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def calendar_frame(spark: SparkSession, spec: RunSpec) -> DataFrame:
    """One row per batch: batch_number, bid_start, bid_end, event_end (dates)."""
    rows = [(b, *spec.batch_bounds(b)) for b in range(spec.n_batches)]
    schema = T.StructType(
        [
            T.StructField("batch_number", T.IntegerType(), False),
            T.StructField("bid_start", T.DateType(), False),
            T.StructField("bid_end", T.DateType(), False),
            T.StructField("event_end", T.DateType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def _day_offset(dt: Column, spec: RunSpec) -> Column:
    """Days from the run start to the dt's day; null when dt has no valid day prefix."""
    prefix = F.substring(dt, 1, 10)
    day = F.when(prefix.rlike(_DAY_PATTERN), F.try_to_date(prefix, "yyyy-MM-dd"))
    return F.datediff(day, F.lit(spec.start_date))


def _window_text(batch: Column, spec: RunSpec, end_offset_days: int) -> tuple[Column, Column]:
    """Text bounds ``start-00`` and ``(end + offset)-23`` of a batch's window."""
    bid_start = F.date_add(F.lit(spec.start_date), batch * F.lit(spec.batch_days))
    bid_end = F.least(F.date_add(bid_start, F.lit(spec.batch_days - 1)), F.lit(spec.end_date))
    lo = F.concat(F.date_format(bid_start, "yyyy-MM-dd"), F.lit("-00"))
    hi = F.concat(F.date_format(F.date_add(bid_end, F.lit(end_offset_days)), "yyyy-MM-dd"), F.lit("-23"))
    return lo, hi


def bid_batch(dt: Column, spec: RunSpec) -> Column:
    """Batch whose bid days contain the row's day (null outside the run).

    A dt without a valid day is placed by text, like every other comparison of
    hour keys: in the last batch that starts at or before it.
    """
    offset = _day_offset(dt, spec)
    batch = F.floor(offset / F.lit(spec.batch_days)).cast("int")
    later_starts = [f"{spec.batch_bounds(b)[0].isoformat()}-00" for b in range(1, spec.n_batches)]
    by_text = sum(((dt >= start).cast("int") for start in later_starts), F.lit(0))
    return F.when((offset >= 0) & (offset < spec.n_days), batch).when(offset.isNull() & in_bid_window(dt, spec), by_text)


def in_bid_window(dt: Column, spec: RunSpec) -> Column:
    """Text test that dt lies from the run start hour 00 to the run end hour 23."""
    return dt.between(f"{spec.start_date.isoformat()}-00", f"{spec.end_date.isoformat()}-23")


def in_any_conversion_window(dt: Column, spec: RunSpec) -> Column:
    """Text test that dt lies in at least the span covered by all conversion windows."""
    return dt.between(f"{spec.start_date.isoformat()}-00", f"{spec.last_event_day.isoformat()}-23")


def with_bid_batch(df: DataFrame, spec: RunSpec, dt: str = "dt") -> DataFrame:
    """Keep rows whose dt lies in a batch's bid window; add ``batch_number``."""
    batch = bid_batch(F.col(dt), spec)
    lo, hi = _window_text(batch, spec, 0)
    return df.withColumn("batch_number", batch).where(F.col(dt).between(lo, hi))


def with_conversion_batches(df: DataFrame, spec: RunSpec, dt: str = "dt") -> DataFrame:
    """One row per (input row, batch whose conversion window holds its dt).

    A row may fall in several overlapping windows and then counts in each.
    Candidates come from the day arithmetic; a dt without a valid day prefix
    is checked against every batch, so the text semantics stay exact.
    """
    offset = _day_offset(F.col(dt), spec)
    n = spec.n_batches
    first = F.greatest(F.lit(0), F.floor((offset - F.lit(spec.attribution_buffer_days)) / F.lit(spec.batch_days)))
    last = F.least(F.lit(n - 1), F.floor(offset / F.lit(spec.batch_days)))
    candidates = (
        F.when(offset.isNull(), F.sequence(F.lit(0), F.lit(n - 1)))
        .when(first <= last, F.sequence(first.cast("int"), last.cast("int")))
        .otherwise(F.array().cast("array<int>"))
    )
    exploded = df.withColumn("batch_number", F.explode(candidates.cast("array<int>")))
    lo, hi = _window_text(F.col("batch_number"), spec, spec.attribution_buffer_days)
    return exploded.where(F.col(dt).between(lo, hi))
