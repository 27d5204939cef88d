"""Helpers for code that works on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], list], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch; it returns one list (or array) per column of ``schema``."""
    fields = _parse_datatype_string(schema)
    assert isinstance(fields, StructType)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = function(batch)
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, arrow.types)], schema=arrow
            )

    return df.mapInArrow(run, fields)


def byte_words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words of a text as UTF-8, split at spaces and the control characters 0x09 to 0x0D only.

    ``lower`` turns A-Z into a-z and leaves all other letters as they are.
    """
    data = text.encode("utf-8", "surrogatepass") if text else b""
    return (data.lower() if lower else data).split()
