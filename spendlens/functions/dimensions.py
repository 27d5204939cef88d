"""Segment dimensions read from impression logs.

Each dimension is text taken from a plain column or from one of the attribute
maps.  A dimension with a default never drops a row; one without a default is
required, and impressions lacking it are left out of the rollup.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    """A text value of an impression; ``source`` is a column or, with ``is_expression``, any SQL expression over the log."""

    name: str
    source: str
    key: str | None = None
    default: str | None = None
    nullable: bool = False
    is_expression: bool = False

    def raw(self) -> Column:
        """The stored value as text, null when the map or key is missing."""
        if self.is_expression:
            return F.expr(self.source).cast("string")
        if self.key is None:
            return F.col(self.source).cast("string")
        return F.try_element_at(F.col(self.source), F.lit(self.key))

    def value(self) -> Column:
        col = self.raw()
        if self.default is not None:
            col = F.coalesce(col, F.lit(self.default))
        return col.alias(self.name)

    @property
    def required(self) -> bool:
        """Rows without this dimension are dropped from the rollup."""
        return self.default is None and not self.nullable


# The dimension catalogue: name, source column, map key (None for a plain
# column) and default.  These names, sources and keys follow the log schema.
DIMENSIONS: dict[str, Dimension] = {
    d.name: d
    for d in (
        Dimension("source_id", "source_id"),
        Dimension("zip", "bid_request_info", "zip"),
        Dimension("device_type", "bid_request_info", "device_type"),
        Dimension("network_type", "bid_request_info", "network_type"),
        Dimension("region_code", "bid_request_info", "region_code"),
        Dimension("wait", "impression_args", "w"),
        Dimension("instl", "impression_args", "instl"),
        Dimension("rewarded", "req_info", "rewarded"),
        Dimension("skippable", "req_info", "skippable", default="false"),
        Dimension("has_video", "bid_imp_info", "has_video"),
        Dimension("has_banner", "bid_imp_info", "has_banner"),
        Dimension("h", "impression_args", "h"),
        Dimension("is_native", "bid_imp_info", "is_native"),
        Dimension("tps", "bid_imp_info", "tps"),
        Dimension("ask_sup", "bid_imp_info", "ask_sup"),
        Dimension("pcta_sup", "bid_imp_info", "pcta_sup"),
    )
}

# Country is an optional prefix of every segment key and is never required.
COUNTRY = Dimension("country_code", "bid_request_info", "ctry2", nullable=True)


def parse_dimension_names(value: str | Iterable[str], own: tuple[Dimension, ...] = ()) -> tuple[str, ...]:
    """Names in a list or in a text separated by ``,`` or ``+``, lower-cased, each once and in order.

    A name must be in the catalogue or among the caller's ``own`` dimensions.
    """
    text = value if isinstance(value, str) else ",".join(map(str, value))
    names = tuple(dict.fromkeys(filter(None, map(str.strip, re.split("[,+]", text.lower())))))
    known = DIMENSIONS.keys() | {d.name for d in own}
    if not names or not known.issuperset(names):
        raise ValueError(f"dimensions must be one or more of {sorted(known)}, got {value!r}")
    return names


def segment_dimensions(dimensions: tuple[str, ...], include_country_code: bool, own: tuple[Dimension, ...] = ()) -> list[Dimension]:
    known = DIMENSIONS | {d.name: d for d in own}
    return ([COUNTRY] if include_country_code else []) + [known[name] for name in dimensions]


def all_dimension_values() -> list[Column]:
    """Every catalogue dimension as stored, in catalogue order (for projections)."""
    return [d.value() for d in DIMENSIONS.values()]
