"""Decoding of a campaign's JSON goal list into (event kind, weight) entries.

A goal list is a JSON array of objects such as
``[{"event_id": 3, "weight": 1.0}, {"event_id": "7", "weight": 0.5}]``.
Ids and weights may be numbers or quoted numbers; other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parse both fields as text so quoted and bare numbers decode alike.
GOAL_LIST_SCHEMA = "array<struct<event_id:string,weight:string>>"

PROBLEMS = (
    "repeated_event_id",
    "entry_without_id",
    "entry_without_weight",
    "no_entries",
    "unparseable",
)


def _whole_number(text: Column) -> Column:
    """The integer a text states, also as 3.0 or 3e0; null for anything else."""
    number = text.try_cast("double")
    return F.coalesce(text.try_cast("int"), F.when(number == F.floor(number), number.try_cast("int")))


def goal_list_columns(text_col: str = "goal_events") -> dict[str, Column]:
    """Columns describing one goal list: typed entries and problem flags.

    ``entries`` is ``array<struct<event_id:int, weight:double>>`` of the entries
    that carry an id (null when the text is unusable).
    """
    text = F.col(text_col)
    parsed = F.from_json(text, GOAL_LIST_SCHEMA)
    is_list = text.rlike(r"^[ \t\r\n]*\[")
    unparseable = (
        text.isNotNull()
        & (~F.coalesce(is_list, F.lit(False)) | parsed.isNull() | F.exists(parsed, lambda e: e.isNull()))
    )
    typed = F.transform(
        parsed,
        lambda e: F.struct(
            _whole_number(e["event_id"]).alias("event_id"),
            e["weight"].try_cast("double").alias("weight"),
        ),
    )
    usable = F.when(~unparseable, typed)
    with_id = F.filter(usable, lambda e: e["event_id"].isNotNull())
    ids = F.transform(with_id, lambda e: e["event_id"])
    return {
        "entries": with_id,
        "unparseable": unparseable,
        "no_entries": text.isNull() | (~unparseable & (F.size(usable) == 0)),
        "entry_without_id": F.coalesce(F.exists(usable, lambda e: e["event_id"].isNull()), F.lit(False)),
        "entry_without_weight": F.coalesce(F.exists(with_id, lambda e: e["weight"].isNull()), F.lit(False)),
        "repeated_event_id": F.coalesce(F.size(F.array_distinct(ids)) < F.size(ids), F.lit(False)),
    }
