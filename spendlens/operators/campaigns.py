"""Campaign selection and goal-list decoding.

Campaigns are selected by exact goal type ('cpa' is not 'CPA') and optionally
by shard (``id mod shards = index``).  CPA campaigns whose goal list names an
event kind twice are quarantined: they are left out of every CPA run rather
than double-counting conversions or failing the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.goals import PROBLEMS, goal_list_columns


Shard = int | Sequence[int] | None


def _of_goal(campaigns: DataFrame, goal_type: str, shards: int | None, shard: Shard) -> DataFrame:
    """Campaign rows of one goal type, restricted to one or more shards when given."""
    out = campaigns.where(F.col("goal_type") == F.lit(goal_type))
    if shards is not None and shard is not None:
        wanted = [shard] if isinstance(shard, int) else list(shard)
        out = out.where((F.col("id") % F.lit(shards)).isin(wanted))
    return out


def campaign_scan(campaigns: DataFrame, goal_type: str, shards: int | None = None, shard: Shard = None) -> DataFrame:
    """campaign_id, application_id of one goal type (and one shard when given)."""
    return _of_goal(campaigns, goal_type, shards, shard).select(F.col("id").alias("campaign_id"), "application_id")


def _decoded(campaigns: DataFrame) -> DataFrame:
    cols = goal_list_columns("goal_events")
    return campaigns.select(F.col("id").alias("campaign_id"), *[c.alias(n) for n, c in cols.items()])


def goal_list_problems(campaigns: DataFrame, goal_type: str = "CPA") -> DataFrame:
    """One row per (campaign_id, problem) found in the goal lists of a goal type."""
    decoded = _decoded(campaigns.where(F.col("goal_type") == F.lit(goal_type)))
    flags = F.array(*[F.when(F.col(p), F.lit(p)) for p in PROBLEMS])
    return decoded.select("campaign_id", F.explode(F.array_compact(flags)).alias("problem"))


def valid_campaigns(campaigns: DataFrame, goal_type: str, shards: int | None = None, shard: Shard = None) -> DataFrame:
    """campaign_id of campaigns that take part in a run of ``goal_type``.

    CPI campaigns ignore their goal lists; CPA campaigns with a repeated event
    id are quarantined.
    """
    scanned = _of_goal(campaigns, goal_type, shards, shard)
    if goal_type == "CPA":
        scanned = scanned.where(~goal_list_columns("goal_events")["repeated_event_id"])
    return scanned.select(F.col("id").alias("campaign_id"))


def goal_weights(campaigns: DataFrame, shards: int | None = None, shard: Shard = None) -> DataFrame:
    """campaign_id, event_id, weight for every entry with an id of valid CPA campaigns.

    The weight is null when missing; such an event kind is not a goal.
    """
    decoded = _decoded(_of_goal(campaigns, "CPA", shards, shard)).where(~F.col("repeated_event_id"))
    return decoded.select("campaign_id", F.inline("entries")).select(
        "campaign_id", F.col("event_id").cast("int").alias("event_id"), F.col("weight").cast("double").alias("weight")
    )
