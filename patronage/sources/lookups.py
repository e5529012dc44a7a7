"""Lookup tables (playbooks, rules, score maps) and size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Lookup tables are small by design, but their size is checked rather than assumed: beyond
    the bound the table is returned unhinted and Spark plans a shuffle join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def playbook_actions(playbook: DataFrame) -> DataFrame:
    """(clv_band, churn_risk) -> actions ordered by action_rank; copies of a row collapse.

    The row with both keys null carries the default actions.
    """
    dedup = playbook.select("clv_band", "churn_risk", "action_rank", "action").dropDuplicates(
        ["clv_band", "churn_risk", "action_rank"]
    )
    return dedup.groupBy("clv_band", "churn_risk").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("action_rank", "action"))), lambda s: s["action"]
        ).alias("recommendations")
    )
