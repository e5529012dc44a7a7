"""Which trained model run serves: an append-only log of promotions beside the saved runs.

Runs are saved undecided. Each decision is one more row of the log, written as a file of its own, so
jobs that decide at the same time lose nothing and the history stays. The latest decision on a run
is the one that counts; the champion follows from these, no file names it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from patronage.session import path_exists

DECISION_SCHEMA = "model_version string, decided_at timestamp_ntz, promoted boolean"


def record_decision(spark: SparkSession, registry_dir: str, version: str, promoted: bool, now: dt.datetime | None = None) -> None:
    """Promote the saved run ``version``, or take its promotion back."""
    if not path_exists(spark, f"{registry_dir}/runs") or spark.read.parquet(f"{registry_dir}/runs").where(F.col("model_version") == version).isEmpty():
        raise ValueError(f"no run {version} is saved in {registry_dir}")
    decision = spark.createDataFrame([(version, now or dt.datetime.now(), promoted)], DECISION_SCHEMA)
    decision.coalesce(1).write.mode("append").parquet(f"{registry_dir}/decisions")
