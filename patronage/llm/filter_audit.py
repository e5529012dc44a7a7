"""Show how a set of document filters interact, whatever order they are applied in.

Which filters a document fails is one row of a mask matrix; the places of all filters in all
orders are the inverse permutations. Their min-plus product is the step at which each order
removes the document. As this depends on the failed filters alone, documents are first counted by
them, and every figure of every order is a weighted sum of these few counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FILTERS = 6  # the table of orders grows with the factorial


def removal_steps(fails: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The min-plus product of who fails which filter and where each order has it; inf if none fails.

    ``fails`` has a row for each kind of document, ``places`` a row for each filter.
    """
    costs = np.where(fails, 0.0, np.inf)
    return (costs[:, :, None] + places[None, :, :]).min(axis=1)


def order_effects(names: list[str]) -> pa.Table:
    """What each step of each order does to one document, by the filters that it fails.

    ``failed`` has bit i set if the document fails filter i. All other columns are 0 or 1, but
    shapley: the number of orders in which the step's filter is the one that removes the document.
    """
    count = len(names)
    orders = np.array(list(permutations(range(count))))
    places = np.argsort(orders, axis=1).T + 1
    failed = np.arange(1 << count)
    fails = (failed[:, None] >> np.arange(count) & 1).astype(bool)
    gone = removal_steps(fails, places)[:, :, None]
    steps = np.arange(1, count + 1)
    own_fails = fails[:, orders]  # (failed, order, step): whether the document fails the step's filter
    removers = np.stack([(gone[:, :, 0] == places[f]).sum(axis=1) * fails[:, f] for f in range(count)], axis=1)
    columns = {
        "failed": np.broadcast_to(failed[:, None, None], own_fails.shape),
        "kept": gone > steps,
        "removed": gone == steps,
        "redundant": own_fails & (gone < steps),
        "unique_fails": own_fails & (fails.sum(axis=1) == 1)[:, None, None],
        "shapley": removers[:, orders],
    }
    table = {name: np.ascontiguousarray(values).ravel().astype(np.int64) for name, values in columns.items()}
    named = ["".join(names[f] for f in order) for order in orders]
    table["filter_order"] = np.tile(np.repeat(named, count), len(failed))
    table["step"] = np.tile(steps.astype(np.int32), len(failed) * len(orders))
    return pa.table(table)


def audit_filters(rows: DataFrame, part: Column, filters: dict[str, Column], weights: dict[str, Column]) -> DataFrame:
    """Counts for each part, order of the filters and step, zeros included.

    ``filters`` says for each filter what fails it; null counts as passing. Returns part, filter_order
    (the names put together), step (from 1), kept (rows left after it), removed, redundant (failing
    the step's filter but removed before), unique_fails (failing no other filter), shapley (rows its
    filter removes, summed over all orders) and, for each weight, the sum over the rows removed.
    Rows are counted before they are moved, so a part of any size costs no task more than others.
    """
    if not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited")
    failed = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())), F.lit(0))
    counted = rows.groupBy(part.alias("part"), failed.cast("long").alias("failed")).agg(
        F.count("*").alias("n"), *(F.sum(weight).alias(f"weight {name}") for name, weight in weights.items())
    )
    effects = rows.sparkSession.createDataFrame(order_effects(list(filters)))  # at most 276,480 rows
    sums = [F.sum(F.col("n") * F.col(name)).alias(name) for name in ("kept", "removed", "redundant", "unique_fails", "shapley")]
    lost = [F.sum(F.coalesce(F.col(f"weight {name}"), F.lit(0)) * F.col("removed")).alias(name) for name in weights]
    return counted.join(F.broadcast(effects), "failed").groupBy("part", "filter_order", "step").agg(*sums, *lost)


def text_failures(text: Column) -> dict[str, Column]:
    """Quality filters on a single text, by what fails them.

    A: fewer than 50 words; B: under 65 % of the words are distinct; C: over 5 % of the characters
    are A-Z; D: a character of ``#$%&*|``. Words are parted by ASCII white space and case counts.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeats_earlier(rows: DataFrame) -> DataFrame:
    """``rows`` (a written table) with ``repeats``: whether a smaller doc_id has the same ``digest``.

    Rows without a doc_id are compared with none. The rows that stand first are joined by digest and
    doc_id together, so a digest shared by very many rows is spread over all tasks.
    """
    first = rows.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeats = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return rows.join(first, ["doc_id", "digest"], "left").withColumn("repeats", repeats).drop("is_first")
