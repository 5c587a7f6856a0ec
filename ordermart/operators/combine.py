"""Combining extracts: enrichment joins, branch unions and keyed upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.latest import latest_row


def enrich(base: DataFrame, enrichment: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of two extracts that share columns; the base's columns win.

    Shared non-key columns are dropped from the enrichment first. Null keys
    never match, as in SQL.
    """
    keep = [c for c in enrichment.columns if c in keys or c not in base.columns]
    return base.join(enrichment.select(*keep), on=list(keys), how="left")


def union_branches(*dfs: DataFrame) -> DataFrame:
    """Stack branches by column name; columns a branch lacks become null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def latest_per_key(updates: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Reduce updates to one row per key, first under ``order_by``."""
    return latest_row(updates, keys, order_by)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows that share a key with an update, insert the rest.

    Keys match null-safely, so a null key part is a value like any other.
    ``updates`` must already hold one row per key. Running it twice with the
    same updates gives the same table as once.
    """
    updates = updates.select(*target.columns)
    incoming = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys])
    same_key = [target[k].eqNullSafe(incoming[f"_u_{k}"]) for k in keys]
    kept = target.join(incoming, on=same_key, how="left_anti")
    return kept.unionByName(updates)


def null_safe_keys(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    """Join condition on ``keys`` where null equals null (``<=>``)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond if cond is not None else F.lit(True)


def one_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One value per key where the source allows several: the smallest, so the pick is repeatable."""
    return df.groupBy(*keys).agg(F.min(value).alias(value))


def unique_lookup(df: DataFrame, other: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Left-join the single ``value`` of ``other`` per key; null when none, an error when several.

    ``other`` is reduced to one row per key first (count and smallest value),
    so the join never repeats rows of ``df``.
    """
    per_key = other.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(value).alias("_v"))
    checked = per_key.select(*keys, F.when(F.col("_n") > 1, F.raise_error(
        F.concat(F.lit(f"several {value} for one key: "), F.col("_v")))).otherwise(F.col("_v")).alias(out))
    return df.join(checked, on=list(keys), how="left")
