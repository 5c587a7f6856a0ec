"""Latest-record selection per key.

Both operators shuffle once on the key and keep the per-key work inside a
window partition; keys here are single items or orders, so partitions stay
small even when the table is huge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first under ``order_by``.

    ``order_by`` must end in a unique tie-break so the pick is deterministic.
    Catalyst turns the ``row_number() == 1`` filter into a per-partition
    group limit, so only the winner of each key survives the sort.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_with_ties(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """All rows at the key's greatest time; rows with a null time never qualify."""
    w = Window.partitionBy(*keys)
    return (
        df.filter(F.col(time).isNotNull())
        .withColumn("_latest", F.max(time).over(w))
        .filter(F.col(time) == F.col("_latest"))
        .drop("_latest")
    )


def latest_by_aggregate(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` values (all ascending, non-null).

    Unlike a window, ``max_by`` is combined map-side before the shuffle, so a
    key that holds a large share of the rows costs one partial row per task
    rather than a single oversized window partition.
    """
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order_by)).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])
