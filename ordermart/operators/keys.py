"""Stable string keys for fact rows.

A key is the SHA-256 of the row's grain values. Each value is encoded as
``<length>:<value>`` (or ``~`` for null) before joining, so no two different
grains encode alike. When several rows share a grain, the key gets an
ordinal within the grain, ordered by the encoding of the remaining columns,
so it depends only on the rows' values: not on file order, partitioning or
the run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def encode_values(columns: Sequence[str]) -> Column:
    """Unambiguous text encoding of several values, null-aware."""
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("~"))
                     .otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.concat_ws("|", *parts)


def grain_hash(columns: Sequence[str]) -> Column:
    return F.sha2(encode_values(columns), 256)


def fact_key(df: DataFrame, grain: Sequence[str], out: str = "fact_key",
             unique_grain: bool = False) -> DataFrame:
    """Add a stable key column ``out`` to every row.

    With ``unique_grain=True`` the caller guarantees one row per grain and the
    key is the grain hash alone, with no shuffle. Otherwise rows are grouped
    by grain (one shuffle on the grain); repeated grains get ``-<n>``, the
    ordinal ordered by two independent hashes of the remaining columns
    (64 + 32 bits), so identical copies are interchangeable and different
    rows of one grain get a fixed order. Count and ordinal share one window
    specification, so Spark computes both in a single sorted pass.
    """
    base = grain_hash(grain)
    if unique_grain:
        return df.withColumn(out, base)
    rest = [c for c in df.columns if c not in grain and c != out] or list(grain)
    ordered = Window.partitionBy(*grain).orderBy(F.xxhash64(*rest), F.hash(*rest))
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    with_n = (
        df.withColumn("_n", F.count(F.lit(1)).over(whole))
        .withColumn("_ord", F.row_number().over(ordered))
    )
    key = F.when(F.col("_n") == 1, base).otherwise(
        F.concat(base, F.lit("-"), F.col("_ord").cast("string")))
    return with_n.withColumn(out, key).drop("_n", "_ord")
