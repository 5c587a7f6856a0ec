"""Conditional aggregation: typed amounts, status milestones, presence tests.

Every operator is one ``groupBy().agg()`` whose aggregates are all built from
``when`` expressions, so Spark computes them in a single hash aggregate with
a map-side partial step: hot keys are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_types(rows: DataFrame, keys: Sequence[str], sums: Mapping[str, Iterable[str]],
                 type_col: str, amount: str) -> DataFrame:
    """One sum per output column over the rows whose type is in its set.

    Null amounts are skipped, and a sum with no non-null amount is null, not 0.
    """
    aggs = [
        F.sum(F.when(F.col(type_col).isin(list(types)), F.col(amount))).alias(name)
        for name, types in sums.items()
    ]
    return rows.groupBy(*keys).agg(*aggs)


def pivot_amounts(rows: DataFrame, keys: Sequence[str], types: Sequence[str],
                  type_col: str = "order_adjustment_type_id", amount: str = "amount") -> DataFrame:
    """One summed column per type, named after the type in lower case.

    Written as conditional sums rather than ``pivot`` so the list of types is
    fixed by the caller and no extra pass over the data discovers it.
    """
    return sum_by_types(rows, keys, {t.lower(): [t] for t in types}, type_col, amount)


def status_milestones(history: DataFrame, keys: Sequence[str], milestones: Mapping[str, str],
                      status: str = "status_id", time: str = "status_datetime") -> DataFrame:
    """Latest time of each named status per key; null when the key has none."""
    aggs = [
        F.max(F.when(F.col(status) == F.lit(code), F.col(time))).alias(name)
        for name, code in milestones.items()
    ]
    return history.groupBy(*keys).agg(*aggs)


def any_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with at least one non-null value among ``columns``."""
    return df.dropna(how="all", subset=list(columns))


def list_total(entries: Column | str, amount: Callable[[Column], Column]) -> Column:
    """The sum of an amount over a list within its row; nulls and missing lists count as 0."""
    kind = "decimal(38,6)"
    zero = F.lit(0).cast(kind)
    return F.coalesce(F.aggregate(
        entries, zero, lambda total, entry: (total + F.coalesce(amount(entry).cast(kind), zero)).cast(kind)), zero)
