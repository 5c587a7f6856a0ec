"""Row selection by cursor window, status and effective date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value)


def cursor_slice(df: DataFrame, cursor: str, lo=None, hi=None,
                 status_col: str | None = None, status: str | Sequence[str] | None = None) -> DataFrame:
    """Rows of the given status(es) whose cursor lies in ``lo``..``hi``, both ends included.

    A bound of ``None`` is open; a null cursor never qualifies. Written on bare
    columns so the filter reaches the Parquet scan.
    """
    cond = F.col(cursor).isNotNull()
    if lo is not None:
        cond = cond & (F.col(cursor) >= _ts(lo))
    if hi is not None:
        cond = cond & (F.col(cursor) <= _ts(hi))
    if status is not None:
        codes = [status] if isinstance(status, str) else list(status)
        cond = cond & F.col(status_col or "status_id").isin(codes)
    return df.filter(cond)


def unexpired(df: DataFrame, thru: str, as_of: dt.datetime | str | Column) -> DataFrame:
    """Rows whose end is null or strictly after ``as_of``; the start is not tested."""
    return df.filter(F.col(thru).isNull() | (F.col(thru) > _ts(as_of)))


def current_status_events(items: DataFrame, history: DataFrame,
                          keys: Sequence[str] = ("order_id", "order_item_seq_id"),
                          status: str = "status_id") -> DataFrame:
    """History rows whose status equals the item's present status.

    An inner join on the item key plus the status; every matching pair is
    kept, so repeated history rows give repeated results.
    """
    on = list(keys) + [status]
    return items.select(*on).join(history, on=on, how="inner")
