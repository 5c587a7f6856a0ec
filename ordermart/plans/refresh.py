"""Incremental refresh of facts by cursor window, with a saved high-water mark.

The window only finds *changed units* (orders): every order with a row that
arrived inside the window. Each changed order is rebuilt from its whole
history and all of its fact rows are replaced, so overlapping windows, a
window run twice, or a stop between the write and the saving of the mark
all leave the same table. The arrival cursor is the time a row was written
(``last_updated_stamp``), not its business time, so rows written late are
still picked up; a look-back interval re-reads the end of the previous
window in case writes were committed out of order. The mark is saved only
after the table has been written. Only the parts of the table that hold a
changed order are written anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.plans.adjustments import order_adjustment_fact
from ordermart.plans.fulfillment import fact_sources, fulfillment_fact
from ordermart.schemas import ORDER_ADJUSTMENT_FACT, ORDER_ITEM_FULFILLMENT_FACT
from ordermart.session import ensure_utc, run_folder
from ordermart.sources.keyed import KeyedTable
from ordermart.sources.tables import Sources

MARK_SCHEMA = "mark timestamp, saved_at timestamp"
DEFAULT_LOOKBACK = dt.timedelta(days=7)


class RefreshedFact:
    """A fact kept by order, with the high-water mark of its refresh beside it."""

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str, parts: int = 64):
        self.spark, self.marks = spark, f"{root}/{name}_marks"
        self.table = KeyedTable(spark, f"{root}/{name}", schema, ["order_id"], parts)

    def saved_mark(self) -> dt.datetime | None:
        try:
            return self.spark.read.schema(MARK_SCHEMA).parquet(self.marks).agg(F.max("mark")).first()[0]
        except AnalysisException:
            return None

    def save_mark(self, mark: dt.datetime) -> None:
        self.spark.range(1).select(F.lit(mark).cast("timestamp").alias("mark"), F.current_timestamp().alias("saved_at")) \
            .write.mode("append").parquet(self.marks)


def changed_orders(arrivals: list[tuple[DataFrame, str]], lo: dt.datetime | None, hi: dt.datetime) -> DataFrame:
    """Orders with a row whose arrival cursor lies in (lo, hi]."""
    parts = []
    for df, cursor in arrivals:
        cond = F.col(cursor) <= F.lit(hi)
        if lo is not None:
            cond = cond & (F.col(cursor) > F.lit(lo))
        parts.append(df.filter(cond).select("order_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("order_id").isNotNull()).distinct()


def refresh_by_order(fact: RefreshedFact, hi: dt.datetime, arrivals: list[tuple[DataFrame, str]],
                     rebuild: Callable[[DataFrame], DataFrame], lookback: dt.timedelta = DEFAULT_LOOKBACK,
                     save: bool = True) -> None:
    """Bring ``fact`` up to date through ``hi``. ``rebuild(changed)`` returns the full fact rows of the given orders."""
    mark = fact.saved_mark()
    changed = changed_orders(arrivals, None if mark is None else mark - lookback, hi).persist()
    fact.table.replace_units(changed, rebuild(changed))
    changed.unpersist()
    if save:
        fact.save_mark(hi)


def adjustment_arrivals(order_status: DataFrame, order_adjustment: DataFrame) -> list[tuple[DataFrame, str]]:
    return [(order_status, "last_updated_stamp"), (order_adjustment, "created_date")]


def rebuild_adjustments(order_status: DataFrame, order_adjustment: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def rebuild(changed: DataFrame) -> DataFrame:
        return order_adjustment_fact(order_status.join(changed, "order_id", "left_semi"),
                                     order_adjustment.join(changed, "order_id", "left_semi"))
    return rebuild


def adjustment_fact(spark: SparkSession, root: str) -> RefreshedFact:
    return RefreshedFact(spark, root, "order_adjustment_fact", ORDER_ADJUSTMENT_FACT)


def refresh_order_adjustment_fact(fact: RefreshedFact, order_status: DataFrame, order_adjustment: DataFrame,
                                  hi: dt.datetime, **kw) -> None:
    refresh_by_order(fact, hi, adjustment_arrivals(order_status, order_adjustment),
                     rebuild_adjustments(order_status, order_adjustment), **kw)


def fulfillment_arrivals(tables: dict[str, DataFrame]) -> list[tuple[DataFrame, str]]:
    return [(tables["order_status"], "last_updated_stamp"), (tables["order_adjustment"], "created_date"),
            (tables["order_facility_change"], "change_datetime"),
            (tables["order_item_ship_group"], "last_updated_stamp")]


def refresh_fulfillment_fact(fact: RefreshedFact, tables: dict[str, DataFrame], hi: dt.datetime, **kw) -> None:
    """Refresh the fulfillment fact: orders whose status history, adjustments or
    routing changed are rebuilt from full history (completed and cancelled rows)."""
    arrivals = fulfillment_arrivals(tables)

    def rebuild(changed: DataFrame) -> DataFrame:
        scoped = {name: (df.join(changed, "order_id", "left_semi") if "order_id" in df.columns else df)
                  for name, df in tables.items()}
        return fulfillment_fact(scoped)
    refresh_by_order(fact, hi, arrivals, rebuild, **kw)


def yearly_marks(arrivals: list[tuple[DataFrame, str]]) -> list[dt.datetime]:
    """Window ends at each New Year inside the arrival range, then the last arrival."""
    lo = hi = None
    for df, cursor in arrivals:
        a, b = df.agg(F.min(cursor), F.max(cursor)).first()
        lo = a if lo is None or (a is not None and a < lo) else lo
        hi = b if hi is None or (b is not None and b > hi) else hi
    if hi is None:
        return []
    return [dt.datetime(y, 1, 1) for y in range(lo.year + 1, hi.year + 1)] + [hi]


# Jobs over a folder of source tables: run the refresh window by window, as a
# scheduler would, including one window run twice and one stop between the
# write and the saving of the mark, then return the stored fact.

def refresh_order_adjustment_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    status, adjustments = src.order_status, src.order_adjustment
    fact = adjustment_fact(spark, run_folder(spark, "refresh"))
    ends = yearly_marks(adjustment_arrivals(status, adjustments))
    for i, hi in enumerate(ends):
        refresh_order_adjustment_fact(fact, status, adjustments, hi, save=(i != 0))
        if i == 1:
            refresh_order_adjustment_fact(fact, status, adjustments, hi)
    return fact.table.read()


def refresh_fulfillment_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    tables = fact_sources(Sources(spark, folder, colocate_orders=True))
    fact = RefreshedFact(spark, run_folder(spark, "refresh"), "order_item_fulfillment_fact", ORDER_ITEM_FULFILLMENT_FACT)
    ends = yearly_marks(fulfillment_arrivals(tables))
    for hi in ends:
        refresh_fulfillment_fact(fact, tables, hi)
    return fact.table.read()
