"""Running totals per key that stay balanced when one key holds most of the rows.

A window partitioned by the key alone puts all of a hot key's rows into one
task. Instead each key's rows are cut into spans of time, an hour by default.
The totals of the spans (a map-side combined aggregate) give each span its
opening balance, and the ordered sum runs within (key, span) only. However
far back a single old row lies, the spans of the others stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, key: str, time: str, tiebreak: Sequence[str], value: Column, out: str,
                include_current: bool = True, span: str = "hour") -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this one, ordered by ``time`` then ``tiebreak``.

    ``time`` must be a non-null timestamp, ``span`` a unit of ``date_trunc``.
    With ``include_current=False`` the sum stops just before the row. Rows
    equal in time and tie-break columns are summed in an arbitrary but single
    order, as with any row frame.
    """
    rows = df.withColumn("_v", value).withColumn("_span", F.date_trunc(span, time))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    opening = rows.groupBy(key, "_span").agg(F.sum("_v").alias("_total")).select(
        key, "_span", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_opening"))
    end = Window.currentRow if include_current else -1
    within = Window.partitionBy(key, "_span").orderBy(time, *tiebreak).rowsBetween(Window.unboundedPreceding, end)
    summed = rows.join(opening, on=[key, "_span"], how="inner") \
        .withColumn(out, F.col("_opening") + F.coalesce(F.sum("_v").over(within), F.lit(0)))
    return summed.drop("_v", "_span", "_opening")
