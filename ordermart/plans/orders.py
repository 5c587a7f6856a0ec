"""Order-level reports: cycle times, cancellation rates, status funnel, open-item aging,
top products and approximate dashboard counts.

Channel codes are grouped exactly as they arrive: ``web_sales_channel`` and
``WEB_SALES_CHANNEL`` are different groups, and a null channel is a group of
its own. Months and days are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.functions.dates import date_key, hours_between, month_text
from ordermart.plans.fulfillment import ITEM_KEYS, item_status_milestones
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources

SALES_ORDER = "SALES_ORDER"
MICROS_PER_DAY = 86_400_000_000

# Fixed instant of the open-item aging report.
MID_2025 = dt.datetime(2025, 6, 30)

# Order-level statuses counted per day by the funnel, and their output columns.
FUNNEL = {"created": "ORDER_CREATED", "approved": "ORDER_APPROVED",
          "completed": "ORDER_COMPLETED", "cancelled": "ORDER_CANCELLED"}


def sales_orders(order_header: DataFrame) -> DataFrame:
    return order_header.filter(F.col("order_type_id") == SALES_ORDER)


def order_cycle_time_by_channel(order_header: DataFrame, order_status: DataFrame) -> DataFrame:
    """Completed sales orders per channel and entry month, with mean and longest hours to completion."""
    orders = sales_orders(order_header).filter(F.col("status_id") == "ORDER_COMPLETED") \
        .select("order_id", "sales_channel_enum_id", "entry_date")
    completed = order_status.filter(F.col("order_item_seq_id").isNull()
                                    & (F.col("status_id") == "ORDER_COMPLETED")
                                    & F.col("status_datetime").isNotNull()) \
        .groupBy("order_id").agg(F.max("status_datetime").alias("completed_at"))
    rows = orders.join(completed, on="order_id", how="inner") \
        .withColumn("_hours", hours_between("completed_at", "entry_date"))
    return rows.groupBy("sales_channel_enum_id", month_text("entry_date").alias("entry_month")).agg(
        F.count(F.lit(1)).alias("orders_completed"),
        F.avg("_hours").alias("avg_hours"),
        F.max("_hours").alias("max_hours"),
    )


def cancellation_rate_by_facility_month(order_header: DataFrame, order_item: DataFrame,
                                        order_item_ship_group: DataFrame) -> DataFrame:
    """Share of sales items now cancelled, per fulfilling facility and order entry month."""
    items = order_item.select(*ITEM_KEYS, "ship_group_seq_id", "status_id").dropDuplicates(ITEM_KEYS)
    groups = order_item_ship_group.select("order_id", "ship_group_seq_id", "facility_id") \
        .dropDuplicates(["order_id", "ship_group_seq_id"])
    rows = items.join(sales_orders(order_header).select("order_id", "entry_date"), on="order_id") \
        .join(groups, on=["order_id", "ship_group_seq_id"], how="inner")
    out = rows.groupBy("facility_id", month_text("entry_date").alias("entry_month")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("status_id") == "ITEM_CANCELLED", 1)).alias("cancelled_items"),
    )
    return out.withColumn("cancel_rate", F.col("cancelled_items") / F.col("items"))


def order_status_funnel_daily(order_status: DataFrame) -> DataFrame:
    """Per UTC day, distinct orders created, approved, completed and cancelled.

    Order-level rows are reduced to distinct (day, status, order) first, so
    each count is a plain conditional count with no distinct aggregate.
    """
    rows = order_status.filter(F.col("order_item_seq_id").isNull() & F.col("status_datetime").isNotNull()) \
        .select(date_key("status_datetime").alias("day"), "status_id", "order_id").distinct()
    return rows.groupBy("day").agg(*[
        F.count(F.when(F.col("status_id") == code, F.col("order_id"))).alias(name)
        for name, code in FUNNEL.items()])


def open_items_aging(order_header: DataFrame, order_item: DataFrame, order_status: DataFrame,
                     order_item_ship_group: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sales items still open at ``as_of``, counted by age bucket and fulfilling facility."""
    at = F.lit(as_of).cast("timestamp")
    known = order_status.filter(F.col("order_item_seq_id").isNotNull() & F.col("status_datetime").isNotNull()
                                & (F.col("status_datetime") <= at))
    state = known.groupBy(*ITEM_KEYS).agg(
        F.min(F.when(F.col("status_id") == "ITEM_CREATED", F.col("status_datetime"))).alias("created"),
        F.count(F.when(F.col("status_id").isin("ITEM_COMPLETED", "ITEM_CANCELLED"), 1)).alias("_closed"),
    ).filter(F.col("created").isNotNull() & (F.col("_closed") == 0))
    items = order_item.select(*ITEM_KEYS, "ship_group_seq_id").dropDuplicates(ITEM_KEYS) \
        .join(sales_orders(order_header).select("order_id"), on="order_id")
    groups = order_item_ship_group.select("order_id", "ship_group_seq_id", "facility_id") \
        .dropDuplicates(["order_id", "ship_group_seq_id"])
    rows = items.join(state, on=ITEM_KEYS, how="inner") \
        .join(groups, on=["order_id", "ship_group_seq_id"], how="left")
    age = F.floor((F.unix_micros(at) - F.unix_micros("created")) / F.lit(MICROS_PER_DAY))
    bucket = F.when(age <= 1, "0-1").when(age <= 7, "2-7").when(age <= 30, "8-30").otherwise("31+")
    return rows.groupBy("facility_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("open_items"))


def top_products_by_completed_units(order_item: DataFrame, k: int = 20) -> DataFrame:
    """Products with the most completed units, rank 1..k, ties at the cut kept.

    Per-product sums are a distributed aggregate. The k-th largest sum is
    found with a top-k (each task keeps only its own k best), then every
    product at or above it is kept and ranked; only that short list is ever
    ordered as a whole.
    """
    units = order_item.filter(F.col("status_id") == "ITEM_COMPLETED") \
        .groupBy("product_id").agg(F.sum("quantity").cast("decimal(38,6)").alias("units")) \
        .filter(F.col("units").isNotNull())
    best = units.orderBy(F.col("units").desc()).limit(k).agg(F.min("units").alias("cut")).first()
    cut = best["cut"] if best is not None else None
    if cut is None:
        return units.limit(0).withColumn("rank", F.lit(0).cast("bigint"))
    top = units.filter(F.col("units") >= F.lit(cut))
    return top.withColumn("rank", F.rank().over(Window.orderBy(F.col("units").desc())).cast("bigint"))


def approx_distinct_orders_by_facility_day(order_header: DataFrame, order_item_ship_group: DataFrame,
                                           exact_below: int = 200, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct orders per fulfilling facility and entry day.

    A HyperLogLog sketch per group is merged map-side, so no order id is
    shuffled for the estimate. Groups whose estimate is small are then
    counted exactly from their own rows only (at most ``exact_below`` distinct
    orders each), where a relative error would be a visible miscount.
    """
    pairs = order_item_ship_group.select("order_id", "facility_id") \
        .join(order_header.select("order_id", date_key("entry_date").alias("entry_day")), on="order_id")
    keys = ["facility_id", "entry_day"]
    estimates = pairs.groupBy(*keys).agg(F.approx_count_distinct("order_id", rsd).alias("approx_orders"))
    small = estimates.filter(F.col("approx_orders") <= exact_below).select(*keys)
    exact = pairs.join(small, on=[pairs[k].eqNullSafe(small[k]) for k in keys], how="left_semi") \
        .groupBy(*keys).agg(F.countDistinct("order_id").alias("_exact"))
    joined = estimates.join(exact, on=[estimates[k].eqNullSafe(exact[k]) for k in keys], how="left") \
        .select(*[estimates[k] for k in keys], "approx_orders", "_exact")
    return joined.select(*keys, F.coalesce("_exact", "approx_orders").cast("bigint").alias("approx_orders"))


def approx_cycle_time_quantiles(order_header: DataFrame, order_status: DataFrame,
                                accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of creation-to-completion hours, per channel.

    ``percentile_approx`` keeps a bounded summary per group and returns
    values that occur in the group, within 1/accuracy of the exact rank.
    """
    m = item_status_milestones(order_status).filter(
        F.col("item_created_date").isNotNull() & F.col("item_completed_date").isNotNull())
    rows = m.join(order_header.select("order_id", "sales_channel_enum_id"), on="order_id") \
        .withColumn("_hours", hours_between("item_completed_date", "item_created_date"))
    q = F.percentile_approx("_hours", [0.5, 0.9], accuracy)
    return rows.groupBy("sales_channel_enum_id").agg(F.count(F.lit(1)).alias("items"), q.alias("_q")) \
        .select("sales_channel_enum_id", "items", F.col("_q")[0].alias("p50_hours"),
                F.col("_q")[1].alias("p90_hours"))


# Jobs over a folder of source tables.

def order_cycle_time_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return order_cycle_time_by_channel(src.order_header, src.order_status)


def cancellation_rate_by_facility_month_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder, colocate_orders=True)
    return cancellation_rate_by_facility_month(src.order_header, src.order_item, src.order_item_ship_group)


def order_status_funnel_daily_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return order_status_funnel_daily(Sources(spark, folder).order_status)


def open_items_aging_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder, colocate_orders=True)
    return open_items_aging(src.order_header, src.order_item, src.order_status, src.order_item_ship_group,
                            MID_2025)


def top_products_by_completed_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_products_by_completed_units(Sources(spark, folder).order_item)


def approx_distinct_orders_by_facility_day_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return approx_distinct_orders_by_facility_day(src.order_header, src.order_item_ship_group)


def approx_cycle_time_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return approx_cycle_time_quantiles(src.order_header, src.order_status)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.

ORDER_CYCLE_TIME_BY_CHANNEL_SQL = """
WITH done AS (
  SELECT order_id, max(status_datetime) AS completed_at FROM order_status
  WHERE order_item_seq_id IS NULL AND status_id = 'ORDER_COMPLETED' AND status_datetime IS NOT NULL
  GROUP BY order_id),
h AS (
  SELECT h.sales_channel_enum_id, strftime(h.entry_date AT TIME ZONE 'UTC', '%Y-%m') AS entry_month,
         (epoch_us(done.completed_at) - epoch_us(h.entry_date)) / 3600000000.0 AS hours
  FROM order_header h JOIN done ON done.order_id = h.order_id
  WHERE h.order_type_id = 'SALES_ORDER' AND h.status_id = 'ORDER_COMPLETED')
SELECT sales_channel_enum_id, entry_month, count(*) AS orders_completed, avg(hours) AS avg_hours,
       max(hours) AS max_hours
FROM h GROUP BY ALL
"""

CANCELLATION_RATE_BY_FACILITY_MONTH_SQL = """
WITH i AS (SELECT DISTINCT ON (order_id, order_item_seq_id) * FROM order_item),
g AS (SELECT DISTINCT ON (order_id, ship_group_seq_id) * FROM order_item_ship_group)
SELECT g.facility_id, strftime(h.entry_date AT TIME ZONE 'UTC', '%Y-%m') AS entry_month,
       count(*) AS items, count(*) FILTER (WHERE i.status_id = 'ITEM_CANCELLED') AS cancelled_items,
       count(*) FILTER (WHERE i.status_id = 'ITEM_CANCELLED') / count(*) AS cancel_rate
FROM i JOIN order_header h ON h.order_id = i.order_id AND h.order_type_id = 'SALES_ORDER'
JOIN g ON g.order_id = i.order_id AND g.ship_group_seq_id = i.ship_group_seq_id
GROUP BY ALL
"""

ORDER_STATUS_FUNNEL_DAILY_SQL = """
SELECT CAST(status_datetime AT TIME ZONE 'UTC' AS DATE) AS day,
       count(DISTINCT order_id) FILTER (WHERE status_id = 'ORDER_CREATED') AS created,
       count(DISTINCT order_id) FILTER (WHERE status_id = 'ORDER_APPROVED') AS approved,
       count(DISTINCT order_id) FILTER (WHERE status_id = 'ORDER_COMPLETED') AS completed,
       count(DISTINCT order_id) FILTER (WHERE status_id = 'ORDER_CANCELLED') AS cancelled
FROM order_status WHERE order_item_seq_id IS NULL AND status_datetime IS NOT NULL
GROUP BY ALL
"""

OPEN_ITEMS_AGING_SQL = """
WITH cut AS (SELECT TIMESTAMPTZ '2025-06-30 00:00:00+00' AS t),
i AS (SELECT DISTINCT ON (order_id, order_item_seq_id) i.* FROM order_item i
      JOIN order_header h ON h.order_id = i.order_id AND h.order_type_id = 'SALES_ORDER'),
s AS (
  SELECT i.order_id, i.order_item_seq_id, i.ship_group_seq_id,
    (SELECT min(status_datetime) FROM order_status s, cut WHERE s.order_id = i.order_id
       AND s.order_item_seq_id = i.order_item_seq_id AND s.status_id = 'ITEM_CREATED'
       AND s.status_datetime <= cut.t) AS created
  FROM i
  WHERE NOT EXISTS (SELECT 1 FROM order_status s, cut WHERE s.order_id = i.order_id
       AND s.order_item_seq_id = i.order_item_seq_id
       AND s.status_id IN ('ITEM_COMPLETED', 'ITEM_CANCELLED') AND s.status_datetime <= cut.t)),
a AS (
  SELECT s.*, floor((epoch_us(cut.t) - epoch_us(s.created)) / 86400000000.0) AS age,
    (SELECT min(g.facility_id) FROM order_item_ship_group g
      WHERE g.order_id = s.order_id AND g.ship_group_seq_id = s.ship_group_seq_id) AS facility_id
  FROM s, cut WHERE s.created IS NOT NULL)
SELECT facility_id,
       CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END
         AS bucket,
       count(*) AS open_items
FROM a GROUP BY ALL
"""

TOP_PRODUCTS_BY_COMPLETED_UNITS_SQL = """
WITH u AS (SELECT product_id, CAST(sum(quantity) AS DECIMAL(38,6)) AS units FROM order_item
           WHERE status_id = 'ITEM_COMPLETED' GROUP BY product_id HAVING sum(quantity) IS NOT NULL)
SELECT product_id, units, 1 + (SELECT count(*) FROM u u2 WHERE u2.units > u.units) AS rank
FROM u WHERE 1 + (SELECT count(*) FROM u u2 WHERE u2.units > u.units) <= 20
"""
