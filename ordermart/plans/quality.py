"""Data-quality monitors over the source tables.

Foreign keys are not enforced by the source system, status rows can be
written late or twice, and codes can be missing from the code table. These
jobs count such cases so they are watched rather than silently absorbed by
the facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.codes import item_problem
from ordermart.functions.dates import date_key, hours_between
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources

ITEM_KEYS = ["order_id", "order_item_seq_id"]
LATE_AFTER_HOURS = 24.0


def late_status_rows(order_status: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Per write day, rows written more than a day after their business time, and the worst delay."""
    delay = hours_between("last_updated_stamp", "status_datetime")
    late = order_status.filter(F.col("status_datetime").isNotNull()).withColumn("_delay", delay) \
        .filter(F.col("_delay") > late_after_hours)
    return late.groupBy(date_key("last_updated_stamp").alias("write_day")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("_delay").alias("max_delay_hours"))


def duplicate_status_events(order_status: DataFrame) -> DataFrame:
    """Item status events recorded more than once with the same time."""
    keys = [*ITEM_KEYS, "status_id", "status_datetime"]
    rows = order_status.filter(F.col("order_item_seq_id").isNotNull() & F.col("status_datetime").isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                   F.min("order_status_id").alias("first_status_id")) \
        .filter(F.col("copies") > 1)


def _orphans(name: str, rows: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Count of ``rows`` with no ``parent`` row on ``keys``; a null key counts as an orphan."""
    missing = rows.select(*keys).join(parent.select(*keys).distinct(), on=keys, how="left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphan_rows")) \
        .select(F.lit(name).alias("check_name"), "orphan_rows")


def orphan_reference_counts(src: Sources) -> DataFrame:
    """One orphan count per named reference check, zero included."""
    checks = [
        _orphans("order_item_without_order", src.order_item, src.order_header, ["order_id"]),
        _orphans("status_without_order", src.order_status, src.order_header, ["order_id"]),
        _orphans("adjustment_without_order", src.order_adjustment, src.order_header, ["order_id"]),
        _orphans("item_without_ship_group", src.order_item, src.order_item_ship_group,
                 ["order_id", "ship_group_seq_id"]),
        _orphans("change_without_item", src.order_facility_change, src.order_item, ITEM_KEYS),
        _orphans("movement_without_item", src.inventory_item_detail, src.inventory_item,
                 ["inventory_item_id"]),
    ]
    return reduce(DataFrame.unionByName, checks)


# Code columns that should name an enumeration row, as 'table.column'.
CODE_COLUMNS = (
    ("order_header", "sales_channel_enum_id"),
    ("order_facility_change", "change_reason_enum_id"),
    ("inventory_item_detail", "reason_enum_id"),
)


def enumeration_code_coverage(src: Sources) -> DataFrame:
    """Codes used in order and inventory tables that the code table does not list.

    Each source is counted per code first (a map-side combined aggregate),
    so only one row per distinct code meets the code table.
    """
    used = [
        getattr(src, table).filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("code"))
        .agg(F.count(F.lit(1)).alias("uses")).select(F.lit(f"{table}.{column}").alias("source_column"),
                                                    "code", "uses")
        for table, column in CODE_COLUMNS
    ]
    known = src.enumeration.select(F.col("enum_id").alias("code")).distinct()
    return reduce(DataFrame.unionByName, used).join(known, on="code", how="left_anti") \
        .select("source_column", "code", "uses")


def validate_order_item_quantities(order_item: DataFrame) -> DataFrame:
    """Order items whose quantity or price cannot enter the facts, with the first failed rule."""
    return order_item.select(*ITEM_KEYS, "quantity", "unit_price", item_problem().alias("problem")) \
        .filter(F.col("problem").isNotNull())


# Jobs over a folder of source tables.

def late_status_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return late_status_rows(Sources(spark, folder).order_status)


def duplicate_status_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_status_events(Sources(spark, folder).order_status)


def orphan_reference_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_reference_counts(Sources(spark, folder))


def enumeration_code_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return enumeration_code_coverage(Sources(spark, folder))


def validate_order_item_quantities_job(spark: SparkSession, folder: str) -> DataFrame:
    return validate_order_item_quantities(Sources(spark, folder).order_item)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.

LATE_STATUS_ROWS_SQL = """
SELECT CAST(last_updated_stamp AT TIME ZONE 'UTC' AS DATE) AS write_day, count(*) AS late_rows,
       max((epoch_us(last_updated_stamp) - epoch_us(status_datetime)) / 3600000000.0) AS max_delay_hours
FROM order_status
WHERE status_datetime IS NOT NULL
  AND (epoch_us(last_updated_stamp) - epoch_us(status_datetime)) > 24 * 3600000000
GROUP BY ALL
"""

DUPLICATE_STATUS_EVENTS_SQL = """
SELECT order_id, order_item_seq_id, status_id, status_datetime, count(*) AS copies,
       min(order_status_id) AS first_status_id
FROM order_status WHERE order_item_seq_id IS NOT NULL AND status_datetime IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

ORPHAN_REFERENCE_COUNTS_SQL = """
SELECT 'order_item_without_order' AS check_name, count(*) AS orphan_rows FROM order_item i
  WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = i.order_id)
UNION ALL SELECT 'status_without_order', count(*) FROM order_status s
  WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = s.order_id)
UNION ALL SELECT 'adjustment_without_order', count(*) FROM order_adjustment a
  WHERE NOT EXISTS (SELECT 1 FROM order_header h WHERE h.order_id = a.order_id)
UNION ALL SELECT 'item_without_ship_group', count(*) FROM order_item i
  WHERE NOT EXISTS (SELECT 1 FROM order_item_ship_group g
                    WHERE g.order_id = i.order_id AND g.ship_group_seq_id = i.ship_group_seq_id)
UNION ALL SELECT 'change_without_item', count(*) FROM order_facility_change c
  WHERE NOT EXISTS (SELECT 1 FROM order_item i
                    WHERE i.order_id = c.order_id AND i.order_item_seq_id = c.order_item_seq_id)
UNION ALL SELECT 'movement_without_item', count(*) FROM inventory_item_detail d
  WHERE NOT EXISTS (SELECT 1 FROM inventory_item i WHERE i.inventory_item_id = d.inventory_item_id)
"""

ENUMERATION_CODE_COVERAGE_SQL = """
SELECT * FROM (
  SELECT 'order_header.sales_channel_enum_id' AS source_column, sales_channel_enum_id AS code,
         count(*) AS uses FROM order_header WHERE sales_channel_enum_id IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'order_facility_change.change_reason_enum_id', change_reason_enum_id, count(*)
  FROM order_facility_change WHERE change_reason_enum_id IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'inventory_item_detail.reason_enum_id', reason_enum_id, count(*)
  FROM inventory_item_detail WHERE reason_enum_id IS NOT NULL GROUP BY 2) u
WHERE NOT EXISTS (SELECT 1 FROM enumeration e WHERE e.enum_id = u.code)
"""

VALIDATE_ORDER_ITEM_QUANTITIES_SQL = """
SELECT * FROM (
  SELECT order_id, order_item_seq_id, quantity, unit_price,
         CASE WHEN quantity IS NULL THEN 'quantity_null'
              WHEN quantity <> floor(quantity) THEN 'quantity_fraction'
              WHEN cancel_quantity IS NOT NULL AND cancel_quantity <> floor(cancel_quantity)
                THEN 'cancel_fraction'
              WHEN unit_price IS NULL THEN 'price_null' END AS problem
  FROM order_item) t
WHERE problem IS NOT NULL
"""
