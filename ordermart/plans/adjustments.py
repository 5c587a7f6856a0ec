"""Order adjustments: per-type sums at order and item grain, and the adjustment fact.

Adjustment rows carry a type and a signed amount. Order-level amounts sit on
the sentinel item sequence ``_NA_``. Sums skip null amounts, and a sum over
no non-null amount is null rather than 0, so "no adjustment" and "adjustments
that cancel out" stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import month_text
from ordermart.operators.aggregates import any_present, pivot_amounts, sum_by_types
from ordermart.operators.keys import grain_hash
from ordermart.operators.slicing import cursor_slice
from ordermart.schemas import ORDER_ADJUSTMENT_FACT, conform
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources, write_table

# Item sequence that marks a whole-order amount.
HEADER_SEQ = "_NA_"

# Adjustment types summed into the order-level shipping total.
SHIPPING_TYPES = ("SHIPPING_CHARGES", "SHIPPING_SALES_TAX", "EXT_SHIP_ADJUSTMENT")
# Adjustment types of the adjustment fact, at order grain and at item grain.
FACT_HEADER_TYPES = ("SHIPPING_CHARGES", "SHIPPING_SALES_TAX", "EXT_SHIP_ADJUSTMENT")
FACT_ITEM_TYPES = ("EXT_PRICE_OVERRIDE", "EXT_FEES_ADJUSTMENT", "EXT_REWARDS", "EXT_TRANS_ADJUSTMENT")
# Every adjustment type with a column of its own in the per-item pivot.
PIVOT_TYPES = (
    "SHIPPING_CHARGES", "SHIPPING_SALES_TAX", "EXT_SHIP_ADJUSTMENT", "SALES_TAX",
    "EXT_PROMO_ADJUSTMENT", "EXT_PRICE_OVERRIDE", "EXT_FEES_ADJUSTMENT", "EXT_REWARDS",
    "EXT_TRANS_ADJUSTMENT",
)
PROMO_TYPE = "EXT_PROMO_ADJUSTMENT"
TAX_TYPE = "SALES_TAX"

MONEY = "decimal(24,4)"
ITEM_KEYS = ["order_id", "order_item_seq_id"]


def order_shipping_charges(order_adjustment: DataFrame) -> DataFrame:
    """Per order, shipping charges, shipping tax and external shipping adjustments at any item sequence."""
    return sum_by_types(order_adjustment, ["order_id"], {"shipping_charges": SHIPPING_TYPES},
                        "order_adjustment_type_id", "amount") \
        .select("order_id", F.col("shipping_charges").cast(MONEY).alias("shipping_charges"))


def item_adjustment_sums(order_adjustment: DataFrame) -> DataFrame:
    """Per (order, item sequence) present in the adjustments, promotion discount and sales tax sums."""
    sums = sum_by_types(order_adjustment, ITEM_KEYS,
                        {"item_disc_per_unit": [PROMO_TYPE], "item_tax_amount": [TAX_TYPE]},
                        "order_adjustment_type_id", "amount")
    return sums.select(*ITEM_KEYS, F.col("item_disc_per_unit").cast(MONEY).alias("item_disc_per_unit"),
                       F.col("item_tax_amount").cast(MONEY).alias("item_tax_amount"))


def item_discount_and_tax(order_item: DataFrame, order_adjustment: DataFrame) -> DataFrame:
    """One row per order item with its promotion discount sum and sales tax sum.

    The discount is named per unit but is the undivided sum. Header rows
    (``_NA_``) never match an item.
    """
    sums = item_adjustment_sums(order_adjustment.filter(F.col("order_item_seq_id") != HEADER_SEQ))
    return order_item.select(*ITEM_KEYS).join(sums, on=ITEM_KEYS, how="left")


def pivot_order_adjustments(order_adjustment: DataFrame) -> DataFrame:
    """One row per (order, item sequence) with one summed column per known type."""
    out = pivot_amounts(order_adjustment, ITEM_KEYS, PIVOT_TYPES)
    return out.select(*ITEM_KEYS, *[F.col(t.lower()).cast(MONEY).alias(t.lower()) for t in PIVOT_TYPES])


def order_adjustment_fact(order_status: DataFrame, order_adjustment: DataFrame,
                          lo=None, hi=None) -> DataFrame:
    """The adjustment fact: one row per item completion event in ``lo``..``hi``.

    Three order-level sums from the order's ``_NA_`` rows and four item-level
    sums from the item's rows. No test of order type, quantity or recency;
    repeated completions give repeated rows. Rows whose seven sums are all
    null are dropped, while a sum of 0 keeps its row. The key is a hash of the
    completion event's id, so it is unique and the same in every rebuild.
    """
    events = cursor_slice(order_status, "status_datetime", lo, hi, "status_id", "ITEM_COMPLETED") \
        .select("order_status_id", *ITEM_KEYS)
    header = sum_by_types(order_adjustment.filter(F.col("order_item_seq_id") == HEADER_SEQ),
                          ["order_id"], {t.lower(): [t] for t in FACT_HEADER_TYPES},
                          "order_adjustment_type_id", "amount")
    items = sum_by_types(order_adjustment.filter(F.col("order_item_seq_id") != HEADER_SEQ),
                         ITEM_KEYS, {t.lower(): [t] for t in FACT_ITEM_TYPES},
                         "order_adjustment_type_id", "amount")
    fact = events.join(header, on="order_id", how="left").join(items, on=ITEM_KEYS, how="left")
    measures = [t.lower() for t in FACT_HEADER_TYPES + FACT_ITEM_TYPES]
    fact = any_present(fact, measures)
    fact = fact.withColumn("order_adjustment_fact_id", grain_hash(["order_status_id"]))
    return conform(fact, ORDER_ADJUSTMENT_FACT)


def order_adjustment_summary_by_month(order_header: DataFrame, order_adjustment: DataFrame) -> DataFrame:
    """Adjustment totals by order entry month and type, for finance reconciliation."""
    headers = order_header.select("order_id", month_text("entry_date").alias("entry_month"))
    rows = order_adjustment.select("order_id", "order_adjustment_type_id", "amount") \
        .join(headers, on="order_id", how="inner")
    return rows.groupBy("entry_month", "order_adjustment_type_id").agg(
        F.sum("amount").cast("decimal(38,4)").alias("total_amount"),
        F.count("amount").alias("amount_rows"),
        F.countDistinct("order_id").alias("orders"),
    )


def promo_discount_rate_by_channel(order_header: DataFrame, order_item: DataFrame,
                                   order_adjustment: DataFrame) -> DataFrame:
    """Gross merchandise value, promotion discounts and discount rate of sales orders per channel.

    Both sides are reduced to one row per order before they meet, so the join
    is order-to-order and nothing is repeated per item.
    """
    sales = order_header.filter(F.col("order_type_id") == "SALES_ORDER") \
        .select("order_id", "sales_channel_enum_id")
    gross = order_item.groupBy("order_id").agg(
        F.sum(F.col("unit_price") * F.col("quantity")).alias("_gross"))
    promo = order_adjustment.filter(F.col("order_adjustment_type_id") == PROMO_TYPE) \
        .groupBy("order_id").agg(F.sum("amount").alias("_promo"))
    per_order = sales.join(gross, on="order_id", how="left").join(promo, on="order_id", how="left")
    out = per_order.groupBy("sales_channel_enum_id").agg(
        F.sum("_gross").cast("decimal(38,6)").alias("gross"),
        F.coalesce(F.sum("_promo"), F.lit(0)).cast("decimal(38,4)").alias("promo"),
    )
    rate = F.when((F.col("gross").isNull()) | (F.col("gross") == 0), F.lit(None).cast("double")) \
        .otherwise(-F.col("promo").cast("double") / F.col("gross").cast("double"))
    return out.withColumn("discount_rate", rate)


# Jobs over a folder of source tables.

def order_shipping_charges_job(spark: SparkSession, folder: str) -> DataFrame:
    return order_shipping_charges(Sources(spark, folder).order_adjustment)


def item_discount_and_tax_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return item_discount_and_tax(src.order_item, src.order_adjustment)


def pivot_order_adjustments_job(spark: SparkSession, folder: str) -> DataFrame:
    return pivot_order_adjustments(Sources(spark, folder).order_adjustment)


def order_adjustment_fact_frame(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder, colocate_orders=True)
    return order_adjustment_fact(src.order_status, src.order_adjustment)


def build_order_adjustment_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the adjustment fact, write it to the warehouse and return what was written."""
    ensure_utc(spark)
    return write_table(order_adjustment_fact_frame(spark, folder), "order_adjustment_fact")


def order_adjustment_summary_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return order_adjustment_summary_by_month(src.order_header, src.order_adjustment)


def promo_discount_rate_by_channel_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return promo_discount_rate_by_channel(src.order_header, src.order_item, src.order_adjustment)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.

ORDER_SHIPPING_CHARGES_SQL = """
SELECT order_id,
       CAST(sum(CASE WHEN order_adjustment_type_id IN ('SHIPPING_CHARGES', 'SHIPPING_SALES_TAX',
                                                       'EXT_SHIP_ADJUSTMENT') THEN amount END)
            AS DECIMAL(24,4)) AS shipping_charges
FROM order_adjustment GROUP BY order_id
"""

ITEM_DISCOUNT_AND_TAX_SQL = """
SELECT i.order_id, i.order_item_seq_id,
  (SELECT CAST(sum(a.amount) AS DECIMAL(24,4)) FROM order_adjustment a
    WHERE a.order_id = i.order_id AND a.order_item_seq_id = i.order_item_seq_id
      AND a.order_adjustment_type_id = 'EXT_PROMO_ADJUSTMENT') AS item_disc_per_unit,
  (SELECT CAST(sum(a.amount) AS DECIMAL(24,4)) FROM order_adjustment a
    WHERE a.order_id = i.order_id AND a.order_item_seq_id = i.order_item_seq_id
      AND a.order_adjustment_type_id = 'SALES_TAX') AS item_tax_amount
FROM order_item i
"""

PIVOT_ORDER_ADJUSTMENTS_SQL = "SELECT order_id, order_item_seq_id, " + ", ".join(
    f"CAST(sum(CASE WHEN order_adjustment_type_id = '{t}' THEN amount END) AS DECIMAL(24,4)) AS {t.lower()}"
    for t in PIVOT_TYPES) + " FROM order_adjustment GROUP BY order_id, order_item_seq_id"

ORDER_ADJUSTMENT_SUMMARY_BY_MONTH_SQL = """
SELECT strftime(h.entry_date AT TIME ZONE 'UTC', '%Y-%m') AS entry_month, a.order_adjustment_type_id,
       CAST(sum(a.amount) AS DECIMAL(38,4)) AS total_amount, count(a.amount) AS amount_rows,
       count(DISTINCT a.order_id) AS orders
FROM order_adjustment a JOIN order_header h ON h.order_id = a.order_id
GROUP BY ALL
"""

PROMO_DISCOUNT_RATE_BY_CHANNEL_SQL = """
WITH s AS (SELECT order_id, sales_channel_enum_id FROM order_header WHERE order_type_id = 'SALES_ORDER'),
g AS (SELECT s.sales_channel_enum_id, CAST(sum(i.unit_price * i.quantity) AS DECIMAL(38,6)) AS gross
      FROM s LEFT JOIN order_item i ON i.order_id = s.order_id GROUP BY ALL),
p AS (SELECT s.sales_channel_enum_id,
             CAST(coalesce(sum(a.amount), 0) AS DECIMAL(38,4)) AS promo
      FROM s LEFT JOIN order_adjustment a
        ON a.order_id = s.order_id AND a.order_adjustment_type_id = 'EXT_PROMO_ADJUSTMENT'
      GROUP BY ALL)
SELECT g.sales_channel_enum_id, g.gross, p.promo,
       CASE WHEN g.gross IS NULL OR g.gross = 0 THEN NULL
            ELSE -CAST(p.promo AS DOUBLE) / CAST(g.gross AS DOUBLE) END AS discount_rate
FROM g JOIN p ON g.sales_channel_enum_id IS NOT DISTINCT FROM p.sales_channel_enum_id
"""
