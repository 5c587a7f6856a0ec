"""What came back and what it cost: refunds, returned styles, transfer receipts, carrier costs and net sales.

Returns and shipments arrive as one row each with their items, statuses,
adjustments and payments as lists. What concerns a single return or shipment
is worked out inside its row, without a shuffle; only the small results are
joined to orders. Missing amounts count as 0, and months are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import month_text
from ordermart.operators.aggregates import list_total
from ordermart.operators.combine import union_branches
from ordermart.plans.adjustments import item_adjustment_sums, order_shipping_charges
from ordermart.plans.dimensions import PRODUCT_VARIANT, STANDARD_FEATURE
from ordermart.plans.fulfillment import ITEM_KEYS, SHIPPED, item_history, item_status_milestones
from ordermart.plans.orders import sales_orders
from ordermart.plans.returns import APPEASEMENT, HEADER_SEQ, ITEM_REFUND_TYPES, PAYMENT_REFUNDED, REFUND_TYPE
from ordermart.plans.transfers import closed_transfers
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources

QTY = "decimal(38,6)"
MONEY = "decimal(38,4)"
RETURNED = "RETURN_COMPLETED"


def _summed(column: str, kind: str = QTY) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind).alias(column)


def refund_reconciliation(return_header: DataFrame) -> DataFrame:
    """Completed returns whose refunded payments differ from what their items and adjustments call for."""
    items = F.filter("return_item", lambda item: item["status_id"] == RETURNED)
    named = F.coalesce(F.transform(items, lambda item: item["return_item_seq_id"]), F.array().cast("array<string>"))
    due = F.filter("return_adjustment", lambda entry: (entry["return_type_id"] == REFUND_TYPE) & (
        (entry["return_item_seq_id"] == HEADER_SEQ) | F.array_contains(named, entry["return_item_seq_id"])))
    payments = F.array_distinct(F.transform("return_item_response", lambda entry: entry["order_payment_preference"]))
    paid = F.filter(payments, lambda payment: payment["status_id"] == PAYMENT_REFUNDED)
    owed = list_total(items, lambda item: item["return_price"] * item["return_quantity"]) + list_total(
        due, lambda entry: entry["amount"])
    return return_header.filter(F.col("status_id") == RETURNED).select(
        "return_id", owed.cast(QTY).alias("owed"), list_total(paid, lambda payment: payment["max_amount"]).alias("refunded")
    ).withColumn("difference", (F.col("refunded") - F.col("owed")).cast(QTY)).filter("difference != 0")


def transfer_receipt_discrepancies(order_header: DataFrame, order_item: DataFrame, shipment: DataFrame) -> DataFrame:
    """Products of closed transfer orders of which more or less was received than shipped.

    Receipts that name no order line count for their order and product too.
    """
    orders = closed_transfers(order_header).select("order_id")
    items = order_item.select(*ITEM_KEYS, "product_id", "quantity").join(orders, "order_id")
    ordered = items.select("order_id", "product_id", F.col("quantity").alias("ordered_quantity"))
    shipped = shipment.filter(F.col("status_id") == SHIPPED).select(F.inline("order_shipment")).select(
        *ITEM_KEYS, F.col("quantity").alias("shipped_quantity")).join(items.drop("quantity"), ITEM_KEYS)
    received = shipment.select(F.inline("shipment_receipt")).select(
        "order_id", "product_id", F.col("quantity_accepted").alias("received_quantity"),
        F.when(F.col("order_item_seq_id").isNull(), F.col("quantity_accepted")).alias("unlisted_quantity"),
        F.col("datetime_received").alias("last_received")).join(orders, "order_id")
    rows = union_branches(received, ordered, shipped.drop("order_item_seq_id"))
    return rows.groupBy("order_id", "product_id").agg(
        _summed("ordered_quantity"), _summed("shipped_quantity"), _summed("received_quantity"),
        _summed("unlisted_quantity"), F.max("last_received").alias("last_received")
    ).filter("received_quantity != shipped_quantity")


def shipping_cost_recovery_by_month(order_header: DataFrame, order_adjustment: DataFrame,
                                    shipment: DataFrame) -> DataFrame:
    """Shipping paid by customers against carrier cost, per month of first shipping and sales channel."""
    sent = F.filter("shipment_status", lambda event: event["status_id"] == SHIPPED)
    parcels = shipment.filter(F.col("status_id") == SHIPPED).select(
        F.explode(F.array_distinct(F.col("order_shipment")["order_id"])).alias("order_id"),
        F.array_min(F.transform(sent, lambda event: event["status_date"])).alias("shipped_at"),
        list_total("shipment_route_segment", lambda segment: segment["actual_cost"]).alias("carrier_cost"))
    by_order = parcels.groupBy("order_id").agg(F.min("shipped_at").alias("shipped_at"), _summed("carrier_cost"))
    orders = sales_orders(order_header).select("order_id", "sales_channel_enum_id").join(by_order, "order_id").join(
        order_shipping_charges(order_adjustment), "order_id", "left").fillna(0, ["shipping_charges"])
    return orders.groupBy(month_text("shipped_at").alias("ship_month"), "sales_channel_enum_id").agg(
        F.count("*").alias("orders"), _summed("shipping_charges", MONEY), _summed("carrier_cost", MONEY),
        F.sum(F.col("shipping_charges") - F.col("carrier_cost")).cast(MONEY).alias("margin"),
        F.count_if(F.col("carrier_cost") > F.col("shipping_charges")).alias("loss_orders"))


def product_styles(product: DataFrame) -> DataFrame:
    """The style (latest parent, else the product itself) and size of every product."""
    links = F.filter("product_assoc", lambda link: link["product_assoc_type_id"] == PRODUCT_VARIANT)
    latest = F.array_max(F.transform(links, lambda link: link["from_date"]))
    parents = F.filter(links, lambda link: link["from_date"].eqNullSafe(latest))
    sizes = F.filter("product_feature_appl", lambda given: (
        given["product_feature_appl_type_id"] == STANDARD_FEATURE) & (
        given["product_feature"]["product_feature_type_id"] == "SIZE"))
    return product.select(
        "product_id", F.coalesce(F.array_min(F.transform(parents, lambda link: link["product_id"])),
                                 "product_id").alias("style_id"),
        F.array_min(F.transform(sizes, lambda given: given["product_feature"]["description"])).alias("size"))


def return_rate_by_style_and_size(order_header: DataFrame, order_item: DataFrame, order_status: DataFrame,
                                  return_header: DataFrame, product: DataFrame) -> DataFrame:
    """Units sold and units returned per product style and size, and their ratio."""
    completed = item_history(order_status).filter(F.col("status_id") == "ITEM_COMPLETED").select(*ITEM_KEYS)
    sold = order_item.join(sales_orders(order_header).select("order_id"), "order_id").join(
        completed, ITEM_KEYS, "left_semi").select("product_id", F.col("quantity").alias("units_sold"))
    returned = return_header.select(F.inline("return_item")).filter(F.col("status_id") == RETURNED).select(
        "product_id", F.col("return_quantity").alias("units_returned"))
    by_product = union_branches(sold, returned.withColumn("units_sold", F.lit(None).cast(QTY))).groupBy(
        "product_id").agg(_summed("units_sold"), _summed("units_returned"))
    return by_product.join(product_styles(product), "product_id", "left").groupBy(
        F.coalesce("style_id", "product_id").alias("style_id"), "size").agg(
        _summed("units_sold"), _summed("units_returned")).withColumn(
        "return_rate", F.try_divide(F.col("units_returned").cast("double"), F.col("units_sold").cast("double")))


def net_sales_by_store_month(order_header: DataFrame, order_item: DataFrame, order_status: DataFrame,
                             order_adjustment: DataFrame, return_header: DataFrame) -> DataFrame:
    """Completed sales less promotions, returned goods and goodwill credits, per store and month.

    Each counts in its own month. Tax and shipping are left out.
    """
    stores = order_header.select("order_id", "product_store_id")
    done = item_status_milestones(order_status).filter(F.col("item_completed_date").isNotNull())
    sales = order_item.select(*ITEM_KEYS, "unit_price", "quantity").join(
        sales_orders(order_header).select("order_id", "product_store_id"), "order_id").join(done, ITEM_KEYS).join(
        item_adjustment_sums(order_adjustment.filter(F.col("order_item_seq_id") != HEADER_SEQ)), ITEM_KEYS, "left")
    sales = sales.select(month_text("item_completed_date").alias("month"), "product_store_id",
                         (F.col("unit_price") * F.col("quantity")).cast(QTY).alias("gross_sales"),
                         F.col("item_disc_per_unit").alias("promotions"))

    seq = F.col("item.return_item_seq_id")
    at = F.filter("return_status", lambda event: (event["status_id"] == RETURNED) & (event["return_item_seq_id"] == seq))
    discounts = F.filter("return_adjustment", lambda entry: (
        entry["return_adjustment_type_id"] == ITEM_REFUND_TYPES["return_discount_amt"]) & (
        entry["return_type_id"] == REFUND_TYPE) & (entry["return_item_seq_id"] == seq))
    goods = F.coalesce((F.col("item.return_price") * F.col("item.return_quantity")).cast(QTY), F.lit(0))
    returned = return_header.select(F.explode("return_item").alias("item"), "return_status", "return_adjustment").filter(
        F.col("item.status_id") == RETURNED).select(
        F.col("item.order_id").alias("order_id"),
        month_text(F.array_max(F.transform(at, lambda event: event["status_datetime"]))).alias("month"),
        (goods + list_total(discounts, lambda entry: entry["amount"])).cast(QTY).alias("returned_sales"))
    credits = return_header.select(month_text("entry_date").alias("month"), F.inline("return_adjustment")).filter(
        F.col("return_adjustment_type_id") == APPEASEMENT).select(
        "order_id", "month", F.col("amount").alias("appeasements"))
    back = union_branches(returned, credits.withColumn("returned_sales", F.lit(0).cast(QTY))).join(
        stores, "order_id", "left").drop("order_id")
    return union_branches(sales, back).groupBy("month", "product_store_id").agg(
        *[_summed(name) for name in ("gross_sales", "promotions", "returned_sales", "appeasements")]).withColumn(
        "net_sales", F.expr("gross_sales + promotions - returned_sales - appeasements").cast(QTY))


def refund_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return refund_reconciliation(Sources(spark, folder).return_header)


def transfer_receipt_discrepancies_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return transfer_receipt_discrepancies(src.order_header, src.order_item, src.shipment)


def shipping_cost_recovery_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return shipping_cost_recovery_by_month(src.order_header, src.order_adjustment, src.shipment)


def return_rate_by_style_and_size_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder, colocate_orders=True)
    return return_rate_by_style_and_size(src.order_header, src.order_item, src.order_status, src.return_header,
                                         src.product)


def net_sales_by_store_month_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder, colocate_orders=True)
    return net_sales_by_store_month(src.order_header, src.order_item, src.order_status, src.order_adjustment,
                                    src.return_header)


# The same results in SQL, to compare with.

REFUND_RECONCILIATION_SQL = """
WITH r AS (SELECT * FROM return_header WHERE status_id = 'RETURN_COMPLETED'),
i AS (SELECT return_id, x.* FROM (SELECT return_id, unnest(return_item) AS x FROM r) WHERE x.status_id = 'RETURN_COMPLETED'),
a AS (SELECT return_id, x.* FROM (SELECT return_id, unnest(return_adjustment) AS x FROM r) WHERE x.return_type_id = 'RTN_REFUND'),
p AS (SELECT DISTINCT return_id, x.order_payment_preference AS p FROM (SELECT return_id, unnest(return_item_response) AS x FROM r)),
amounts AS (
  SELECT return_id, return_price * return_quantity AS owed, 0 AS refunded FROM i
  UNION ALL SELECT return_id, amount, 0 FROM a WHERE return_item_seq_id = '_NA_'
    OR EXISTS (SELECT 1 FROM i WHERE i.return_id = a.return_id AND i.return_item_seq_id = a.return_item_seq_id)
  UNION ALL SELECT return_id, 0, p.max_amount FROM p WHERE p.status_id = 'PAYMENT_REFUNDED')
SELECT return_id, coalesce(sum(owed), 0) AS owed, coalesce(sum(refunded), 0) AS refunded,
       coalesce(sum(refunded), 0) - coalesce(sum(owed), 0) AS difference
FROM amounts GROUP BY return_id HAVING difference <> 0
"""

TRANSFER_RECEIPT_DISCREPANCIES_SQL = """
WITH o AS (SELECT order_id FROM order_header
           WHERE order_type_id = 'TRANSFER_ORDER' AND status_id IN ('ORDER_COMPLETED', 'ORDER_CANCELLED')),
i AS (SELECT * FROM order_item SEMI JOIN o USING (order_id)),
s AS (SELECT x.* FROM (SELECT unnest(order_shipment) AS x FROM shipment WHERE status_id = 'SHIPMENT_SHIPPED')),
r AS (SELECT x.* FROM (SELECT unnest(shipment_receipt) AS x FROM shipment)),
parts AS (
  SELECT order_id, product_id, quantity AS ordered, 0 AS shipped, 0 AS received, 0 AS unlisted, NULL AS moment FROM i
  UNION ALL SELECT i.order_id, i.product_id, 0, s.quantity, 0, 0, NULL FROM s JOIN i USING (order_id, order_item_seq_id)
  UNION ALL SELECT order_id, product_id, 0, 0, quantity_accepted,
                   CASE WHEN order_item_seq_id IS NULL THEN quantity_accepted END, datetime_received
            FROM r SEMI JOIN o USING (order_id))
SELECT order_id, product_id, coalesce(sum(ordered), 0) AS ordered_quantity, coalesce(sum(shipped), 0) AS shipped_quantity,
       coalesce(sum(received), 0) AS received_quantity, coalesce(sum(unlisted), 0) AS unlisted_quantity,
       max(moment) AS last_received
FROM parts GROUP BY ALL HAVING received_quantity <> shipped_quantity
"""

SHIPPING_COST_RECOVERY_BY_MONTH_SQL = """
WITH s AS (SELECT * FROM shipment WHERE status_id = 'SHIPMENT_SHIPPED'),
links AS (SELECT DISTINCT shipment_id, x.order_id FROM (SELECT shipment_id, unnest(order_shipment) AS x FROM s)),
sent AS (SELECT shipment_id, min(x.status_date) AS moment FROM (SELECT shipment_id, unnest(shipment_status) AS x FROM s)
         WHERE x.status_id = 'SHIPMENT_SHIPPED' GROUP BY ALL),
cost AS (SELECT shipment_id, sum(x.actual_cost) AS cost
         FROM (SELECT shipment_id, unnest(shipment_route_segment) AS x FROM s) GROUP BY ALL),
paid AS (SELECT order_id, sum(amount) AS paid FROM order_adjustment WHERE order_adjustment_type_id IN
         ('SHIPPING_CHARGES', 'SHIPPING_SALES_TAX', 'EXT_SHIP_ADJUSTMENT') GROUP BY ALL),
orders AS (SELECT order_id, h.sales_channel_enum_id, min(moment) AS moment, coalesce(sum(cost), 0) AS cost,
                  coalesce(any_value(paid), 0) AS paid
           FROM links JOIN order_header h USING (order_id) LEFT JOIN sent USING (shipment_id)
           LEFT JOIN cost USING (shipment_id) LEFT JOIN paid USING (order_id)
           WHERE h.order_type_id = 'SALES_ORDER' GROUP BY ALL)
SELECT strftime(moment AT TIME ZONE 'UTC', '%Y-%m') AS ship_month, sales_channel_enum_id, count(*) AS orders,
       sum(paid) AS shipping_charges, sum(cost) AS carrier_cost, sum(paid) - sum(cost) AS margin,
       count(*) FILTER (cost > paid) AS loss_orders
FROM orders GROUP BY ALL
"""

RETURN_RATE_BY_STYLE_AND_SIZE_SQL = """
WITH parent AS (
  SELECT product_id, x.product_id AS style FROM (SELECT product_id, unnest(product_assoc) AS x FROM product)
  WHERE x.product_assoc_type_id = 'PRODUCT_VARIANT'
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY x.from_date DESC NULLS LAST, x.product_id) = 1),
sized AS (SELECT product_id, min(x.product_feature.description) AS size
          FROM (SELECT product_id, unnest(product_feature_appl) AS x FROM product)
          WHERE x.product_feature_appl_type_id = 'STANDARD_FEATURE'
            AND x.product_feature.product_feature_type_id = 'SIZE' GROUP BY ALL),
units AS (
  SELECT i.product_id, i.quantity AS sold, 0 AS back FROM order_item i JOIN order_header h USING (order_id)
  WHERE h.order_type_id = 'SALES_ORDER' AND EXISTS (SELECT 1 FROM order_status s WHERE s.order_id = i.order_id
    AND s.order_item_seq_id = i.order_item_seq_id AND s.status_id = 'ITEM_COMPLETED')
  UNION ALL SELECT x.product_id, 0, x.return_quantity FROM (SELECT unnest(return_item) AS x FROM return_header)
  WHERE x.status_id = 'RETURN_COMPLETED')
SELECT coalesce(style, u.product_id) AS style_id, size, coalesce(sum(sold), 0) AS units_sold,
       coalesce(sum(back), 0) AS units_returned,
       CASE WHEN units_sold <> 0 THEN units_returned::DOUBLE / units_sold::DOUBLE END AS return_rate
FROM units u LEFT JOIN parent USING (product_id) LEFT JOIN sized USING (product_id) GROUP BY ALL
"""

NET_SALES_BY_STORE_MONTH_SQL = """
WITH done AS (SELECT order_id, order_item_seq_id, max(status_datetime) AS moment FROM order_status
              WHERE status_id = 'ITEM_COMPLETED' AND order_item_seq_id IS NOT NULL GROUP BY ALL),
promo AS (SELECT order_id, order_item_seq_id, sum(amount) AS promo FROM order_adjustment
          WHERE order_adjustment_type_id = 'EXT_PROMO_ADJUSTMENT' AND order_item_seq_id <> '_NA_' GROUP BY ALL),
i AS (SELECT return_id, unnest(return_item) AS x FROM return_header),
s AS (SELECT return_id, x.return_item_seq_id AS seq, max(x.status_datetime) AS moment
      FROM (SELECT return_id, unnest(return_status) AS x FROM return_header)
      WHERE x.status_id = 'RETURN_COMPLETED' GROUP BY ALL),
a AS (SELECT return_id, entry_date, unnest(return_adjustment) AS x FROM return_header),
d AS (SELECT return_id, x.return_item_seq_id AS seq, sum(x.amount) AS amount FROM a
      WHERE x.return_adjustment_type_id = 'RET_EXT_PRM_ADJ' AND x.return_type_id = 'RTN_REFUND' GROUP BY ALL),
parts AS (
  SELECT moment, product_store_id, unit_price * quantity AS gross, promo, 0 AS back, 0 AS credit
  FROM order_item JOIN order_header h USING (order_id) JOIN done USING (order_id, order_item_seq_id)
  LEFT JOIN promo USING (order_id, order_item_seq_id) WHERE h.order_type_id = 'SALES_ORDER' AND moment IS NOT NULL
  UNION ALL SELECT s.moment, h.product_store_id, 0, 0,
                   coalesce(x.return_price * x.return_quantity, 0) + coalesce(d.amount, 0), 0
  FROM i LEFT JOIN s ON s.return_id = i.return_id AND s.seq = x.return_item_seq_id
  LEFT JOIN d ON d.return_id = i.return_id AND d.seq = x.return_item_seq_id
  LEFT JOIN order_header h ON h.order_id = x.order_id WHERE x.status_id = 'RETURN_COMPLETED'
  UNION ALL SELECT a.entry_date, h.product_store_id, 0, 0, 0, x.amount
  FROM a LEFT JOIN order_header h ON h.order_id = x.order_id WHERE x.return_adjustment_type_id = 'APPEASEMENT')
SELECT strftime(moment AT TIME ZONE 'UTC', '%Y-%m') AS month, product_store_id, coalesce(sum(gross), 0) AS gross_sales,
       coalesce(sum(promo), 0) AS promotions, coalesce(sum(back), 0) AS returned_sales,
       coalesce(sum(credit), 0) AS appeasements, gross_sales + promotions - returned_sales - appeasements AS net_sales
FROM parts GROUP BY ALL
"""
