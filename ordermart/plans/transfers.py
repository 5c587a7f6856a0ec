"""Transfer orders: stock moved between facilities, and the transfer order item fact.

A transfer is closed when its order is completed or cancelled. Each closed
item is paired with every terminal order event and every terminal item event
of its history; an event time is sent to the completion or the cancellation
column by its status, and rows are never merged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.codes import item_problem, when_status, whole_number
from ordermart.functions.dates import date_key
from ordermart.operators.combine import enrich, union_branches
from ordermart.operators.keys import fact_key
from ordermart.operators.slicing import cursor_slice
from ordermart.schemas import TRANSFER_ORDER_ITEM_FACT, conform
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources

ITEM_KEYS = ["order_id", "order_item_seq_id"]
TRANSFER_ORDER = "TRANSFER_ORDER"
CLOSED_ORDER = ("ORDER_COMPLETED", "ORDER_CANCELLED")
CLOSED_ITEM = ("ITEM_COMPLETED", "ITEM_CANCELLED")

# Cursor window of the item-creation enrichment: the year 2024, both ends included.
YEAR_2024 = (dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31, 23, 59, 59, 999999))


def closed_transfers(order_header: DataFrame) -> DataFrame:
    return order_header.filter((F.col("order_type_id") == TRANSFER_ORDER) & F.col("status_id").isin(*CLOSED_ORDER))


def closed_transfer_items(order_header: DataFrame, order_item: DataFrame) -> DataFrame:
    orders = closed_transfers(order_header).select("order_id")
    return order_item.filter(F.col("status_id").isin(*CLOSED_ITEM)).join(orders, on="order_id", how="inner")


def transfer_item_terminal_events(order_header: DataFrame, order_item: DataFrame,
                                  order_status: DataFrame) -> DataFrame:
    """Each closed transfer item paired with each of its terminal item events."""
    items = closed_transfer_items(order_header, order_item).select(
        *ITEM_KEYS, F.col("status_id").alias("item_status_id"))
    events = order_status.filter(F.col("status_id").isin(*CLOSED_ITEM)).select(
        "order_status_id", *ITEM_KEYS, F.col("status_id").alias("_event"), "status_datetime")
    rows = items.join(events, on=ITEM_KEYS, how="inner")
    done = when_status("_event", "ITEM_COMPLETED", "status_datetime")
    cancelled = when_status("_event", "ITEM_CANCELLED", "status_datetime")
    return rows.select("order_status_id", *ITEM_KEYS, "item_status_id",
                       done.alias("item_completed_date"), date_key(done).alias("item_completed_date_dim_id"),
                       cancelled.alias("item_cancelled_date"),
                       date_key(cancelled).alias("item_cancelled_date_dim_id"))


def transfer_item_creation(order_status: DataFrame, lo=None, hi=None) -> DataFrame:
    """Item creation events with cursor in ``lo``..``hi``, of any order type, with their date key."""
    events = cursor_slice(order_status, "status_datetime", lo, hi, "status_id", "ITEM_CREATED")
    return events.select("order_status_id", *ITEM_KEYS,
                         F.col("status_datetime").alias("order_item_creation_date"),
                         date_key("status_datetime").alias("order_item_creation_date_dim_id"))


def sent_and_received(shipment: DataFrame) -> DataFrame:
    """Order items in each shipment with quantity and time sent, repeated for every receipt of the shipped line.

    A shipment that never left has no ``shipment_id`` and no shipped date, but
    keeps its receipts. Quantities are null where they are not whole numbers.
    """
    lines = shipment.select("shipment_id", "shipment_status", "shipment_receipt", F.inline("order_shipment"))
    shipped = F.filter("shipment_status", lambda status: status["status_id"] == "SHIPMENT_SHIPPED")
    received = F.filter("shipment_receipt", lambda receipt: receipt["shipment_item_seq_id"] == F.col("shipment_item_seq_id"))
    events = lines.withColumn("_shipped", F.explode_outer(shipped)).withColumn("_received", F.explode_outer(received))
    return events.select(
        *ITEM_KEYS, "ship_group_seq_id", whole_number("quantity", "quantity", strict=False).alias("shipped_quantity"),
        F.when(F.col("_shipped").isNotNull(), F.col("shipment_id")).alias("shipment_id"),
        F.col("_shipped.status_date").alias("shipped_date"),
        whole_number("_received.quantity_accepted", "quantity_accepted", strict=False).alias("received_quantity"),
        F.col("_received.datetime_received").alias("received_date"))


def transfer_items(order_header: DataFrame, order_item: DataFrame, order_status: DataFrame,
                   order_item_ship_group: DataFrame, shipment: DataFrame) -> DataFrame:
    """Items of closed transfers with quantities and dates ordered, sent and received, origin and destination.

    An item sent in several lots, or received in several, has a row for each.
    """
    orders = closed_transfers(order_header).select(
        "order_id", "order_name", F.col("entry_date").alias("order_entry_date"),
        F.col("status_id").alias("order_status"), "sales_channel_enum_id", "product_store_id",
        "status_flow_id", "order_date", "external_id", "priority")
    order_events = order_status.filter(F.col("status_id").isin(*CLOSED_ORDER)).select(
        "order_id", F.col("status_id").alias("_oevent"), F.col("status_datetime").alias("_otime"),
        F.col("status_user_login").alias("status_user_login_id"))
    item_events = order_status.filter(F.col("status_id").isin(*CLOSED_ITEM)).select(
        *ITEM_KEYS, F.col("status_id").alias("_ievent"), F.col("status_datetime").alias("_itime"),
        F.col("status_user_login").alias("item_status_user_login_id"))
    items = order_item.filter(F.col("status_id").isin(*CLOSED_ITEM) & item_problem().isNull()).select(
        *ITEM_KEYS, "ship_group_seq_id", "requested_ship_meth_type_id",
        F.col("external_id").alias("item_external_id"), F.col("status_id").alias("order_item_status_id"),
        whole_number("quantity", "quantity", strict=False).alias("ordered_quantity"), "product_id", "item_description",
        whole_number("cancel_quantity", "cancel_quantity", strict=False).alias("cancel_quantity"))
    groups = order_item_ship_group.select(
        "order_id", "ship_group_seq_id", F.col("facility_id").alias("origin_facility_id"),
        F.col("order_facility_id").alias("destination_facility_id"))
    rows = (
        orders.join(items, on="order_id", how="inner")
        .join(order_events, on="order_id", how="inner")
        .join(item_events, on=ITEM_KEYS, how="inner")
        .join(groups, on=["order_id", "ship_group_seq_id"], how="left")
        .join(sent_and_received(shipment), on=[*ITEM_KEYS, "ship_group_seq_id"], how="left")
    )
    o_done = when_status("_oevent", "ORDER_COMPLETED", "_otime")
    o_cancel = when_status("_oevent", "ORDER_CANCELLED", "_otime")
    i_done = when_status("_ievent", "ITEM_COMPLETED", "_itime")
    i_cancel = when_status("_ievent", "ITEM_CANCELLED", "_itime")
    return rows.withColumns({
        "order_entry_date_dim_id": date_key("order_entry_date"),
        "order_date_dim_id": date_key("order_date"),
        "order_completion_date": o_done, "order_completion_date_dim_id": date_key(o_done),
        "order_cancellation_date": o_cancel, "order_cancellation_date_dim_id": date_key(o_cancel),
        "order_item_completion_date": i_done, "order_item_completion_date_dim_id": date_key(i_done),
        "order_item_cancellation_date": i_cancel, "order_item_cancellation_date_dim_id": date_key(i_cancel),
        "_closed_at": F.col("_otime"),
    })


def transfer_order_item_fact(order_header: DataFrame, order_item: DataFrame, order_status: DataFrame,
                             order_item_ship_group: DataFrame, shipment: DataFrame, lo=None, hi=None) -> DataFrame:
    """The transfer order item fact.

    Listed items and products received without an order line fill one table.
    Rows are selected by closing time in ``lo``..``hi`` and enriched with the
    item's creation events (searched without a window, so an item created
    before the window still gets its date); manual rows have no item sequence
    and so never match.
    """
    receipts = shipment.select(F.inline("shipment_receipt"))
    base = union_branches(
        transfer_items(order_header, order_item, order_status, order_item_ship_group, shipment),
        transfer_manual_receipts(order_header, order_item, order_status, order_item_ship_group, receipts))
    if lo is not None or hi is not None:
        base = cursor_slice(base, "_closed_at", lo, hi)
    created = transfer_item_creation(order_status).drop("order_status_id")
    fact = enrich(base, created, ITEM_KEYS)
    shaped = conform(fact, TRANSFER_ORDER_ITEM_FACT).drop("transfer_order_item_fact_id")
    keyed = fact_key(shaped, ["order_id", "order_item_seq_id", "product_id", "shipment_id"],
                     out="transfer_order_item_fact_id")
    return conform(keyed, TRANSFER_ORDER_ITEM_FACT)


MANUALLY_ADDED = "Manually Added"


def unlisted_receipts(shipment_receipt: DataFrame) -> DataFrame:
    """Accepted quantity and last receipt time per order and product of receipts that name no order line.

    The product may be on the order as well: such receipts count too.
    """
    receipts = shipment_receipt.filter(F.col("order_id").isNotNull() & F.col("order_item_seq_id").isNull())
    return receipts.groupBy("order_id", "product_id").agg(F.sum("quantity_accepted").alias("received_quantity"),
                                                          F.max("datetime_received").alias("received_date"))


def transfer_manual_receipts(order_header: DataFrame, order_item: DataFrame, order_status: DataFrame,
                             order_item_ship_group: DataFrame, shipment_receipt: DataFrame) -> DataFrame:
    """Products received on a closed transfer without an order line.

    Each is paired with every terminal order event and every ship group of
    the order; ordered and shipped quantities are 0 and the item is marked
    as manually added, with no item sequence.
    """
    orders = closed_transfers(order_header).select(
        "order_id", "order_name", F.col("entry_date").alias("order_entry_date"),
        F.col("status_id").alias("order_status"), "sales_channel_enum_id", "product_store_id",
        "status_flow_id", "order_date", "external_id", "priority")
    order_events = order_status.filter(F.col("status_id").isin(*CLOSED_ORDER)).select(
        "order_id", F.col("status_id").alias("_oevent"), F.col("status_datetime").alias("_otime"),
        F.col("status_user_login").alias("status_user_login_id"))
    groups = order_item_ship_group.select("order_id", F.col("facility_id").alias("origin_facility_id"),
                                          F.col("order_facility_id").alias("destination_facility_id"))
    rows = unlisted_receipts(shipment_receipt).join(orders, on="order_id", how="inner") \
        .join(order_events, on="order_id", how="inner").join(groups, on="order_id", how="inner")
    o_done = when_status("_oevent", "ORDER_COMPLETED", "_otime")
    o_cancel = when_status("_oevent", "ORDER_CANCELLED", "_otime")
    return rows.withColumns({
        "order_entry_date_dim_id": date_key("order_entry_date"), "order_date_dim_id": date_key("order_date"),
        "order_completion_date": o_done, "order_completion_date_dim_id": date_key(o_done),
        "order_cancellation_date": o_cancel, "order_cancellation_date_dim_id": date_key(o_cancel),
        "order_item_status_id": F.lit(MANUALLY_ADDED), "ordered_quantity": F.lit(0).cast("bigint"),
        "shipped_quantity": F.lit(0).cast("bigint"), "_closed_at": F.col("_otime"),
    })


# Jobs over a folder of source tables.

def transfer_item_terminal_events_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder, colocate_orders=True)
    return transfer_item_terminal_events(src.order_header, src.order_item, src.order_status)


def transfer_item_creation_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return transfer_item_creation(Sources(spark, folder).order_status, *YEAR_2024)


def transfer_order_item_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder, colocate_orders=True)
    return transfer_order_item_fact(src.order_header, src.order_item, src.order_status,
                                    src.order_item_ship_group, src.shipment)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.

TRANSFER_ITEM_TERMINAL_EVENTS_SQL = """
SELECT s.order_status_id, i.order_id, i.order_item_seq_id, i.status_id AS item_status_id,
       CASE WHEN s.status_id = 'ITEM_COMPLETED' THEN s.status_datetime END AS item_completed_date,
       CASE WHEN s.status_id = 'ITEM_COMPLETED' THEN CAST(s.status_datetime AT TIME ZONE 'UTC' AS DATE) END
         AS item_completed_date_dim_id,
       CASE WHEN s.status_id = 'ITEM_CANCELLED' THEN s.status_datetime END AS item_cancelled_date,
       CASE WHEN s.status_id = 'ITEM_CANCELLED' THEN CAST(s.status_datetime AT TIME ZONE 'UTC' AS DATE) END
         AS item_cancelled_date_dim_id
FROM order_header h
JOIN order_item i ON i.order_id = h.order_id AND i.status_id IN ('ITEM_COMPLETED', 'ITEM_CANCELLED')
JOIN order_status s ON s.order_id = i.order_id AND s.order_item_seq_id = i.order_item_seq_id
  AND s.status_id IN ('ITEM_COMPLETED', 'ITEM_CANCELLED')
WHERE h.order_type_id = 'TRANSFER_ORDER' AND h.status_id IN ('ORDER_COMPLETED', 'ORDER_CANCELLED')
"""

TRANSFER_ITEM_CREATION_SQL = """
SELECT order_status_id, order_id, order_item_seq_id, status_datetime AS order_item_creation_date,
       CAST(status_datetime AT TIME ZONE 'UTC' AS DATE) AS order_item_creation_date_dim_id
FROM order_status
WHERE status_id = 'ITEM_CREATED'
  AND status_datetime >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND status_datetime <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
"""
