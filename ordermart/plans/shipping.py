"""How parcels travelled: carrier costs by routing strategy, shipping faults, and lead times of transfers.

A shipment holds its parcels' items, route segments, statuses and receipts as
lists. What concerns one shipment is worked out within its row; only the
results are joined to orders, on keys of single items or ship groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import hours_between
from ordermart.operators.aggregates import list_total
from ordermart.operators.latest import latest_row
from ordermart.plans.fulfillment import BROKERED, ITEM_KEYS, SHIPPED
from ordermart.plans.orders import sales_orders
from ordermart.plans.transfers import TRANSFER_ORDER
from ordermart.sources.tables import Sources

RETURNED = "RETURN_COMPLETED"
# Return reasons for which the sender is to blame.
SENDER_FAULTS = ("RTN_DEFECTIVE", "RTN_WRONG_ITEM")
QTY = "decimal(38,6)"


def carrier_cost_by_routing_strategy(order_facility_change: DataFrame, order_header: DataFrame,
                                     shipment: DataFrame) -> DataFrame:
    """Carrier cost of the items that each routing group and rule brokered last, and how many another facility sent.

    A shipment's cost is split equally among the order items in it. Items
    that were assigned by hand, not by a routing run, are left out.
    """
    brokered = order_facility_change.filter(F.col("change_reason_enum_id") == BROKERED)
    latest = latest_row(brokered, ITEM_KEYS, [F.col("change_datetime").desc_nulls_last(),
                                              F.col("order_facility_change_id").desc()])
    routed = latest.dropna(subset=["routing_group_id", "order_routing_id", "routing_rule_id", "routing_run_id"]).join(
        order_header.select("order_id"), "order_id", "left_semi")

    named = F.filter("order_shipment", lambda entry: entry["order_id"].isNotNull() & entry["order_item_seq_id"].isNotNull())
    items = F.array_distinct(F.transform(named, lambda entry: F.struct(entry["order_id"], entry["order_item_seq_id"])))
    cost = list_total("shipment_route_segment", lambda segment: segment["actual_cost"]).cast("double")
    parcels = shipment.filter(F.col("status_id") == SHIPPED).select(
        items.alias("items"), F.try_divide(cost, F.size(items)).alias("share"),
        F.col("shipment_route_segment")["origin_facility_id"].alias("origins"))
    sent = parcels.select(F.inline("items").alias(*ITEM_KEYS), "share", "origins").groupBy(*ITEM_KEYS).agg(
        F.sum("share").alias("cost"), F.flatten(F.collect_list("origins")).alias("origins"))
    as_routed = F.coalesce(F.array_contains("origins", F.col("facility_id")), F.lit(False))
    return routed.join(sent, ITEM_KEYS, "left").groupBy("routing_group_id", "routing_rule").agg(
        F.count("*").alias("brokered_items"), F.count("cost").alias("shipped_items"),
        F.count_if(F.col("cost").isNotNull() & ~as_routed).alias("shipped_elsewhere"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("carrier_cost")
    ).withColumn("cost_per_item", F.try_divide("carrier_cost", "shipped_items"))


def shipping_quality_by_facility(shipment: DataFrame, order_header: DataFrame, order_item: DataFrame,
                                 return_header: DataFrame) -> DataFrame:
    """Shipped lines per sending facility: how many held another product than ordered, came back, or came back at its fault."""
    lines = shipment.filter(F.col("status_id") == SHIPPED).select(
        F.array_min(F.col("shipment_route_segment")["origin_facility_id"]).alias("facility_id"),
        F.explode("order_shipment").alias("line"), "shipment_item")
    packed = F.filter("shipment_item", lambda item: item["shipment_item_seq_id"] == F.col("line.shipment_item_seq_id"))
    lines = lines.select("facility_id", "line.order_id", "line.order_item_seq_id",
                         F.transform(packed, lambda item: item["product_id"]).alias("packed"))
    returned = return_header.select(F.inline("return_item")).filter(F.col("status_id") == RETURNED).groupBy(*ITEM_KEYS).agg(
        F.lit(True).alias("returned"), F.bool_or(F.col("return_reason_id").isin(*SENDER_FAULTS)).alias("fault"))
    ordered = order_item.select(*ITEM_KEYS, "product_id").join(sales_orders(order_header).select("order_id"), "order_id")
    return lines.join(ordered, ITEM_KEYS).join(returned, ITEM_KEYS, "left").groupBy("facility_id").agg(
        F.count("*").alias("shipped_lines"),
        F.count_if(F.exists("packed", lambda product: product != F.col("product_id"))).alias("wrong_product_lines"),
        F.count_if("returned").alias("returned_lines"), F.count_if("fault").alias("fault_lines")
    ).withColumn("fault_rate", F.col("fault_lines") / F.col("shipped_lines"))


def transfer_lead_times_by_lane(order_header: DataFrame, order_item_ship_group: DataFrame, shipment: DataFrame) -> DataFrame:
    """Lots sent between each two facilities: what arrived of them, and hours to ship and in transit.

    A lot ships when its shipment is first marked so and arrives with its last
    receipt. Lots of an unknown ship group form a lane without facilities.
    """
    sent = F.filter("shipment_status", lambda event: event["status_id"] == SHIPPED)
    lots = shipment.filter(F.col("status_id") == SHIPPED).select(
        F.explode("order_shipment").alias("lot"), "shipment_receipt",
        F.array_min(F.transform(sent, lambda event: event["status_date"])).alias("shipped_at"))
    own = F.filter("shipment_receipt", lambda receipt: receipt["shipment_item_seq_id"] == F.col("lot.shipment_item_seq_id"))
    lots = lots.select("lot.order_id", "lot.ship_group_seq_id", F.col("lot.quantity").alias("shipped"), "shipped_at",
                       own.alias("receipts")).select(
        "order_id", "ship_group_seq_id", "shipped", "shipped_at",
        list_total("receipts", lambda receipt: receipt["quantity_accepted"]).alias("received"),
        F.coalesce(F.size("receipts") <= 0, F.lit(True)).alias("awaited"),
        F.array_max(F.transform("receipts", lambda receipt: receipt["datetime_received"])).alias("arrived_at"))
    transfers = order_header.filter(F.col("order_type_id") == TRANSFER_ORDER).select("order_id", "entry_date")
    lanes = order_item_ship_group.select("order_id", "ship_group_seq_id", F.col("facility_id").alias("origin_facility_id"),
                                         F.col("order_facility_id").alias("destination_facility_id"))
    transit = hours_between("arrived_at", "shipped_at")
    return lots.join(transfers, "order_id").join(lanes, ["order_id", "ship_group_seq_id"], "left").groupBy(
        "origin_facility_id", "destination_facility_id").agg(
        F.count("*").alias("lots"), F.coalesce(F.sum("shipped"), F.lit(0)).cast(QTY).alias("shipped_quantity"),
        F.sum("received").cast(QTY).alias("received_quantity"), F.count_if("awaited").alias("awaiting_lots"),
        F.avg(hours_between("shipped_at", "entry_date")).alias("avg_hours_to_ship"),
        F.avg(transit).alias("avg_hours_in_transit"), F.max(transit).alias("max_hours_in_transit"))


def carrier_cost_by_routing_strategy_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return carrier_cost_by_routing_strategy(src.order_facility_change, src.order_header, src.shipment)


def shipping_quality_by_facility_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return shipping_quality_by_facility(src.shipment, src.order_header, src.order_item, src.return_header)


def transfer_lead_times_by_lane_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return transfer_lead_times_by_lane(src.order_header, src.order_item_ship_group, src.shipment)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.

CARRIER_COST_BY_ROUTING_STRATEGY_SQL = """
WITH b AS (SELECT * FROM order_facility_change WHERE change_reason_enum_id = 'BROKERED'
           QUALIFY row_number() OVER (PARTITION BY order_id, order_item_seq_id
                                      ORDER BY change_datetime DESC NULLS LAST, order_facility_change_id DESC) = 1),
r AS (SELECT b.* FROM b JOIN order_header USING (order_id) WHERE routing_group_id IS NOT NULL
      AND order_routing_id IS NOT NULL AND routing_rule_id IS NOT NULL AND routing_run_id IS NOT NULL),
sent AS (SELECT * FROM shipment WHERE status_id = 'SHIPMENT_SHIPPED'),
l AS (SELECT DISTINCT shipment_id, x.order_id, x.order_item_seq_id
      FROM (SELECT shipment_id, unnest(order_shipment) AS x FROM sent)
      WHERE x.order_id IS NOT NULL AND x.order_item_seq_id IS NOT NULL),
g AS (SELECT shipment_id, x.origin_facility_id AS origin, x.actual_cost AS cost
      FROM (SELECT shipment_id, unnest(shipment_route_segment) AS x FROM sent)),
c AS (SELECT shipment_id, sum(cost) AS cost FROM g GROUP BY ALL),
n AS (SELECT shipment_id, count(*) AS n FROM l GROUP BY ALL),
s AS (SELECT l.order_id, l.order_item_seq_id, sum(coalesce(c.cost, 0)::DOUBLE / n.n) AS cost
      FROM l JOIN n USING (shipment_id) LEFT JOIN c USING (shipment_id) GROUP BY ALL),
o AS (SELECT DISTINCT l.order_id, l.order_item_seq_id, g.origin AS facility_id FROM l JOIN g USING (shipment_id))
SELECT routing_group_id, routing_rule, count(*) AS brokered_items, count(s.cost) AS shipped_items,
       count(*) FILTER (s.cost IS NOT NULL AND o.order_id IS NULL) AS shipped_elsewhere,
       coalesce(sum(s.cost), 0) AS carrier_cost,
       CASE WHEN count(s.cost) > 0 THEN sum(s.cost) / count(s.cost) END AS cost_per_item
FROM r LEFT JOIN s USING (order_id, order_item_seq_id) LEFT JOIN o USING (order_id, order_item_seq_id, facility_id)
GROUP BY ALL
"""

SHIPPING_QUALITY_BY_FACILITY_SQL = """
WITH sent AS (SELECT * FROM shipment WHERE status_id = 'SHIPMENT_SHIPPED'),
f AS (SELECT shipment_id, min(x.origin_facility_id) AS facility_id
      FROM (SELECT shipment_id, unnest(shipment_route_segment) AS x FROM sent) GROUP BY ALL),
l AS (SELECT shipment_id, x.order_id, x.order_item_seq_id, x.shipment_item_seq_id AS seq
      FROM (SELECT shipment_id, unnest(order_shipment) AS x FROM sent)),
p AS (SELECT shipment_id, x.shipment_item_seq_id AS seq, x.product_id
      FROM (SELECT shipment_id, unnest(shipment_item) AS x FROM sent)),
b AS (SELECT x.order_id, x.order_item_seq_id, x.return_reason_id AS reason
      FROM (SELECT unnest(return_item) AS x FROM return_header) WHERE x.status_id = 'RETURN_COMPLETED'),
t AS (SELECT f.facility_id,
             EXISTS (SELECT 1 FROM p WHERE p.shipment_id = l.shipment_id AND p.seq = l.seq AND p.product_id <> i.product_id) AS wrong,
             EXISTS (SELECT 1 FROM b WHERE b.order_id = l.order_id AND b.order_item_seq_id = l.order_item_seq_id) AS back,
             EXISTS (SELECT 1 FROM b WHERE b.order_id = l.order_id AND b.order_item_seq_id = l.order_item_seq_id
                     AND b.reason IN ('RTN_DEFECTIVE', 'RTN_WRONG_ITEM')) AS fault
      FROM l JOIN order_item i USING (order_id, order_item_seq_id) JOIN order_header h USING (order_id)
      LEFT JOIN f USING (shipment_id) WHERE h.order_type_id = 'SALES_ORDER')
SELECT facility_id, count(*) AS shipped_lines, count(*) FILTER (wrong) AS wrong_product_lines,
       count(*) FILTER (back) AS returned_lines, count(*) FILTER (fault) AS fault_lines,
       count(*) FILTER (fault) / count(*) AS fault_rate
FROM t GROUP BY ALL
"""

TRANSFER_LEAD_TIMES_BY_LANE_SQL = """
WITH sent AS (SELECT * FROM shipment WHERE status_id = 'SHIPMENT_SHIPPED'),
e AS (SELECT shipment_id, min(x.status_date) AS shipped_at
      FROM (SELECT shipment_id, unnest(shipment_status) AS x FROM sent) WHERE x.status_id = 'SHIPMENT_SHIPPED' GROUP BY ALL),
r AS (SELECT shipment_id, x.shipment_item_seq_id AS seq, sum(coalesce(x.quantity_accepted, 0)) AS received,
             max(x.datetime_received) AS arrived_at
      FROM (SELECT shipment_id, unnest(shipment_receipt) AS x FROM sent) GROUP BY ALL),
l AS (SELECT shipment_id, x.order_id, x.ship_group_seq_id, x.shipment_item_seq_id AS seq, x.quantity
      FROM (SELECT shipment_id, unnest(order_shipment) AS x FROM sent)),
t AS (SELECT g.facility_id, g.order_facility_id, l.quantity, r.seq IS NULL AS awaited, r.received,
             (epoch_us(e.shipped_at) - epoch_us(h.entry_date)) / 3.6e9 AS to_ship,
             (epoch_us(r.arrived_at) - epoch_us(e.shipped_at)) / 3.6e9 AS transit
      FROM l JOIN order_header h USING (order_id) LEFT JOIN order_item_ship_group g USING (order_id, ship_group_seq_id)
      LEFT JOIN e USING (shipment_id) LEFT JOIN r USING (shipment_id, seq) WHERE h.order_type_id = 'TRANSFER_ORDER')
SELECT facility_id AS origin_facility_id, order_facility_id AS destination_facility_id, count(*) AS lots,
       coalesce(sum(quantity), 0) AS shipped_quantity, coalesce(sum(received), 0) AS received_quantity,
       count(*) FILTER (awaited) AS awaiting_lots, avg(to_ship) AS avg_hours_to_ship,
       avg(transit) AS avg_hours_in_transit, max(transit) AS max_hours_in_transit
FROM t GROUP BY ALL
"""
