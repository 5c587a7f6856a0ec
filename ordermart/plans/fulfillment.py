"""Sales item fulfillment: status history, brokering, outcomes and the fulfillment fact.

The status history holds one row per transition; an item's status can repeat
(double submissions at the same time, re-completions later). Milestones and
brokering always look at the item's whole history. The fact has one row per
latest completion (or cancellation) event of a single-unit sales item, ties
kept, enriched with order, ship group, adjustment, milestone, brokering and
shipment fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.codes import item_problem, whole_number
from ordermart.functions.dates import cursor_text, date_key, hours_between
from ordermart.operators.aggregates import status_milestones
from ordermart.operators.combine import union_branches
from ordermart.operators.keys import fact_key
from ordermart.operators.latest import latest_row, latest_with_ties
from ordermart.operators.slicing import current_status_events, cursor_slice
from ordermart.plans.adjustments import HEADER_SEQ, item_adjustment_sums, order_shipping_charges
from ordermart.schemas import ORDER_ITEM_FULFILLMENT_FACT, conform
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources, write_table

ITEM_KEYS = ["order_id", "order_item_seq_id"]

# Item lifecycle statuses and the milestone column each one feeds.
ITEM_MILESTONES = {
    "item_created_date": "ITEM_CREATED",
    "item_approved_date": "ITEM_APPROVED",
    "item_completed_date": "ITEM_COMPLETED",
    "item_cancelled_date": "ITEM_CANCELLED",
}

BROKERED = "BROKERED"


def item_history(order_status: DataFrame) -> DataFrame:
    """Item-level status rows (those with an item sequence)."""
    return order_status.filter(F.col("order_item_seq_id").isNotNull())


def item_status_milestones(order_status: DataFrame) -> DataFrame:
    """Latest time of each lifecycle status per item, over the whole history."""
    return status_milestones(item_history(order_status), ITEM_KEYS, ITEM_MILESTONES)


def latest_item_events(order_status: DataFrame, status: str) -> DataFrame:
    """All events of ``status`` at the item's latest time of that status, ties kept."""
    events = item_history(order_status).filter(F.col("status_id") == status)
    return latest_with_ties(events, ITEM_KEYS, "status_datetime")


def latest_item_completions(order_status: DataFrame) -> DataFrame:
    return latest_item_events(order_status, "ITEM_COMPLETED") \
        .select("order_status_id", *ITEM_KEYS, "status_datetime", "status_user_login")


def latest_brokering(order_facility_change: DataFrame) -> DataFrame:
    """Exactly one latest brokering decision per item.

    Only the exact code ``BROKERED`` counts. Latest change time first, null
    times last; ties go to the greatest change id.
    """
    brokered = order_facility_change.filter(F.col("change_reason_enum_id") == BROKERED)
    latest = latest_row(brokered, ITEM_KEYS, [F.col("change_datetime").desc_nulls_last(),
                                               F.col("order_facility_change_id").desc()])
    return latest.select(*ITEM_KEYS, "order_facility_change_id", "facility_id",
                         F.col("change_datetime").alias("brokered_date"),
                         F.col("comments").alias("brokered_comments"))


def completed_item_timeline(order_status: DataFrame, order_facility_change: DataFrame) -> DataFrame:
    """Each latest completion with its created and approved milestones and last brokering."""
    base = latest_item_completions(order_status)
    milestones = item_status_milestones(order_status).select(*ITEM_KEYS, "item_created_date",
                                                             "item_approved_date")
    brokering = latest_brokering(order_facility_change).select(
        *ITEM_KEYS, "brokered_date", F.col("facility_id").alias("brokered_facility_id"))
    return (
        base.join(milestones, on=ITEM_KEYS, how="left")
        .join(brokering, on=ITEM_KEYS, how="left")
        .select("order_status_id", *ITEM_KEYS,
                F.col("status_datetime").alias("item_completed_date"),
                "item_created_date", "item_approved_date", "brokered_date", "brokered_facility_id")
    )


def item_outcomes(order_status: DataFrame) -> DataFrame:
    """Completed and cancelled items in one table, each with the latest time of its outcome."""
    timed = item_history(order_status).filter(F.col("status_datetime").isNotNull())
    latest = status_milestones(timed, ITEM_KEYS, {"completed": "ITEM_COMPLETED",
                                                  "cancelled": "ITEM_CANCELLED"})
    stacked = latest.select(*ITEM_KEYS, F.explode(F.array(
        F.struct(F.lit("completed").alias("outcome"), F.col("completed").alias("outcome_date")),
        F.struct(F.lit("cancelled").alias("outcome"), F.col("cancelled").alias("outcome_date")),
    )).alias("o"))
    return stacked.select(*ITEM_KEYS, "o.outcome", "o.outcome_date") \
        .filter(F.col("outcome_date").isNotNull())


def completed_events_in_window(order_status: DataFrame, lo, hi) -> DataFrame:
    """Item completion events with cursor in ``lo``..``hi`` (both included), in cursor order."""
    events = cursor_slice(order_status, "status_datetime", lo, hi, "status_id", "ITEM_COMPLETED")
    return events.select("order_status_id", *ITEM_KEYS, "status_datetime",
                         cursor_text("status_datetime").alias("cursor_date")) \
        .orderBy("cursor_date")


def daily_fulfilled_units_by_facility(order_header: DataFrame, order_item: DataFrame,
                                      order_status: DataFrame, order_item_ship_group: DataFrame,
                                      order_adjustment: DataFrame) -> DataFrame:
    """Units, net sales and mean hours from order to completion, by facility and completion day.

    Items are single-unit lines of sales orders with a timed completion and a
    ship group; each counts once, at its latest completion. Net sales adds the
    signed promotion discount to the unit price, a missing discount being 0.
    """
    items = order_item.filter(F.col("quantity") == 1) \
        .select(*ITEM_KEYS, "ship_group_seq_id", "unit_price").dropDuplicates(ITEM_KEYS)
    sales = order_header.filter(F.col("order_type_id") == "SALES_ORDER").select("order_id", "order_date")
    completed = item_history(order_status).filter(
        (F.col("status_id") == "ITEM_COMPLETED") & F.col("status_datetime").isNotNull()) \
        .groupBy(*ITEM_KEYS).agg(F.max("status_datetime").alias("completed_at"))
    groups = order_item_ship_group.select("order_id", "ship_group_seq_id", "facility_id") \
        .dropDuplicates(["order_id", "ship_group_seq_id"])
    discounts = item_adjustment_sums(order_adjustment.filter(F.col("order_item_seq_id") != HEADER_SEQ)) \
        .select(*ITEM_KEYS, "item_disc_per_unit")
    rows = (
        items.join(sales, on="order_id", how="inner")
        .join(completed, on=ITEM_KEYS, how="inner")
        .join(groups, on=["order_id", "ship_group_seq_id"], how="inner")
        .join(discounts, on=ITEM_KEYS, how="left")
    )
    net = F.when(F.col("unit_price").isNotNull(),
                 F.col("unit_price") + F.coalesce(F.col("item_disc_per_unit"), F.lit(0)))
    return rows.groupBy("facility_id", date_key("completed_at").alias("completion_day")).agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(net).cast("decimal(38,4)").alias("net_sales"),
        F.avg(hours_between("completed_at", "order_date")).alias("avg_hours_to_complete"),
    )


# The fulfillment fact.

def outcome_events(order_status: DataFrame, status: str, lo=None, hi=None) -> DataFrame:
    """Items' events of ``status`` at their latest time, ties kept, with their earlier milestones.

    ``events_in_window`` counts the item's timed events of that status in
    ``lo``..``hi``. One aggregate over the history gives all of it.
    """
    event = F.when((F.col("status_id") == status) & F.col("status_datetime").isNotNull(),
                   F.struct("status_datetime", "status_user_login"))
    items = item_history(order_status).groupBy(*ITEM_KEYS).agg(
        F.collect_list(event).alias("_events"),
        *[F.max(F.when(F.col("status_id") == ITEM_MILESTONES[name], F.col("status_datetime"))).alias(name)
          for name in ("item_created_date", "item_approved_date")])
    latest = F.array_max("_events")["status_datetime"]
    in_window = F.filter("_events", lambda e: (F.lit(lo).isNull() | (e["status_datetime"] >= F.lit(lo)))
                         & (F.lit(hi).isNull() | (e["status_datetime"] <= F.lit(hi))))
    return items.select(
        *ITEM_KEYS, "item_created_date", "item_approved_date", F.size(in_window).alias("events_in_window"),
        F.inline(F.filter("_events", lambda e: e["status_datetime"] == latest))) \
        .withColumnRenamed("status_user_login", "fulfilled_by_user_login_id")


def _fact_base(order_header: DataFrame, order_item: DataFrame, events: DataFrame,
               order_item_ship_group: DataFrame, order_adjustment: DataFrame,
               ship_group_required: bool) -> DataFrame:
    """Single-unit sales items at their latest events, with order, ship group and adjustments.

    Items that fail the quantity and price checks are quarantined and stay out.
    """
    items = order_item.filter((F.col("quantity") == 1) & item_problem().isNull()).select(
        *ITEM_KEYS, "ship_group_seq_id", F.col("external_id").alias("item_external_id"), "product_id",
        "item_description", whole_number("quantity", "quantity", strict=False).alias("quantity"),
        whole_number("cancel_quantity", "cancel_quantity", strict=False).alias("cancel_quantity"), "unit_price",
        F.col("status_id").alias("item_status_id"))
    headers = order_header.filter(F.col("order_type_id") == "SALES_ORDER").select(
        "order_id", F.col("status_id").alias("order_status"), "external_id", "order_name",
        "order_type_id", "product_store_id", "sales_channel_enum_id", "entry_date", "order_date",
        F.col("origin_facility_id").alias("order_origin_facility_id"), "priority")
    groups = order_item_ship_group.select(
        "order_id", "ship_group_seq_id", "shipment_method_type_id",
        F.col("last_updated_stamp").alias("ship_group_created_stamp"), "facility_id", F.lit(True).alias("_has_group"))
    base = (
        items.join(events, on=ITEM_KEYS, how="inner")
        .join(headers, on="order_id", how="inner")
        .join(groups, on=["order_id", "ship_group_seq_id"],
              how="inner" if ship_group_required else "left")
        .join(item_adjustment_sums(order_adjustment.filter(F.col("order_item_seq_id") != HEADER_SEQ)),
              on=ITEM_KEYS, how="left")
        .join(order_shipping_charges(order_adjustment), on="order_id", how="left")
    )
    return base.withColumn("order_date_dim_id", date_key("order_date"))


# Shipment statuses whose latest time each shipment milestone records.
SHIPMENT_MILESTONES = {"shipment_input_date": "SHIPMENT_INPUT", "shipment_packed_date": "SHIPMENT_PACKED",
                       "shipment_shipped_date": "SHIPMENT_SHIPPED"}
SHIPPED = "SHIPMENT_SHIPPED"
SALES_SHIPMENT = "SALES_SHIPMENT"

# A shipment row holds its items, statuses, order links and route segments as
# lists, so what belongs to one shipment is put together without any join.


def _status_time(code: str):
    own = F.filter("shipment_status", lambda status: status["status_id"] == code)
    return F.array_max(F.transform(own, lambda status: status["status_date"]))


def with_route(lines: DataFrame) -> DataFrame:
    """Lines repeated for every route segment of their shipment and every package on it; both are optional."""
    segments = lines.withColumn("_segment", F.explode_outer("shipment_route_segment"))
    packages = segments.withColumn("_package", F.explode_outer("_segment.shipment_package_route_seg"))
    address = F.col("_segment.postal_address")
    columns = {name: F.col("_segment")[name] for name in (
        "tracking_id_number", "origin_facility_id", "dest_facility_id", "dest_contact_mech_id", "actual_carrier_code",
        "actual_cost")}
    columns |= {f"dest_{name}": address[name] for name in (
        "state_province_geo_id", "city", "address1", "postal_code", "latitude", "longitude")}
    return packages.withColumns(columns).drop("_segment", "_package", "shipment_route_segment")


def shipment_lines(shipment: DataFrame) -> DataFrame:
    """One row per order item sent in a shipment, with the shipment's type, status, milestones, items and route."""
    return shipment.select(
        "shipment_id", F.col("shipment_type_id").alias("_type"), F.col("status_id").alias("_shipment_status"),
        *[_status_time(code).alias(name) for name, code in SHIPMENT_MILESTONES.items()],
        "shipment_item", "shipment_route_segment", F.inline("order_shipment")).drop("quantity")


def completed_fulfillment_fact(order_header: DataFrame, order_item: DataFrame, order_status: DataFrame,
                               order_item_ship_group: DataFrame, order_adjustment: DataFrame,
                               order_facility_change: DataFrame, shipment: DataFrame, lo=None, hi=None) -> DataFrame:
    """Fulfillment fact rows of completed and shipped single-unit sales items.

    An item needs a shipped shipment item linked to it on its ship group, and
    its product is the shipped one. Each latest completion, route segment and
    package adds a row. Rows of sales shipments carry the milestones of item
    and shipment and repeat for every timed completion of the item; on other
    shipments these columns are null. Built from full history; only rows
    whose completion lies in ``lo``..``hi`` are kept, and only completions in
    that window repeat them.
    """
    events = outcome_events(order_status, "ITEM_COMPLETED", lo, hi)
    base = _fact_base(order_header, order_item, _in_window(events, "status_datetime", lo, hi), order_item_ship_group,
                      order_adjustment, ship_group_required=True)
    links = shipment_lines(shipment.filter(F.col("status_id") == SHIPPED))
    same_item = F.filter("shipment_item", lambda item: item["shipment_item_seq_id"] == F.col("shipment_item_seq_id"))
    shipped = with_route(links.withColumn("_item", F.explode(same_item))
                         .withColumn("_shipped_product", F.col("_item.product_id"))
                         .drop("_item", "shipment_item", "shipment_item_seq_id"))
    brokering = latest_brokering(order_facility_change).select(*ITEM_KEYS, "brokered_date", "brokered_comments")
    rows = base.join(shipped, on=[*ITEM_KEYS, "ship_group_seq_id"], how="inner") \
        .join(brokering, on=ITEM_KEYS, how="left")
    sales = F.col("_type").eqNullSafe(SALES_SHIPMENT)
    milestones = ("item_created_date", "item_approved_date", "brokered_date", "brokered_comments", *SHIPMENT_MILESTONES)
    repeats = F.when(sales, F.col("events_in_window")).otherwise(1)
    rows = rows.withColumns({name: F.when(sales, F.col(name)) for name in milestones}) \
        .withColumn("_repeat", F.explode(F.sequence(F.lit(1), repeats))) \
        .withColumn("product_id", F.col("_shipped_product")) \
        .withColumnRenamed("status_datetime", "item_completed_date") \
        .withColumn("item_completed_date_dim_id", date_key("item_completed_date"))
    return _keyed(rows)


def _in_window(df: DataFrame, cursor: str, lo, hi) -> DataFrame:
    return df if lo is None and hi is None else cursor_slice(df, cursor, lo, hi)


def cancelled_fulfillment_fact(order_header: DataFrame, order_item: DataFrame, order_status: DataFrame,
                               order_item_ship_group: DataFrame, order_adjustment: DataFrame,
                               order_facility_change: DataFrame, shipment: DataFrame | None = None, lo=None,
                               hi=None) -> DataFrame:
    """Fulfillment fact rows of cancelled single-unit sales items; the ship group is optional.

    Without ``shipment`` there is one row per latest cancellation. With it, a
    row survives with no shipment on its ship group or with one that is not
    shipped (a shipment without a status does not count as such), and carries
    that shipment's route; milestones of a shipment follow for sales shipments.
    """
    events = _in_window(outcome_events(order_status, "ITEM_CANCELLED", lo, hi), "status_datetime", lo, hi)
    rows = _fact_base(order_header, order_item, events, order_item_ship_group, order_adjustment,
                      ship_group_required=False)
    if shipment is not None:
        links = with_route(shipment_lines(shipment).drop("shipment_item", "shipment_item_seq_id", "shipment_shipped_date")) \
            .withColumnRenamed("ship_group_seq_id", "_group")
        rows = rows.withColumn("_group", F.when(F.col("_has_group"), F.col("ship_group_seq_id"))) \
            .join(links, on=[*ITEM_KEYS, "_group"], how="left") \
            .filter(F.col("shipment_id").isNull() | (F.col("_shipment_status") != SHIPPED))
        rows = rows.withColumns({name: F.when(F.col("_type") == SALES_SHIPMENT, F.col(name))
                                 for name in ("shipment_input_date", "shipment_packed_date")})
    brokering = latest_brokering(order_facility_change).select(*ITEM_KEYS, "brokered_date", "brokered_comments")
    return _keyed(rows.join(brokering, on=ITEM_KEYS, how="left")
                  .withColumnRenamed("status_datetime", "item_cancelled_date")
                  .withColumn("item_cancelled_date_dim_id", date_key("item_cancelled_date")))


FACT_GRAIN = ["order_id", "order_item_seq_id", "_outcome", "shipment_id", "product_id"]


def _keyed(fact: DataFrame) -> DataFrame:
    shaped = conform(fact, ORDER_ITEM_FULFILLMENT_FACT)
    outcome = F.when(F.col("item_completed_date").isNotNull(), F.lit("completed")) \
        .when(F.col("item_cancelled_date").isNotNull(), F.lit("cancelled"))
    keyed = fact_key(shaped.drop("order_item_fulfillment_fact_id").withColumn("_outcome", outcome),
                     FACT_GRAIN, out="order_item_fulfillment_fact_id")
    return conform(keyed, ORDER_ITEM_FULFILLMENT_FACT)


# Source tables of the fulfillment fact, in the order the builders take them.
FACT_TABLES = ("order_header", "order_item", "order_status", "order_item_ship_group", "order_adjustment",
               "order_facility_change", "shipment")


def fulfillment_fact(src_tables: dict[str, DataFrame], lo=None, hi=None) -> DataFrame:
    """Completed and cancelled rows together, as the fulfillment table holds them."""
    args = [src_tables[name] for name in FACT_TABLES]
    return union_branches(completed_fulfillment_fact(*args, lo=lo, hi=hi),
                          cancelled_fulfillment_fact(*args[:-1], lo=lo, hi=hi))


# Jobs over a folder of source tables.

def fact_sources(src: Sources) -> dict[str, DataFrame]:
    return {name: getattr(src, name) for name in FACT_TABLES}


def item_status_milestones_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_status_milestones(Sources(spark, folder).order_status)


def latest_item_completions_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_item_completions(Sources(spark, folder).order_status)


def latest_brokering_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_brokering(Sources(spark, folder).order_facility_change)


def completed_item_timeline_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return completed_item_timeline(src.order_status, src.order_facility_change)


def item_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    return item_outcomes(Sources(spark, folder).order_status)


def current_status_events_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return current_status_events(src.order_item, src.order_status).select(
        "order_status_id", *ITEM_KEYS, "status_id", "status_datetime")


# Cursor window of the completion export: March 2024, both ends included.
MARCH_2024 = (dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 31, 23, 59, 59, 999999))


def completed_events_in_window_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return completed_events_in_window(Sources(spark, folder).order_status, *MARCH_2024)


def daily_fulfilled_units_by_facility_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder, colocate_orders=True)
    return daily_fulfilled_units_by_facility(src.order_header, src.order_item, src.order_status,
                                             src.order_item_ship_group, src.order_adjustment)


def completed_fulfillment_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact, write it as a Parquet table of its own and return the stored rows."""
    ensure_utc(spark)
    fact = completed_fulfillment_fact(**fact_sources(Sources(spark, folder, colocate_orders=True)))
    return write_table(fact, "order_item_fulfillment_fact")


def cancelled_fulfillment_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    tables = fact_sources(Sources(spark, folder, colocate_orders=True))
    del tables["shipment"]
    return cancelled_fulfillment_fact(**tables)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.
# Windows in the Spark plans are written here as correlated subqueries.

ITEM_STATUS_MILESTONES_SQL = """
SELECT order_id, order_item_seq_id,
       max(CASE WHEN status_id = 'ITEM_CREATED' THEN status_datetime END) AS item_created_date,
       max(CASE WHEN status_id = 'ITEM_APPROVED' THEN status_datetime END) AS item_approved_date,
       max(CASE WHEN status_id = 'ITEM_COMPLETED' THEN status_datetime END) AS item_completed_date,
       max(CASE WHEN status_id = 'ITEM_CANCELLED' THEN status_datetime END) AS item_cancelled_date
FROM order_status WHERE order_item_seq_id IS NOT NULL
GROUP BY order_id, order_item_seq_id
"""

LATEST_ITEM_COMPLETIONS_SQL = """
SELECT order_status_id, order_id, order_item_seq_id, status_datetime, status_user_login
FROM order_status s
WHERE status_id = 'ITEM_COMPLETED' AND status_datetime IS NOT NULL AND order_item_seq_id IS NOT NULL
  AND status_datetime = (SELECT max(s2.status_datetime) FROM order_status s2
                         WHERE s2.status_id = 'ITEM_COMPLETED'
                           AND s2.order_id IS NOT DISTINCT FROM s.order_id
                           AND s2.order_item_seq_id = s.order_item_seq_id)
"""

LATEST_BROKERING_SQL = """
SELECT order_id, order_item_seq_id, order_facility_change_id, facility_id,
       change_datetime AS brokered_date, comments AS brokered_comments
FROM order_facility_change c
WHERE change_reason_enum_id = 'BROKERED'
  AND NOT EXISTS (
    SELECT 1 FROM order_facility_change c2
    WHERE c2.change_reason_enum_id = 'BROKERED'
      AND c2.order_id IS NOT DISTINCT FROM c.order_id
      AND c2.order_item_seq_id IS NOT DISTINCT FROM c.order_item_seq_id
      AND c2.order_facility_change_id <> c.order_facility_change_id
      AND ((c2.change_datetime IS NOT NULL AND c.change_datetime IS NULL)
           OR c2.change_datetime > c.change_datetime
           OR (c2.change_datetime IS NOT DISTINCT FROM c.change_datetime
               AND c2.order_facility_change_id > c.order_facility_change_id)))
"""

COMPLETED_ITEM_TIMELINE_SQL = f"""
WITH base AS ({LATEST_ITEM_COMPLETIONS_SQL}),
     m AS ({ITEM_STATUS_MILESTONES_SQL}),
     b AS ({LATEST_BROKERING_SQL})
SELECT base.order_status_id, base.order_id, base.order_item_seq_id,
       base.status_datetime AS item_completed_date, m.item_created_date, m.item_approved_date,
       b.brokered_date, b.facility_id AS brokered_facility_id
FROM base
LEFT JOIN m ON m.order_id = base.order_id AND m.order_item_seq_id = base.order_item_seq_id
LEFT JOIN b ON b.order_id = base.order_id AND b.order_item_seq_id = base.order_item_seq_id
"""

ITEM_OUTCOMES_SQL = """
SELECT order_id, order_item_seq_id, 'completed' AS outcome, max(status_datetime) AS outcome_date
FROM order_status
WHERE status_id = 'ITEM_COMPLETED' AND order_item_seq_id IS NOT NULL AND status_datetime IS NOT NULL
GROUP BY order_id, order_item_seq_id
UNION ALL
SELECT order_id, order_item_seq_id, 'cancelled', max(status_datetime)
FROM order_status
WHERE status_id = 'ITEM_CANCELLED' AND order_item_seq_id IS NOT NULL AND status_datetime IS NOT NULL
GROUP BY order_id, order_item_seq_id
"""

CURRENT_STATUS_EVENTS_SQL = """
SELECT s.order_status_id, s.order_id, s.order_item_seq_id, s.status_id, s.status_datetime
FROM order_item i JOIN order_status s
  ON s.order_id = i.order_id AND s.order_item_seq_id = i.order_item_seq_id AND s.status_id = i.status_id
"""

COMPLETED_EVENTS_IN_WINDOW_SQL = """
SELECT order_status_id, order_id, order_item_seq_id, status_datetime,
       strftime(status_datetime AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS cursor_date
FROM order_status
WHERE status_id = 'ITEM_COMPLETED'
  AND status_datetime >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
  AND status_datetime <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00'
ORDER BY cursor_date
"""

DAILY_FULFILLED_UNITS_BY_FACILITY_SQL = """
WITH items AS (
  SELECT DISTINCT ON (i.order_id, i.order_item_seq_id)
         i.order_id, i.order_item_seq_id, i.ship_group_seq_id, i.unit_price
  FROM order_item i WHERE i.quantity = 1
), done AS (
  SELECT order_id, order_item_seq_id, max(status_datetime) AS completed_at
  FROM order_status
  WHERE status_id = 'ITEM_COMPLETED' AND status_datetime IS NOT NULL AND order_item_seq_id IS NOT NULL
  GROUP BY ALL
), sg AS (
  SELECT DISTINCT ON (order_id, ship_group_seq_id) order_id, ship_group_seq_id, facility_id
  FROM order_item_ship_group
), disc AS (
  SELECT order_id, order_item_seq_id,
         sum(CASE WHEN order_adjustment_type_id = 'EXT_PROMO_ADJUSTMENT' THEN amount END) AS d
  FROM order_adjustment GROUP BY ALL
)
SELECT sg.facility_id, CAST(done.completed_at AT TIME ZONE 'UTC' AS DATE) AS completion_day,
       count(*) AS units,
       CAST(sum(items.unit_price + coalesce(disc.d, 0)) AS DECIMAL(38,4)) AS net_sales,
       avg((epoch_us(done.completed_at) - epoch_us(h.order_date)) / 3600000000.0) AS avg_hours_to_complete
FROM items
JOIN order_header h ON h.order_id = items.order_id AND h.order_type_id = 'SALES_ORDER'
JOIN done ON done.order_id = items.order_id AND done.order_item_seq_id = items.order_item_seq_id
JOIN sg ON sg.order_id = items.order_id AND sg.ship_group_seq_id = items.ship_group_seq_id
LEFT JOIN disc ON disc.order_id = items.order_id AND disc.order_item_seq_id = items.order_item_seq_id
GROUP BY ALL
"""

COMPLETED_FULFILLMENT_FACT_SQL = f"""
WITH done AS ({LATEST_ITEM_COMPLETIONS_SQL}), m AS ({ITEM_STATUS_MILESTONES_SQL}), b AS ({LATEST_BROKERING_SQL}),
every_done AS (
  SELECT order_id, order_item_seq_id FROM order_status
  WHERE status_id = 'ITEM_COMPLETED' AND status_datetime IS NOT NULL
), sums AS (
  SELECT order_id, order_item_seq_id,
         sum(amount) FILTER (order_adjustment_type_id = 'EXT_PROMO_ADJUSTMENT') AS discount,
         sum(amount) FILTER (order_adjustment_type_id = 'SALES_TAX') AS tax
  FROM order_adjustment GROUP BY ALL
), charges AS (
  SELECT order_id, sum(amount) AS shipping FROM order_adjustment
  WHERE order_adjustment_type_id IN ('SHIPPING_CHARGES', 'SHIPPING_SALES_TAX', 'EXT_SHIP_ADJUSTMENT') GROUP BY ALL
), links AS (SELECT shipment_id, shipment_type_id, unnest(order_shipment, recursive := true)
             FROM shipment WHERE status_id = 'SHIPMENT_SHIPPED'),
lines AS (SELECT shipment_id, unnest(shipment_item, recursive := true) FROM shipment),
moves AS (SELECT shipment_id, unnest(shipment_status, recursive := true) FROM shipment),
dates AS (
  SELECT shipment_id, max(status_date) FILTER (status_id = 'SHIPMENT_INPUT') AS input,
         max(status_date) FILTER (status_id = 'SHIPMENT_PACKED') AS packed,
         max(status_date) FILTER (status_id = 'SHIPMENT_SHIPPED') AS shipped
  FROM moves GROUP BY ALL
), segments AS (SELECT shipment_id, unnest(shipment_route_segment) AS seg FROM shipment),
packages AS (SELECT shipment_id, seg.shipment_route_segment_id AS segment_id, unnest(seg.shipment_package_route_seg) AS box
             FROM segments)
SELECT i.order_id, i.order_item_seq_id, h.status_id AS order_status, i.external_id AS item_external_id, h.order_date,
       CAST(h.order_date AT TIME ZONE 'UTC' AS DATE) AS order_date_dim_id, charges.shipping AS shipping_charges,
       lines.product_id, i.unit_price, done.status_datetime AS item_completed_date,
       CASE WHEN t.sales THEN m.item_created_date END AS item_created_date,
       CASE WHEN t.sales THEN m.item_approved_date END AS item_approved_date,
       CASE WHEN t.sales THEN b.brokered_date END AS brokered_date,
       CASE WHEN t.sales THEN b.brokered_comments END AS brokered_comments,
       g.facility_id, g.last_updated_stamp AS ship_group_created_stamp, seg.dest_contact_mech_id,
       seg.postal_address.city AS dest_city, seg.postal_address.latitude AS dest_latitude, seg.tracking_id_number,
       links.shipment_id, CASE WHEN t.sales THEN dates.input END AS shipment_input_date,
       CASE WHEN t.sales THEN dates.packed END AS shipment_packed_date,
       CASE WHEN t.sales THEN dates.shipped END AS shipment_shipped_date,
       seg.origin_facility_id, seg.dest_facility_id, seg.actual_cost, sums.discount AS item_disc_per_unit,
       sums.tax AS item_tax_amount, done.status_user_login AS fulfilled_by_user_login_id
FROM order_item i
JOIN done USING (order_id, order_item_seq_id)
JOIN order_header h ON h.order_id = i.order_id AND h.order_type_id = 'SALES_ORDER'
JOIN order_item_ship_group g ON g.order_id = i.order_id AND g.ship_group_seq_id = i.ship_group_seq_id
JOIN links ON links.order_id = i.order_id AND links.order_item_seq_id = i.order_item_seq_id
          AND links.ship_group_seq_id = i.ship_group_seq_id
JOIN lines ON lines.shipment_id = links.shipment_id AND lines.shipment_item_seq_id = links.shipment_item_seq_id
CROSS JOIN LATERAL (SELECT coalesce(links.shipment_type_id = 'SALES_SHIPMENT', false) AS sales) t
LEFT JOIN every_done e ON t.sales AND e.order_id = i.order_id AND e.order_item_seq_id = i.order_item_seq_id
LEFT JOIN segments ON segments.shipment_id = links.shipment_id
LEFT JOIN packages ON packages.shipment_id = segments.shipment_id
                  AND packages.segment_id = segments.seg.shipment_route_segment_id
LEFT JOIN dates ON dates.shipment_id = links.shipment_id
LEFT JOIN m ON m.order_id = i.order_id AND m.order_item_seq_id = i.order_item_seq_id
LEFT JOIN b ON b.order_id = i.order_id AND b.order_item_seq_id = i.order_item_seq_id
LEFT JOIN sums ON sums.order_id = i.order_id AND sums.order_item_seq_id = i.order_item_seq_id
LEFT JOIN charges ON charges.order_id = i.order_id
WHERE i.quantity = 1 AND i.unit_price IS NOT NULL
  AND (i.cancel_quantity IS NULL OR i.cancel_quantity = floor(i.cancel_quantity))
"""
