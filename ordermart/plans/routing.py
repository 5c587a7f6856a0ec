"""Brokering and routing: which facility each sales item was sent to, and how routing performed.

Routing history has one row per facility change of an item: the first
brokering (from ``_NA_``), rejections, releases and manual reassignments.
Reason codes are compared exactly; ``brokered`` in lower case is a different
code from ``BROKERED``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import hours_between
from ordermart.operators.keys import grain_hash
from ordermart.operators.latest import latest_row
from ordermart.plans.fulfillment import (ITEM_KEYS, LATEST_BROKERING_SQL, item_status_milestones,
                                         latest_brokering)
from ordermart.schemas import ORDER_FACILITY_CHANGE_FACT, conform
from ordermart.sources.tables import Sources

BROKERED = "BROKERED"
REJECTED = "REJECTED"
# Facility id of an item not yet brokered anywhere.
UNASSIGNED = "_NA_"


def order_facility_change_fact(order_facility_change: DataFrame, order_header: DataFrame,
                               routing_groups: DataFrame | None = None, routings: DataFrame | None = None,
                               rules: DataFrame | None = None, runs: DataFrame | None = None) -> DataFrame:
    """One row per change that routing made to an item of a sales order, with its store.

    Such a change names its routing group, routing, rule and run; manual
    changes do not and are left out. The names of the four come from their
    own tables when given and stay null otherwise.
    """
    sales = order_header.filter(F.col("order_type_id") == "SALES_ORDER").select("order_id", "product_store_id")
    routed = order_facility_change.dropna(
        subset=["routing_group_id", "order_routing_id", "routing_rule_id", "routing_run_id"])
    changes = routed.join(sales, on="order_id", how="inner")
    if routing_groups is not None:
        changes = changes.join(routing_groups.select("routing_group_id",
                                                     F.col("group_name").alias("routing_group_name")),
                               on="routing_group_id", how="inner")
    if routings is not None:
        changes = changes.join(routings.select("order_routing_id",
                                               F.col("routing_name").alias("order_routing_name")),
                               on="order_routing_id", how="inner")
    if rules is not None:
        changes = changes.join(rules.select("routing_rule_id", F.col("rule_name").alias("routing_rule_name"),
                                            "assignment_enum_id"), on="routing_rule_id", how="inner")
    if runs is not None:
        changes = changes.join(runs.select("routing_run_id", "routing_batch_id"), on="routing_run_id",
                               how="inner")
    keyed = changes.withColumn("order_facility_change_fact_id", grain_hash(["order_facility_change_id"]))
    return conform(keyed, ORDER_FACILITY_CHANGE_FACT)


def facility_rejection_stats(order_facility_change: DataFrame) -> DataFrame:
    """Per facility, how often routing assigned items to it and how often it rejected them.

    Each change is read once and split into its two roles (assigned-to and
    moved-from), so one aggregation answers both counts.
    """
    roles = order_facility_change.select(F.explode(F.array(
        F.struct(F.col("facility_id").alias("facility_id"), F.lit(1).alias("a"), F.lit(0).alias("r")),
        F.struct(F.col("from_facility_id").alias("facility_id"), F.lit(0).alias("a"),
                 F.when(F.col("change_reason_enum_id") == REJECTED, 1).otherwise(0).alias("r")),
    )).alias("role")).select("role.*")
    roles = roles.filter(F.col("facility_id").isNotNull() & (F.col("facility_id") != UNASSIGNED))
    out = roles.groupBy("facility_id").agg(F.sum("a").cast("bigint").alias("assignments"),
                                           F.sum("r").cast("bigint").alias("rejections"))
    return out.withColumn("rejection_rate", F.when(F.col("assignments") > 0,
                                                   F.col("rejections") / F.col("assignments")))


def routing_rule_outcomes(order_facility_change: DataFrame) -> DataFrame:
    """Per routing rule, items it brokered and how many of those were moved again later.

    An item counts as rerouted under a rule when any of its timed changes is
    later than its earliest brokering under that rule.
    """
    timed = order_facility_change.filter(F.col("change_datetime").isNotNull())
    brokered = timed.filter((F.col("change_reason_enum_id") == BROKERED) & F.col("routing_rule_id").isNotNull()) \
        .groupBy("routing_rule_id", *ITEM_KEYS).agg(F.min("change_datetime").alias("_first"))
    last_change = timed.groupBy(*ITEM_KEYS).agg(F.max("change_datetime").alias("_last"))
    per_item = brokered.join(last_change, on=ITEM_KEYS, how="left")
    return per_item.groupBy("routing_rule_id").agg(
        F.count(F.lit(1)).alias("brokered_items"),
        F.count(F.when(F.col("_last") > F.col("_first"), 1)).alias("rerouted_items"),
    )


def first_brokering(order_facility_change: DataFrame) -> DataFrame:
    """Each item's earliest timed brokering; ties go to the smallest change id."""
    timed = order_facility_change.filter((F.col("change_reason_enum_id") == BROKERED)
                                         & F.col("change_datetime").isNotNull())
    return latest_row(timed, ITEM_KEYS, [F.col("change_datetime").asc(),
                                         F.col("order_facility_change_id").asc()]) \
        .select(*ITEM_KEYS, "facility_id", F.col("change_datetime").alias("first_brokered"))


def brokering_latency_by_facility(order_status: DataFrame, order_facility_change: DataFrame) -> DataFrame:
    """Mean hours from item creation to first brokering, per facility first brokered to."""
    created = item_status_milestones(order_status).select(*ITEM_KEYS, "item_created_date") \
        .filter(F.col("item_created_date").isNotNull())
    rows = first_brokering(order_facility_change).join(created, on=ITEM_KEYS, how="inner")
    return rows.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg(hours_between("first_brokered", "item_created_date")).alias("avg_hours"),
    )


def ship_group_brokering_mismatch(order_item: DataFrame, order_item_ship_group: DataFrame,
                                  order_facility_change: DataFrame) -> DataFrame:
    """Items whose last brokering names another facility than their ship group."""
    items = order_item.select(*ITEM_KEYS, "ship_group_seq_id").dropDuplicates(ITEM_KEYS)
    groups = order_item_ship_group.select("order_id", "ship_group_seq_id",
                                          F.col("facility_id").alias("ship_group_facility_id")) \
        .dropDuplicates(["order_id", "ship_group_seq_id"])
    last = latest_brokering(order_facility_change).select(
        *ITEM_KEYS, F.col("facility_id").alias("brokered_facility_id"))
    rows = last.join(items, on=ITEM_KEYS, how="inner") \
        .join(groups, on=["order_id", "ship_group_seq_id"], how="inner")
    return rows.filter(~F.col("ship_group_facility_id").eqNullSafe(F.col("brokered_facility_id"))) \
        .select(*ITEM_KEYS, "brokered_facility_id", "ship_group_facility_id")


def brokered_to_completed_hours(order_status: DataFrame, order_facility_change: DataFrame) -> DataFrame:
    """Per facility of an item's last brokering: completed items and hours from that brokering to completion.

    Items need a timed last brokering and a latest completion time; hours can
    be negative when a completion was recorded before the last reassignment.
    """
    last = latest_brokering(order_facility_change).filter(F.col("brokered_date").isNotNull()) \
        .select(*ITEM_KEYS, "facility_id", "brokered_date")
    done = item_status_milestones(order_status).select(*ITEM_KEYS, "item_completed_date") \
        .filter(F.col("item_completed_date").isNotNull())
    hours = hours_between("item_completed_date", "brokered_date")
    return last.join(done, on=ITEM_KEYS, how="inner").groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("completed_items"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


# Jobs over a folder of source tables.

def order_facility_change_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return order_facility_change_fact(src.order_facility_change, src.order_header)


def facility_rejection_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_rejection_stats(Sources(spark, folder).order_facility_change)


def routing_rule_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    return routing_rule_outcomes(Sources(spark, folder).order_facility_change)


def brokering_latency_by_facility_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return brokering_latency_by_facility(src.order_status, src.order_facility_change)


def brokered_to_completed_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return brokered_to_completed_hours(src.order_status, src.order_facility_change)


def ship_group_brokering_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder, colocate_orders=True)
    return ship_group_brokering_mismatch(src.order_item, src.order_item_ship_group, src.order_facility_change)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.

FACILITY_REJECTION_STATS_SQL = """
WITH f AS (
  SELECT facility_id AS f FROM order_facility_change
  UNION SELECT from_facility_id FROM order_facility_change),
n AS (
  SELECT f AS facility_id,
         (SELECT count(*) FROM order_facility_change c WHERE c.facility_id = f.f) AS assignments,
         (SELECT count(*) FROM order_facility_change c WHERE c.from_facility_id = f.f
            AND c.change_reason_enum_id = 'REJECTED') AS rejections
  FROM f WHERE f IS NOT NULL AND f <> '_NA_')
SELECT facility_id, assignments, rejections,
       CASE WHEN assignments = 0 THEN NULL ELSE rejections / assignments END AS rejection_rate
FROM n
"""

ROUTING_RULE_OUTCOMES_SQL = """
WITH b AS (
  SELECT DISTINCT routing_rule_id, order_id, order_item_seq_id FROM order_facility_change
  WHERE change_reason_enum_id = 'BROKERED' AND routing_rule_id IS NOT NULL AND change_datetime IS NOT NULL)
SELECT routing_rule_id, count(*) AS brokered_items,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM order_facility_change x JOIN order_facility_change y
           ON y.order_id = x.order_id AND y.order_item_seq_id = x.order_item_seq_id
         WHERE x.order_id = b.order_id AND x.order_item_seq_id = b.order_item_seq_id
           AND x.change_reason_enum_id = 'BROKERED' AND x.routing_rule_id = b.routing_rule_id
           AND y.change_datetime > x.change_datetime)) AS rerouted_items
FROM b GROUP BY routing_rule_id
"""

BROKERING_LATENCY_BY_FACILITY_SQL = """
WITH c AS (SELECT * FROM order_facility_change
           WHERE change_reason_enum_id = 'BROKERED' AND change_datetime IS NOT NULL),
first AS (
  SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM c c2 WHERE c2.order_id IS NOT DISTINCT FROM c.order_id
      AND c2.order_item_seq_id IS NOT DISTINCT FROM c.order_item_seq_id
      AND (c2.change_datetime < c.change_datetime
           OR (c2.change_datetime = c.change_datetime
               AND c2.order_facility_change_id < c.order_facility_change_id)))),
created AS (
  SELECT order_id, order_item_seq_id, max(status_datetime) AS created FROM order_status
  WHERE status_id = 'ITEM_CREATED' AND order_item_seq_id IS NOT NULL GROUP BY ALL)
SELECT first.facility_id, count(*) AS items,
       avg((epoch_us(first.change_datetime) - epoch_us(created.created)) / 3600000000.0) AS avg_hours
FROM first JOIN created ON created.order_id = first.order_id
  AND created.order_item_seq_id = first.order_item_seq_id
WHERE created.created IS NOT NULL
GROUP BY first.facility_id
"""

SHIP_GROUP_BROKERING_MISMATCH_SQL = """
WITH c AS (SELECT * FROM order_facility_change WHERE change_reason_enum_id = 'BROKERED'),
last AS (
  SELECT * FROM c WHERE NOT EXISTS (
    SELECT 1 FROM c c2 WHERE c2.order_id IS NOT DISTINCT FROM c.order_id
      AND c2.order_item_seq_id IS NOT DISTINCT FROM c.order_item_seq_id
      AND c2.order_facility_change_id <> c.order_facility_change_id
      AND ((c2.change_datetime IS NOT NULL AND c.change_datetime IS NULL)
           OR c2.change_datetime > c.change_datetime
           OR (c2.change_datetime IS NOT DISTINCT FROM c.change_datetime
               AND c2.order_facility_change_id > c.order_facility_change_id))))
SELECT DISTINCT last.order_id, last.order_item_seq_id, last.facility_id AS brokered_facility_id,
       g.facility_id AS ship_group_facility_id
FROM last
JOIN order_item i ON i.order_id = last.order_id AND i.order_item_seq_id = last.order_item_seq_id
JOIN order_item_ship_group g ON g.order_id = i.order_id AND g.ship_group_seq_id = i.ship_group_seq_id
WHERE g.facility_id IS DISTINCT FROM last.facility_id
"""

BROKERED_TO_COMPLETED_HOURS_SQL = f"""
WITH b AS ({LATEST_BROKERING_SQL}),
done AS (
  SELECT order_id, order_item_seq_id, max(status_datetime) AS completed FROM order_status
  WHERE status_id = 'ITEM_COMPLETED' AND order_item_seq_id IS NOT NULL GROUP BY ALL)
SELECT b.facility_id, count(*) AS completed_items,
       avg((epoch_us(done.completed) - epoch_us(b.brokered_date)) / 3600000000.0) AS avg_hours,
       max((epoch_us(done.completed) - epoch_us(b.brokered_date)) / 3600000000.0) AS max_hours
FROM b JOIN done ON done.order_id = b.order_id AND done.order_item_seq_id = b.order_item_seq_id
WHERE b.brokered_date IS NOT NULL AND done.completed IS NOT NULL
GROUP BY b.facility_id
"""
