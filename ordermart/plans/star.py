"""Star joins: facts with their dimensions, and facts linked to the fulfillment grain.

Dimension lookups are left joins, so a fact row without a matching
dimension row is kept with null attributes and no fact row is repeated:
each dimension is unique on its key. The date dimension is bounded by its
day range and the code dimension is a fixed code list, so both are
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.combine import union_branches
from ordermart.plans.adjustments import HEADER_SEQ
from ordermart.plans.dimensions import (CALENDAR_FROM, CALENDAR_THRU, MID_2025, catalog_products, date_day_dimension,
                                        enumeration_dimension, known_facilities)
from ordermart.plans.inventory import inventory_fact_frame
from ordermart.plans.fulfillment import completed_fulfillment_fact_job, fact_sources, fulfillment_fact
from ordermart.plans.returns import appeasement_fact_job, return_item_fact_job
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources, write_table

ITEM_KEYS = ["order_id", "order_item_seq_id"]


def inventory_movements_star(fact: DataFrame, date_dim: DataFrame, enum_dim: DataFrame) -> DataFrame:
    """Movement fact rows with day name, month and weekend flag of their date, and reason name."""
    days = date_dim.select(F.col("date_value").alias("effective_date_dim_id"), "day_name", "year_and_month",
                           "is_week_end")
    reasons = enum_dim.select(F.col("enum_id").alias("reason_enum_id"), F.col("enum_name").alias("reason_name"))
    rows = fact.join(F.broadcast(days), on="effective_date_dim_id", how="left") \
        .join(reasons, on="reason_enum_id", how="left")
    return rows.select("inventory_item_id", "inventory_item_detail_seq_id", "facility_id", "product_id",
                       "effective_date_dim_id", "day_name", "year_and_month", "is_week_end", "reason_enum_id",
                       "reason_name", "quantity_on_hand_diff")


# What a linked row takes over from the fulfillment fact, where the rows it links to agree.
FACT_LINK = ("order_item_fulfillment_fact_id", "ship_group_seq_id", "facility_id")


def link_to_fulfillment(rows: DataFrame, fulfillment: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join rows to the fulfillment grain after reducing it to one row per ``keys``.

    Reducing first keeps the link to-one: an order-level row (such as an
    appeasement) is not repeated for every item of its order.
    """
    grain = fulfillment.groupBy(*keys).agg(
        *(F.when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in FACT_LINK if name in fulfillment.columns),
        F.count(F.lit(1)).alias("linked_rows"))
    return rows.join(grain, on=keys, how="left")


def link_facts_to_fulfillment(order_adjustment: DataFrame, returns: DataFrame, appeasements: DataFrame,
                              fulfillment: DataFrame) -> DataFrame:
    """Each adjustment, returned item and appeasement once, with the fulfillment fact row and facility it belongs to.

    Rows that name an item link on order and item; whole-order adjustments
    (``_NA_``) and appeasements link on the order. A row that links to several
    fact rows or facilities carries none of them, only their number.
    ``link_grain`` says which link was made ('item', 'order'); it is null when
    the fact has no such row.
    """
    rows = union_branches(
        order_adjustment.select(F.lit("adjustment").alias("source"), F.col("order_adjustment_id").alias("source_id"), *ITEM_KEYS,
                                F.col("order_adjustment_type_id").alias("type_id"), "amount"),
        returns.select(F.lit("return").alias("source"), F.col("return_item_fact_id").alias("source_id"), *ITEM_KEYS,
                       F.col("return_item_type_id").alias("type_id"), F.col("return_price").alias("amount")),
        appeasements.select(F.lit("appeasement").alias("source"), F.col("appeasement_fact_id").alias("source_id"), "order_id",
                            F.lit(HEADER_SEQ).alias("order_item_seq_id"), F.col("return_type_id").alias("type_id"), "amount"))
    whole_order = F.col("order_item_seq_id").eqNullSafe(HEADER_SEQ)
    linked = [link_to_fulfillment(rows.filter(own), fulfillment, keys).withColumn(
        "link_grain", F.when(F.col("linked_rows").isNotNull(), F.lit(grain)))
        for own, keys, grain in ((whole_order, ["order_id"], "order"), (~whole_order, ITEM_KEYS, "item"))]
    return linked[0].unionByName(linked[1]).select(
        *rows.columns, "order_item_fulfillment_fact_id", "facility_id", "linked_rows", "link_grain")


# The roles in which the fulfillment fact names a facility.
FACILITY_ROLES = ("facility", "origin_facility", "dest_facility")


def fulfillment_fact_star(fact: DataFrame, products: DataFrame, facilities: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Every fulfillment fact row once, with its product, its facilities in three roles and its completion day.

    Dimension rows are unique on their keys; what has none keeps nulls. The
    facility dimension is joined once for each role.
    """
    named = products.select("product_id", "product_name", F.col("primary_product_category_name").alias("category_name"), "sku",
                            F.col("feature_color").alias("color"), F.col("feature_size").alias("size"))
    days = date_dim.select(
        F.col("date_value").alias("item_completed_date_dim_id"), F.col("day_name").alias("completed_day_name"),
        F.col("year_and_month").alias("completed_year_and_month"), F.col("is_week_end").alias("completed_on_week_end"))
    rows = fact.join(named, on="product_id", how="left").join(F.broadcast(days), on="item_completed_date_dim_id", how="left")
    for role in FACILITY_ROLES:
        columns = [F.col("facility_id").alias(f"{role}_id"), F.col("facility_name").alias(f"{role}_name")]
        if role == "facility":
            columns += [F.col("parent_type_id").alias("facility_kind"), F.col("state_province_geo_id").alias("facility_region")]
        rows = rows.join(facilities.select(*columns), on=f"{role}_id", how="left")
    return rows.select(
        "order_item_fulfillment_fact_id", *ITEM_KEYS, "shipment_id", "product_id", "product_name", "category_name", "sku",
        "color", "size", "facility_id", "facility_name", "facility_kind", "facility_region", "origin_facility_id",
        "origin_facility_name", "dest_facility_id", "dest_facility_name", "item_completed_date_dim_id", "completed_day_name",
        "completed_year_and_month", "completed_on_week_end", "unit_price", "actual_cost")


# Jobs over a folder of source tables.

def inventory_movements_star_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return inventory_movements_star(inventory_fact_frame(src),
                                    date_day_dimension(spark, CALENDAR_FROM, CALENDAR_THRU),
                                    enumeration_dimension(src.enumeration))


def link_adjustments_to_fulfillment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Adjustments, returns and appeasements with their links. The fulfillment fact is built and stored once."""
    ensure_utc(spark)
    src = Sources(spark, folder, colocate_orders=True)
    fact = write_table(fulfillment_fact(fact_sources(src)), "order_item_fulfillment_fact")
    return link_facts_to_fulfillment(src.order_adjustment, return_item_fact_job(spark, folder),
                                     appeasement_fact_job(spark, folder), fact)


def fulfillment_fact_star_job(spark: SparkSession, folder: str) -> DataFrame:
    fact = completed_fulfillment_fact_job(spark, folder)
    src = Sources(spark, folder)
    return fulfillment_fact_star(fact, catalog_products(src.product), known_facilities(src.facility, MID_2025),
                                 date_day_dimension(spark, CALENDAR_FROM, CALENDAR_THRU))
