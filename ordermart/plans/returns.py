"""Returns and appeasements: the return item fact and the appeasement fact.

A return item enters the fact when it is now ``RETURN_COMPLETED``; it is
dated by every history row of that status, and repeated once per
``RETURN_RECEIVED`` event and per return shipment. Appeasements are
goodwill credits recorded as ``APPEASEMENT`` return adjustments, whatever
the return's status. Both facts carry the order, its shipping address, the
return's external id (unique among unexpired identifications, or an error)
and the return's refunded total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.aggregates import sum_by_types
from ordermart.operators.combine import one_per_key, unique_lookup
from ordermart.operators.keys import fact_key
from ordermart.operators.slicing import current_status_events, unexpired
from ordermart.schemas import APPEASEMENT_FACT, RETURN_ITEM_FACT, conform
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources

RETURN_KEYS = ["return_id", "return_item_seq_id"]
HEADER_SEQ = "_NA_"
REFUND_TYPE = "RTN_REFUND"
# Return adjustment types summed per item, and the return-level shipping type.
ITEM_REFUND_TYPES = {"return_discount_amt": "RET_EXT_PRM_ADJ", "total_tax_refund_amt": "RET_SALES_TAX_ADJ"}
SHIPPING_REFUND_TYPE = "RET_SHIPPING_ADJ"
APPEASEMENT = "APPEASEMENT"
SHIPPING_LOCATION = "SHIPPING_LOCATION"
PAYMENT_REFUNDED = "PAYMENT_REFUNDED"
# Identification type of a return's id in the web shop, and the source tag
# every return row carries (also when the return has no such id).
EXTERNAL_RETURN_ID_TYPE = "SHOPIFY_RTN_ID"
DATA_SOURCE = "SHOPIFY"
# Identifications that ended by this instant are left out.
MID_2025 = dt.datetime(2025, 6, 30)


def refunded_total(return_item_response: DataFrame, order_payment_preference: DataFrame) -> DataFrame:
    """Per return, the refunded payment total of its return-level responses."""
    refunded = order_payment_preference.filter(F.col("status_id") == PAYMENT_REFUNDED) \
        .select("order_payment_preference_id", "max_amount")
    return return_item_response.filter(F.col("return_item_seq_id") == HEADER_SEQ) \
        .select("return_id", "order_payment_preference_id") \
        .join(refunded, on="order_payment_preference_id", how="inner") \
        .groupBy("return_id").agg(F.sum("max_amount").alias("return_refunded_total"))


def order_ship_to(order_contact_mech: DataFrame, postal_address: DataFrame) -> DataFrame:
    """One shipping address per order (the smallest contact id), as ``order_org_*`` columns."""
    contact = one_per_key(order_contact_mech.filter(F.col("contact_mech_purpose_type_id") == SHIPPING_LOCATION),
                          ["order_id"], "contact_mech_id")
    address = postal_address.select(
        "contact_mech_id", F.col("city").alias("order_org_city"),
        F.col("postal_code").alias("order_org_postal_code"),
        F.col("country_geo_id").alias("order_org_country_geo_id"),
        F.col("state_province_geo_id").alias("order_org_state_province_geo_id"),
        F.col("municipality_geo_id").alias("order_org_municipality_geo_id"),
        F.col("longitude").alias("order_org_longitude"), F.col("latitude").alias("order_org_latitude"))
    return contact.join(address, on="contact_mech_id", how="left").drop("contact_mech_id")


def _order_columns(order_header: DataFrame) -> DataFrame:
    return order_header.select("order_id", "order_type_id", "order_name", "external_id", "sales_channel_enum_id",
                               "order_date", F.col("entry_date").alias("order_entry_date"), "priority",
                               F.col("origin_facility_id").alias("order_origin_facility_id"), "product_store_id")


def _return_header_columns(return_header: DataFrame) -> DataFrame:
    return return_header.select(
        "return_id", "return_date", F.col("entry_date").alias("return_entry_date"),
        F.col("return_header_type_id").alias("return_type_id"), F.col("status_id").alias("return_status_id"),
        "destination_facility_id", "employee_id", F.col("created_by").alias("created_by_user_login"),
        "return_channel_enum_id")


def _external_ids(df: DataFrame, return_identification: DataFrame, as_of, id_type: str) -> DataFrame:
    ids = unexpired(return_identification.filter(F.col("return_identification_type_id") == id_type),
                    "thru_date", as_of).select("return_id", "id_value")
    return unique_lookup(df, ids, ["return_id"], "id_value", "external_return_id")


def return_item_fact(src: dict[str, DataFrame], as_of: dt.datetime, id_type: str = EXTERNAL_RETURN_ID_TYPE,
                     source_tag: str = DATA_SOURCE) -> DataFrame:
    """The return item fact from the return, order and payment sources in ``src``."""
    items = src["return_item"].filter(F.col("status_id") == "RETURN_COMPLETED")
    completed = current_status_events(items, src["return_status"], keys=RETURN_KEYS).select(
        *RETURN_KEYS, F.col("status_datetime").alias("return_item_completed_date"))
    received = src["return_status"].filter(F.col("status_id") == "RETURN_RECEIVED").select(
        *RETURN_KEYS, F.col("status_datetime").alias("return_item_received_date"),
        F.col("change_by_user_login_id").alias("received_by_user_login"))
    shipments = src["return_item_shipment"].select(*RETURN_KEYS, F.col("shipment_id").alias("return_shipment_id"))
    refunds = src["return_adjustment"].filter(F.col("return_type_id") == REFUND_TYPE)
    per_item = sum_by_types(refunds, RETURN_KEYS, {k: [v] for k, v in ITEM_REFUND_TYPES.items()},
                            "return_adjustment_type_id", "amount")
    shipping = sum_by_types(refunds.filter(F.col("return_item_seq_id") == HEADER_SEQ), ["return_id"],
                            {"return_shipping_amt": [SHIPPING_REFUND_TYPE]}, "return_adjustment_type_id", "amount")
    base = items.select(*RETURN_KEYS, "return_price", F.col("description").alias("return_item_description"),
                        "return_item_type_id", F.col("status_id").alias("return_item_status_id"),
                        "return_reason_id", "received_quantity", "return_quantity", "order_id",
                        "order_item_seq_id", "product_id") \
        .join(_return_header_columns(src["return_header"]), on="return_id", how="inner") \
        .join(completed, on=RETURN_KEYS, how="inner") \
        .join(_order_columns(src["order_header"]), on="order_id", how="left") \
        .join(order_ship_to(src["order_contact_mech"], src["postal_address"]), on="order_id", how="left") \
        .join(received, on=RETURN_KEYS, how="left") \
        .join(shipments, on=RETURN_KEYS, how="left") \
        .join(per_item, on=RETURN_KEYS, how="left") \
        .join(shipping, on="return_id", how="left") \
        .join(refunded_total(src["return_item_response"], src["order_payment_preference"]),
              on="return_id", how="left")
    fact = _external_ids(base, src["return_identification"], as_of, id_type) \
        .withColumn("data_source_id", F.lit(source_tag))
    shaped = conform(fact, RETURN_ITEM_FACT).drop("return_item_fact_id")
    keyed = fact_key(shaped, ["return_id", "return_item_seq_id", "return_shipment_id"], out="return_item_fact_id")
    return conform(keyed, RETURN_ITEM_FACT)


def appeasement_fact(src: dict[str, DataFrame], as_of: dt.datetime, id_type: str = EXTERNAL_RETURN_ID_TYPE,
                     source_tag: str = DATA_SOURCE) -> DataFrame:
    """The appeasement fact: one row per appeasement adjustment, whatever the return's status."""
    credits = src["return_adjustment"].filter(F.col("return_adjustment_type_id") == APPEASEMENT) \
        .select("return_id", "order_id", "comments", "description", "amount")
    base = _return_header_columns(src["return_header"]).join(credits, on="return_id", how="inner") \
        .join(_order_columns(src["order_header"]), on="order_id", how="left") \
        .join(order_ship_to(src["order_contact_mech"], src["postal_address"]), on="order_id", how="left") \
        .join(refunded_total(src["return_item_response"], src["order_payment_preference"]),
              on="return_id", how="left")
    fact = _external_ids(base, src["return_identification"], as_of, id_type) \
        .withColumn("data_source_id", F.lit(source_tag))
    shaped = conform(fact, APPEASEMENT_FACT).drop("appeasement_fact_id")
    keyed = fact_key(shaped, ["return_id", "order_id"], out="appeasement_fact_id")
    return conform(keyed, APPEASEMENT_FACT)


def return_sources(return_header: DataFrame, order_header: DataFrame) -> dict[str, DataFrame]:
    """The sources of both facts, from return rows that carry their items, events and payments as lists."""
    def entries(name: str) -> DataFrame:
        return return_header.select("return_id", F.inline(name))

    responses = entries("return_item_response")
    contacts = return_header.select(F.inline("order_contact_mech"))
    lists = ("return_item", "return_status", "return_adjustment", "return_identification", "return_item_shipment")
    return {name: entries(name) for name in lists} | {
        "return_header": return_header,
        "order_header": order_header,
        "return_item_response": responses.select(
            "return_id", "return_item_seq_id", "order_payment_preference.order_payment_preference_id"),
        # A payment or contact that several returns name is one row.
        "order_payment_preference": responses.select("order_payment_preference.*").dropDuplicates(
            ["order_payment_preference_id"]),
        "order_contact_mech": contacts.drop("postal_address"),
        "postal_address": contacts.select("contact_mech_id", "postal_address.*").dropDuplicates(["contact_mech_id"]),
    }


def return_item_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return return_item_fact(return_sources(src.return_header, src.order_header), MID_2025)


def appeasement_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return appeasement_fact(return_sources(src.return_header, src.order_header), MID_2025)
