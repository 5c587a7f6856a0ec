"""Return item and appeasement facts on small made-up source rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ordermart.plans import returns

T = dt.datetime


def sources(spark, identifications=None):
    # All rows below are made up for the test.
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)
    return {
        "return_header": df([("R1", "CUSTOMER_RETURN", "RETURN_COMPLETED", "WH_1", "E1", "u1", "RTN_STORE",
                              T(2024, 3, 1), T(2024, 3, 1, 10), T(2024, 3, 1, 10)),
                             ("R2", "CUSTOMER_RETURN", "RETURN_REQUESTED", "WH_2", None, "u2", None,
                              T(2024, 4, 1), T(2024, 4, 1), T(2024, 4, 1))],
                            "return_id string, return_header_type_id string, status_id string, "
                            "destination_facility_id string, employee_id string, created_by string, "
                            "return_channel_enum_id string, return_date timestamp, entry_date timestamp, "
                            "created_stamp timestamp"),
        "return_item": df([("R1", "00001", "O1", "00001", "P1", "shirt", "RET_ITEM", "RETURN_COMPLETED", "SIZE",
                            D("20.0000"), D("1.000000"), D("1.000000")),
                           ("R1", "00002", "O1", "00002", "P2", "cap", "RET_ITEM", "RETURN_RECEIVED", "SIZE",
                            D("5.0000"), D("1.000000"), D("1.000000"))],
                          "return_id string, return_item_seq_id string, order_id string, order_item_seq_id string, "
                          "product_id string, description string, return_item_type_id string, status_id string, "
                          "return_reason_id string, return_price decimal(24,4), received_quantity decimal(26,6), "
                          "return_quantity decimal(26,6)"),
        "return_status": df([("R1", "00001", "RETURN_COMPLETED", "u1", T(2024, 3, 5), T(2024, 3, 5)),
                             ("R1", "00001", "RETURN_COMPLETED", "u1", T(2024, 3, 6), T(2024, 3, 6)),
                             ("R1", "00001", "RETURN_RECEIVED", "u9", T(2024, 3, 4), T(2024, 3, 4))],
                            "return_id string, return_item_seq_id string, status_id string, "
                            "change_by_user_login_id string, status_datetime timestamp, created_stamp timestamp"),
        "return_adjustment": df([("R1", "00001", "O1", "RET_EXT_PRM_ADJ", "RTN_REFUND", None, None, D("-2.0000")),
                                 ("R1", "00001", "O1", "RET_EXT_PRM_ADJ", "RTN_CREDIT", None, None, D("-9.0000")),
                                 ("R1", "_NA_", "O1", "RET_SHIPPING_ADJ", "RTN_REFUND", None, None, D("4.5000")),
                                 ("R2", "_NA_", "O1", "APPEASEMENT", None, "sorry", "goodwill", D("10.0000")),
                                 ("R2", "_NA_", "O9", "APPEASEMENT", None, "again", "goodwill", D("3.0000"))],
                                "return_id string, return_item_seq_id string, order_id string, "
                                "return_adjustment_type_id string, return_type_id string, comments string, "
                                "description string, amount decimal(24,4)"),
        "return_identification": identifications or df(
            [("R1", "SHOPIFY_RTN_ID", "#R-1", None), ("R1", "SHOPIFY_RTN_ID", "#old", T(2024, 1, 1)),
             ("R2", "OTHER_ID", "x", None)],
            "return_id string, return_identification_type_id string, id_value string, thru_date timestamp"),
        "return_item_response": df([("R1", "_NA_", "PP1"), ("R1", "_NA_", "PP2"), ("R1", "00001", "PP3")],
                                   "return_id string, return_item_seq_id string, order_payment_preference_id string"),
        "order_payment_preference": df([("PP1", "PAYMENT_REFUNDED", D("12.0000")),
                                        ("PP2", "PAYMENT_REFUNDED", D("8.5000")),
                                        ("PP3", "PAYMENT_REFUNDED", D("100.0000"))],
                                       "order_payment_preference_id string, status_id string, max_amount decimal(24,4)"),
        "return_item_shipment": df([("R1", "00001", "S1")], "return_id string, return_item_seq_id string, shipment_id string"),
        "order_header": df([("O1", "SALES_ORDER", "#1", "ext", "WEB", T(2024, 2, 1), T(2024, 2, 1), "1", "WH_1", "STORE")],
                           "order_id string, order_type_id string, order_name string, external_id string, "
                           "sales_channel_enum_id string, order_date timestamp, entry_date timestamp, "
                           "priority string, origin_facility_id string, product_store_id string"),
        "order_contact_mech": df([("O1", "CM2", "SHIPPING_LOCATION"), ("O1", "CM1", "SHIPPING_LOCATION"),
                                  ("O1", "CM0", "BILLING_LOCATION")],
                                 "order_id string, contact_mech_id string, contact_mech_purpose_type_id string"),
        "postal_address": df([("CM1", "1 Main", "Springfield", "12345", "IL", "USA", None, 39.7, -89.6)],
                             "contact_mech_id string, address1 string, city string, postal_code string, "
                             "state_province_geo_id string, country_geo_id string, municipality_geo_id string, "
                             "latitude double, longitude double"),
    }


AS_OF = T(2024, 6, 1)


def test_return_item_fact_rows(spark):
    rows = returns.return_item_fact(sources(spark), AS_OF).collect()
    assert len(rows) == 2                      # one completed item, two completion events
    r = rows[0]
    assert len(r) == 47
    assert (r["external_return_id"], r["data_source_id"]) == ("#R-1", "SHOPIFY")
    assert r["return_refunded_total"] == D("20.5000")
    assert r["return_discount_amt"] == D("-2.0000") and r["total_tax_refund_amt"] is None
    assert r["return_shipping_amt"] == D("4.5000")
    assert r["order_org_city"] == "Springfield"
    assert r["return_item_received_date"] == T(2024, 3, 4) and r["received_by_user_login"] == "u9"
    assert r["return_shipment_id"] == "S1"
    assert {x["return_item_completed_date"] for x in rows} == {T(2024, 3, 5), T(2024, 3, 6)}
    assert len({x["return_item_fact_id"] for x in rows}) == 2


def test_appeasement_fact_rows(spark):
    rows = {r["order_id"]: r for r in returns.appeasement_fact(sources(spark), AS_OF).collect()}
    assert set(rows) == {"O1", "O9"}
    assert rows["O1"]["amount"] == D("10.0000") and rows["O1"]["order_name"] == "#1"
    assert rows["O9"]["order_name"] is None    # the order is optional
    assert rows["O1"]["external_return_id"] is None and rows["O1"]["return_refunded_total"] is None
    assert len(rows["O1"]) == 33


def test_two_open_external_ids_fail(spark):
    ids = spark.createDataFrame([("R1", "SHOPIFY_RTN_ID", "#a", None), ("R1", "SHOPIFY_RTN_ID", "#b", None)],
                                "return_id string, return_identification_type_id string, id_value string, "
                                "thru_date timestamp")
    with pytest.raises(Exception):
        returns.return_item_fact(sources(spark, ids), AS_OF).collect()
