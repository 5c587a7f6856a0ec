"""Fulfillment fact with shipment sources, on small made-up rows."""

import datetime as dt
from decimal import Decimal as D

from ordermart.plans import fulfillment as fu

T = dt.datetime


def tables(spark):
    # All rows are made up for the test: order O1 has completed items 1, 4, 5 and 6, the others were cancelled.
    def df(rows, ddl):
        return spark.createDataFrame(rows, ddl)
    header = df([("O1", "#1", "ORDER_COMPLETED", "SALES_ORDER", T(2024, 1, 1), T(2024, 1, 1))],
                "order_id string, order_name string, status_id string, order_type_id string, entry_date timestamp, "
                "order_date timestamp").selectExpr(
        "*", "cast(null as string) external_id", "cast(null as string) product_store_id",
        "cast(null as string) sales_channel_enum_id", "cast(null as string) origin_facility_id",
        "cast(null as string) priority")
    item_cols = ("order_id string, order_item_seq_id string, ship_group_seq_id string, external_id string, "
                 "product_id string, item_description string, status_id string, quantity decimal(26,6), "
                 "cancel_quantity decimal(26,6), unit_price decimal(24,4)")
    items = df([("O1", item, "G1", None, f"P{item}", "x", "ITEM_COMPLETED", D(1), None, D("9.0000")) for item in "12345678"],
               item_cols)
    done = [("1", T(2024, 1, 3)), ("1", T(2024, 1, 9)), ("1", None), ("4", T(2024, 1, 3)), ("5", T(2024, 1, 3)), ("6", T(2024, 1, 3))]
    status = df([*[(f"C{n}", "O1", item, "ITEM_COMPLETED", "u", time, T(2024, 1, 3)) for n, (item, time) in enumerate(done)],
                 *[(f"X{item}", "O1", item, "ITEM_CANCELLED", "u", T(2024, 1, 3), T(2024, 1, 3)) for item in "2378"],
                 ("S4", "O1", "1", "ITEM_CREATED", "u", T(2024, 1, 1), T(2024, 1, 1)),
                 ("S5", "O1", "4", "ITEM_CREATED", "u", T(2024, 1, 1), T(2024, 1, 1))],
                "order_status_id string, order_id string, order_item_seq_id string, status_id string, "
                "status_user_login string, status_datetime timestamp, last_updated_stamp timestamp")
    groups = df([("O1", "G1", "STANDARD", "WH_1", None, T(2024, 1, 2))],
                "order_id string, ship_group_seq_id string, shipment_method_type_id string, facility_id string, "
                "order_facility_id string, last_updated_stamp timestamp")
    adjustments = df([], "order_adjustment_id string, order_id string, order_item_seq_id string, "
                         "order_adjustment_type_id string, amount decimal(24,4)")
    changes = df([], "order_facility_change_id string, order_id string, order_item_seq_id string, "
                     "change_reason_enum_id string, facility_id string, change_datetime timestamp, comments string")
    route = [("R1", "TRK", "WH_1", "CUST", "CM1", "UPS", D("4.0000"), ("1 Road", "Town", "00001", "ST", 1.0, 2.0), [("1",), ("2",)])]
    link = lambda item: [("O1", item, "G1", "01", D(1))]
    shipment = df([
        ("SH1", "SALES_SHIPMENT", "SHIPMENT_SHIPPED", [("01", "P1-ALT")],
         [("SHIPMENT_INPUT", T(2024, 1, 2)), ("SHIPMENT_SHIPPED", T(2024, 1, 3)), ("SHIPMENT_INPUT", T(2024, 1, 1))],
         link("1"), route),
        ("SH2", "SALES_SHIPMENT", "SHIPMENT_PACKED", [("01", "P2")], [("SHIPMENT_PACKED", T(2024, 1, 2))], link("2"), None),
        ("SH3", "SALES_SHIPMENT", "SHIPMENT_SHIPPED", [("01", "P3")], None, link("3"), []),
        ("SH4", "DROP_SHIPMENT", "SHIPMENT_SHIPPED", [("01", "P4")], [("SHIPMENT_INPUT", T(2024, 1, 2))], link("4"), []),
        ("SH5", "SALES_SHIPMENT", "SHIPMENT_SHIPPED", [], None, link("5"), None),
        ("SH7", None, None, None, None, link("7"), None),
    ], "shipment_id string, shipment_type_id string, status_id string, "
       "shipment_item array<struct<shipment_item_seq_id:string,product_id:string>>, "
       "shipment_status array<struct<status_id:string,status_date:timestamp>>, "
       "order_shipment array<struct<order_id:string,order_item_seq_id:string,ship_group_seq_id:string,"
       "shipment_item_seq_id:string,quantity:decimal(26,6)>>, "
       "shipment_route_segment array<struct<shipment_route_segment_id:string,tracking_id_number:string,"
       "origin_facility_id:string,dest_facility_id:string,dest_contact_mech_id:string,actual_carrier_code:string,"
       "actual_cost:decimal(24,4),postal_address:struct<address1:string,city:string,postal_code:string,"
       "state_province_geo_id:string,latitude:double,longitude:double>,"
       "shipment_package_route_seg:array<struct<shipment_package_seq_id:string>>>>")
    return [header, items, status, groups, adjustments, changes, shipment]


def test_completed_rows_follow_shipped_items(spark):
    rows = fu.completed_fulfillment_fact(*tables(spark)).collect()
    by_item = {}
    for row in rows:
        by_item.setdefault(row["order_item_seq_id"], []).append(row)
    # Item 1 completed twice and its parcel has two packages; items 5 and 6 have no shipped line.
    assert {item: len(own) for item, own in by_item.items()} == {"1": 4, "4": 1}
    assert len({row["order_item_fulfillment_fact_id"] for row in rows}) == 5
    r = by_item["1"][0]
    assert (r["product_id"], r["shipment_id"], r["tracking_id_number"], r["dest_city"], r["dest_contact_mech_id"]) == \
        ("P1-ALT", "SH1", "TRK", "Town", "CM1")
    assert (r["shipment_input_date"], r["shipment_shipped_date"], r["item_created_date"], r["item_completed_date"]) == \
        (T(2024, 1, 2), T(2024, 1, 3), T(2024, 1, 1), T(2024, 1, 9))
    other = by_item["4"][0]  # not a sales shipment: no milestones
    assert (other["product_id"], other["shipment_input_date"], other["item_created_date"]) == ("P4", None, None)
    in_window = fu.completed_fulfillment_fact(*tables(spark), lo=T(2024, 1, 5), hi=T(2024, 1, 31)).collect()
    assert [row["order_item_seq_id"] for row in in_window] == ["1", "1"]


def test_cancelled_rows_keep_unshipped_shipments(spark):
    found = fu.cancelled_fulfillment_fact(*tables(spark)).collect()
    rows = {r["order_item_seq_id"]: r for r in found}
    assert set(rows) == {"2", "8"} and len(found) == 2  # 3 was shipped, and nothing is known of 7's shipment
    assert rows["2"]["shipment_id"] == "SH2" and rows["2"]["shipment_packed_date"] == T(2024, 1, 2)
    assert rows["2"]["product_id"] == "P2" and rows["8"]["shipment_id"] is None
    assert fu.cancelled_fulfillment_fact(*tables(spark)[:-1]).count() == 4
