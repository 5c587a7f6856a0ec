"""Routing, order reports, monitors and transfers, against DuckDB."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck_rows
from ordermart.plans import orders, quality, routing, transfers

CASES = [
    (routing, "facility_rejection_stats_job", routing.FACILITY_REJECTION_STATS_SQL),
    (routing, "routing_rule_outcomes_job", routing.ROUTING_RULE_OUTCOMES_SQL),
    (routing, "brokering_latency_by_facility_job", routing.BROKERING_LATENCY_BY_FACILITY_SQL),
    (routing, "ship_group_brokering_mismatch_job", routing.SHIP_GROUP_BROKERING_MISMATCH_SQL),
    (routing, "brokered_to_completed_hours_job", routing.BROKERED_TO_COMPLETED_HOURS_SQL),
    (orders, "order_cycle_time_by_channel_job", orders.ORDER_CYCLE_TIME_BY_CHANNEL_SQL),
    (orders, "cancellation_rate_by_facility_month_job", orders.CANCELLATION_RATE_BY_FACILITY_MONTH_SQL),
    (orders, "order_status_funnel_daily_job", orders.ORDER_STATUS_FUNNEL_DAILY_SQL),
    (orders, "open_items_aging_job", orders.OPEN_ITEMS_AGING_SQL),
    (orders, "top_products_by_completed_units_job", orders.TOP_PRODUCTS_BY_COMPLETED_UNITS_SQL),
    (quality, "late_status_rows_job", quality.LATE_STATUS_ROWS_SQL),
    (quality, "duplicate_status_events_job", quality.DUPLICATE_STATUS_EVENTS_SQL),
    (quality, "orphan_reference_counts_job", quality.ORPHAN_REFERENCE_COUNTS_SQL),
    (quality, "enumeration_code_coverage_job", quality.ENUMERATION_CODE_COVERAGE_SQL),
    (quality, "validate_order_item_quantities_job", quality.VALIDATE_ORDER_ITEM_QUANTITIES_SQL),
    (transfers, "transfer_item_terminal_events_job", transfers.TRANSFER_ITEM_TERMINAL_EVENTS_SQL),
    (transfers, "transfer_item_creation_job", transfers.TRANSFER_ITEM_CREATION_SQL),
]


@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, folder, module, job, sql):
    assert_same_rows(getattr(module, job)(spark, folder), folder, sql)


def test_approx_distinct_orders_within_bounds(spark, folder):
    got = {(r[0], r[1]): r[2] for r in orders.approx_distinct_orders_by_facility_day_job(spark, folder).collect()}
    exact = duck_rows(folder, """
        SELECT g.facility_id, CAST(h.entry_date AT TIME ZONE 'UTC' AS DATE), count(DISTINCT g.order_id)
        FROM order_item_ship_group g JOIN order_header h ON h.order_id = g.order_id GROUP BY ALL""")
    want = {(k[0], k[1]): k[2] for k in exact}
    assert set(got) == set(want)
    for key, n in want.items():
        if n <= 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.15 * n


def test_approx_quantiles_are_close_ranks(spark, folder):
    rows = orders.approx_cycle_time_quantiles_job(spark, folder).collect()
    con_rows = duck_rows(folder, """
        WITH m AS (SELECT order_id, order_item_seq_id,
                     max(CASE WHEN status_id = 'ITEM_CREATED' THEN status_datetime END) AS c,
                     max(CASE WHEN status_id = 'ITEM_COMPLETED' THEN status_datetime END) AS d
                   FROM order_status WHERE order_item_seq_id IS NOT NULL GROUP BY ALL)
        SELECT h.sales_channel_enum_id, (epoch_us(m.d) - epoch_us(m.c)) / 3600000000.0
        FROM m JOIN order_header h ON h.order_id = m.order_id
        WHERE m.c IS NOT NULL AND m.d IS NOT NULL""")
    groups = {}
    for (channel, hours), n in con_rows.items():
        groups.setdefault(channel, []).extend([hours] * n)
    assert {r["sales_channel_enum_id"] for r in rows} == set(groups)
    for r in rows:
        values = sorted(groups[r["sales_channel_enum_id"]])
        assert r["items"] == len(values)
        for q, got in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"])):
            ranks = [i for i, v in enumerate(values) if abs(v - got) < 1e-6]
            target = q * len(values)
            assert ranks and min(abs(i + 1 - target) for i in ranks) <= 0.01 * len(values) + 1


def test_facility_change_fact_keys_unique(spark, folder):
    df = routing.order_facility_change_fact_job(spark, folder)
    assert len(df.columns) == 23 and df.count() > 0
    assert df.filter("routing_group_id is null or routing_run_id is null").isEmpty()
    assert df.select("order_facility_change_fact_id").distinct().count() == df.count()


def test_transfer_fact_shape(spark, folder):
    df = transfers.transfer_order_item_fact_job(spark, folder)
    assert len(df.columns) == 40
    filled = df.select(*[F.count(name) for name in ("shipped_quantity", "shipped_date", "received_quantity", "received_date")])
    assert min(filled.first()) > 0 and df.filter("order_item_status_id = 'Manually Added'").count() > 0
    assert df.select("transfer_order_item_fact_id").distinct().count() == df.count()
    assert df.filter("order_completion_date is not null and order_cancellation_date is not null").count() == 0


def test_manual_receipts(spark):
    T = dt.datetime
    # Made-up transfer rows for the test: two products received without an order line, one of them also on the order.
    header = spark.createDataFrame([("T1", "#T1", "ORDER_COMPLETED", "TRANSFER_ORDER", T(2024, 1, 1), T(2024, 1, 1))],
                                   "order_id string, order_name string, status_id string, order_type_id string, "
                                   "entry_date timestamp, order_date timestamp") \
        .selectExpr("*", "cast(null as string) sales_channel_enum_id", "cast(null as string) product_store_id",
                    "cast(null as string) status_flow_id", "cast(null as string) external_id",
                    "cast(null as string) priority")
    items = spark.createDataFrame([("T1", "00001", "P1")], "order_id string, order_item_seq_id string, product_id string")
    status = spark.createDataFrame([("T1", None, "ORDER_COMPLETED", "u", T(2024, 1, 5))],
                                   "order_id string, order_item_seq_id string, status_id string, "
                                   "status_user_login string, status_datetime timestamp")
    groups = spark.createDataFrame([("T1", "00001", "WH_1", "ST_1"), ("T1", "00002", "WH_1", "ST_2")],
                                   "order_id string, ship_group_seq_id string, facility_id string, "
                                   "order_facility_id string")
    receipts = spark.createDataFrame([("T1", None, "P9", D("2.000000"), T(2024, 1, 4)),
                                      ("T1", None, "P9", D("1.000000"), T(2024, 1, 6)),
                                      ("T1", None, "P1", D("5.000000"), T(2024, 1, 4))],
                                     "order_id string, order_item_seq_id string, product_id string, "
                                     "quantity_accepted decimal(26,6), datetime_received timestamp")
    rows = transfers.transfer_manual_receipts(header, items, status, groups, receipts).collect()
    assert len(rows) == 4 and {r["destination_facility_id"] for r in rows} == {"ST_1", "ST_2"}
    assert all(r["received_quantity"] == {"P9": D("3.000000"), "P1": D("5.000000")}[r["product_id"]] and
               r["received_date"] == {"P9": T(2024, 1, 6), "P1": T(2024, 1, 4)}[r["product_id"]] and
               r["order_item_status_id"] == "Manually Added" for r in rows)


def test_transfer_lots_and_receipts(spark):
    """Made-up shipments: one lot received in two parts, one that never left, one without receipts."""
    day = lambda n: dt.datetime(2024, 1, n)
    link = lambda item, line: [("T1", item, "G1", line, D(5))]
    shipment = spark.createDataFrame([
        ("S1", [("SHIPMENT_INPUT", day(1)), ("SHIPMENT_SHIPPED", day(2))], link("1", "01"),
         [("01", D(2), day(4)), ("01", D(3), day(5)), ("02", D(9), day(6))]),
        ("S2", [("SHIPMENT_INPUT", day(1))], link("1", "01"), [("01", D(1), None)]),
        ("S3", [("SHIPMENT_SHIPPED", day(3))], link("2", "01"), None)],
        "shipment_id string, shipment_status array<struct<status_id:string,status_date:timestamp>>, "
        "order_shipment array<struct<order_id:string,order_item_seq_id:string,ship_group_seq_id:string,"
        "shipment_item_seq_id:string,quantity:decimal(26,6)>>, "
        "shipment_receipt array<struct<shipment_item_seq_id:string,quantity_accepted:decimal(26,6),datetime_received:timestamp>>")
    found = {tuple(row)[1:] for row in transfers.sent_and_received(shipment).drop("ship_group_seq_id").collect()}
    assert found == {("1", 5, "S1", day(2), 2, day(4)), ("1", 5, "S1", day(2), 3, day(5)), ("1", 5, None, None, 1, None),
                     ("2", 5, "S3", day(3), None, None)}
