"""Carrier costs, shipping faults, transfer lead times, baskets, stock cover and the demand forecast."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, data_dir
from ordermart.plans import planning, shipping

CASES = [
    (shipping.carrier_cost_by_routing_strategy_job, shipping.CARRIER_COST_BY_ROUTING_STRATEGY_SQL),
    (shipping.shipping_quality_by_facility_job, shipping.SHIPPING_QUALITY_BY_FACILITY_SQL),
    (shipping.transfer_lead_times_by_lane_job, shipping.TRANSFER_LEAD_TIMES_BY_LANE_SQL),
    (planning.products_bought_together_job, planning.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (planning.stock_cover_by_facility_job, planning.STOCK_COVER_BY_FACILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0].__name__ for case in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(job(spark, folder), folder, sql)


def test_demand_beside_the_forecast(spark, folder):
    found = planning.weekly_demand_forecast_job(spark, folder)
    assert_same_rows(found.drop("forecast_units"), folder, planning.WEEKLY_DEMAND_SQL)
    assert not found.filter("forecast_units is null or forecast_units < 0").count()


def test_forecast_beats_last_year_and_ignores_later_orders(spark):
    tables = [spark.read.parquet(f"{data_dir()}/sf0.1/{name}.parquet") for name in ("order_header", "order_item", "product")]
    found = planning.weekly_demand_forecast(*tables, planning.MID_2025).collect()
    ours = sum((row.forecast_units - float(row.actual_units)) ** 2 for row in found)
    naive = sum(float(row.last_year_units - row.actual_units) ** 2 for row in found)
    assert ours < 0.8 * naive
    earlier = tables[0].filter(F.col("entry_date") < F.lit(planning.MID_2025))
    again = planning.weekly_demand_forecast(earlier, *tables[1:], planning.MID_2025).collect()
    want = {(row.category_id, row.week_start): row.forecast_units for row in found}
    assert {(row.category_id, row.week_start): pytest.approx(row.forecast_units) for row in again} == want


def test_costs_are_split_among_items_and_other_senders_counted(spark):
    """Made-up orders: two items in one parcel, one of them sent again from where routing wanted it."""
    at = dt.datetime(2025, 1, 1)
    changes = spark.createDataFrame(
        [(str(n), "o", seq, "BROKERED", at, "A", "g", "r", "rule", "1", run) for n, (seq, run) in enumerate(
            [("1", "run"), ("2", "run"), ("3", "run"), ("4", None)])],
        "order_facility_change_id string, order_id string, order_item_seq_id string, change_reason_enum_id string, "
        "change_datetime timestamp, facility_id string, routing_group_id string, order_routing_id string, "
        "routing_rule string, routing_rule_id string, routing_run_id string")
    headers = spark.createDataFrame([("o",)], "order_id string")
    shipments = spark.createDataFrame(
        [("SHIPMENT_SHIPPED", [("o", "1"), ("o", "2"), ("o", "2")], [("B", 6.0), (None, None)]),
         ("SHIPMENT_SHIPPED", [("o", "2")], [("A", 1.0)]), ("SHIPMENT_INPUT", [("o", "3")], [("A", 50.0)]),
         ("SHIPMENT_SHIPPED", None, None)],
        "status_id string, order_shipment array<struct<order_id:string,order_item_seq_id:string>>, "
        "shipment_route_segment array<struct<origin_facility_id:string,actual_cost:double>>")
    found = shipping.carrier_cost_by_routing_strategy(changes, headers, shipments).collect()
    assert [tuple(row) for row in found] == [("g", "rule", 3, 2, 1, 7.0, 3.5)]


def test_no_list_of_orders_or_products_is_broadcast(spark, small):
    found = planning.products_bought_together_job(spark, small)
    found.collect()
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
