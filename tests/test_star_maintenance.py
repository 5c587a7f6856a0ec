"""Star joins, Avro export and schema maintenance."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import  spark_rows
from ordermart.plans import adjustments, maintenance, returns, star
from ordermart.plans.fulfillment import COMPLETED_FULFILLMENT_FACT_SQL
from ordermart.plans.inventory import inventory_fact_frame
from ordermart.sources.avro import avro_schema, read_avro, write_avro
from ordermart.sources.tables import Sources


def test_star_keeps_one_row_per_fact_row(spark, folder):
    df = star.inventory_movements_star_job(spark, folder)
    fact = inventory_fact_frame(Sources(spark, folder))
    assert df.count() == fact.count()
    known = df.filter(F.col("effective_date_dim_id").between(dt.date(2023, 1, 1), dt.date(2025, 12, 31)))
    assert known.filter(F.col("day_name").isNull()).count() == 0


def test_links_keep_every_row_once(spark, folder):
    df = star.link_adjustments_to_fulfillment_job(spark, folder)
    rows = {row["source"]: row["count"] for row in df.groupBy("source").count().collect()}
    assert rows == {"adjustment": Sources(spark, folder).order_adjustment.count(),
                    "return": returns.return_item_fact_job(spark, folder).count(),
                    "appeasement": returns.appeasement_fact_job(spark, folder).count()}
    assert df.filter((F.col("link_grain") == "order") & (F.col("order_item_seq_id") != "_NA_")).count() == 0
    assert df.filter("linked_rows is not null").select("source").distinct().count() == 3


def test_link_to_fulfillment_is_to_one(spark):
    # Made-up rows for the test: one order with two fulfilled items, one appeasement on the order.
    fulfillment = spark.createDataFrame([("O1", "1", "G1", "WH_1"), ("O1", "2", "G2", "WH_2")],
                                        "order_id string, order_item_seq_id string, ship_group_seq_id string, "
                                        "facility_id string")
    rows = spark.createDataFrame([("A1", "O1")], "appeasement_id string, order_id string")
    out = star.link_to_fulfillment(rows, fulfillment, ["order_id"]).collect()
    assert len(out) == 1 and out[0]["linked_rows"] == 2


def test_avro_round_trip(spark, folder):
    fact = adjustments.order_adjustment_fact_frame(spark, folder)
    got = maintenance.export_fact_avro_job(spark, folder)
    assert got.schema == fact.schema
    assert spark_rows(got) == spark_rows(fact)


def test_avro_keeps_nulls_scale_and_zeros(spark):
    # Made-up rows for the test, with a leading-zero key, nulls and a micro-second timestamp.
    df = spark.createDataFrame(
        [("00001", Decimal("1.2300"), None, dt.datetime(2024, 2, 29, 1, 2, 3, 456789), dt.date(2024, 2, 29))],
        "k string, m decimal(24,4), n string, t timestamp, d date")
    path = f"{spark.conf.get('spark.checkpoint.dir')}/avro-{id(df)}"
    record = write_avro(df, path, "Sample", keys=["k"])
    assert '"name": "k", "type": "string"' in record
    assert [tuple(r) for r in read_avro(spark, path, record, df.schema).collect()] == [tuple(r) for r in df.collect()]
    assert avro_schema(df.schema, "Sample").count('"null"') == 5


def test_retype_rejects_long_values(spark):
    df = spark.createDataFrame([("R1", "x" * 64)], "return_id string, external_return_id string")
    with pytest.raises(Exception):
        maintenance.retype_column(df, "external_return_id", "string", 63).collect()


def test_upgrade_is_idempotent(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3), None), (None, None)],
                               "order_date timestamp, order_status string")
    once = maintenance.upgrade_v170("order_item_fulfillment_fact", df)
    twice = maintenance.upgrade_v170("order_item_fulfillment_fact", once)
    assert spark_rows(once) == spark_rows(twice)
    rows = sorted(once.collect(), key=lambda r: r["order_date"] is None)
    assert rows[0]["order_date_dim_id"] == dt.date(2024, 1, 2) and rows[0]["order_status"] == "ORDER_COMPLETED"
    assert rows[1]["order_date_dim_id"] is None
