"""Stock movement fact, balances and reports, against DuckDB and brute force."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck_rows, spark_rows
from ordermart.operators.asof import asof_next_expiry
from ordermart.plans import inventory as inv
from ordermart.sources.tables import Sources

CASES = [
    ("inventory_balance_by_item_job", inv.INVENTORY_BALANCE_BY_ITEM_SQL),
    ("running_on_hand_job", inv.RUNNING_ON_HAND_SQL),
    ("balance_reconciliation_job", inv.BALANCE_RECONCILIATION_SQL),
    ("daily_inventory_movement_by_reason_job", inv.DAILY_INVENTORY_MOVEMENT_BY_REASON_SQL),
    ("shrinkage_by_facility_job", inv.SHRINKAGE_BY_FACILITY_SQL),
    ("receipts_by_facility_month_job", inv.RECEIPTS_BY_FACILITY_MONTH_SQL),
    ("current_average_costs_job", inv.CURRENT_AVERAGE_COSTS_SQL),
    ("cost_version_anomalies_job", inv.COST_VERSION_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(getattr(inv, job)(spark, folder), folder, sql)


def test_valuation(spark, folder):
    df = inv.inventory_valuation_snapshot_job(spark, folder)
    assert df.select("product_id", "facility_id").distinct().count() == df.count() > 0
    bad = df.filter((F.col("unit_cost").isNull() != F.col("stock_value").isNull())).count()
    assert bad == 0


def test_fact_values_and_keys(spark, folder):
    from ordermart.sources.tables import Sources
    fact = inv.inventory_fact_frame(Sources(spark, folder))
    src = Sources(spark, folder)
    assert fact.count() == src.inventory_item_detail.join(src.inventory_item, "inventory_item_id").count()
    assert fact.select("inventory_item_detail_fact_id").distinct().count() == fact.count()


def test_fact_keys_are_stable_across_partitionings(spark, small):
    from ordermart.sources.tables import Sources
    src = Sources(spark, small)
    a = inv.inventory_fact_frame(src).select("inventory_item_detail_fact_id", "inventory_item_id",
                                             "inventory_item_detail_seq_id")
    shuffled = src.inventory_item_detail.repartition(7).orderBy(F.rand(3))
    b = inv.inventory_item_detail_fact(shuffled, src.inventory_item, src.product_average_cost,
                                       src.inventory_item_variance) \
        .select("inventory_item_detail_fact_id", "inventory_item_id", "inventory_item_detail_seq_id")
    assert spark_rows(a) == spark_rows(b)


def test_keys_alone_equal_those_of_the_fact(spark, folder):
    fact = inv.inventory_fact_frame(Sources(spark, folder))
    keys = inv.stable_fact_keys_job(spark, folder)
    assert spark_rows(keys) == spark_rows(fact, ["inventory_item_detail_fact_id", *keys.columns[1:]])


def test_hot_item_is_split_in_the_cost_lookup(spark):
    # Made-up rows: one product and place has nearly all events.
    events = spark.range(40_000).selectExpr("if(id % 100 = 0, id, 0) AS k", "timestamp_seconds(id * 3600) AS t")
    versions = spark.range(3_000).selectExpr("id AS k", "timestamp_seconds(id * 9000) AS thru", "id AS cost")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = asof_next_expiry(events, versions, ["k"], "t", "thru", "cost", "c")
        assert len(found.collect()) == 40_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_cost_lookup_shuffles_the_events_once(spark):
    events = spark.range(100).selectExpr("id % 7 AS k", "timestamp_seconds(id * 3600) AS t")
    versions = spark.range(50).selectExpr("id % 7 AS k", "timestamp_seconds(id * 9000) AS thru", "id AS cost")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = asof_next_expiry(events, versions, ["k"], "t", "thru", "cost", "c")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # events and versions
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_movements_get_item_and_cost_in_one_join(spark, folder):
    src, columns = Sources(spark, folder), [inv.ITEM, inv.SEQ, "product_id", "facility_id", "average_cost_post_event"]
    want = asof_next_expiry(inv.located_movements(src.inventory_item_detail, src.inventory_item),
                            inv.weighted_average_costs(src.product_average_cost), ["product_id", "facility_id"],
                            "effective_date", "thru_date", "average_cost", "average_cost_post_event")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        fact = inv.inventory_fact_frame(src)
        assert "hashpartitioning(product_id" not in fact._jdf.queryExecution().executedPlan().toString()
        assert spark_rows(fact.select(columns)) == spark_rows(want.select(columns))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hot_items_are_exact_shares(spark, folder):
    df = inv.approx_hot_inventory_items_job(spark, folder)
    want = duck_rows(folder, """
        SELECT inventory_item_id, count(*) AS n, count(*) / (SELECT count(*) FROM inventory_item_detail)
        FROM inventory_item_detail GROUP BY 1
        HAVING count(*) >= 0.01 * (SELECT count(*) FROM inventory_item_detail)""")
    assert spark_rows(df) == want


def _brute_force(events, versions):
    out = {}
    for eid, key, t in events:
        cands = [(thru, cost) for k, thru, cost in versions
                 if k is not None and k == key and (thru is None or (t is not None and thru > t))]
        ended = [c for c in cands if c[0] is not None]
        pool = [c for c in ended if c[0] == min(e[0] for e in ended)] if ended else [c for c in cands]
        costs = [c[1] for c in pool]
        non_null = [c for c in costs if c is not None]
        out[eid] = min(non_null) if non_null else None
    return out


def test_asof_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    days = [base + dt.timedelta(days=rng.randint(0, 400), hours=rng.randint(0, 23)) for _ in range(30)]
    versions = []
    for key in ("A", "B", "C"):
        for _ in range(rng.randint(0, 12)):
            thru = rng.choice(days + [None, None])
            cost = rng.choice([Decimal("1.5000"), Decimal("2.2500"), Decimal("0.0000"), None])
            versions.append((key, thru, cost))
    versions.append((None, days[0], Decimal("9.0000")))
    events = [(i, rng.choice(["A", "B", "C", "D", None]), rng.choice(days + [None]))
              for i in range(300)]
    events += [(1000 + i, "A", v[1]) for i, v in enumerate(versions) if v[0] == "A" and v[1]]
    ev = spark.createDataFrame(events, "eid int, k string, t timestamp")
    ve = spark.createDataFrame(versions, "k string, thru timestamp, cost decimal(24,4)")
    got = {r["eid"]: r["c"] for r in asof_next_expiry(ev, ve, ["k"], "t", "thru", "cost", "c").collect()}
    assert got == _brute_force(events, versions)


@pytest.mark.parametrize("span", ["minute", "hour", "year"])
def test_running_sum_in_spans_matches_one_window(spark, odd, span):
    from pyspark.sql import Window
    from ordermart.operators.running import running_sum
    rows = Sources(spark, odd).inventory_item_detail.filter(F.col("effective_date").isNotNull())
    value = F.coalesce(F.col("quantity_on_hand_diff"), F.lit(0))
    got = running_sum(rows, "inventory_item_id", "effective_date", ["inventory_item_detail_seq_id"], value, "r",
                      span=span)
    w = Window.partitionBy("inventory_item_id").orderBy("effective_date", "inventory_item_detail_seq_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = rows.withColumn("r", F.sum(value).over(w))
    cols = ["inventory_item_id", "inventory_item_detail_seq_id", "r"]
    assert spark_rows(got, cols) == spark_rows(want, cols)
