"""Incremental refresh and streaming jobs end in the same state as a full batch build."""

import tempfile

from pyspark.sql import functions as F

from comparing import spark_rows
from ordermart.plans import adjustments, fulfillment, inventory, refresh
from ordermart.sources.tables import Sources, read_table
from ordermart.streaming import jobs as streams


def _scratch(spark, name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir=spark.conf.get("spark.checkpoint.dir").replace("file:", ""))


def _split_into_files(df, folder, column, parts):
    """Write ``df`` as one Parquet file per range of ``column`` (a timestamp), oldest first."""
    keyed = df.withColumn("_k", F.unix_micros(column).cast("double"))
    bounds = keyed.approxQuantile("_k", [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + bounds + [None]
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_k") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("_k") <= F.lit(edges[i + 1]))
        if i == 0:
            cond = cond | F.col("_k").isNull()
        keyed.filter(cond).drop("_k").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_adjustment_refresh_equals_full_build(spark, folder):
    src = Sources(spark, folder)
    fact = refresh.adjustment_fact(spark, _scratch(spark, "refresh"))
    status, adj = src.order_status, src.order_adjustment
    ends = refresh.yearly_marks(refresh.adjustment_arrivals(status, adj))
    for i, hi in enumerate(ends):
        refresh.refresh_order_adjustment_fact(fact, status, adj, hi, save=(i != 0))
        refresh.refresh_order_adjustment_fact(fact, status, adj, hi)
    full = adjustments.order_adjustment_fact(status, adj)
    assert spark_rows(fact.table.read(), full.columns) == spark_rows(full)


def test_refresh_job_matches_build(spark, small):
    got = refresh.refresh_order_adjustment_fact_job(spark, small)
    assert spark_rows(got) == spark_rows(adjustments.order_adjustment_fact_frame(spark, small))


def test_fulfillment_refresh_equals_full_build(spark, small):
    src = Sources(spark, small)
    tables = fulfillment.fact_sources(src)
    got = refresh.refresh_fulfillment_fact_job(spark, small)
    full = fulfillment.fulfillment_fact(tables)
    assert spark_rows(got, full.columns) == spark_rows(full)


def test_milestone_stream_with_restarts(spark, folder):
    src = Sources(spark, folder)
    landing = _scratch(spark, "status-landing")
    _split_into_files(src.order_status, landing, "last_updated_stamp", 4)
    run = _scratch(spark, "milestones")
    table = streams.milestone_table(spark, run)
    for _ in range(2):
        q = streams.item_milestones_stream(streams.read_stream(spark, landing, "*.parquet",
                                                               max_files_per_trigger=1),
                                           table, f"{run}/cp")
        q.awaitTermination()
    want = fulfillment.item_status_milestones(src.order_status)
    assert spark_rows(table.read(), want.columns) == spark_rows(want)


def test_balance_stream_with_restarts(spark, folder):
    src = Sources(spark, folder)
    landing = _scratch(spark, "detail-landing")
    _split_into_files(src.inventory_item_detail, landing, "last_updated_stamp", 3)
    run = _scratch(spark, "balances")
    table = streams.balance_table(spark, run)
    for _ in range(2):
        streams.inventory_balance_stream(streams.read_stream(spark, landing, "*.parquet", max_files_per_trigger=1),
                                         table, f"{run}/cp").awaitTermination()
    want = inventory.inventory_balance_by_item(src.inventory_item_detail)
    assert spark_rows(table.read(), want.columns) == spark_rows(want)


def test_adjustment_stream_with_replayed_batch(spark, small):
    src = Sources(spark, small)
    landing = _scratch(spark, "status-landing")
    _split_into_files(src.order_status, landing, "last_updated_stamp", 3)
    run = _scratch(spark, "adj-stream")
    table = refresh.adjustment_fact(spark, run).table
    streams.adjustment_fact_stream(streams.read_stream(spark, landing, max_files_per_trigger=1), src.order_status,
                                   src.order_adjustment, table, f"{run}/cp").awaitTermination()
    # A replay of batch 1 (as after a failure before the checkpoint commit) changes nothing.
    before = spark_rows(table.read())
    batch = spark.read.parquet(f"{landing}/part-001")
    changed = batch.select("order_id").distinct()
    rebuilt = adjustments.order_adjustment_fact(src.order_status.join(changed, "order_id", "left_semi"),
                                                src.order_adjustment.join(changed, "order_id", "left_semi"))
    table.replace_units(changed, rebuilt)
    after = spark_rows(table.read())
    want = adjustments.order_adjustment_fact(src.order_status, src.order_adjustment)
    assert before == after == spark_rows(want)


def test_fulfillment_refresh_reads_order_tables_by_order(spark, small, monkeypatch):
    seen = []
    monkeypatch.setattr(refresh, "refresh_fulfillment_fact", lambda fact, tables, hi: seen.append(tables))
    refresh.refresh_fulfillment_fact_job(spark, small)
    for name in ("order_item", "order_status", "order_adjustment"):
        assert "hashpartitioning(order_id" in seen[0][name]._jdf.queryExecution().executedPlan().toString()


def test_new_checkpoint_and_part_files(spark, small, tmp_path):
    """Tables in folders of part files; a new checkpoint on a table that exists skips nothing."""
    for name in ("order_status", "order_adjustment", "inventory_item_detail"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{tmp_path}/in/{name}.parquet")
    folder = f"{tmp_path}/in"
    want = adjustments.order_adjustment_fact_frame(spark, small)
    src, table = Sources(spark, folder), refresh.adjustment_fact(spark, f"{tmp_path}/store").table
    for part, checkpoint in (("order_id < '5'", "first"), ("not order_id < '5'", "second")):
        src.order_status.filter(part).write.parquet(f"{tmp_path}/{checkpoint}")
        streams.adjustment_fact_stream(streams.read_stream(spark, f"{tmp_path}/{checkpoint}"), src.order_status,
                                       src.order_adjustment, table, f"{tmp_path}/at-{checkpoint}").awaitTermination()
    assert spark_rows(table.read(), want.columns) == spark_rows(want)
    for job in (streams.stream_item_milestones_job, streams.stream_inventory_balance_job):
        assert spark_rows(job(spark, folder)) == spark_rows(job(spark, small))
