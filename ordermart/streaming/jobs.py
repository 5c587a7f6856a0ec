"""Structured Streaming jobs: landed-file ingestion, fact refresh, milestones and stock balances.

Every job reads its source as a file stream, keeps its progress in a
checkpoint and writes through ``foreachBatch`` into a keyed table, of which a
batch rewrites only the parts it touches. Two patterns make replays harmless:

* stateful aggregations (milestones, balances) run in Spark's state store
  and emit, per batch, the new totals of the keys they touched; the batch
  upserts those rows by key, so writing the same batch twice gives the same
  table;
* rebuild jobs replace all rows of what a batch touched (adjustment fact) or
  keep the latest version of each key (landed files), so doing it again
  changes nothing.

No watermark is set: late rows must still update their key, so state is
kept per key for the life of the query (use the RocksDB state store
provider for large key counts). Stateful aggregations combine rows per
task before the shuffle, so one very busy key does not hold back others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.aggregates import status_milestones
from ordermart.plans.fulfillment import ITEM_KEYS, ITEM_MILESTONES
from ordermart.plans.landing import LandedTables, batch_name
from ordermart.plans.refresh import adjustment_fact, rebuild_adjustments
from ordermart.session import ensure_utc, run_folder
from ordermart.sources import landed as L
from ordermart.sources.keyed import KeyedTable
from ordermart.sources.tables import Sources, table_path

QTY = "decimal(38,6)"


def read_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", schema=None,
                max_files_per_trigger: int | None = None, archive_dir: str | None = None,
                max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files under ``folder`` whose names match ``glob``.

    A table may be one file or a folder of part files: name its own path as ``folder``.

    Subfolders are searched too (landing areas are often laid out by date).
    With ``archive_dir``, processed files are moved there once their batch
    has committed.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true") \
            .parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
         available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _upsert_batch(table: KeyedTable):
    """Upsert each batch's rows by key. The batch is kept while it is written: its state must be computed once only."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        table.upsert(batch)
        batch.unpersist()
    return handle


def milestone_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/item_milestones", "order_id string, order_item_seq_id string, " + ", ".join(
        f"{name} timestamp" for name in ITEM_MILESTONES), ITEM_KEYS)


def balance_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/inventory_balance", f"inventory_item_id string, on_hand {QTY}, available {QTY}, "
                      "movements bigint, last_effective_date timestamp", ["inventory_item_id"])


def item_milestones_stream(status_stream: DataFrame, table: KeyedTable, checkpoint: str, **kw) -> StreamingQuery:
    """Keep item lifecycle milestones current from the status history stream.

    The state store keeps each item's latest time per status; every batch
    upserts the touched items' current milestones.
    """
    agg = status_milestones(status_stream.filter(F.col("order_item_seq_id").isNotNull()),
                            ITEM_KEYS, ITEM_MILESTONES)
    return _run(agg, _upsert_batch(table), checkpoint, "update", **kw)


def inventory_balance_stream(detail_stream: DataFrame, table: KeyedTable, checkpoint: str, **kw) -> StreamingQuery:
    """Keep on-hand and available balances per item current from the movement stream."""
    agg = detail_stream.groupBy("inventory_item_id").agg(
        F.sum("quantity_on_hand_diff").alias("_on_hand"),
        F.sum("available_to_promise_diff").alias("_available"),
        F.count(F.lit(1)).alias("movements"),
        F.max("effective_date").alias("last_effective_date"))
    shaped = agg.select(
        "inventory_item_id",
        F.coalesce("_on_hand", F.lit(0)).cast(QTY).alias("on_hand"),
        F.coalesce("_available", F.lit(0)).cast(QTY).alias("available"),
        "movements", "last_effective_date")
    return _run(shaped, _upsert_batch(table), checkpoint, "update", **kw)


def adjustment_fact_stream(status_stream: DataFrame, order_status: DataFrame, order_adjustment: DataFrame,
                           table: KeyedTable, checkpoint: str, **kw) -> StreamingQuery:
    """Rebuild the adjustment fact rows of every order a status batch touches.

    ``order_status`` and ``order_adjustment`` are the full tables, read for
    each batch; a touched order is rebuilt from its whole history and all of
    its rows are replaced.
    """
    rebuild = rebuild_adjustments(order_status, order_adjustment)

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("order_id").filter(F.col("order_id").isNotNull()).distinct().persist()
        table.replace_units(changed, rebuild(changed))
        changed.unpersist()
    return _run(status_stream, handle, checkpoint, **kw)


def ingest_landing(spark: SparkSession, landing_folder: str, tables: LandedTables, checkpoint: str,
                   archive_dir: str | None = None, bytes_per_batch: int = 256 << 20) -> DataFrame:
    """Load every landed file not yet processed, then return the agreement table.

    Landed files are Parquet files of line records (file name, line number,
    content type, line, arrival time), one per landed file. The checkpoint
    records which files were read, so a restart loads only new ones. The
    latest version of a key wins whatever order files arrive in. Each batch
    rewrites parts of the tables, so batches are measured by the size of their
    files and not by their number: many small files load together.
    """
    stream = read_stream(spark, landing_folder, schema=L.LANDED_SCHEMA,
                         max_bytes_per_trigger=bytes_per_batch, archive_dir=archive_dir)
    _run(stream, lambda batch, number: tables.load(batch, batch_name(checkpoint, number)), checkpoint).awaitTermination()
    return tables.agreements()


# Jobs over a folder of source tables. Each streams one source table, stops,
# restarts from its checkpoint (which must find nothing new) and returns the
# table it maintains.

def _twice(start) -> None:
    for _ in range(2):
        start().awaitTermination()


def stream_item_milestones_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    run = run_folder(spark, "streams")
    table = milestone_table(spark, run)
    _twice(lambda: item_milestones_stream(read_stream(spark, table_path(folder, "order_status")), table,
                                          f"{run}/_checkpoints/item_milestones"))
    return table.read()


def stream_inventory_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    run = run_folder(spark, "streams")
    table = balance_table(spark, run)
    _twice(lambda: inventory_balance_stream(read_stream(spark, table_path(folder, "inventory_item_detail")),
                                            table, f"{run}/_checkpoints/inventory_balance"))
    return table.read()


def stream_adjustment_fact_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    run = run_folder(spark, "streams")
    table = adjustment_fact(spark, run).table
    _twice(lambda: adjustment_fact_stream(read_stream(spark, table_path(folder, "order_status")),
                                          src.order_status, src.order_adjustment, table,
                                          f"{run}/_checkpoints/order_adjustment_fact"))
    return table.read()
