"""Table maintenance: schema upgrades and backfills of stored facts, and Avro export.

Schema changes are applied as DataFrame rewrites of the stored table: new
columns arrive as typed nulls, date keys are filled from their timestamps
only where null, and retyped columns are checked before they are written.
Each step is idempotent, so an upgrade run twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.dates import date_key
from ordermart.plans.adjustments import order_adjustment_fact_frame
from ordermart.schemas import ORDER_ADJUSTMENT_FACT, parse_ddl
from ordermart.session import ensure_utc, run_folder
from ordermart.sources.avro import read_avro, write_avro

# Columns that the 1.7.0 layout adds, per fact, with their types.
V170_NEW_COLUMNS = {
    "inventory_item_detail_fact": {"effective_date_dim_id": "date", "comments": "string",
                                   "change_by_user_login": "string", "physical_inventory_id": "string"},
    "order_item_fulfillment_fact": {"order_date_dim_id": "date", "order_status": "string"},
    "transfer_order_item_fact": {
        "order_date_dim_id": "date", "order_entry_date_dim_id": "date", "order_completion_date_dim_id": "date",
        "order_cancellation_date_dim_id": "date", "order_item_creation_date_dim_id": "date",
        "order_item_completion_date_dim_id": "date", "order_item_cancellation_date_dim_id": "date"},
}

# Date keys the 1.7.0 layout fills from their timestamps, per fact.
V170_DATE_KEYS = {
    "inventory_item_detail_fact": {"effective_date_dim_id": "effective_date"},
    "order_item_fulfillment_fact": {"order_date_dim_id": "order_date"},
    "transfer_order_item_fact": {
        "order_date_dim_id": "order_date", "order_entry_date_dim_id": "order_entry_date",
        "order_completion_date_dim_id": "order_completion_date",
        "order_cancellation_date_dim_id": "order_cancellation_date",
        "order_item_creation_date_dim_id": "order_item_creation_date",
        "order_item_completion_date_dim_id": "order_item_completion_date",
        "order_item_cancellation_date_dim_id": "order_item_cancellation_date"},
}

# Order status given to fulfillment rows stored before the status column existed.
V170_DEFAULT_ORDER_STATUS = "ORDER_COMPLETED"


def add_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add each absent column as a typed null; present columns are left alone."""
    missing = {name: F.lit(None).cast(t) for name, t in fields.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def backfill_date_keys(df: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    """Set each null date key to the UTC date of its timestamp, in one pass; present keys stay."""
    return df.withColumns({key: F.coalesce(F.col(key), date_key(ts)) for key, ts in pairs.items()})


def backfill_default(df: DataFrame, column: str, value: str) -> DataFrame:
    return df.fillna({column: value})


def retype_column(df: DataFrame, column: str, data_type: str = "string", max_length: int | None = None) -> DataFrame:
    """Cast a column, failing on any value longer than ``max_length`` instead of cutting it."""
    c = F.col(column).cast(data_type)
    if max_length is not None:
        c = F.when(F.length(c) > max_length,
                   F.raise_error(F.concat(F.lit(f"{column} longer than {max_length}: "), c))).otherwise(c)
    return df.withColumn(column, c.cast(data_type))


def upgrade_v170(table: str, df: DataFrame) -> DataFrame:
    """Bring one stored fact to the 1.7.0 layout."""
    out = add_columns(df, V170_NEW_COLUMNS.get(table, {}))
    out = backfill_date_keys(out, V170_DATE_KEYS.get(table, {}))
    if table == "order_item_fulfillment_fact":
        out = backfill_default(out, "order_status", V170_DEFAULT_ORDER_STATUS)
    return out


def upgrade_report(table: str, stored: DataFrame) -> DataFrame:
    """Upgrade one stored fact and report rows and null date keys before and after, in one pass."""
    keys = list(V170_DATE_KEYS[table])
    staged = add_columns(stored, V170_NEW_COLUMNS.get(table, {}))
    staged = staged.withColumn("_null_before", sum(F.col(k).isNull().cast("long") for k in keys))
    upgraded = upgrade_v170(table, staged)
    null_after = sum(F.col(k).isNull().cast("long") for k in keys)
    return upgraded.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("_null_before"), F.lit(0)).alias("null_keys_before"),
        F.coalesce(F.sum(null_after), F.lit(0)).alias("null_keys_after"),
    ).select(F.lit(table).alias("table_name"), "rows", "null_keys_before", "null_keys_after")


def export_fact_avro_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the adjustment fact as Avro records and return what is read back."""
    ensure_utc(spark)
    fact = order_adjustment_fact_frame(spark, folder)
    path = f"{run_folder(spark, 'export')}/order_adjustment_fact.avro"
    record = write_avro(fact, path, "OrderAdjustmentFact", keys=["order_adjustment_fact_id"])
    return read_avro(spark, path, record, parse_ddl(ORDER_ADJUSTMENT_FACT))
