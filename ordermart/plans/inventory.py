"""Stock movements: the inventory movement fact, balances, valuation and count results.

``inventory_item_detail`` is the largest source table, and one bulk item can
hold a large share of its rows. Every per-item computation here is therefore
either a plain aggregation (combined map-side before the shuffle, so a hot
item costs no more than any other) or split into spans of time before it needs
an ordered pass over its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.codes import whole_number
from ordermart.functions.dates import date_key, month_start, month_text
from ordermart.operators.asof import asof_next_expiry, chain_between, version_chains, with_version_in_force
from ordermart.operators.combine import union_branches
from ordermart.operators.keys import fact_key, grain_hash
from ordermart.operators.layout import interleaved
from ordermart.operators.running import running_sum
from ordermart.operators.slicing import unexpired
from ordermart.schemas import INVENTORY_ITEM_DETAIL_FACT, conform
from ordermart.session import ensure_utc, run_folder
from ordermart.sources.tables import Sources, write_table

WEIGHTED_AVG_COST = "WEIGHTED_AVG_COST"
QTY = "decimal(38,6)"
ITEM = "inventory_item_id"
SEQ = "inventory_item_detail_seq_id"

# Count-variance reasons reported as shrinkage.
VAR_LOST, VAR_DAMAGED, VAR_FOUND = "VAR_LOST", "VAR_DAMAGED", "VAR_FOUND"

# Fixed instant of the valuation and current-cost reports.
MID_2025 = dt.datetime(2025, 6, 30)


def weighted_average_costs(product_average_cost: DataFrame) -> DataFrame:
    return product_average_cost.filter(F.col("product_average_cost_type_id") == WEIGHTED_AVG_COST)


def located_movements(detail: DataFrame, inventory_item: DataFrame) -> DataFrame:
    """Movements of known items, with the item's product and facility."""
    items = inventory_item.select(ITEM, "product_id", "facility_id")
    return detail.join(items, on=ITEM, how="inner")


def item_costs(detail: DataFrame, inventory_item: DataFrame, product_average_cost: DataFrame) -> DataFrame:
    """Product, facility and cost versions of each item that moved, so that movements need one join for all three.

    An item keeps only the versions that its own movements can meet. Many short-lived
    items of one product therefore do not each repeat its whole cost history.
    """
    pair = ["product_id", "facility_id"]
    moved = detail.groupBy(ITEM).agg(F.min("effective_date").alias("_first"), F.max("effective_date").alias("_last"))
    chains = version_chains(weighted_average_costs(product_average_cost), pair, "thru_date", "average_cost")
    items = inventory_item.select(ITEM, *pair).join(moved, ITEM).join(chains, pair, "left")
    return write_table(items.select(ITEM, *pair, chain_between(F.col("_first"), F.col("_last")).alias("_chain"), "_open"),
                       "item-costs")


def inventory_item_detail_fact(detail: DataFrame, inventory_item: DataFrame,
                               product_average_cost: DataFrame,
                               inventory_item_variance: DataFrame) -> DataFrame:
    """The stock movement fact.

    One row per movement of a known item. Prior balances are copied from the
    source's ``last_*`` columns, not recomputed. The cost is the weighted
    average cost version in force after the movement (forward as-of lookup).
    Variance notes come from the count result of the same item and physical
    inventory; only the few movements that name one are joined to them. Quantities become whole numbers; a fractional one fails the
    build rather than being truncated. Movements are unique by item and
    sequence, count results by item and physical inventory.
    """
    variance = inventory_item_variance.select(
        ITEM, "physical_inventory_id", F.col("change_by_user_login_id").alias("change_by_user_login"), "comments")
    counted = detail.filter(F.col("physical_inventory_id").isNotNull()).join(variance, [ITEM, "physical_inventory_id"], "left")
    moves = union_branches(counted, detail.filter(F.col("physical_inventory_id").isNull()))
    moves = with_version_in_force(moves.join(item_costs(detail, inventory_item, product_average_cost), ITEM),
                                  "effective_date", out="average_cost_post_event")
    shaped = moves.select(
        "*",
        date_key("effective_date").alias("effective_date_dim_id"),
        whole_number("last_quantity_on_hand", "last_quantity_on_hand").alias("qoh_before_diff"),
        whole_number("last_available_to_promise", "last_available_to_promise").alias("atp_before_diff"),
    ).withColumns({
        "quantity_on_hand_diff": whole_number("quantity_on_hand_diff", "quantity_on_hand_diff"),
        "available_to_promise_diff": whole_number("available_to_promise_diff", "available_to_promise_diff"),
        "accounting_quantity_diff": whole_number("accounting_quantity_diff", "accounting_quantity_diff"),
    })
    fact = conform(shaped, INVENTORY_ITEM_DETAIL_FACT).drop("inventory_item_detail_fact_id")
    keyed = fact_key(fact, [ITEM, SEQ], out="inventory_item_detail_fact_id", unique_grain=True)
    return conform(keyed, INVENTORY_ITEM_DETAIL_FACT)


def inventory_balance_by_item(detail: DataFrame) -> DataFrame:
    """Current on-hand and available balance of every item from its whole history."""
    return detail.groupBy(ITEM).agg(
        F.coalesce(F.sum("quantity_on_hand_diff"), F.lit(0)).cast(QTY).alias("on_hand"),
        F.coalesce(F.sum("available_to_promise_diff"), F.lit(0)).cast(QTY).alias("available"),
        F.count(F.lit(1)).alias("movements"),
        F.max("effective_date").alias("last_effective_date"),
    )


def running_on_hand(detail: DataFrame) -> DataFrame:
    """On-hand balance after each movement of each item, in effective-time order.

    Rows are ordered by effective time, then sequence id; rows without an
    effective time are left out. The prefix sum runs per item and hour, so a
    hot item is spread over many tasks.
    """
    rows = detail.filter(F.col("effective_date").isNotNull())
    out = running_sum(rows, ITEM, "effective_date", [SEQ], F.coalesce(F.col("quantity_on_hand_diff"), F.lit(0)),
                      "running_on_hand")
    return out.select(ITEM, SEQ, "effective_date",
                      F.col("quantity_on_hand_diff").cast("decimal(26,6)").alias("quantity_on_hand_diff"),
                      F.col("running_on_hand").cast(QTY).alias("running_on_hand"))


def balance_reconciliation(detail: DataFrame) -> DataFrame:
    """Per item, how many recorded prior balances disagree with the computed one.

    The computed balance before a movement is the sum of the item's earlier
    movements in the same order as ``running_on_hand``; a row is checked when
    the source recorded a prior balance.
    """
    rows = detail.filter(F.col("effective_date").isNotNull()) \
        .select(ITEM, SEQ, "effective_date", "quantity_on_hand_diff", "last_quantity_on_hand")
    checked = running_sum(rows, ITEM, "effective_date", [SEQ],
                          F.coalesce(F.col("quantity_on_hand_diff"), F.lit(0)), "_computed", include_current=False)
    is_checked = F.col("last_quantity_on_hand").isNotNull()
    return checked.groupBy(ITEM).agg(
        F.count(F.when(is_checked, 1)).alias("checked_rows"),
        F.count(F.when(is_checked & (F.col("last_quantity_on_hand") != F.col("_computed")), 1))
        .alias("mismatched_rows"),
    )


def daily_inventory_movement_by_reason(detail: DataFrame, inventory_item: DataFrame) -> DataFrame:
    """Inflow, outflow and movement count per facility, day and reason."""
    moves = located_movements(detail.filter(F.col("effective_date").isNotNull()), inventory_item)
    q = F.col("quantity_on_hand_diff")
    return moves.groupBy("facility_id", date_key("effective_date").alias("day"), "reason_enum_id").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast(QTY).alias("qoh_in"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast(QTY).alias("qoh_out"),
        F.count(F.lit(1)).alias("movements"),
    )


def shrinkage_by_facility(detail: DataFrame, inventory_item: DataFrame) -> DataFrame:
    """Units lost, damaged and found in stock counts, per facility and month."""
    moves = located_movements(
        detail.filter(F.col("effective_date").isNotNull()
                      & F.col("reason_enum_id").isin(VAR_LOST, VAR_DAMAGED, VAR_FOUND)), inventory_item)
    q, r = F.col("quantity_on_hand_diff"), F.col("reason_enum_id")
    return moves.groupBy("facility_id", month_text("effective_date").alias("month")).agg(
        (-F.coalesce(F.sum(F.when(r == VAR_LOST, q)), F.lit(0))).cast(QTY).alias("lost_units"),
        (-F.coalesce(F.sum(F.when(r == VAR_DAMAGED, q)), F.lit(0))).cast(QTY).alias("damaged_units"),
        F.coalesce(F.sum(F.when(r == VAR_FOUND, q)), F.lit(0)).cast(QTY).alias("found_units"),
    )


def receipts_by_facility_month(detail: DataFrame, inventory_item: DataFrame) -> DataFrame:
    """Received units and distinct receipts per facility and month."""
    moves = located_movements(
        detail.filter(F.col("receipt_id").isNotNull() & F.col("effective_date").isNotNull()), inventory_item)
    return moves.groupBy("facility_id", month_text("effective_date").alias("month")).agg(
        F.countDistinct("receipt_id").alias("receipts"),
        F.coalesce(F.sum("quantity_on_hand_diff"), F.lit(0)).cast(QTY).alias("received_units"),
    )


def current_average_costs(product_average_cost: DataFrame, as_of) -> DataFrame:
    """Weighted average cost rows not expired at ``as_of``; the start is not tested."""
    return unexpired(weighted_average_costs(product_average_cost), "thru_date", as_of).select(
        "product_average_cost_id", "product_id", "facility_id", "average_cost", "from_date", "thru_date")


def cost_version_anomalies(product_average_cost: DataFrame) -> DataFrame:
    """Product and facility pairs with several open cost versions or versions sharing an end."""
    pair = ["product_id", "facility_id"]
    per_end = weighted_average_costs(product_average_cost).groupBy(*pair, "thru_date") \
        .agg(F.count(F.lit(1)).alias("_n"))
    out = per_end.groupBy(*pair).agg(
        F.sum("_n").alias("versions"),
        F.coalesce(F.sum(F.when(F.col("thru_date").isNull(), F.col("_n"))), F.lit(0)).alias("open_versions"),
        F.coalesce(F.sum(F.when(F.col("thru_date").isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                   F.lit(0)).alias("tied_end_rows"),
    )
    return out.filter((F.col("open_versions") > 1) | (F.col("tied_end_rows") > 0)) \
        .select(*pair, F.col("versions").cast("bigint"), F.col("open_versions").cast("bigint"),
                F.col("tied_end_rows").cast("bigint"))


def inventory_valuation_snapshot(detail: DataFrame, inventory_item: DataFrame,
                                 product_average_cost: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stock value per product and facility at ``as_of``: on-hand times the cost then in force."""
    moves = located_movements(
        detail.filter(F.col("effective_date").isNotNull() & (F.col("effective_date") <= F.lit(as_of))),
        inventory_item)
    pair = ["product_id", "facility_id"]
    stock = moves.groupBy(*pair).agg(F.sum("quantity_on_hand_diff").cast(QTY).alias("on_hand")) \
        .withColumn("_at", F.lit(as_of).cast("timestamp"))
    priced = asof_next_expiry(stock, weighted_average_costs(product_average_cost), pair, "_at",
                              "thru_date", "average_cost", out="unit_cost")
    return priced.select(*pair, "on_hand", F.col("unit_cost").cast("decimal(24,4)").alias("unit_cost"),
                         (F.col("on_hand") * F.col("unit_cost")).cast(QTY).alias("stock_value"))


def approx_hot_inventory_items(detail: DataFrame, share_floor: float = 0.01) -> DataFrame:
    """Items holding at least ``share_floor`` of all movements, with their counts.

    Counts are exact per-item aggregates (combined map-side, so the hot item
    is cheap); the total is a Parquet row count, answered from file metadata.
    """
    total = detail.count()
    counts = detail.groupBy(ITEM).agg(F.count(F.lit(1)).alias("est_movements"))
    return counts.filter(F.col("est_movements") >= F.lit(share_floor * total)) \
        .withColumn("share", F.col("est_movements") / F.lit(float(total)))


def fact_with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn("effective_month", month_start("effective_date"))


def write_clustered(df: DataFrame, path: str, month_col: str, filter_cols: list[str], sort_cols: list[str],
                    rows_per_file: int = 1_000_000, derived: Mapping[str, Column] | None = None) -> None:
    """Write a fact partitioned by month, laid out for filters on any of ``filter_cols``, sorted within files.

    A space-filling order over the filter columns decides which rows share a
    file, so each file spans a narrow range of every one of them and a filter
    on any skips most files. Tasks hold about ``rows_per_file`` rows of that
    order, whatever the table's size, and a hot item is cut across several.
    Writing only some months' rows replaces just those month folders (dynamic
    partition overwrite), inside a table folder the caller owns. ``derived``
    columns follow from the others: they are added as rows are written, so that
    long keys are not shuffled.
    """
    place = interleaved(df, filter_cols)
    files = -(-df.count() // rows_per_file) or 1
    (df.withColumn("_place", place).repartitionByRange(files, month_col, "_place", *sort_cols)
     .sortWithinPartitions(month_col, *sort_cols).drop("_place").withColumns(derived or {})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_file)
     .option("compression", "zstd")
     .partitionBy(month_col).parquet(path))


# Jobs over a folder of source tables.

def inventory_fact_frame(src: Sources) -> DataFrame:
    return inventory_item_detail_fact(src.inventory_item_detail, src.inventory_item,
                                      src.product_average_cost, src.inventory_item_variance)


def build_inventory_item_detail_fact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the movement fact, write it to the warehouse and return what was written."""
    ensure_utc(spark)
    return write_table(inventory_fact_frame(Sources(spark, folder)), "inventory_item_detail_fact")


def stable_fact_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """The key of every movement fact row; it depends on the movement alone, so no cost or count is read."""
    src = Sources(spark, folder)
    moves = located_movements(src.inventory_item_detail, src.inventory_item).select(ITEM, SEQ)
    return fact_key(moves, [ITEM, SEQ], unique_grain=True).select("fact_key", ITEM, SEQ)


PARTITIONED_COLUMNS = [ITEM, SEQ, "facility_id", "product_id", "effective_date", "quantity_on_hand_diff",
                       "average_cost_post_event", "effective_month"]


def write_inventory_fact_partitioned_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the movement fact by month, rewrite one month in place, and read the table back."""
    ensure_utc(spark)
    fact = fact_with_month(inventory_fact_frame(Sources(spark, folder))).drop("inventory_item_detail_fact_id")
    fact = write_table(fact, "inventory_item_detail_fact")
    key = {"inventory_item_detail_fact_id": grain_hash([ITEM, SEQ])}
    path = run_folder(spark, "inventory_item_detail_fact_by_month")
    filters, order = ["effective_date", "facility_id", "product_id", "order_id"], ["facility_id", "product_id", ITEM, SEQ]
    write_clustered(fact, path, "effective_month", filters, order, derived=key)
    stored = spark.read.parquet(path)
    one_month = stored.select("effective_month").filter(F.col("effective_month").isNotNull()) \
        .agg(F.min("effective_month")).first()[0]
    if one_month is not None:
        rebuilt = fact.filter(F.col("effective_month") == F.lit(one_month))
        write_clustered(rebuilt, path, "effective_month", filters, order, derived=key)
    return spark.read.parquet(path).select(*PARTITIONED_COLUMNS)


def inventory_balance_by_item_job(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_balance_by_item(Sources(spark, folder).inventory_item_detail)


def running_on_hand_job(spark: SparkSession, folder: str) -> DataFrame:
    return running_on_hand(Sources(spark, folder).inventory_item_detail)


def balance_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    return balance_reconciliation(Sources(spark, folder).inventory_item_detail)


def daily_inventory_movement_by_reason_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return daily_inventory_movement_by_reason(src.inventory_item_detail, src.inventory_item)


def shrinkage_by_facility_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return shrinkage_by_facility(src.inventory_item_detail, src.inventory_item)


def receipts_by_facility_month_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return receipts_by_facility_month(src.inventory_item_detail, src.inventory_item)


def current_average_costs_job(spark: SparkSession, folder: str) -> DataFrame:
    return current_average_costs(Sources(spark, folder).product_average_cost, MID_2025)


def cost_version_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return cost_version_anomalies(Sources(spark, folder).product_average_cost)


def inventory_valuation_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return inventory_valuation_snapshot(src.inventory_item_detail, src.inventory_item,
                                        src.product_average_cost, MID_2025)


def approx_hot_inventory_items_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_hot_inventory_items(Sources(spark, folder).inventory_item_detail)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.

INVENTORY_BALANCE_BY_ITEM_SQL = """
SELECT inventory_item_id,
       CAST(coalesce(sum(quantity_on_hand_diff), 0) AS DECIMAL(38,6)) AS on_hand,
       CAST(coalesce(sum(available_to_promise_diff), 0) AS DECIMAL(38,6)) AS available,
       count(*) AS movements, max(effective_date) AS last_effective_date
FROM inventory_item_detail GROUP BY inventory_item_id
"""

RUNNING_ON_HAND_SQL = """
SELECT inventory_item_id, inventory_item_detail_seq_id, effective_date, quantity_on_hand_diff,
       CAST(sum(coalesce(quantity_on_hand_diff, 0)) OVER (
         PARTITION BY inventory_item_id ORDER BY effective_date, inventory_item_detail_seq_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS running_on_hand
FROM inventory_item_detail WHERE effective_date IS NOT NULL
"""

BALANCE_RECONCILIATION_SQL = """
WITH r AS (
  SELECT inventory_item_id, last_quantity_on_hand,
         coalesce(sum(coalesce(quantity_on_hand_diff, 0)) OVER (
           PARTITION BY inventory_item_id ORDER BY effective_date, inventory_item_detail_seq_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS computed_before
  FROM inventory_item_detail WHERE effective_date IS NOT NULL)
SELECT inventory_item_id, count(last_quantity_on_hand) AS checked_rows,
       count(*) FILTER (WHERE last_quantity_on_hand IS NOT NULL
                        AND last_quantity_on_hand <> computed_before) AS mismatched_rows
FROM r GROUP BY inventory_item_id
"""

DAILY_INVENTORY_MOVEMENT_BY_REASON_SQL = """
SELECT i.facility_id, CAST(d.effective_date AT TIME ZONE 'UTC' AS DATE) AS day, d.reason_enum_id,
       CAST(coalesce(sum(d.quantity_on_hand_diff) FILTER (WHERE d.quantity_on_hand_diff > 0), 0)
            AS DECIMAL(38,6)) AS qoh_in,
       CAST(coalesce(sum(-d.quantity_on_hand_diff) FILTER (WHERE d.quantity_on_hand_diff < 0), 0)
            AS DECIMAL(38,6)) AS qoh_out,
       count(*) AS movements
FROM inventory_item_detail d JOIN inventory_item i ON i.inventory_item_id = d.inventory_item_id
WHERE d.effective_date IS NOT NULL GROUP BY ALL
"""

SHRINKAGE_BY_FACILITY_SQL = """
SELECT i.facility_id, strftime(d.effective_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
  CAST(-coalesce(sum(d.quantity_on_hand_diff) FILTER (WHERE d.reason_enum_id = 'VAR_LOST'), 0) AS DECIMAL(38,6)) AS lost_units,
  CAST(-coalesce(sum(d.quantity_on_hand_diff) FILTER (WHERE d.reason_enum_id = 'VAR_DAMAGED'), 0) AS DECIMAL(38,6)) AS damaged_units,
  CAST(coalesce(sum(d.quantity_on_hand_diff) FILTER (WHERE d.reason_enum_id = 'VAR_FOUND'), 0) AS DECIMAL(38,6)) AS found_units
FROM inventory_item_detail d JOIN inventory_item i ON i.inventory_item_id = d.inventory_item_id
WHERE d.effective_date IS NOT NULL AND d.reason_enum_id IN ('VAR_LOST', 'VAR_DAMAGED', 'VAR_FOUND')
GROUP BY ALL
"""

RECEIPTS_BY_FACILITY_MONTH_SQL = """
SELECT i.facility_id, strftime(d.effective_date AT TIME ZONE 'UTC', '%Y-%m') AS month,
       count(DISTINCT d.receipt_id) AS receipts,
       CAST(coalesce(sum(d.quantity_on_hand_diff), 0) AS DECIMAL(38,6)) AS received_units
FROM inventory_item_detail d JOIN inventory_item i ON i.inventory_item_id = d.inventory_item_id
WHERE d.receipt_id IS NOT NULL AND d.effective_date IS NOT NULL GROUP BY ALL
"""

CURRENT_AVERAGE_COSTS_SQL = """
SELECT product_average_cost_id, product_id, facility_id, average_cost, from_date, thru_date
FROM product_average_cost
WHERE product_average_cost_type_id = 'WEIGHTED_AVG_COST'
  AND (thru_date IS NULL OR thru_date > TIMESTAMPTZ '2025-06-30 00:00:00+00')
"""

COST_VERSION_ANOMALIES_SQL = """
WITH c AS (SELECT * FROM product_average_cost WHERE product_average_cost_type_id = 'WEIGHTED_AVG_COST')
SELECT product_id, facility_id, count(*) AS versions,
       count(*) FILTER (WHERE thru_date IS NULL) AS open_versions,
       count(*) FILTER (WHERE thru_date IS NOT NULL AND (
          SELECT count(*) FROM c c2 WHERE c2.product_id IS NOT DISTINCT FROM c.product_id
            AND c2.facility_id IS NOT DISTINCT FROM c.facility_id AND c2.thru_date = c.thru_date) > 1)
         AS tied_end_rows
FROM c GROUP BY product_id, facility_id
HAVING count(*) FILTER (WHERE thru_date IS NULL) > 1 OR tied_end_rows > 0
"""
