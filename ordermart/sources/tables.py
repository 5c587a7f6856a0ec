"""Reading the order-management source tables.

Each source table is a Parquet dataset named after the table inside one
folder (``<folder>/<table>.parquet``). Reads are lazy: Catalyst prunes the
columns a job does not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import run_folder

SOURCE_TABLES = (
    "order_header",
    "order_item",
    "order_status",
    "order_adjustment",
    "order_item_ship_group",
    "order_facility_change",
    "inventory_item",
    "inventory_item_detail",
    "inventory_item_variance",
    "product_average_cost",
    "enumeration",
    "landed_records",
    "return_header",
    "shipment",
    "product",
    "facility",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a warehouse folder of its own and return the stored rows.

    Fact keys are hashes, which only an entropy coder such as Zstandard makes smaller.
    """
    path = f"{run_folder(df.sparkSession, 'tables')}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Tables whose rows belong to one order; joins between them can share one partitioning.
ORDER_KEYED = ("order_header", "order_item", "order_status", "order_adjustment", "order_item_ship_group",
               "order_facility_change")


class Sources:
    """Lazy access to the source tables of one folder: ``src.order_status``.

    With ``colocate_orders=True`` every order-keyed table is hash-partitioned
    by ``order_id`` as it is read, and joins on ``order_id`` plus further keys
    (item, ship group) are allowed to reuse that partitioning. A job joining
    several order tables on different key sets then shuffles each table once
    instead of once per join. Orders are small, so no partition is oversized.
    Without it, joins require a partitioning on all of their keys.
    """

    def __init__(self, spark: SparkSession, folder: str, colocate_orders: bool = False):
        self.spark = spark
        self.folder = folder
        self.colocate_orders = colocate_orders
        # Reusing a partitioning on a subset of join keys is right for small
        # orders but wrong for skewed keys (a hot stock item): it would keep
        # adaptive execution from splitting the hot partition. Each job states
        # its choice when it opens its sources.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false" if colocate_orders else "true")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES:
            df = read_table(self.spark, self.folder, name)
            if self.colocate_orders and name in ORDER_KEYED:
                df = df.repartition("order_id")
            return df
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)
