"""Small helpers shared by the operators: free column names and stored intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use yet, so no input column is overwritten."""
    taken = {name.lower() for name in df.columns}
    name = f"_{base}"
    while name.lower() in taken:
        name = f"_{name}"
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    A later read does not depend on shuffle files of executors that may be gone.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new folder beside the checkpoints, and read back.

    Unlike a checkpoint it is compressed and its size is known when the next
    plan is made, so Spark broadcasts it when small and shuffles it when large.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: Sequence[str | Column], within: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``place``, each row's number from 0 in ``order``, and ``size``, the number of rows it counts among.

    Rows are counted apart for each value of ``within``, whose columns must not
    be null. They are sorted by range over all tasks, so no group of any size
    meets in one. Rows that tie in ``order`` are numbered in any order.
    """
    part = F.shiftright("place", 33)  # the partition that monotonically_increasing_id numbered
    keys = [*within, *order]
    rows = checkpointed(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                        .withColumn("place", F.monotonically_increasing_id())).withColumn("_part", part)
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*within, "_part").agg(F.min("place").alias("_first"), F.count("*").alias("_rows"))
    starts = stored(counts.select(*within, "_part", F.sum("_rows").over(group).alias("size"),
                                  (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")),
                    "row-numbers")
    return (rows.join(starts, [*within, "_part"]).withColumn("place", F.col("place") + F.col("_shift"))
            .select(*df.columns, "place", "size"))


def held_out(doc_id: str | Column) -> Column:
    """True for the third of the documents that no model learns from."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def training_rows(rows: DataFrame, label: str, text: str, per_label: int, max_chars: int) -> DataFrame:
    """About ``per_label`` rows of each label, the same rows on every run.

    Rows are picked by a hash of their text, so the choice does not depend on
    order or partitioning. Texts over ``max_chars`` characters are not learned
    from, which bounds what reaches the driver; models still score them whole.
    """
    fit = rows.filter(F.col(label).isNotNull() & F.col(text).isNotNull()
                      & (F.length(text) <= max_chars)).select(label, text)
    counts = fit.groupBy(label).count().collect()
    if not counts:
        return fit.limit(0)
    share = F.abs(F.xxhash64(text, F.lit("fit")) % 1_000_000) / 1_000_000
    picked = F.lit(False)
    for value, count in counts:
        picked = picked | ((F.col(label) == F.lit(value)) & (share < F.lit(per_label / count)))
    return fit.filter(picked).limit(2 * per_label * len(counts))
