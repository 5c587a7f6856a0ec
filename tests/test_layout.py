"""Files laid out for several filters."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from comparing import spark_rows
from ordermart.plans.inventory import write_clustered


def test_any_filter_skips_files(spark, tmp_path):
    """Made-up movements of one month: an equality filter on any of the four columns reads less than half the files."""
    rng = random.Random(1)
    rows = [(f"2024-01-{rng.randint(1, 28):02d}", f"F{rng.randrange(40):02d}", f"P{rng.randrange(500):03d}", f"O{rng.randrange(9000):04d}", i)
            for i in range(20_000)] + [(None, None, None, None, -1)]
    df = spark.createDataFrame(rows, "day string, facility_id string, product_id string, order_id string, n long") \
        .withColumn("day", F.to_date("day")).withColumn("month", F.lit("2024-01"))
    filters = ["day", "facility_id", "product_id", "order_id"]
    write_clustered(df, str(tmp_path / "t"), "month", filters, ["facility_id", "n"], rows_per_file=80)
    assert spark_rows(spark.read.parquet(str(tmp_path / "t")), df.columns) == spark_rows(df)
    files = [pq.ParquetFile(path).metadata.row_group(0) for path in (tmp_path / "t").rglob("*.parquet")]
    assert len(files) > 200
    for place, name in enumerate(filters):
        wanted = df.filter("n = 77").first()[name]
        ranges = [group.column(place).statistics for group in files]
        read = sum(r is None or not r.has_min_max or r.min <= wanted <= r.max for r in ranges)
        assert 0 < read < len(files) / 2, (name, read, len(files))


def test_derived_columns_are_stored(spark, tmp_path):
    df = spark.range(50).selectExpr("id AS n", "id % 2 AS month")
    write_clustered(df, str(tmp_path / "t"), "month", ["n"], ["n"], derived={"twice": F.col("n") * 2})
    found = spark.read.parquet(str(tmp_path / "t"))
    assert spark_rows(found, ["n", "twice"]) == spark_rows(df.selectExpr("n", "n * 2 AS twice"))
