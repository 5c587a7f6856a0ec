"""Planning what to stock: products bought together, days of cover, and a forecast of weekly demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.combine import union_branches
from ordermart.plans.inventory import ITEM, located_movements
from ordermart.plans.orders import sales_orders
from ordermart.session import ensure_utc
from ordermart.sources.tables import Sources

MID_2025 = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
SALES_DAYS = 90
WEEKS = 13  # a quarter
YEAR = 52  # weeks
QTY = "decimal(38,6)"


def products_bought_together(order_header: DataFrame, order_item: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than chance (lift).

    An order's lines meet once, by order id; counting its distinct products and
    pairing them both reuse that partitioning. Counts of best-selling pairs are
    combined before they are shuffled. Orders and products grow with the shop, so
    no list of them is broadcast.
    """
    lines = order_item.filter(F.col("product_id").isNotNull()).select("order_id", "product_id")
    baskets = lines.join(sales_orders(order_header).select("order_id").hint("merge"), "order_id", "left_semi").groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("products"))
    orders = baskets.agg(F.count("*")).scalar()
    each = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))
    first = baskets.select("products", F.posexplode("products").alias("place", "product_id_a"))
    pairs = first.select("product_id_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias(
        "product_id_b")).groupBy("product_id_a", "product_id_b").agg(F.count("*").alias("orders_together"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (pairs.join(each.toDF("product_id_a", "orders_a").hint("merge"), "product_id_a")
            .join(each.toDF("product_id_b", "orders_b").hint("merge"), "product_id_b")
            .select("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * orders / chance).alias("lift")))


def stock_cover_by_facility(detail: DataFrame, inventory_item: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stock per product and facility at ``as_of``, and for how many days it lasts at the pace of the last 90 days.

    Movements are summed by stock item first, so that a busy item costs one
    row a task. Cover is null where nothing was sold.
    """
    sale = F.col("item_issuance_id").isNotNull()
    recent = F.col("effective_date") > F.lit(as_of - dt.timedelta(days=SALES_DAYS))
    by_item = detail.filter(F.col("effective_date") <= F.lit(as_of)).groupBy(ITEM).agg(
        F.sum("quantity_on_hand_diff").alias("on_hand"),
        F.sum(F.when(sale & recent, -F.col("quantity_on_hand_diff"))).alias("sold_units"),
        F.max(F.when(sale, F.col("effective_date"))).alias("last_sold"))
    pairs = located_movements(by_item, inventory_item).groupBy("product_id", "facility_id").agg(
        F.sum("on_hand").cast(QTY).alias("on_hand"),
        F.coalesce(F.sum("sold_units"), F.lit(0)).cast(QTY).alias("sold_units"), F.max("last_sold").alias("last_sold"))
    pace = F.col("sold_units").cast("double") / SALES_DAYS
    return pairs.withColumn("days_of_cover", F.when(
        F.col("sold_units") > 0, F.try_divide(F.col("on_hand").cast("double"), pace)))


def weekly_demand_forecast(order_header: DataFrame, order_item: DataFrame, product: DataFrame,
                           as_of: dt.datetime) -> DataFrame:
    """Units that customers will order per product category in each of the 13 weeks from ``as_of``, a Monday.

    The forecast is last year's demand of the season (a mean over five weeks
    and all categories), times the growth of the last quarter over the same one
    a year before, times the category's share of the last year. Single weeks of
    single categories are too noisy to be repeated as they were. Demand from
    ``as_of`` on is shown beside the forecast and never enters it.
    """
    start = F.lit(as_of.date())
    week = F.floor(F.date_diff(F.to_date("entry_date"), start) / 7).cast("int")
    orders = sales_orders(order_header).filter(F.col("entry_date").isNotNull()).select("order_id", week.alias("week"))
    categories = product.select("product_id", F.col("primary_product_category_id").alias("category_id"))
    weekly = order_item.select("order_id", "product_id", "quantity").join(orders, "order_id").join(
        categories, "product_id", "left").groupBy("category_id", "week").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast(QTY).alias("units"))

    def units_between(first: int, last: int):
        return F.coalesce(F.sum(F.when(F.col("week").between(first, last), F.col("units"))), F.lit(0)).cast("double")

    before = weekly.filter("week < 0")
    past = before.agg(F.struct(
        units_between(-YEAR, -1).alias("year"), units_between(-WEEKS, -1).alias("quarter"),
        units_between(-YEAR - WEEKS, -YEAR - 1).alias("quarter_before"))).scalar()
    around = F.explode(F.sequence(F.col("week") + YEAR - 2, F.col("week") + YEAR + 2))
    season = before.select(around.alias("week"), "units").filter(F.col("week").between(0, WEEKS - 1)).groupBy("week").agg(
        (F.sum("units").cast("double") / 5).alias("season"))

    shown = weekly.select("category_id", F.inline(F.array(
        F.struct("week", F.col("units").alias("actual_units")),
        F.struct((F.col("week") + YEAR).alias("week"), F.lit(None).cast(QTY).alias("actual_units")))), "units")
    shown = shown.withColumn("last_year_units", F.when(F.col("actual_units").isNull(), F.col("units"))).drop("units")
    known = before.groupBy("category_id").agg(units_between(-YEAR, -1).alias("year_units")).withColumn(
        "week", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))))
    rows = union_branches(
        shown.filter(F.col("week").between(0, WEEKS - 1)).withColumn("year_units", F.lit(None).cast("double")), known)
    rows = rows.groupBy("category_id", "week").agg(
        F.max("year_units").alias("year_units"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast(QTY).alias(name) for name in ("last_year_units", "actual_units")]
    ).filter(F.col("year_units").isNotNull()).join(season, "week", "left")
    growth = F.coalesce(F.try_divide(past["quarter"], past["quarter_before"]), F.lit(1.0))
    share = F.coalesce(F.try_divide("year_units", past["year"]), F.lit(0.0))
    return rows.select("category_id", F.date_add(start, F.col("week") * 7).alias("week_start"),
                       F.greatest(F.coalesce("season", F.lit(0.0)) * growth * share, F.lit(0.0)).alias("forecast_units"),
                       "last_year_units", "actual_units")


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return products_bought_together(src.order_header, src.order_item)


def stock_cover_by_facility_job(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return stock_cover_by_facility(src.inventory_item_detail, src.inventory_item, MID_2025)


def weekly_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    src = Sources(spark, folder)
    return weekly_demand_forecast(src.order_header, src.order_item, src.product, MID_2025)


# Reference SQL (DuckDB, tables registered as views under their names), used
# by the tests as an independent statement of what each query returns.

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_item JOIN order_header USING (order_id)
           WHERE order_type_id = 'SALES_ORDER' AND product_id IS NOT NULL),
c AS (SELECT product_id, count(*) AS orders FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS product_id_a, y.product_id AS product_id_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_id_a, product_id_b, orders_together, a.orders AS orders_a, d.orders AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (a.orders * d.orders) AS lift
FROM p JOIN c a ON a.product_id = product_id_a JOIN c d ON d.product_id = product_id_b
"""

STOCK_COVER_BY_FACILITY_SQL = """
SELECT product_id, facility_id, CAST(sum(quantity_on_hand_diff) AS DECIMAL(38,6)) AS on_hand,
       CAST(-coalesce(sum(quantity_on_hand_diff) FILTER (item_issuance_id IS NOT NULL
            AND effective_date > TIMESTAMPTZ '2025-04-01 00:00:00+00'), 0) AS DECIMAL(38,6)) AS sold_units,
       max(effective_date) FILTER (item_issuance_id IS NOT NULL) AS last_sold,
       CASE WHEN sold_units > 0 THEN on_hand::DOUBLE / (sold_units::DOUBLE / 90) END AS days_of_cover
FROM inventory_item_detail JOIN inventory_item USING (inventory_item_id)
WHERE effective_date <= TIMESTAMPTZ '2025-06-30 00:00:00+00' GROUP BY product_id, facility_id
"""

# All but the forecast itself.
WEEKLY_DEMAND_SQL = """
WITH d AS (SELECT p.primary_product_category_id AS category_id, h.entry_date, i.quantity,
                  CAST(date_trunc('week', h.entry_date AT TIME ZONE 'UTC') AS DATE) AS week
           FROM order_item i JOIN order_header h USING (order_id) LEFT JOIN product p USING (product_id)
           WHERE h.order_type_id = 'SALES_ORDER' AND h.entry_date IS NOT NULL),
k AS (SELECT DISTINCT category_id FROM d WHERE entry_date < TIMESTAMPTZ '2025-06-30 00:00:00+00'),
w AS (SELECT category_id, DATE '2025-06-30' + CAST(7 * n AS INTEGER) AS week_start FROM k, range(13) r(n))
SELECT w.category_id, week_start,
       CAST(coalesce(sum(quantity) FILTER (week = week_start - 364), 0) AS DECIMAL(38,6)) AS last_year_units,
       CAST(coalesce(sum(quantity) FILTER (week = week_start), 0) AS DECIMAL(38,6)) AS actual_units
FROM w JOIN d ON w.category_id IS NOT DISTINCT FROM d.category_id GROUP BY w.category_id, week_start
"""
