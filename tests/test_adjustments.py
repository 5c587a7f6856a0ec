"""Adjustment sums, pivots and the adjustment fact, against DuckDB."""

from datetime import datetime as T
from decimal import Decimal as D

import pytest

from comparing import assert_same_rows
from ordermart.plans import adjustments as ad

CASES = [
    ("order_shipping_charges_job", ad.ORDER_SHIPPING_CHARGES_SQL),
    ("item_discount_and_tax_job", ad.ITEM_DISCOUNT_AND_TAX_SQL),
    ("pivot_order_adjustments_job", ad.PIVOT_ORDER_ADJUSTMENTS_SQL),
    ("order_adjustment_summary_by_month_job", ad.ORDER_ADJUSTMENT_SUMMARY_BY_MONTH_SQL),
    ("promo_discount_rate_by_channel_job", ad.PROMO_DISCOUNT_RATE_BY_CHANNEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(getattr(ad, job)(spark, folder), folder, sql)


def test_adjustment_fact_values(spark):
    # Made-up order for the test: item 1 completed with two price overrides, item 2 completed without amounts of its own.
    status = spark.createDataFrame(
        [(f"S{i}", "O1", item, "ITEM_COMPLETED", T(2024, 1, 2 + i)) for i, item in enumerate(("1", "2"))]
        + [("S8", "O2", "1", "ITEM_COMPLETED", T(2024, 1, 2)), ("S9", "O1", "3", "ITEM_CREATED", T(2024, 1, 1))],
        "order_status_id string, order_id string, order_item_seq_id string, status_id string, status_datetime timestamp")
    amounts = spark.createDataFrame(
        [("O1", "_NA_", "SHIPPING_CHARGES", D(5)), ("O1", "1", "EXT_PRICE_OVERRIDE", D(-2)),
         ("O1", "1", "EXT_PRICE_OVERRIDE", D(-1)), ("O1", "1", "SALES_TAX", D(9)), ("O2", "1", "SALES_TAX", D(9))],
        "order_id string, order_item_seq_id string, order_adjustment_type_id string, amount decimal(24,4)")
    rows = ad.order_adjustment_fact(status, amounts).collect()
    assert sorted((r.order_id, r.order_item_seq_id, r.shipping_charges, r.ext_price_override, r.ext_rewards)
                  for r in rows) == [("O1", "1", D(5), D(-3), None), ("O1", "2", D(5), None, None)]
