"""Refunds, returned styles, transfer receipts, carrier costs and net sales, against DuckDB."""

import pytest

from comparing import assert_same_rows
from ordermart.plans import returns, settlement

CASES = [
    ("refund_reconciliation_job", settlement.REFUND_RECONCILIATION_SQL),
    ("transfer_receipt_discrepancies_job", settlement.TRANSFER_RECEIPT_DISCREPANCIES_SQL),
    ("shipping_cost_recovery_by_month_job", settlement.SHIPPING_COST_RECOVERY_BY_MONTH_SQL),
    ("return_rate_by_style_and_size_job", settlement.RETURN_RATE_BY_STYLE_AND_SIZE_SQL),
    ("net_sales_by_store_month_job", settlement.NET_SALES_BY_STORE_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[case[0] for case in CASES])
def test_matches_sql(spark, folder, job, sql):
    assert_same_rows(getattr(settlement, job)(spark, folder), folder, sql)


def test_return_facts_hold_every_completed_item_and_credit(spark, small):
    headers = spark.read.parquet(f"{small}/return_header.parquet")
    items = headers.selectExpr("return_id", "inline(return_item)").filter("status_id = 'RETURN_COMPLETED'")
    credits = headers.selectExpr("return_id", "inline(return_adjustment)").filter(
        "return_adjustment_type_id = 'APPEASEMENT'")
    fact = returns.return_item_fact_job(spark, small)
    assert fact.select("return_id", "return_item_seq_id").distinct().count() == items.select(
        "return_id", "return_item_seq_id").distinct().count() > 0
    assert returns.appeasement_fact_job(spark, small).count() == credits.count() > 0
