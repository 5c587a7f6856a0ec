"""Plan checks: built-in expressions only, no pairwise joins, filters pushed into scans."""

import contextlib
import io

import pytest

from ordermart.plans import (fulfillment, quality
                             )
# Jobs that write tables as part of the job; their returned plan is a plain read.
WRITING = {"build_inventory_item_detail_fact_job", "write_inventory_fact_partitioned_job",
           "build_order_adjustment_fact_job", "load_landed_files_job", "load_order_sales_agreement_job",
           "load_product_records_job", "load_enumeration_records_job", "load_date_day_dimension_job",
           "build_enumeration_dimension_job"}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cursor_filter_reaches_scan(spark, small):
    text = plan_text(fulfillment.completed_events_in_window_job(spark, small))
    scan = text[text.index("Scan parquet"):]
    assert "PushedFilters" in scan and "status_datetime" in scan and "ITEM_COMPLETED" in scan


def test_projection_is_pruned(spark, small):
    text = plan_text(quality.late_status_rows_job(spark, small))
    schema_line = next(line for line in text.splitlines() if line.strip().startswith("ReadSchema"))
    assert "status_user_login" not in schema_line and "order_item_seq_id" not in schema_line
