"""Item status history, brokering, outcomes and the fulfillment report, against DuckDB."""

import pytest

from comparing import assert_same_rows, duck
from ordermart.plans import fulfillment as fu

CASES = [
    ("item_status_milestones_job", fu.ITEM_STATUS_MILESTONES_SQL),
    ("latest_item_completions_job", fu.LATEST_ITEM_COMPLETIONS_SQL),
    ("latest_brokering_job", fu.LATEST_BROKERING_SQL),
    ("completed_item_timeline_job", fu.COMPLETED_ITEM_TIMELINE_SQL),
    ("item_outcomes_job", fu.ITEM_OUTCOMES_SQL),
    ("current_status_events_job", fu.CURRENT_STATUS_EVENTS_SQL),
    ("completed_events_in_window_job", fu.COMPLETED_EVENTS_IN_WINDOW_SQL),
    ("daily_fulfilled_units_by_facility_job", fu.DAILY_FULFILLED_UNITS_BY_FACILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_same_rows(getattr(fu, job)(spark, folder), folder, sql)


def test_completion_export_is_in_cursor_order(spark, small):
    rows = fu.completed_events_in_window_job(spark, small).collect()
    cursors = [r["cursor_date"] for r in rows]
    assert cursors == sorted(cursors)
    assert all(len(c) == 26 for c in cursors)


def test_fulfillment_fact_keys_unique(spark, folder):
    for job in (fu.completed_fulfillment_fact_job, fu.cancelled_fulfillment_fact_job):
        df = job(spark, folder)
        assert len(df.columns) == 54
        n = df.count()
        assert df.select("order_item_fulfillment_fact_id").distinct().count() == n


def test_completed_fact_rows_are_latest_completions(spark, small):
    fact = fu.completed_fulfillment_fact_job(spark, small)
    assert fact.filter("item_completed_date is null or quantity <> 1 or order_type_id <> 'SALES_ORDER'").count() == 0


def test_completed_fact_matches_reference_sql(spark, folder):
    want = duck(folder).sql(fu.COMPLETED_FULFILLMENT_FACT_SQL).columns
    assert_same_rows(fu.completed_fulfillment_fact_job(spark, folder), folder, fu.COMPLETED_FULFILLMENT_FACT_SQL, want)
