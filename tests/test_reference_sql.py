"""Each job against its reference SQL (DuckDB over the same raw tables)."""

from __future__ import annotations

import os

import pytest

from tarmac.plans import history


ODD_CASES = ["quarantine_bookings", "booking_rule_report", "dedup_latest_booking", "booking_corrections",
             "airport_daily_bookings", "passenger_retention_cohorts", "passenger_spend_summary", "title_case_map", "feed_freshness"]


def test_history_fails_on_null_business_key(spark, data_dir):
    """A null business key in an extract run fails the run with a named error."""
    odd = os.path.join(data_dir, "odd")
    with pytest.raises(Exception, match="null passenger_id"):
        history.snapshot_passengers(spark, odd).collect()
