"""The booking ledger: entries by hand, and a stream that stops and goes on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tarmac.streaming.ledger import ARRIVALS, ENTRIES, Ledger, arrivals, post, standings

RAW = """booking_id string, passenger_id string, flight_id string, airport_id string, amount string, booking_date string,
    _source_file string, _line int, _ingested_at timestamp"""
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def row(day: int, booking, amount, date, file="f", line=2):
    return booking, "p", "f", "a", amount, date, file, line, dt.datetime(2024, 3, day)


def test_entries_follow_changes_over_restarts(spark, tmp_path):
    windows = [
        ([row(1, "x", "10", "2024-01-05"), row(1, "x", "99", "2024-01-05", line=3), row(1, "bad", "-1", "2024-01-05"), row(2, None, "5", "2024-01-01")],
         [row(1, "x", "10.001", "2024-01-30"), row(2, "early", "7", None), row(2, "x", "n/a", "2024-01-05")]),
        ([row(3, "early", "8", "2024-01-01"), row(3, "bad", "4", "2024-01-05"), row(3, "x", "55", "2024-01-05")],
         [row(4, "x", "12", "2024-02-01"), row(5, "x", "12", "2024-02-09"), row(5, "x", "10", "2024-01-01", line=3)]),
        ([], [row(6, "bad", "3", "2024-02-01"), row(6, "early", "7", "2024-01-01"), row(6, "x", "10", "2024-01-01")]),
    ]
    for number, (bookings, changes) in enumerate(windows):
        ledger = Ledger(spark, str(tmp_path))
        ledger.land(arrivals(spark.createDataFrame(bookings, RAW), spark.createDataFrame(changes, RAW)), f"window={number}")
        ledger.run()
        ledger.run()  # nothing new has landed
    got = [(r[0], r[1], r[2].day, r[3], r[4]) for r in ledger.read().orderBy("booking_id", "entry_no").collect()]
    money = lambda entries: [(*e[:4], Decimal(e[4]).quantize(Decimal("0.01"))) for e in entries]
    assert got == money([
        ("bad", 1, 6, FEB, 3),
        ("early", 1, 2, None, 7), ("early", 2, 6, None, -7), ("early", 3, 6, JAN, 7),
        ("x", 1, 1, JAN, 10), ("x", 2, 4, JAN, -10), ("x", 3, 4, FEB, 12), ("x", 4, 5, FEB, -12), ("x", 5, 5, JAN, 10),
    ])


def test_posting_runs_no_python_per_booking(spark):
    arrived, entries = spark.createDataFrame([], ARRIVALS), spark.createDataFrame([], ENTRIES)
    plan = post(arrived, standings(entries))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Python" not in plan and "Pandas" not in plan
