"""Column expressions: title case, parsing, surrogate keys, rules and money."""

from tarmac.functions.keys import surrogate_key
from tarmac.functions.money import money_total, to_money
from tarmac.functions.rules import (
    AIRPORT_RULES,
    BOOKING_RULES,
    FLIGHT_RULES,
    PASSENGER_RULES,
    all_pass,
    broken_rules,
    fail_fast,
    observe_rules,
    rule_counts,
)
from tarmac.functions.text import parse_amount, parse_iso_date, title_case

__all__ = [
    "AIRPORT_RULES",
    "BOOKING_RULES",
    "FLIGHT_RULES",
    "PASSENGER_RULES",
    "all_pass",
    "broken_rules",
    "fail_fast",
    "money_total",
    "observe_rules",
    "parse_amount",
    "parse_iso_date",
    "rule_counts",
    "surrogate_key",
    "title_case",
    "to_money",
]
