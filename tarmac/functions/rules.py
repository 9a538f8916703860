"""Named data-quality rules: SQL predicates attached to a table.

A rule passes only when its predicate is TRUE; a NULL result is a failure.
Rules are evaluated as ordinary column expressions, so checking them costs no
extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# The five rules every silver booking must pass, by name.
BOOKING_RULES: dict[str, str] = {
    "rule1": "booking_id is not null",
    "rule2": "passenger_id is not null",
    "rule3": "airport_id is not null",
    "rule4": "flight_id is not null",
    "rule5": "amount > 0",
}

# The single rule of each dimension feed: its business key is present.
AIRPORT_RULES: dict[str, str] = {"rule": "airport_id is not null"}
FLIGHT_RULES: dict[str, str] = {"rule1": "flight_id is not null"}
PASSENGER_RULES: dict[str, str] = {"rule": "passenger_id is not null"}


def rule_passes(predicate: str) -> Column:
    """TRUE when the predicate is TRUE; FALSE when it is FALSE or NULL."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_pass(rules: Mapping[str, str]) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & rule_passes(predicate)
    return cond


def broken_rules(rules: Mapping[str, str]) -> Column:
    """Names of the rules a row breaks, in ascending name order."""
    names = sorted(rules)
    flagged = F.array(*[F.when(~rule_passes(rules[n]), F.lit(n)) for n in names])
    return F.filter(flagged, lambda x: x.isNotNull())


BROKEN_RULE = "expectation failed on"  # begins the message of every error that a broken rule raises


def fail_fast(df: DataFrame, rules: Mapping[str, str], table: str = "table") -> DataFrame:
    """Pass rows through, raising an error that names the first broken rule.

    Apply directly before a write: the filter runs in the write's tasks, so a
    single bad row fails the job and the committer publishes nothing.
    """
    names = sorted(rules)
    first_broken = F.coalesce(
        *[F.when(~rule_passes(rules[n]), F.lit(f"{n} ({rules[n]})")) for n in names]
    )
    message = F.concat(F.lit(f"{BROKEN_RULE} {table}: rule "), first_broken)
    return df.filter(F.when(all_pass(rules), F.lit(True)).otherwise(F.raise_error(message)))


def rule_counts(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row per rule: rule, predicate, failing_rows (one aggregation pass)."""
    names = sorted(rules)
    agg = df.agg(
        *[F.count_if(~rule_passes(rules[n])).alias(n) for n in names]
    )
    stacked = ", ".join(f"'{n}', '{rules[n]}', `{n}`" for n in names)
    return agg.selectExpr(
        f"stack({len(names)}, {stacked}) as (rule, predicate, failing_rows)"
    )


def observe_rules(checked: DataFrame, rules: Mapping[str, str]) -> tuple[DataFrame, Observation]:
    """Count the rows that break each rule while ``checked`` is written, without another pass.

    ``checked`` has ``failed_rules`` (see :func:`broken_rules`).  Write the returned
    rows; ``get`` of the observation then maps each rule to its count.
    """
    counts = Observation()
    return checked.observe(counts, *[F.count_if(F.array_contains("failed_rules", n)).alias(n) for n in sorted(rules)]), counts
