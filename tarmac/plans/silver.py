"""Silver cleansing of the booking feed and of the dimension feeds (batch form).

Bookings go through four steps, in this order:

1. drop rows whose six business fields are all null (blank lines);
2. parse ``amount`` (trimmed decimal text, else null) and ``booking_date``
   (trimmed ISO date, else null);
3. keep the earliest row of each non-null ``booking_id`` in arrival order
   (``_ingested_at``, ``_source_file``, ``_line``); rows without an id all
   stay, exact copies once;
4. check the five booking rules: survivors passing all go to silver, the
   others to quarantine with the names of the rules they break.

A booking whose earliest row fails stays out of silver even when later rows
are valid: later rows of an id are discarded in step 3, before the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import BOOKING_RULES, broken_rules, parse_amount, parse_iso_date, title_case
from tarmac.operators.dedup import keep_first
from tarmac.sources.feeds import ARRIVAL_ORDER, BOOKINGS, FeedSpec

SILVER_BOOKING_COLUMNS = (
    "booking_id", "passenger_id", "flight_id", "airport_id", "amount", "booking_date", "_rescued_data",
)
QUARANTINE_COLUMNS = (
    "booking_id", "passenger_id", "flight_id", "airport_id", "amount", "booking_date",
    "_source_file", "_line", "failed_rules",
)


def drop_blank(rows: DataFrame, spec: FeedSpec = BOOKINGS) -> DataFrame:
    """Step 1: drop rows whose business fields are all null."""
    return rows.dropna(how="all", subset=list(spec.columns))


def type_bookings(rows: DataFrame) -> DataFrame:
    """Step 2: parse amount and booking_date; ids and other text stay as sent."""
    return rows.withColumns({
        "amount": parse_amount("amount"),
        "booking_date": parse_iso_date("booking_date"),
    })


def first_seen(rows: DataFrame) -> DataFrame:
    """Step 3: earliest row per booking_id; null-id rows kept, copies once."""
    return keep_first(rows, ["booking_id"], list(ARRIVAL_ORDER), null_identity=("_source_file", "_line"))


def survivors_typed(rows: DataFrame) -> DataFrame:
    """Steps 1 to 3: blank rows dropped, values parsed, first row per booking kept.

    Parsing reads and writes neither the key nor the arrival columns, so it
    commutes with the first-row step; it runs after the shuffle, on the
    survivors only, instead of in the scan tasks.
    """
    return type_bookings(first_seen(drop_blank(rows)))


def booking_survivors(rows: DataFrame) -> DataFrame:
    """Steps 1 to 3 plus ``failed_rules`` (empty for accepted rows).

    Arrival columns are kept so reports can trace each survivor to its file.
    """
    return survivors_typed(rows).withColumn("failed_rules", broken_rules(BOOKING_RULES))


def accepted(survivors: DataFrame) -> DataFrame:
    return survivors.filter(F.size("failed_rules") == 0)


def rejected(survivors: DataFrame) -> DataFrame:
    return survivors.filter(F.size("failed_rules") > 0)


def silver_rows(survivors: DataFrame, now=None) -> DataFrame:
    """Silver bookings from survivors: accepted rows stamped with ``last_updated``."""
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return accepted(survivors).select(*SILVER_BOOKING_COLUMNS, stamp.alias("last_updated"))


def quarantine_rows(survivors: DataFrame) -> DataFrame:
    return rejected(survivors).select(*QUARANTINE_COLUMNS)


def clean_dimension(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Title-case and date-parse a dimension feed; other columns pass through."""
    changes = {c: title_case(c) for c in spec.title_cased}
    changes.update({c: parse_iso_date(c) for c in spec.dates})
    return rows.withColumns(changes)
