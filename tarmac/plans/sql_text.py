"""Shared fragments of the reference SQL that states what the jobs return.

The reference SQL is written for DuckDB over the raw tables registered as
views under their own names.  It restates the pipeline's semantics in plain
set-based SQL - silver by window ranking, history by ``lag``/``lead`` rather
than the run-by-run fold - so tests compare two independent formulations.
Each job module builds its reference statement from these fragments as a
top-level constant named after what it computes.
"""

from __future__ import annotations

from tarmac.sources.feeds import AIRPORTS, DIMENSIONS, FLIGHTS, PASSENGERS, FeedSpec

NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def title_case_sql(expr: str) -> str:
    """Lower-case, then upper-case the first letter of each space-separated word."""
    return (f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def parse_date_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '{DATE_RE}') THEN TRY_CAST(trim({expr}) AS DATE) END"


def parse_amount_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}), '{NUMBER_RE}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def utc_date_sql(expr: str) -> str:
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def silver_ctes(where: str = "TRUE", suffix: str = "") -> str:
    """CTEs ``typed``, ``survivors`` and ``silver`` (with ``suffix``) over booking rows matching ``where``."""
    return SILVER_CTES.replace("FROM booking_rows\n", f"FROM booking_rows WHERE ({where}) AND\n", 1) \
        .replace("WHERE NOT (booking_id IS NULL", "NOT (booking_id IS NULL", 1) \
        .replace("typed", f"typed{suffix}").replace("survivors", f"survivors{suffix}") \
        .replace("silver AS", f"silver{suffix} AS")


SILVER_CTES = f"""
typed AS (
  SELECT booking_id, passenger_id, flight_id, airport_id,
         {parse_amount_sql('amount')} AS amount,
         {parse_date_sql('booking_date')} AS booking_date,
         _rescued_data, _source_file, _line, _ingested_at
  FROM booking_rows
  WHERE NOT (booking_id IS NULL AND passenger_id IS NULL AND flight_id IS NULL AND airport_id IS NULL
             AND amount IS NULL AND booking_date IS NULL)
),
survivors AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY booking_id,
                   CASE WHEN booking_id IS NULL THEN _source_file END,
                   CASE WHEN booking_id IS NULL THEN _line END
      ORDER BY _ingested_at, _source_file, _line) AS rn
    FROM typed) WHERE rn = 1
),
silver AS (
  SELECT * FROM survivors
  WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL AND airport_id IS NOT NULL
        AND flight_id IS NOT NULL AND COALESCE(amount > 0, false)
)"""


def _clean_expr(spec: FeedSpec, col: str) -> str:
    if col in spec.title_cased:
        return f"{title_case_sql(col)} AS {col}"
    if col in spec.dates:
        return f"{parse_date_sql(col)} AS {col}"
    return col


def history_ctes(spec: FeedSpec, where: str = "TRUE", suffix: str = "") -> str:
    """CTEs ``<entity>_src``, ``<entity>_hist`` and ``<entity>_dim`` for one dimension.

    ``where`` restricts the feed rows (for example to rows landed before an
    instant) and ``suffix`` renames the CTEs so several states can coexist.
    """
    e, key, tracked = spec.entity + suffix, spec.key, spec.tracked
    clean = ", ".join(_clean_expr(spec, c) for c in spec.columns)
    cols = ", ".join(tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    changed = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    dim_cols = ", ".join(spec.dim_order[1:])
    return f"""
{e}_src AS (
  SELECT run_at, {key}, {cols} FROM (
    SELECT _ingested_at AS run_at, {clean},
           row_number() OVER (PARTITION BY _ingested_at, {key} ORDER BY _source_file, _line) AS rn
    FROM {spec.table} WHERE {where}) WHERE rn = 1
),
{e}_starts AS (
  SELECT *, lag(run_at) OVER w AS p_run, {lags}
  FROM {e}_src WINDOW w AS (PARTITION BY {key} ORDER BY run_at)
),
{e}_hist AS (
  SELECT {key}, {cols}, run_at AS valid_from,
         lead(run_at) OVER (PARTITION BY {key} ORDER BY run_at) AS valid_to
  FROM {e}_starts WHERE p_run IS NULL OR {changed}
),
{e}_dim AS (
  SELECT md5({key} || '-' || strftime(timezone('UTC', valid_from), '%Y-%m-%d %H:%M:%S')) AS {spec.sk},
         {dim_cols}
  FROM {e}_hist
)"""


def _as_of_join(alias: str, spec: FeedSpec, fact: str = "b", suffix: str = "") -> str:
    return (f"LEFT JOIN {spec.entity}{suffix}_dim {alias} ON {fact}.{spec.key} = {alias}.{spec.key} "
            f"AND {fact}.booking_date >= {utc_date_sql(f'{alias}.valid_from')} "
            f"AND ({alias}.valid_to IS NULL OR {fact}.booking_date < {utc_date_sql(f'{alias}.valid_to')})")


def fact_cte(name: str = "fact", source: str = "silver", suffix: str = "") -> str:
    """A fact CTE resolving ``source`` rows against the dimensions with ``suffix``."""
    return f"""
{name} AS (
  SELECT b.booking_id, p.passenger_sk, f.flight_sk, a.airport_sk, b.amount, b.booking_date
  FROM {source} b
  {_as_of_join('p', PASSENGERS, suffix=suffix)}
  {_as_of_join('f', FLIGHTS, suffix=suffix)}
  {_as_of_join('a', AIRPORTS, suffix=suffix)}
)"""


def latest_changes_cte(where: str = "TRUE", suffix: str = "") -> str:
    """A CTE ``latest_changes`` (with ``suffix``): each booking's latest valid row of ``booking_change_rows``."""
    return f"""
latest_changes{suffix} AS (
  SELECT * FROM (
    SELECT booking_id, passenger_id, flight_id, airport_id, {parse_amount_sql('amount')} AS amount,
           {parse_date_sql('booking_date')} AS booking_date, _source_file, _line, _ingested_at
    FROM booking_change_rows WHERE {where})
  WHERE booking_id IS NOT NULL AND passenger_id IS NOT NULL AND airport_id IS NOT NULL
    AND flight_id IS NOT NULL AND COALESCE(amount > 0, false)
  QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY _ingested_at DESC, _source_file DESC, _line DESC) = 1
)"""


FACT_CTE = fact_cte()


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


ALL_HISTORY = ",".join(history_ctes(s) for s in DIMENSIONS)
GOLD = with_ctes(SILVER_CTES, ALL_HISTORY, FACT_CTE)
SILVER = with_ctes(SILVER_CTES)
