"""Rescued fields that become columns, against Python's json module."""

from __future__ import annotations

import json
from tarmac.sources.feeds import BOOKINGS
from tarmac.sources.promotion import GrowingTable, promote_fields

FIELDS = ["currency", "channel"]
# made up for the test: well-formed and broken texts as files could bring them
TEXTS = ['{"currency":"EUR","channel":"app"}', '{ "note" : "a\\nb\\tc \\u00e9 \\"q\\"" , "currency" : "E\\u0055R" }', '{"Currency":"EUR"}',
         '{"z":"1","channel":"web","a":"2"}', '[{"currency":"x"}]', '{"currency":"EUR"', "{'currency':'EUR'}", '{"currency":"EUR"} x',
         '{"currency":"EUR"},{}', '{"note":"currency"}', '{"note": {"currency":"x"}}', '{"channel":""}', "plain", "", "{}", "null", None]


def expected(text: str | None) -> tuple:
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None, None, text
    if not isinstance(found, dict) or not found.keys() & set(FIELDS):
        return None, None, text
    rest = {k: v for k, v in found.items() if k not in FIELDS}
    return found.get("currency"), found.get("channel"), json.dumps(rest, ensure_ascii=False, separators=(",", ":")) if rest else None


def test_members_become_columns(spark):
    rows = spark.createDataFrame([(i, t, "f") for i, t in enumerate(TEXTS)], "booking_id int, _rescued_data string, _source_file string")
    once = promote_fields(rows, FIELDS)
    assert once.columns == ["booking_id", *FIELDS, "_rescued_data", "_source_file"]
    got = sorted(once.collect())
    assert [tuple(r[1:4]) for r in got] == [expected(t) for t in TEXTS]
    assert sorted(promote_fields(once, FIELDS).collect()) == got


def test_a_value_that_is_no_string_stays(spark):
    rows = spark.createDataFrame([('{"currency":5,"channel":"app"}',), ('{"currency":null}',)], "_rescued_data string")
    assert {tuple(r) for r in promote_fields(rows, FIELDS).collect()} == {(None, "app", '{"currency":5}'), (None, None, '{"currency":null}')}


def test_later_rows_fill_the_columns(spark, tmp_path):
    table = GrowingTable(spark, str(tmp_path), BOOKINGS)
    rows = spark.createDataFrame([("b", TEXTS[0])], "booking_id string, _rescued_data string")
    table.append(rows)
    table.promote("channel")
    table.append(rows)
    assert [tuple(r) for r in table.read().collect()] == [("b", "app", '{"currency":"EUR"}')] * 2
    table.promote("currency")
    version = table.table.current_version()
    table.promote("channel", "currency")
    assert table.table.current_version() == version
    assert [tuple(r) for r in table.read().collect()] == [("b", "app", "EUR", None)] * 2
