"""Reading members with exact JSON types, and classifying unreadable records."""

from __future__ import annotations

import datetime as dt

from tavern.functions.events import PURCHASE_MEMBERS, with_members
from tavern.plans.landing import purchase_events
from tavern.plans.quality import classified, quarantine_rows
from tavern.sources.log import LOG_SCHEMA

# Made-up log records for the test: dirty values of every kind.
VALUES = [
    b'{"event_type": "purchase_sword", "type": "ash_blade", "cost": 6, "Host": "a.test"}',
    b'{"Host": "b.test", "cost": "6", "type": 5, "event_type": "purchase_shield"}',
    b'{"event_type": "purchase_sword", "cost": 99999999999999999999, "Host": "c.test"}',
    b'{"event_type": "purchase_sword", "cost": 5.0, "host": "lower.test"}',
    b'{"event_type": "PURCHASE_SWORD", "cost": 5}',
    b'{"event_type": "guild_purchase", "cost": -3, "type": "caf\\u00e9"}',
    b'[]',
    b'null',
    b'',
    None,
    b'\xff\xfe{"event_type": "purchase_sword"}',
    b'{oops',
    b'{"type": "no event type"}',
    b'{"event_type": null}',
]


def _log(spark, values, copies=(0,)):
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0, 500000)
    rows = [(None, v, "game-events", 0, i, t0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_members_read_only_with_their_json_type(spark):
    got = {r.log_offset: r for r in with_members(_log(spark, VALUES), PURCHASE_MEMBERS).collect()}
    assert (got[0].cost, got[0].host, got[0].type) == (6, "a.test", "ash_blade")
    assert (got[1].cost, got[1].type, got[1].host) == (None, None, "b.test")
    assert got[2].cost is None
    assert got[3].cost is None and got[3].host is None
    assert got[5].cost == -3 and got[5].type == "café"
    assert all(not got[i].is_event for i in (6, 7, 8, 9, 10, 11))


def test_purchase_route_and_copies(spark):
    rows = purchase_events(_log(spark, VALUES, copies=(0, 0, 1))).collect()
    assert sorted(r.log_offset for r in rows) == [0, 1, 2, 3, 5]
    first = next(r for r in rows if r.log_offset == 0)
    assert first.timestamp == "2026-03-02 00:00:00.5"


def test_quarantine_reasons(spark):
    got = {r.log_offset: r.reason for r in quarantine_rows(_log(spark, VALUES)).collect()}
    assert got == {6: "not_object", 7: "not_object", 8: "not_json", 9: "null_value", 10: "not_utf8",
                   11: "not_json", 12: "no_event_type", 13: "no_event_type"}
    types = {r.log_offset: r.event_type for r in classified(_log(spark, VALUES)).collect()}
    assert types[4] == "PURCHASE_SWORD" and types[13] is None


def test_invalid_utf8_is_replaced_like_python(spark):
    from tavern.functions.events import raw_text
    from pyspark.sql import functions as F
    value = b"\xff\xfeabc\xe2\x82x\xed\xa0\x80y"
    got = _log(spark, [value]).select(raw_text(F.col("value"))).first()[0]
    assert got == value.decode("utf-8", "replace")
