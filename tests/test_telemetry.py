"""Telemetry parsing on hand-built messages, including unreadable ones."""

from __future__ import annotations

import datetime as dt

import pytest

from heliogrid.operators import energy, quality
from heliogrid.sources import telemetry

T = dt.datetime(2024, 3, 4, 10, 50)

# Messages made up for the test: both body shapes, quoted and missing measures,
# time variants, and every kind of unreadable body.
MESSAGES = [
    (1, '{"guid": "site-a", "Location": "north", "eventTime": "2024-03-04 10:15:00", '
        '"consumed": 0.9, "generated": 2.5}'),
    (2, '{"guid": "site-a", "destination": "hub", "Location": "north", '
        '"eventTime": "2024-03-04 10:30:00Z", "payload": {"format": "v1", '
        '"data": {"consumed": 1.6, "generated": 3.5}}}'),
    (3, '{"guid": "site-a", "Location": " North", "eventTime": "2024-03-04T10:45:00", '
        '"consumed": "0.4", "generated": null}'),
    (4, '{"guid": "site-a", "Location": "north", "eventTime": "2024-03-04 10:50:00", '
        '"consumed": null, "payload": {"data": {"consumed": 2.1}}}'),
    (5, '[{"guid": "site-a", "eventTime": "2024-03-04 10:00:00"}]'),
    (6, ''),
    (7, '\x00\x01junk'),
    (8, '{"guid": "site-a", "eventTime": "2024-03-'),
    (9, '{"Location": "north", "eventTime": "2024-03-04 10:00:00", "consumed": 1}'),
    (10, '{"guid": "", "eventTime": "2024-03-04 10:00:00"}'),
    (11, '{"guid": "site-b", "eventTime": "04/03/2024 10:00"}'),
    (12, '{"guid": "site-b", "eventTime": "2024-02-30 10:00:00"}'),
    (13, '{"guid": "site-b", "eventTime": "2031-01-01 00:00:00", "consumed": "abc"}'),
    (1, '{"guid": "site-a", "Location": "north", "eventTime": "2024-03-04 10:15:00", '
        '"consumed": 0.9, "generated": 2.5}'),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame([(i, T, b) for i, b in MESSAGES],
                                 "msg_id long, received_at timestamp, body string")


def test_readings(raw):
    rows = {r.msg_id: r for r in telemetry.parse_telemetry(raw).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 13]
    assert (rows[1].consumed, rows[1].generated, rows[1].location) == (0.9, 2.5, "north")
    assert (rows[2].consumed, rows[2].generated) == (1.6, 3.5)
    assert rows[2].event_time == dt.datetime(2024, 3, 4, 10, 30)
    assert (rows[3].consumed, rows[3].generated, rows[3].location) == (0.4, None, " North")
    assert rows[4].consumed == 2.1
    assert rows[13].consumed is None and rows[13].event_time.year == 2031


def test_quarantine_reasons(raw):
    parsed = telemetry.parse_messages(raw)
    got = {r.msg_id: r.reason for r in telemetry.quarantine(parsed).collect()}
    assert got == {5: "not_object", 6: "not_object", 7: "not_object", 8: "not_object",
                   9: "missing_guid", 10: "missing_guid", 11: "bad_time", 12: "bad_time"}
    summary = {r.reason: (r.n_messages, r.example_msg_id)
               for r in quality.quarantine_summary(parsed).collect()}
    assert summary == {"not_object": (4, 5), "missing_guid": (2, 9), "bad_time": (2, 11)}


def test_fail_fast(raw):
    with pytest.raises(ValueError, match="unreadable telemetry message"):
        telemetry.parse_telemetry(raw, on_error="fail")


def test_hourly_sums_and_truncation(raw):
    readings = telemetry.parse_telemetry(raw)
    hour = energy.hourly_energy(readings).where("inst = 'site-a'").collect()[0]
    assert hour.hour == 10 and hour.n_readings == 4
    assert abs(hour.consumed - 5.0) < 1e-12 and abs(hour.generated - 6.0) < 1e-12
    cut = energy.hourly_energy(readings, truncate=True).where("inst = 'site-a'").collect()[0]
    assert (cut.consumed, cut.generated, cut.n_readings) == (3, 5, 4)


def test_resent_messages(spark):
    body = '{"guid": "s", "eventTime": "2024-03-04 10:00:00", "consumed": 1}'
    rows = [(1, T, body), (2, T + dt.timedelta(seconds=90), body), (3, T - dt.timedelta(seconds=5), body),
            (4, T, body + " "), (2, T + dt.timedelta(seconds=90), body)]
    raw = telemetry.parse_messages(
        spark.createDataFrame(rows, "msg_id long, received_at timestamp, body string"))
    got = sorted((r.msg_id, r.original_msg_id, r.delay_seconds)
                 for r in quality.resent_messages(raw).collect())
    assert got == [(1, 3, 5.0), (2, 3, 95.0)]


def test_odd_but_valid_objects_and_near_misses(spark):
    # Messages made up for the test.
    head = '{"guid": "a", "eventTime": "2024-03-04 10:15:00", '
    bodies = [head + '"consumed": 1, "payload": "text"}', head + '"consumed": 1, "payload": {"data": [1]}}',
              head + '"consumed": "1.5d"}', head + '"consumed": 1} junk', head + '"consumed": 1}, {}',
              "{'guid': 'a', 'eventTime': '2024-03-04 10:15:00'}", '{"guid": 7, "eventTime": "2024-03-04 10:15:00"}']
    raw = spark.createDataFrame([(i, T, body) for i, body in enumerate(bodies)], "msg_id long, received_at timestamp, body string")
    rows = {r["msg_id"]: (r["reason"], r["consumed"]) for r in telemetry.parse_messages(raw).collect()}
    assert [rows[i] for i in range(3)] == [(None, 1.0), (None, 1.0), (None, None)]
    assert [rows[i][0] for i in range(3, 7)] == ["not_object", "not_object", "not_object", "missing_guid"]


def test_data_quality_reads_the_topic_once(spark):
    """Made-up messages: one body is sent three times, once of them late, and one copy lands twice."""
    at = dt.datetime(2024, 3, 4, 10, 5, tzinfo=dt.timezone.utc)
    first, second = ('{"guid": "i1", "eventTime": "2024-03-04 10:0%d:00", "consumed": 1}' % i for i in (0, 1))
    rows = [(1, at, first), (2, at, first), (2, at, first), (3, at + dt.timedelta(hours=2), first), (4, at, second)]
    parsed = telemetry.parse_messages(spark.createDataFrame(rows, "msg_id long, received_at timestamp, body string"))
    health = quality.installation_data_quality(parsed)
    plan = health._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("from_json") == 1
    row = health.first()
    assert (row["n_readings"], row["n_resent"], row["n_late"], row["n_null_generated"], row["n_hours"]) == (4, 2, 1, 4, 1)
