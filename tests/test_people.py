"""Contacts and erasure; all people here are made up for the tests."""

import datetime as dt
from collections import Counter

from vidpulse.plans import gold, people, quality
from vidpulse.sources.tables import read_table


def test_contacts_join_devices(spark):
    at = lambda day: dt.datetime(2026, 12, day)
    rows = [
        ("v1", " Ann@Example.org", "Ann", "Org ", at(1), at(2), 2, 30),
        ("v2", "ann@example.org ", "  ", None, at(3), at(9), None, 23),
        ("v3", "ANN@example.org", " Anna", None, None, at(2), 5, None),
        ("v4", "  ", "Nobody", None, at(1), at(1), 1, 1), ("v5", None, "Nobody", None, at(1), at(1), 1, 1),
        ("v6", "é@example.org", None, None, None, None, None, None),
    ]
    schema = "visitor_key string, email string, name string, org_name string, created_at timestamp, last_active_at timestamp, frequency long, recency_days int"
    found = people.contacts(spark.createDataFrame(rows, schema))
    assert Counter(map(tuple, found.collect())) == Counter([
        ("ann@example.org", 3, "Anna", "Org", at(1), at(9), 7, 23, "Infrequent"),
        ("é@example.org", 1, None, None, None, None, None, None, "Dormant"),
    ])


def test_contacts_cover_each_address_once(spark, data_dir):
    folder = f"{data_dir}/odd"
    audience = gold.audience_from_raw(spark, folder, "2027-01-01")
    known = [row.email.strip(" ").lower() for row in audience.where("trim(email) <> ''").collect()]
    found = people.contact_list(spark, folder, "2027-01-01").collect()
    assert {row.email: row.visitors for row in found} == dict(Counter(known))


def test_cadence_of_polls(spark):
    at = lambda hour: dt.datetime(2026, 5, 1) + dt.timedelta(hours=hour)
    ok = lambda hour, media: (media, at(hour), 200, '{"a": 1}')
    rows = [ok(0, "m"), ok(10, "m"), ok(10, "m"), ok(4, "m"), ok(40, "m"), ok(70, "m"), ("m", at(75), 200, "<html>"), ("m", at(100), 500, None),
            ok(90, "one"), ("none", at(1), 429, '{"a": 1}')]
    found = quality.poll_cadence(spark.createDataFrame(rows, "media_id string, polled_at timestamp, http_status int, payload string"), "stats")
    assert {tuple(row)[1:] for row in found.collect()} == {
        ("m", 5, at(70), 18.0, 30.0, 30.0, at(10)), ("one", 1, at(90), None, 10.0, 10.0, at(90)), ("none", 0, None, None, None, None, None),
    }
