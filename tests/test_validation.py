"""Validation and ingest outcomes checked line by line against the plain-Python rules."""

from __future__ import annotations

import collections
import csv
import io
import math
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stormlake.functions.timeparse import parse_event_time, usual_event_time
from stormlake.operators import outcomes as oc
from stormlake.operators import validate as vd
from stormlake.schema import RAW_FIELDS
from stormlake.sources.tables import read_feed, read_store

from . import rules
from .helpers import data_root

SCALES = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def feed_case(request, spark):
    base = os.path.join(data_root(), request.param)
    feed = read_feed(spark, base)
    rows = [r.asDict() for r in feed.collect()]
    return base, feed, rows


def _by_line(rows, value):
    return collections.Counter((r["source_file"], r["line_no"], value(r)) for r in rows)


def test_error_lists(feed_case):
    _, feed, rows = feed_case
    got = collections.Counter(
        (r.source_file, r.line_no, r.errors) for r in vd.validate_feed_rows(feed).collect()
    )
    assert got == _by_line(rows, rules.errors)


def test_numeric_fields(feed_case):
    _, feed, rows = feed_case
    def key(v):
        return "nan" if isinstance(v, float) and math.isnan(v) else v
    got = collections.Counter(
        (r.source_file, r.line_no, r.event_id_value, key(r.latitude_value), key(r.longitude_value), key(r.radiance_value))
        for r in vd.parse_numeric_fields(feed).collect()
    )
    exp = collections.Counter(
        (r["source_file"], r["line_no"], rules.py_int64(r["event_id"]), key(rules.py_float(r["latitude"])),
         key(rules.py_float(r["longitude"])), key(rules.py_float(r["radiance"])))
        for r in rows
    )
    assert got == exp


def test_radiance_status(feed_case):
    _, feed, rows = feed_case
    got = collections.Counter((r.source_file, r.line_no, r.radiance_status) for r in vd.check_radiance(feed).collect())
    assert got == _by_line(rows, lambda r: rules.radiance_status(r["radiance"]))


def test_event_times(feed_case):
    _, feed, rows = feed_case
    got = collections.Counter(
        (r.source_file, r.line_no, r.event_time.timestamp() if r.event_time else None)
        for r in vd.parse_timestamp(feed).collect()
    )
    exp = _by_line(rows, lambda r: (lambda t: t.timestamp() if t else None)(rules.parse_time(r["timestamp"])))
    assert got == exp


def test_flash_types_and_quality_flags(feed_case):
    _, feed, rows = feed_case
    got = collections.Counter((r.source_file, r.line_no, (r.flash_norm or "", r.flash_ok or False)) for r in vd.normalize_flash_type(feed).collect())
    norm = lambda r: (r["flash_type"] or "").strip().upper()
    assert got == _by_line(rows, lambda r: (norm(r), norm(r) in ("CG", "IC", "CC")))
    got = collections.Counter((r.source_file, r.line_no, (r.quality_text or "", r.quality_value)) for r in vd.check_quality_flag(feed).collect())
    flag = lambda r: (r["quality_flag"] or "").strip()
    assert got == _by_line(rows, lambda r: (flag(r), int(flag(r)) if flag(r) in ("0", "1", "2") else None))


def test_bounds(feed_case):
    _, feed, rows = feed_case
    got = collections.Counter((r.source_file, r.line_no, (r.lat_error, r.lon_error)) for r in vd.check_bounds(feed).collect())

    def messages(row):
        found = []
        for name, low, high in (("latitude", 6.5, 35.5), ("longitude", 68.0, 97.5)):
            value = rules.py_float(row[name])
            found.append(None if low <= value <= high else f"{name} {value!r} outside India bounds")
        return tuple(found)

    parsed = [r for r in rows if None not in (rules.py_float(r["latitude"]), rules.py_float(r["longitude"]))]
    assert got == _by_line(parsed, messages)


def test_each_line_is_on_one_side(feed_case):
    _, feed, rows = feed_case
    got = collections.Counter((r.source_file, r.line_no, (r.side, r.errors, r.event_id)) for r in vd.split_valid_rejected(feed).collect())

    def side(row):
        errors = rules.errors(row)
        return ("rejected", errors, None) if errors else ("valid", None, rules.py_int64(row["event_id"]))

    assert got == _by_line(rows, side)


def test_outcomes(spark, feed_case):
    base, feed, rows = feed_case
    store = read_store(spark, base)
    stored = {r.event_id for r in store.select("event_id").collect()}
    got = collections.Counter(tuple(r) for r in oc.feed_outcomes(oc.line_outcomes(feed, store)).collect())
    exp = collections.Counter(rules.outcomes(rows, stored))
    assert got == exp
    stats = oc.ingest_stats(oc.line_outcomes(feed, store)).first()
    assert stats.total == len(rows)
    assert stats.total == stats.inserted + stats.duplicates + stats.rejected
    assert stats.inserted == exp_count(exp, "inserted")
    assert stats.rejected == exp_count(exp, "rejected")


def exp_count(counter, outcome):
    return sum(n for (_, _, o), n in counter.items() if o == outcome)


# Made-up feed lines for the test, built around one valid base row.
BASE = dict(event_id="1", latitude="20.5", longitude="78.25", timestamp="2023-07-01 12:00:00+05:30",
            radiance="120.5", flash_type="CG", quality_flag="0")

CASES = [
    ({}, None),
    ({"latitude": "6.5", "longitude": "97.5"}, None),
    ({"latitude": "35.500001"}, "latitude 35.500001 outside India bounds"),
    ({"latitude": "nan"}, "latitude nan outside India bounds"),
    ({"latitude": "abc", "flash_type": "XX"}, "invalid lat/lon"),
    ({"latitude": "1d", "flash_type": "XX"}, "invalid lat/lon"),
    ({"latitude": "999", "event_id": "x", "flash_type": "XX"}, "latitude 999.0 outside India bounds; invalid event_id"),
    ({"latitude": "999", "longitude": "999", "flash_type": "XX"},
     "latitude 999.0 outside India bounds; longitude 999.0 outside India bounds; invalid flash_type: XX"),
    ({"event_id": "1.0"}, "invalid event_id"),
    ({"event_id": "123456789012345678901234"}, "invalid event_id"),
    ({"event_id": " 1_000 "}, None),
    ({"radiance": "", "flash_type": "XX"}, "invalid radiance"),
    ({"radiance": "-1", "flash_type": "xx", "quality_flag": "3", "timestamp": "bad"},
     "radiance cannot be negative; invalid flash_type: XX; invalid quality_flag: 3; invalid timestamp format"),
    ({"flash_type": " cg\t"}, None),
    ({"flash_type": " ic "}, None),
    ({"flash_type": "C​G"}, "invalid flash_type: C​G"),
    ({"flash_type": ""}, "invalid flash_type: "),
    ({"quality_flag": "01"}, "invalid quality_flag: 01"),
    ({"quality_flag": None}, "invalid quality_flag: "),
    ({"timestamp": "2023-07-01T12:00:00"}, None),
    ({"timestamp": "2023-07-01T12:00+05:30"}, None),
    ({"timestamp": "2023-07-01T12:00:00Z"}, None),
    ({"timestamp": "2023"}, "invalid timestamp format"),
    ({"timestamp": "19:44:41"}, "invalid timestamp format"),
    ({"timestamp": "2023-02-30 10:00:00"}, "invalid timestamp format"),
    ({"timestamp": "2023-07-01 24:00:00"}, "invalid timestamp format"),
    ({"radiance": "nan"}, "invalid radiance"),
    ({"radiance": "inf"}, "invalid radiance"),
    ({"radiance": "-inf"}, "radiance cannot be negative"),
    ({"radiance": "1000000"}, "invalid radiance"),
    ({"radiance": "999999.99995"}, "invalid radiance"),
    ({"radiance": "49.99995"}, None),
    ({"latitude": " 20.5 "}, None),
    ({"latitude": "1e7"}, "latitude 10000000.0 outside India bounds"),
]


def _feed(spark, changes):
    rows = []
    for i, (change, _) in enumerate(changes):
        r = dict(BASE, **change)
        rows.append(Row(source_file="made_up.csv", line_no=i + 1, received_at=None, **r))
    schema = ("source_file string, line_no bigint, received_at timestamp, event_id string, latitude string, "
              "longitude string, timestamp string, radiance string, flash_type string, quality_flag string")
    return spark.createDataFrame(rows, schema)


def test_hand_worked_cases(spark):
    got = {r.line_no: r.errors for r in vd.validate_feed_rows(_feed(spark, CASES)).collect()}
    for i, (change, expected) in enumerate(CASES):
        assert got[i + 1] == expected, (change, got[i + 1])
        assert rules.errors(dict(BASE, **change)) == expected


def test_conformed_values(spark):
    changes = [({}, None), ({"radiance": "49.99995"}, None), ({"radiance": "0"}, None), ({"radiance": "150"}, None)]
    out = vd.conform_to_schema(_feed(spark, changes), "2027-01-01").collect()
    assert [str(r.radiance) for r in out] == ["120.5000", "50.0000", "0.0000", "150.0000"]
    assert out[0].timestamp.astimezone(__import__("datetime").timezone.utc).hour == 6


def test_usual_event_times_equal_the_grammar(spark):
    usual = [
        f"{day}{gap}{time}{zone}"
        for day in ("2024-02-29", "1969-12-31", "9999-12-31") for gap in "T "
        for time in ("00:00", "23:59:59", "07:08:09.123", "07:08:09.000001") for zone in ("", "Z", "+05:30", "-00:00", "-11:15")
    ]
    other = [
        None, "", "2024", "2024-02-30T10:00", "0000-01-01T00:00", "2024-01-01", "2024-01-01T10", "2024-01-01x10:00", "2024-01-01T24:00", "2024-01-01T10:60",
        "2024-01-01T10:00:60", "2024-01-01T10:00+24:00", "2024-01-01T10:00+23:59", "2024-01-01T10:00+05:30:15", " 2024-01-01T10:00", "2024-01-01T10:00\n", "2024-01-01T10:00z",
    ]
    texts = spark.createDataFrame([(text,) for text in usual + other], "timestamp string").repartition(1)
    times = texts.select("timestamp", usual_event_time(F.col("timestamp")).alias("fast"), parse_event_time(F.col("timestamp")).alias("exact"))
    micros = times.select("timestamp", F.unix_micros("fast").alias("fast"), F.unix_micros("exact").alias("exact")).collect()
    assert all(row.fast == row.exact is not None for row in micros if row.timestamp in usual)
    assert all(row.fast in (None, row.exact) for row in micros)
    rest = texts.select("timestamp", *[F.lit("1").alias(name) for name in RAW_FIELDS if name != "timestamp"])
    parsed = {row.timestamp: row.at for row in vd.parse_fields(rest).select("timestamp", F.unix_micros("_ts").alias("at")).collect()}
    assert parsed == {row.timestamp: row.exact for row in micros}
