"""File landing and the streaming jobs.

Order rows here are made up for the test, including deliberately awkward text
(commas, quotes, line breaks, padding, non-ASCII letters) to exercise the CSV
round trip.
"""

import os

import pytest

from martlet import jobs
from scenario import csv_lines, day, ts, write_tables

ROWS = [
    (day("2024-05-02"), "f1.csv", 1, 7, "k1", ts("2024-05-01 10:00:00"), 1, 'Alton, "Old" Town', 10,
     " Ada ", "Reed\nJr", 100, "Tea", "3.0", "10.00", " shipped "),
    (day("2024-05-02"), "f1.csv", 2, 3, "k2", ts("2024-05-01 11:00:00"), 2, "Кременёвск", 11,
     "", None, 100, "Tèa", "", None, "refunded"),
    (day("2024-05-02"), "f1.csv", 2, 3, "k2", ts("2024-05-01 11:00:00"), 2, "Кременёвск", 11,
     "", None, 100, "Tèa", "", None, "refunded"),
    (day("2024-05-03"), "f2.csv", 1, 1, "k1", ts("2024-05-02 09:00:00"), 1, "Alton", 10,
     "Ada", "Reed", 100, "Tea", "1", "4.50", "refunded"),
]


@pytest.fixture(scope="module")
def tables(spark):
    manifest = [
        ("f1.csv", day("2024-05-02"), "v2", ts("2024-05-03 01:00:00"), "i1"),
        ("f2.csv", day("2024-05-03"), "v2", ts("2024-05-04 01:00:00"), "i2"),
    ]
    return write_tables(spark, current=ROWS, manifest=manifest)


def test_micro_batches_write_only_what_they_bring(spark):
    """Two current files and a legacy one over a snapshot of 20 rows, one file of each layout at a time."""
    snapshot = [(f"s{n}", ts("2024-04-01 10:00:00"), 1, "Alton", 10, "Ada", "Reed", 100, "Tea", 1, None, "shipped") for n in range(20)]
    legacy = [(day("2024-05-01"), "f0.csv", 1, 1, "k0", *ROWS[3][5:15])]
    files = [(f"f{n}.csv", day(f"2024-05-0{n + 1}"), "v2" if n else "v1", ts(f"2024-05-0{n + 2} 01:00:00"), f"i{n}") for n in range(3)]
    folder = write_tables(spark, current=ROWS, legacy=legacy, manifest=files, snapshot=snapshot)
    expected = {tuple(r) for r in jobs.stage_increments(spark, folder).collect()}
    for compact_every in (2, 16):
        stream, landing, checkpoint = jobs._streaming(spark, folder, "small-batches")
        stream.compact_every = compact_every
        stream.run(landing, checkpoint, 1)
        written = [stream.store.read("staging_changes", v).count() for v in (1, 2)]
        assert sum(written) == 4 and max(written) <= 3
        assert (stream.store.newest("staging") == 2) == (compact_every == 2)
        assert {tuple(r) for r in stream.staging().collect()} == expected and len(expected) == 23


def test_streamed_aggregates_match_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    exact = {(r[0], r[2]): tuple(r) for r in jobs.customer_retention(spark, tables).collect()}
    approx = {(r[0], r[2]): tuple(r) for r in jobs.stream_retention_approx(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a[1] == e[1] and a[6:] == e[6:]
        assert all(abs(a[i] - e[i]) <= max(1, 0.05 * e[i]) for i in (3, 4, 5))


def test_watermark_closes_days_and_drops_late_rows(spark):
    """One file a micro-batch.  The last file brings a row for a day that is closed by then."""
    line = "1,{},{} 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,1.00,shipped"
    days = {
        "2024-05-02": ["2024-05-01", "2024-05-01", "2024-04-30"],
        "2024-05-06": ["2024-05-05", "2024-05-05"],
        "2024-05-10": ["2024-05-09", "2024-05-05"],
        "2024-05-20": ["2024-05-19", "2024-05-01"],
    }
    current = [x for d, events in days.items() if d != "2024-05-02" for x in csv_lines(d, f"{d}.csv", "\n".join(line.format(f"{d}{n}", e) for n, e in enumerate(events)), True)]
    legacy = csv_lines("2024-05-02", "old.csv", "\n".join(line.format(f"a{n}", e) for n, e in enumerate(days["2024-05-02"])), False)
    counted = jobs.stream_event_day_counts_with_watermark(spark, write_tables(spark, current=current, legacy=legacy), files_per_batch=1)
    assert {r["event_day"]: (r["rows"], r["dropped"]) for r in counted.collect()} == {
        day("2024-04-30"): (1, 0),
        day("2024-05-01"): (2, 1),
        day("2024-05-05"): (3, 0),
        day("2024-05-09"): (1, 0),
    }
