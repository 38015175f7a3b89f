"""The stored daily load: failing on a day, resuming there, and replays.

Order rows are made up for the test.  Day 2 brings a new customer spelled two
ways in one file, which must stop the load before that day's facts.
"""

import pytest

from martlet import jobs
from scenario import csv_lines, day, ts, write_tables

DAY_1 = """
1,a1,2024-05-01 10:00:00,1,Alton,10,Ada,Reed,100,Tea,1,10.00,shipped
"""
DAY_2 = """
1,a2,2024-05-02 10:00:00,1,Alton,20,Bo,Lane,100,Tea,1,5.00,shipped
2,a3,2024-05-02 11:00:00,1,Alton,20,Bo,Lanne,100,Tea,1,6.00,shipped
"""
DAY_3 = """
1,a4,2024-05-03 10:00:00,2,Brill,30,Cy,Moss,200,Mug,1,7.00,shipped
"""


@pytest.fixture(scope="module")
def tables(spark):
    current = (
        csv_lines("2024-05-02", "d1.csv", DAY_1, True)
        + csv_lines("2024-05-03", "d2.csv", DAY_2, True)
        + csv_lines("2024-05-04", "d3.csv", DAY_3, True)
    )
    manifest = [
        ("d1.csv", day("2024-05-02"), "v2", ts("2024-05-03 01:00:00"), "i1"),
        ("d2.csv", day("2024-05-03"), "v2", ts("2024-05-04 01:00:00"), "i2"),
        ("d3.csv", day("2024-05-04"), "v2", ts("2024-05-05 01:00:00"), "i3"),
    ]
    return write_tables(spark, current=current, manifest=manifest)


def test_load_jobs_store_their_tables(spark, tables):
    """A later call finds the stored tables again, and a rerun leaves the same rows."""
    bad = csv_lines("2024-05-05", "d4.csv", DAY_3.replace("7.00", "much"), True)
    good = csv_lines("2024-05-02", "d1.csv", DAY_1, True)
    files = [(n, day(d), "v2", ts(f"{d} 23:00:00"), n) for n, d in (("d1.csv", "2024-05-02"), ("d4.csv", "2024-05-05"))]
    folder = write_tables(spark, current=good + bad, manifest=files)
    loads = {"staging": jobs.stage_increments, "f_sales": jobs.sales_facts, "d_item": jobs.load_d_item, "f_customer_retention": jobs.customer_retention}
    for name, load in loads.items():
        first = load(spark, folder).collect()
        assert len(first) == 1
        assert load(spark, folder).collect() == first == jobs.mart_store(spark, folder).read(name).collect()
    assert {r["file_name"] for r in jobs.mart_store(spark, folder).read("quarantine").collect()} == {"d4.csv"}
