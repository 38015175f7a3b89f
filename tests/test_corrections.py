"""What each landed file changes in the report, against a report rebuilt for every file.

Order rows are made up for the test: few customers, items and days, so that classes
change often, amounts cancel out and report rows vanish.
"""

import random
from decimal import Decimal

from martlet import jobs
from scenario import csv_lines, day, ts, write_tables

DAYS = ["2024-05-01", "2024-05-02", "2024-05-09", "2023-05-04"]


def random_order(rng, keys):
    amount = rng.choice(["1.00", "1.00", "2.00", "-1.00", ""])
    return (
        f"1,{rng.choice(keys)},{rng.choice(DAYS)} 10:00:00,1,Alton,{rng.choice([10, 20])},Ada,{rng.choice(['Reed', 'Reid'])},"
        f"{rng.choice([100, 200])},Tea,1,{amount},{rng.choice(['shipped', 'shipped', 'refunded'])}"
    )


def report(staging):
    """The report rows over staging rows ``(date, customer, item, amount, status, ...)``, worked out one by one."""
    facts = []
    for date, customer, item, amount, status, *_ in staging.values():
        signed = None if amount is None else -amount if status == "refunded" else amount
        facts.append((date, date.isocalendar()[1], customer, item, signed))
    orders = {}
    for _, week, customer, _, _ in facts:
        orders[customer, week] = orders.get((customer, week), 0) + 1
    rows = {}
    for date, week, customer, item, amount in facts:
        rows.setdefault((date, item), []).append((customer, orders[customer, week] == 1, amount))

    def total(values):
        known = [v for v in values if v is not None]
        return sum(known) if known else None

    return {
        key: (
            len({c for c, new, _ in group if new}),
            len({c for c, new, _ in group if not new}),
            len({c for c, _, a in group if a is not None and a < 0}),
            total([a if new else 0 for _, new, a in group]),
            total([0 if new else a for _, new, a in group]),
            total([a if a is not None and a < 0 else 0 for _, _, a in group]),
        )
        for key, group in rows.items()
    }


def rebuilt(files):
    """Per file the four counts, with the report rebuilt before it, after its corrections and after all of it."""
    staging, age, out = {}, {}, {}
    for name, batch, landed, lines in sorted(files, key=lambda f: (f[2], f[1], f[0])):
        written = {}
        for line in lines:
            f = line.split(",")
            row = (day(f[2][:10]), int(f[5]), int(f[8]), Decimal(f[11]) if f[11] else None, f[12], f[7])
            if age.get(f[1], ("", "", "")) < (batch, landed, name):
                written.setdefault(f[1], row)
        corrected = {k: row for k, row in written.items() if k in staging and staging[k] != row}
        before, some, all_ = report(staging), report(staging | corrected), report(staging | written)
        changed = [key for key, row in before.items() if all_.get(key) != row]
        out[name] = (
            len(corrected),
            sum(some.get(key) != row for key, row in before.items()),
            len(changed),
            len({date.isocalendar()[1] for date, _ in changed}),
        )
        staging |= written
        age |= {k: (batch, landed, name) for k in written}
    return out


def test_running_totals_equal_a_report_rebuilt_for_every_file(spark):
    rng = random.Random(7)
    keys = [f"k{i}" for i in range(12)]
    batches = [f"2024-06-{d:02d}" for d in range(1, 21)]
    files = []
    for n, batch in enumerate(batches):
        landed = rng.choice(batches) if n % 3 == 0 else batch
        files.append((f"f{n}.csv", batch, landed, [random_order(rng, keys) for _ in range(rng.choice([0, 1, 2, 5]))]))
    lines = [x for name, batch, _, text in files for x in csv_lines(batch, name, "\n".join(text), True)]
    lines += csv_lines("2024-06-21", "bad.csv", random_order(rng, keys).replace(",1,Alton", ",,Alton"), True)
    manifest = [(n, day(b), "v2", ts(f"{landed} 01:00:00"), n) for n, b, landed, _ in files]
    manifest += [("bad.csv", day("2024-06-21"), "v2", ts("2024-06-21 01:00:00"), "bad")]
    folder = write_tables(spark, current=lines, manifest=manifest)
    got = {r["file_name"]: tuple(r)[3:] for r in jobs.late_correction_impact(spark, folder).collect()}
    assert got == rebuilt(files) | {"bad.csv": (0, 0, 0, 0)}
    assert any(r[1] for r in got.values()) and any(r[2] > r[1] for r in got.values())
