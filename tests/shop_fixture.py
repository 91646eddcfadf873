"""A small repair shop made up for the tests: seven bikes, eleven parts, eight jobs.

Its rows are chosen for the cases to be tested: ties, unused parts, jobs without lines, a line
that does not fit. Customer IDs only have the right shape.
"""

from __future__ import annotations

import datetime as dt

from spokeshop.schema import PART_REQUESTS, TABLES

D = dt.date


def cid(n: int) -> str:
    return f"000000-{n:04d}"


def bike(n: int) -> str:
    return f"B{n:03d}"


def part(n: int) -> str:
    return f"P{n:03d}"


def maker(n: int) -> str:
    return f"{n:010d}"


BIKES = [  # code, type, maker; both Cargo and both Folding bikes tie on repairs, bike 7 has none
    (1, "Cargo", 1), (2, "Cargo", 2), (3, "Folding", 3), (4, "Folding", 1), (5, "Kids", 2), (6, "Racing", 4), (7, "Racing", 4),
]
COMPATIBLE = {1: [1, 6], 2: [2, 3], 3: [4, 9], 4: [9], 5: [7], 6: [8, 10], 7: [4]}  # 2, 4 and 7 take another maker's parts
PARTS = [  # code, price, maker; 4, 10 and 11 are never fitted, 11 fits nothing
    (1, 90, 1), (2, 8, 2), (3, 160, 1), (4, 25, 3), (5, 60, 2), (6, 15, 1), (7, 300, 2), (8, 700, 4), (9, 45, 3), (10, 12, 4), (11, 33, 1),
]
JOBS = [  # job, customer, bike, start, days, lines; job 7 has a part that does not fit its bike
    (1, 1, 1, D(2024, 3, 4), 0, [(1, 2), (6, 1)]),
    (2, 1, 1, D(2024, 9, 16), 3, []),
    (3, 2, 2, D(2025, 1, 20), 1, [(2, 5), (3, 1)]),
    (4, 3, 2, D(2024, 12, 31), 1, []),
    (5, 4, 3, D(2025, 2, 11), 2, [(9, 1)]),
    (6, 5, 4, D(2025, 2, 11), 2, [(9, 2)]),
    (7, 6, 5, D(2025, 5, 5), 1, [(7, 1), (5, 3)]),
    (8, 4, 6, D(2024, 7, 1), 365, [(8, 1)]),
]
EXPECTED_COST = {1: 195, 2: 0, 3: 200, 4: 0, 5: 45, 6: 90, 7: 480, 8: 700}


def job_key(j: int) -> tuple:
    _, c, b, start, days, _ = JOBS[j - 1]
    return (cid(c), bike(b), start, start + dt.timedelta(days=days))


def state_a(spark) -> dict:
    rows = {
        "manufacturers": [(maker(n), f"Maker {n}") for n in range(1, 8)],
        "zip_codes": [(str(1000 + n), "Denmark", f"City {n}") for n in range(1, 8)],
        "customers": [(cid(n), f"c{n}@example.com") for n in range(1, 8)],
        "bikes": [(bike(b), t, 21, 13.5, 28, maker(m)) for b, t, m in BIKES],
        "parts": [(part(p), price, f"Part {p}", maker(m)) for p, price, m in PARTS],
        "customer_names": [(cid(n), f"First{n}", f"Last{n}") for n in range(1, 8)],
        "phone_numbers": [(cid(n), f"+45{n:08d}") for n in range(1, 8)],
        "addresses": [(cid(n), f"Street {n}", str(n), str(1000 + n), "Denmark") for n in range(1, 8)],
        "compatibility": [(bike(b), part(p)) for b, ps in COMPATIBLE.items() for p in ps],
        "repair_jobs": [job_key(j) for j in range(1, len(JOBS) + 1)],
        "repair_parts": [job_key(j) + (part(p), q) for j, *_r, lines in JOBS for p, q in lines],
    }
    return {name: spark.createDataFrame(r, TABLES[name].schema) for name, r in rows.items()}


def requests(spark, rows: list[tuple]):
    """Add-part requests as (seq, job, part, quantity); job may be a key tuple."""
    out = []
    for seq, job, p, q in rows:
        key = job_key(job) if isinstance(job, int) else job
        out.append((seq, *key, part(p) if isinstance(p, int) else p, q, dt.datetime(2025, 1, 1, 8, 0) + dt.timedelta(minutes=seq)))
    return spark.createDataFrame(out, PART_REQUESTS.schema)
