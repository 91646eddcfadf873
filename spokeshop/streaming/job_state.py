"""Per-job state for add-part requests arriving as a stream, run inside Spark tasks.

The module imports nothing from the package and is pickled by value, so executors need
only numpy and pandas to run it.

A job's state holds every request received for it. When a micro-batch brings new
requests, the job's requests are judged again in seq order from its base cost, and every
request whose outcome is new or changed is emitted with a higher version. Replaying the
whole job keeps the answer exact when a request with a smaller seq arrives late; the
latest version of each seq is its outcome.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle

# Columns kept per request, in state and in the emitted rows.
STATE_FIELDS = [
    ("seq", "long"), ("part_code", "string"), ("quantity", "long"), ("requested_at", "timestamp_ntz"),
    ("amount", "long"), ("amount_known", "boolean"), ("fits", "boolean"), ("job_known", "boolean"),
    ("part_known", "boolean"), ("before", "long"), ("status", "string"), ("rule", "string"),
    ("quantity_after", "long"),
]


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and v != v)


def judge_job(rows: list[list], base: int, cap: int) -> list[list]:
    """Judge one job's requests in seq order from its base cost; fills status, rule, after.

    Each row holds the ``STATE_FIELDS`` values in order.
    """
    rows = sorted(rows, key=lambda r: r[0])
    cost = base
    added: dict = {}
    for r in rows:
        _, part, quantity, _, amount, has_amount, fits, known_job, known_part, before = r[:10]
        amount = int(amount) if has_amount else 0
        rule = None
        if not fits:
            rule = "compatibility"
        elif not known_job:
            rule = "cost_cap" if has_amount and amount > cap else "job_unknown"
        elif not known_part:
            rule = "part_unknown"
        elif _missing(quantity):
            rule = "quantity_null"
        elif has_amount and cost + amount > cap:
            rule = "cost_cap"
        after = None
        if rule is None:
            cost += amount
            after = added.get(part, 0 if _missing(before) else int(before)) + int(quantity)
            added[part] = after
        r[10:13] = ["accepted" if rule is None else "rejected", rule, after]
    return rows


def _outcome(row) -> tuple:
    return (row[10], row[11], row[12])


def step(key, batches, state, cap: int):
    """applyInPandasWithState handler: merge new requests into the job's state and re-judge."""
    names = [f for f, _ in STATE_FIELDS]
    inputs = names[:10]
    if state.exists:
        stored, version = state.get
        rows = [list(r) for r in stored]
    else:
        rows, version = [], 0
    seen = {r[0]: _outcome(r) for r in rows}
    base = 0
    fresh = False
    for pdf in batches:
        if len(pdf) and not _missing(pdf["base"].iloc[0]):
            base = int(pdf["base"].iloc[0])
        for r in pdf[inputs].itertuples(index=False, name=None):
            if r[0] not in seen:
                seen[r[0]] = None
                rows.append(list(r) + [None, None, None])
                fresh = True
    if not fresh:
        return
    rows = judge_job(rows, base, cap)
    version += 1
    state.update(([tuple(r) for r in rows], version))
    emit = [r for r in rows if seen.get(r[0]) != _outcome(r)]
    out = pd.DataFrame(emit, columns=names)
    out["quantity_after"] = out["quantity_after"].astype("Int64")
    for i, col in enumerate(["customer_id", "bike_code", "start_date", "end_date"]):
        out[col] = [key[i]] * len(out)
    out["version"] = version
    yield out


cloudpickle.register_pickle_by_value(sys.modules[__name__])
