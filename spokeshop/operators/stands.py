"""Deal repair jobs to workshop stands: as few as possible for their days, or a fixed number with waiting.

Jobs with the same first and last day are alike, so stands are dealt to such groups and not to
single jobs. The groups are as many as the calendar has pairs of days, however many jobs there
are, so their counts fit the driver; the jobs themselves are numbered and matched in parallel.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeshop.operators.jobs import JOB_COLUMNS, distinct_jobs

# Stands from a number on are always free at first.
ENDLESS = 2**31

DAYS = ["start_date", "end_date"]
Group = tuple[dt.date, dt.date, int]
Deal = tuple[dt.date, dt.date, int, int, int]


class FreeStands:
    """Ranges of free stand numbers; neighbouring ranges are merged."""

    def __init__(self):
        self.last_of = {1: ENDLESS}
        self.first_of = {ENDLESS: 1}
        self.firsts = [1]

    def take(self, count: int) -> list[tuple[int, int]]:
        """The lowest free stands, as (first, number of stands)."""
        taken = []
        while count:
            first = heappop(self.firsts)
            if first not in self.last_of:
                continue
            last = self.last_of.pop(first)
            used = min(count, last - first + 1)
            taken.append((first, used))
            count -= used
            del self.first_of[last]
            if first + used <= last:
                self._add(first + used, last)
        return taken

    def give_back(self, first: int, count: int) -> None:
        last = first + count - 1
        if first - 1 in self.first_of:
            first = self.first_of.pop(first - 1)
            del self.last_of[first]
        if last + 1 in self.last_of:
            last = self.last_of.pop(last + 1)
            del self.first_of[last]
        self._add(first, last)

    def _add(self, first: int, last: int) -> None:
        self.last_of[first], self.first_of[last] = last, first
        heappush(self.firsts, first)


def deal_stands(groups: Iterable[Group]) -> list[Deal]:
    """Stands for groups of (first day, last day, jobs): which of a group's jobs start at which stand.

    Always taking the lowest free stand uses no more stands than jobs are open on the busiest day.
    Returns (first day, last day, number of the first job, jobs, first stand).
    """
    free, busy, dealt = FreeStands(), [], []
    for start, end, jobs in sorted(groups):
        while busy and busy[0][0] < start:
            free.give_back(*heappop(busy)[1:])
        number = 1
        for first, count in free.take(jobs):
            dealt.append((start, end, number, count, first))
            heappush(busy, (end, first, count))
            number += count
    return dealt


def most_open(groups: Iterable[Group]) -> int:
    """The largest number of jobs that are open on one day."""
    change: Counter[dt.date] = Counter()
    for start, end, jobs in groups:
        change[start] += jobs
        change[end + dt.timedelta(days=1)] -= jobs
    most = now = 0
    for day in sorted(change):
        now += change[day]
        most = max(most, now)
    return most


def queue_jobs(groups: Iterable[Group], stands: int) -> list[tuple[dt.date, dt.date, int, int, dt.date]]:
    """The day on which jobs begin when a fixed number of stands serves them in order.

    Stands that become free on the same day are alike. Returns (first day, last day, number of the
    first job, jobs, day they begin).
    """
    free, dealt = Counter({dt.date.min: stands}), []
    days = list(free)
    heapify(days)
    for start, end, jobs in sorted(groups):
        length, number = end - start + dt.timedelta(days=1), 1
        while jobs:
            begin, count = max(days[0], start), min(free[days[0]], jobs)
            dealt.append((start, end, number, count, begin))
            free[days[0]] -= count
            if not free[days[0]]:
                del free[heappop(days)]
            if begin + length not in free:
                heappush(days, begin + length)
            free[begin + length] += count
            number, jobs = number + count, jobs - count
    return dealt


def number_jobs(jobs: DataFrame) -> DataFrame:
    """Number the jobs of each pair of days from 1, by customer and bike.

    The order is cut at the first letters of the customer ID, so that days which very many jobs share
    are numbered in parallel.
    """
    sliced = jobs.withColumn("slice", F.substring("customer_id", 1, 4))
    before = Window.partitionBy(*DAYS).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*DAYS, "slice").agg(F.count(F.lit(1)).alias("size")).select(
        *DAYS, "slice", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(*DAYS, "slice").orderBy("customer_id", "bike_code")
    return (
        sliced.withColumn("place", F.row_number().over(inside)).join(offsets, [*DAYS, "slice"])
        .select(*JOB_COLUMNS, (F.col("offset") + F.col("place")).alias("number"))
    )


def _proper_jobs(repair_jobs: DataFrame) -> tuple[DataFrame, list[Group]]:
    jobs = distinct_jobs(repair_jobs).filter(F.col("end_date") >= F.col("start_date"))
    return jobs, [tuple(r) for r in jobs.groupBy(*DAYS).agg(F.count(F.lit(1)).alias("jobs")).collect()]


def _join_deals(jobs: DataFrame, deals: list[tuple], column: str, kind: str) -> DataFrame:
    dealt = jobs.sparkSession.createDataFrame(deals, f"start_date date, end_date date, first_job long, jobs long, {column} {kind}")
    within = (F.col("number") >= F.col("first_job")) & (F.col("number") < F.col("first_job") + F.col("jobs"))
    return number_jobs(jobs).join(dealt, DAYS).filter(within)


def assign_stands(repair_jobs: DataFrame) -> DataFrame:
    """Every distinct job with a stand that is its own from its first to its last day.

    Jobs with a NULL or that end before they start are left out.
    """
    jobs, groups = _proper_jobs(repair_jobs)
    return _join_deals(jobs, deal_stands(groups), "first_stand", "long").select(
        *JOB_COLUMNS, (F.col("first_stand") + F.col("number") - F.col("first_job")).cast("int").alias("stand"))


def schedule_jobs(repair_jobs: DataFrame, stands: int | None = None) -> DataFrame:
    """When every job begins on a fixed number of stands, and how many days it waits.

    Jobs are served by start, end, customer and bike; each takes the first stand that is free. By
    default there are three quarters of the stands that would leave no job waiting.
    """
    jobs, groups = _proper_jobs(repair_jobs)
    stands = stands or -(-3 * most_open(groups) // 4)
    return _join_deals(jobs, queue_jobs(groups, stands), "scheduled_start", "date").select(
        *JOB_COLUMNS, "scheduled_start", F.datediff("scheduled_start", "start_date").alias("wait_days"))
