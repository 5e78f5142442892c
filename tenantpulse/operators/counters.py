"""Job counters: adding submitted jobs to a tenant's stored 30- and 90-day
counters, and recomputing those counters from dated jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_job_counts(companies: DataFrame, jobs: DataFrame, jobs_col: str = "nb_jobs") -> DataFrame:
    """Join each job row to its company (inner, exact id) and add the row's
    jobs to the company's *stored* counters.

    Every job row yields its own output row; nothing accumulates across rows.
    A null stored counter stays null. The tenant side is left to the planner:
    adaptive execution broadcasts it when its measured size is small and
    otherwise sort-merge joins, splitting a hot company's partition.
    """
    joined = jobs.join(companies, "company_id", "inner")
    return joined.withColumns({
        "job30": F.col("job30") + F.col(jobs_col),
        "job90": F.col("job90") + F.col(jobs_col),
    })


def as_of_date(as_of: str | dt.date) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def days_before(day: Column, as_of: str | dt.date) -> Column:
    """Whole days from ``day`` to ``as_of``; negative when after."""
    return F.datediff(as_of_date(as_of), day)


def window_sums(dated: DataFrame, as_of: str | dt.date, key: str = "company_id",
                jobs_col: str = "jobs") -> DataFrame:
    """Per key, jobs dated 0-29 and 0-89 days before ``as_of`` (inclusive).

    A single partial aggregation: map-side combining means a hot company sends
    one partial row per task, not all of its jobs, to the shuffle.
    """
    back = days_before(F.col("day"), as_of)
    return (dated.where((back >= 0) & (back <= 89))
            .groupBy(key)
            .agg(F.sum(F.when(back <= 29, F.col(jobs_col)).otherwise(0)).alias("job30"),
                 F.sum(F.col(jobs_col)).alias("job90")))
