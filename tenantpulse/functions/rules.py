"""Business rules on tenant and company rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Industries the churn rule treats as exposed when revenue is low.
CHURN_RULE_INDUSTRIES = ("retail", "consulting", "IT")

# Every industry the platform knows; anything else is invalid input.
KNOWN_INDUSTRIES = ("consulting", "retail", "service", "health", "finance", "gov",
                    "travel", "energy", "IT")

REVENUE_THRESHOLD = 100_000
JOB30_THRESHOLD = 5
JOB90_THRESHOLD = 20


def churn_rule(industry: Column, revenue: Column, job30: Column, job90: Column,
               revenue_threshold: int = REVENUE_THRESHOLD,
               job30_threshold: int = JOB30_THRESHOLD,
               job90_threshold: int = JOB90_THRESHOLD) -> Column:
    """Churn-prone when (industry is retail, consulting or IT and revenue is
    below the threshold), or job30 or job90 is below its threshold.

    A clause with a null input does not hold, so the result is never null.
    Industry is compared exactly: case and spaces matter.
    """
    exposed = industry.isin(*CHURN_RULE_INDUSTRIES) & (revenue < revenue_threshold)
    return (F.coalesce(exposed, F.lit(False))
            | F.coalesce(job30 < job30_threshold, F.lit(False))
            | F.coalesce(job90 < job90_threshold, F.lit(False)))


TENANT_NUMBERS = ("revenue", "employees", "job30", "job90", "monthly_fee", "total_fee")


def tenant_rule_breaks(df_cols: dict[str, Column] | None = None) -> list[tuple[str, Column]]:
    """(rule name, predicate) pairs a valid tenant row must not satisfy."""
    c = df_cols or {name: F.col(name) for name in
                    ("industry", "risk_of_churn", *TENANT_NUMBERS)}
    numbers = [c[n] for n in TENANT_NUMBERS]
    any_null = F.lit(False)
    any_negative = F.lit(False)
    for n in numbers:
        any_null = any_null | n.isNull()
        any_negative = any_negative | F.coalesce(n < 0, F.lit(False))
    return [
        ("unknown_industry", ~F.coalesce(c["industry"].isin(*KNOWN_INDUSTRIES), F.lit(False))),
        ("missing_number", any_null),
        ("negative_number", any_negative),
        ("counter_order", F.coalesce(c["job30"] > c["job90"], F.lit(False))),
        ("missing_flag", c["risk_of_churn"].isNull()),
    ]
