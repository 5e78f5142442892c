"""Text encodings of tenant rows for external systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The external scorer's fixed industry vocabulary, in its flag order. It lacks IT.
SCORER_INDUSTRIES = ("consulting", "retail", "service", "health", "finance", "gov",
                     "travel", "energy")


def decimal_text(value: Column) -> Column:
    """A double as plain decimal text with at least one fraction digit and no
    exponent: 300 -> '300.0', 12.5 -> '12.5', 1e7 -> '10000000.0'."""
    # try_cast: NaN, infinities and values beyond decimal(38,9) give null here
    # and fall back to the double's own text instead of failing the job.
    plain = F.regexp_replace(value.try_cast("decimal(38,9)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    short = value.cast("string")
    use_short = (F.abs(value) < 1e7) & (F.abs(value) >= 1e-3) | (value == 0)
    return F.when(value.isNull(), F.lit(None)).when(use_short, short) \
        .otherwise(F.coalesce(plain, short))


def csv_field(text: Column) -> Column:
    """A text value as a CSV field: quoted, with inner quotes doubled, when it
    holds a comma or a double quote; empty when null."""
    needs_quotes = text.contains(",") | text.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def scorer_flags(industry: Column) -> list[Column]:
    """Eight 0/1 flags over the scorer vocabulary (exact match)."""
    return [(industry == name).cast("int") for name in SCORER_INDUSTRIES]


def scorer_payload(revenue: Column, employees: Column, job30: Column, job90: Column,
                   monthly_fee: Column, total_fee: Column, industry: Column) -> Column:
    """The scorer's 14-value CSV line, or null when a value is missing or the
    industry is outside its vocabulary."""
    values = [revenue.cast("long").cast("string"), employees.cast("long").cast("string"),
              job30.cast("long").cast("string"), job90.cast("long").cast("string"),
              decimal_text(monthly_fee.cast("double")), decimal_text(total_fee.cast("double"))]
    flags = [f.cast("string") for f in scorer_flags(industry)]
    line = F.concat_ws(",", *values, *flags)
    complete = F.lit(True)
    for v in (revenue, employees, job30, job90, monthly_fee, total_fee):
        complete = complete & v.isNotNull()
    return F.when(complete & industry.isin(*SCORER_INDUSTRIES), line)
