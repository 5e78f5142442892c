"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# The dashboard job log writes times as month/day/year with a 24-hour clock and
# no zone; they are read as UTC.
JOB_LOG_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
JOB_LOG_FORMAT = "MM/dd/yyyy HH:mm:ss"


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def parse_job_log_time(text: Column) -> Column:
    """Read ``MM/dd/yyyy HH:mm:ss`` exactly, as UTC; anything else gives null.

    The strict pattern rejects padding, one-digit fields and other layouts; the
    parser then rejects impossible dates such as 02/30. An explicit offset keeps
    the result independent of the session zone.
    """
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")),
                                F.lit(JOB_LOG_FORMAT + " Z"))
    return F.when(text.rlike(JOB_LOG_PATTERN), parsed)
