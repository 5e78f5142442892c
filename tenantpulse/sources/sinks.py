"""Message sinks: keyed JSON messages in a stream's input format.

The platform's message streams take ``(key, value)`` records. Without a broker
connector on the classpath, messages land in a folder as JSON lines, one
``{"key", "value"}`` object per message; with one, pass ``format`` and
``options`` for it (for example Kafka's ``kafka.bootstrap.servers``/``topic``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.session import new_run_dir

# Field names of the company stream's JSON payload, beside our column names.
COMPANY_MESSAGE_FIELDS = (("companyID", "company_id"), ("industry", "industry"),
                          ("revenu", "revenue"), ("employees", "employees"), ("job30", "job30"),
                          ("job90", "job90"), ("monthlyFee", "monthly_fee"),
                          ("totalFee", "total_fee"), ("riskOfChurn", "risk_of_churn"))


def company_message_value() -> Column:
    """The company row as the stream's JSON text, nulls written as JSON null."""
    record = F.struct(*[F.col(ours).alias(theirs) for theirs, ours in COMPANY_MESSAGE_FIELDS])
    return F.to_json(record, {"ignoreNullFields": "false"})


def write_messages(spark: SparkSession, messages: DataFrame, output_dir: str | None, job: str,
                   format: str = "json", options: dict[str, str] | None = None) -> DataFrame:
    """Write ``(key, value)`` messages to a sink and return them read back
    (for a file sink) or as written (for a broker)."""
    if format == "json":
        path = output_dir or new_run_dir(spark, job)
        messages.write.mode("overwrite").json(path)
        return spark.read.schema("key string, value string").json(path)
    messages.write.format(format).options(**(options or {})).save()
    return messages
