"""Decoding the log of calls to the external churn scorer.

The request is a gateway event whose ``body`` field is itself a JSON string
holding a company; the scorer accepts both ``employees`` and ``employee``. A
successful response is ``{"predictions":[{"score":..,"predicted_label":..}]}``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantpulse.functions import json as J
from tenantpulse.functions.encoding import scorer_payload


def _body(df: DataFrame) -> DataFrame:
    request = J.parse(F.col("request_body"))
    inner = J.parse(F.try_variant_get(request, "$.body", "string"))
    return df.withColumn("_b", inner)


def decode(calls: DataFrame) -> DataFrame:
    """One row per call with its company, payload and verdict."""
    b = F.col("_b")
    with_body = _body(calls)
    employees = F.coalesce(F.try_variant_get(b, "$.employees", "bigint"),
                           F.try_variant_get(b, "$.employee", "bigint"))
    response = J.parse(F.col("response_body"))
    first = F.try_variant_get(response, "$.predictions[0]", "variant")
    ok = F.col("status_code") == 200
    score = F.when(ok, F.try_variant_get(first, "$.score", "double"))
    label = F.when(ok, F.try_variant_get(first, "$.predicted_label", "int"))
    out = with_body.select(
        "request_id", "received_at", "status_code",
        F.try_variant_get(b, "$.companyID", "string").alias("company_id"),
        F.try_variant_get(b, "$.industry", "string").alias("industry"),
        employees.alias("employees"),
        F.try_variant_get(b, "$.revenu", "bigint").alias("_revenue"),
        F.try_variant_get(b, "$.job30", "bigint").alias("_job30"),
        F.try_variant_get(b, "$.job90", "bigint").alias("_job90"),
        F.try_variant_get(b, "$.monthlyFee", "double").alias("_monthly_fee"),
        F.try_variant_get(b, "$.totalFee", "double").alias("_total_fee"),
        score.alias("score"), label.alias("predicted_label"),
        J.is_number(first, "score").alias("_has_score"),
        J.is_number(first, "predicted_label").alias("_has_label"),
    )
    return out.withColumn("payload", scorer_payload(
        F.col("_revenue"), F.col("employees"), F.col("_job30"), F.col("_job90"),
        F.col("_monthly_fee"), F.col("_total_fee"), F.col("industry"))
    ).withColumn("churn", F.col("predicted_label") == 1)


DECODED_COLUMNS = ["request_id", "company_id", "industry", "employees", "payload",
                   "status_code", "score", "predicted_label", "churn"]


def successful(decoded: DataFrame) -> DataFrame:
    """Calls with status 200 whose first prediction has a numeric score and label."""
    return (decoded.where((F.col("status_code") == 200) & F.col("_has_score") & F.col("_has_label"))
            .select("request_id", "received_at", "company_id", "score", "predicted_label", "churn"))


def verdicts(decoded: DataFrame) -> DataFrame:
    """Calls that yield a churn verdict: status 200 and a predicted label."""
    return decoded.where((F.col("status_code") == 200) & F.col("predicted_label").isNotNull())
