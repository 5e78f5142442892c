"""Writing small hand-built tables with the platform's schemas."""

from __future__ import annotations

import os

SCHEMAS = {
    "tenants": ("company_id string, industry string, revenue bigint, employees bigint, "
                "job30 bigint, job90 bigint, monthly_fee double, total_fee double, "
                "risk_of_churn boolean, updated_at timestamp"),
    "tenant_changes": ("change_id bigint, method string, company_id string, industry string, "
                       "revenue bigint, employees bigint, job30 bigint, job90 bigint, "
                       "monthly_fee double, total_fee double, risk_of_churn boolean, "
                       "requested_at timestamp"),
    "job_messages": ("sequence_number string, shard_id string, partition_key string, "
                     "arrival_ts timestamp, payload string"),
    "company_messages": ("sequence_number string, shard_id string, partition_key string, "
                         "arrival_ts timestamp, payload string"),
    "company_lines": ("sequence_number string, shard_id string, partition_key string, "
                      "arrival_ts timestamp, payload string"),
    "activity_events": ("id string, specversion string, type string, source string, "
                        "subject string, time timestamp, data struct<eventType:string, "
                        "username:string, tenantName:string, sentiment:string, nbJobs:int, "
                        "dataSize:bigint>"),
    "job_log": ("company_id string, userid string, date_text string, data_size bigint, "
                "job_submitted bigint"),
    "training_companies": ("company string, industry string, revenue bigint, employees bigint, "
                           "job30 bigint, job90 bigint, monthly_charge bigint, "
                           "total_charge bigint, churn bigint"),
    "scoring_calls": ("request_id string, received_at timestamp, request_body string, "
                      "status_code int, response_body string, latency_ms int"),
}


def write_tables(spark, folder: str, **rows) -> str:
    """Write each named table (all of them, empty unless given) as one Parquet file."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows.get(name, []), schema).coalesce(1)
        tmp = os.path.join(folder, f"_{name}")
        df.write.mode("overwrite").parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))
    return folder
