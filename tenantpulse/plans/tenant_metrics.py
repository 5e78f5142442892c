"""Dashboard metrics over the tenant table: counts, revenue and churn risk.

All are single-pass aggregations; grouping by industry collapses map-side to
one partial row per industry per task before the shuffle, so the hot tenant
or a dominant industry costs nothing extra. Fees are summed as decimal(18,2)
so totals are exact and repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.functions.encoding import csv_field, decimal_text, scorer_flags, \
    scorer_payload, SCORER_INDUSTRIES
from tenantpulse.functions.rules import churn_rule, tenant_rule_breaks
from tenantpulse.sources import tables

MONEY = "decimal(18,2)"


def money_sum(c: Column) -> Column:
    """Exact sum of a fee column; 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(c.cast(MONEY)), F.lit(0).cast(MONEY)).cast(MONEY)


def count_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the tenant table, whatever their nulls."""
    return tables.tenants(spark, data_dir).agg(F.count(F.lit(1)).alias("tenants"))


COUNT_TENANTS_SQL = "SELECT count(*) AS tenants FROM tenants"


def industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry (exact; null is its own group): tenants and sums."""
    return (tables.tenants(spark, data_dir).groupBy("industry")
            .agg(F.count(F.lit(1)).alias("tenants"),
                 F.sum("revenue").alias("revenue"),
                 F.sum("employees").alias("employees"),
                 F.sum(F.col("monthly_fee").cast(MONEY)).cast(MONEY).alias("monthly_fees"),
                 F.sum(F.col("total_fee").cast(MONEY)).cast(MONEY).alias("total_fees")))


INDUSTRY_SUMMARY_SQL = """
SELECT industry, count(*) AS tenants, CAST(sum(revenue) AS BIGINT) AS revenue,
       CAST(sum(employees) AS BIGINT) AS employees,
       CAST(sum(CAST(monthly_fee AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS monthly_fees,
       CAST(sum(CAST(total_fee AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_fees
FROM tenants GROUP BY industry
"""


def revenue_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly and total revenue the vendor earns from each tenant, and the
    tenant's share of all total fees. The grand total is a scalar subquery:
    Spark computes it once and inlines the value, with no join."""
    t = tables.tenants(spark, data_dir)
    total = t.agg(F.sum("total_fee")).scalar()
    return t.select("company_id", "industry",
                    F.col("monthly_fee").cast(MONEY).alias("monthly_revenue"),
                    F.col("total_fee").cast(MONEY).alias("total_revenue"),
                    F.when(total != 0, F.col("total_fee") / total).alias("share"))


REVENUE_PER_TENANT_SQL = """
SELECT company_id, industry, CAST(monthly_fee AS DECIMAL(18,2)) AS monthly_revenue,
       CAST(total_fee AS DECIMAL(18,2)) AS total_revenue,
       CASE WHEN (SELECT sum(total_fee) FROM tenants) <> 0
            THEN total_fee / (SELECT sum(total_fee) FROM tenants) END AS share
FROM tenants
"""


def industry_fee_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fee totals at company, industry and overall level in one rollup.

    ``grouping_id`` tells the levels apart, so a null industry at company or
    industry level is never confused with the overall row.
    """
    t = tables.tenants(spark, data_dir)
    rolled = (t.rollup("industry", "company_id")
              .agg(F.grouping_id().alias("_g"),
                   F.count(F.lit(1)).alias("tenants"),
                   money_sum(F.col("monthly_fee")).alias("monthly_fees"),
                   money_sum(F.col("total_fee")).alias("total_fees")))
    level = (F.when(F.col("_g") == 0, F.lit("company"))
             .when(F.col("_g") == 1, F.lit("industry")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "industry", "company_id", "tenants",
                         "monthly_fees", "total_fees")


INDUSTRY_FEE_ROLLUP_SQL = """
SELECT CASE grouping(industry, company_id) WHEN 0 THEN 'company' WHEN 1 THEN 'industry'
            ELSE 'all' END AS level,
       industry, company_id, count(*) AS tenants,
       CAST(coalesce(sum(CAST(monthly_fee AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS monthly_fees,
       CAST(coalesce(sum(CAST(total_fee AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_fees
FROM tenants GROUP BY ROLLUP (industry, company_id)
"""


def churn_risk_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per industry: tenants, those flagged at risk, those with no flag, and
    the at-risk share among flagged tenants."""
    t = tables.tenants(spark, data_dir)
    g = (t.groupBy("industry")
         .agg(F.count(F.lit(1)).alias("tenants"),
              F.count_if(F.col("risk_of_churn")).alias("at_risk"),
              F.count_if(F.col("risk_of_churn").isNull()).alias("unknown")))
    known = F.col("tenants") - F.col("unknown")
    return g.withColumn("risk_share", F.when(known != 0, F.col("at_risk") / known))


CHURN_RISK_BY_INDUSTRY_SQL = """
SELECT industry, count(*) AS tenants, count(*) FILTER (WHERE risk_of_churn) AS at_risk,
       count(*) FILTER (WHERE risk_of_churn IS NULL) AS unknown,
       CASE WHEN count(risk_of_churn) <> 0
            THEN (count(*) FILTER (WHERE risk_of_churn)) / count(risk_of_churn) END AS risk_share
FROM tenants GROUP BY industry
"""


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fees at stake from at-risk tenants, per industry and overall."""
    t = tables.tenants(spark, data_dir)
    at_risk = F.coalesce(F.col("risk_of_churn"), F.lit(False))
    rolled = (t.rollup("industry")
              .agg(F.grouping_id().alias("_g"),
                   F.count_if(at_risk).alias("at_risk_tenants"),
                   money_sum(F.when(at_risk, F.col("monthly_fee"))).alias("at_risk_fees"),
                   money_sum(F.col("monthly_fee")).alias("all_fees")))
    return rolled.select(F.when(F.col("_g") == 0, "industry").otherwise("all").alias("level"),
                         "industry", "at_risk_tenants", "at_risk_fees", "all_fees")


REVENUE_AT_RISK_SQL = """
SELECT CASE grouping(industry) WHEN 0 THEN 'industry' ELSE 'all' END AS level, industry,
       count(*) FILTER (WHERE risk_of_churn) AS at_risk_tenants,
       CAST(coalesce(sum(CAST(monthly_fee AS DECIMAL(18,2))) FILTER (WHERE risk_of_churn), 0)
            AS DECIMAL(18,2)) AS at_risk_fees,
       CAST(coalesce(sum(CAST(monthly_fee AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS all_fees
FROM tenants GROUP BY ROLLUP (industry)
"""


def label_churn_by_rule(spark: SparkSession, data_dir: str, revenue_threshold: int = 100_000,
                        job30_threshold: int = 5, job90_threshold: int = 20) -> DataFrame:
    """Each tenant's churn-proneness by the project's rule."""
    t = tables.tenants(spark, data_dir)
    return t.select("company_id", churn_rule(
        F.col("industry"), F.col("revenue"), F.col("job30"), F.col("job90"),
        revenue_threshold, job30_threshold, job90_threshold).alias("churn"))


LABEL_CHURN_BY_RULE_SQL = """
SELECT company_id,
       coalesce(industry IN ('retail', 'consulting', 'IT') AND revenue < 100000, false)
       OR coalesce(job30 < 5, false) OR coalesce(job90 < 20, false) AS churn
FROM tenants
"""


def validate_tenant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (tenant, broken rule). The rules are evaluated in one pass
    into an array and exploded, so the table is scanned once."""
    t = tables.tenants(spark, data_dir)
    broken = F.array_compact(F.array(*[F.when(pred, F.lit(name))
                                       for name, pred in tenant_rule_breaks()]))
    return t.select("company_id", F.explode(broken).alias("rule"))


VALIDATE_TENANT_ROWS_SQL = """
SELECT company_id, rule FROM (
  SELECT company_id, 'unknown_industry' AS rule FROM tenants
   WHERE industry IS NULL OR industry NOT IN
     ('consulting','retail','service','health','finance','gov','travel','energy','IT')
  UNION ALL
  SELECT company_id, 'missing_number' FROM tenants
   WHERE revenue IS NULL OR employees IS NULL OR job30 IS NULL OR job90 IS NULL
      OR monthly_fee IS NULL OR total_fee IS NULL
  UNION ALL
  SELECT company_id, 'negative_number' FROM tenants
   WHERE revenue < 0 OR employees < 0 OR job30 < 0 OR job90 < 0 OR monthly_fee < 0
      OR total_fee < 0
  UNION ALL
  SELECT company_id, 'counter_order' FROM tenants WHERE job30 > job90
  UNION ALL
  SELECT company_id, 'missing_flag' FROM tenants WHERE risk_of_churn IS NULL)
"""


def preview_tenants(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` tenants in binary company-id order. ``orderBy().limit()``
    plans as a top-k: each task keeps ``n`` rows, so nothing large moves."""
    return tables.tenants(spark, data_dir).orderBy("company_id").limit(n)


PREVIEW_TENANTS_SQL = "SELECT * FROM tenants ORDER BY company_id LIMIT 5"


def format_company_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant as the stream file sink's nine-field comma-separated line."""
    t = tables.tenants(spark, data_dir)
    fields = [csv_field(F.col("company_id")), csv_field(F.col("industry"))]
    fields += [F.coalesce(F.col(c).cast("string"), F.lit(""))
               for c in ("revenue", "employees", "job30", "job90")]
    fields += [F.coalesce(decimal_text(F.col(c)), F.lit("")) for c in ("monthly_fee", "total_fee")]
    fields.append(F.coalesce(F.col("risk_of_churn").cast("string"), F.lit("")))
    return t.select("company_id", F.concat_ws(",", *fields).alias("line"))


def build_scoring_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The external scorer's 14-value payload per tenant, or a reject reason."""
    t = tables.tenants(spark, data_dir)
    numbers = ["revenue", "employees", "job30", "job90", "monthly_fee", "total_fee"]
    missing = F.lit(False)
    for c in numbers:
        missing = missing | F.col(c).isNull()
    reason = (F.when(~F.coalesce(F.col("industry").isin(*SCORER_INDUSTRIES), F.lit(False)),
                     F.lit("unknown_industry"))
              .when(missing, F.lit("missing_value")))
    payload = scorer_payload(*[F.col(c) for c in numbers], F.col("industry"))
    return t.select("company_id", F.when(reason.isNull(), payload).alias("payload"),
                    reason.alias("reject_reason"))


def encode_industry_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot flags over the scorer's eight industries; others are rejected."""
    t = tables.tenants(spark, data_dir)
    known = F.coalesce(F.col("industry").isin(*SCORER_INDUSTRIES), F.lit(False))
    flags = [F.when(known, f).alias(name) for f, name in
             zip(scorer_flags(F.col("industry")), SCORER_INDUSTRIES)]
    return t.select("company_id", *flags, (~known).alias("rejected"))


ENCODE_INDUSTRY_FIXED_SQL = """
SELECT company_id,
""" + ",\n".join(
    f"  CASE WHEN industry IN ({', '.join(repr(n) for n in SCORER_INDUSTRIES)}) "
    f"THEN CAST(industry = '{n}' AS INT) END AS {n}" for n in SCORER_INDUSTRIES) + """,
  NOT coalesce(industry IN ({}), false) AS rejected
FROM tenants
""".format(", ".join(repr(n) for n in SCORER_INDUSTRIES))


def publish_company_messages(spark: SparkSession, data_dir: str,
                             output_dir: str | None = None) -> DataFrame:
    """One keyed JSON message per tenant in the company stream's input format,
    written to the stream's sink (a folder of JSON-lines files here)."""
    from tenantpulse.sources.sinks import company_message_value, write_messages
    t = tables.tenants(spark, data_dir)
    messages = t.select(F.col("company_id").alias("key"), company_message_value().alias("value"))
    return write_messages(spark, messages, output_dir, "publish_company_messages")
