"""Jobs over the log of calls to the external churn scorer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.functions.dates import MICROS_PER_DAY, utc_date
from tenantpulse.sources import scoring_calls as SC
from tenantpulse.sources import tables


def decode_scoring_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call: the company in the request, the scorer payload, the verdict."""
    return SC.decode(tables.scoring_calls(spark, data_dir)).select(*SC.DECODED_COLUMNS)


def successful_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls that returned status 200 with a readable first prediction."""
    return SC.successful(SC.decode(tables.scoring_calls(spark, data_dir)))


def apply_churn_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tenant's churn flag from its latest successful call.

    Calls are reduced to one row per company (latest verdict by
    ``received_at`` then ``request_id``, and whether any call exists) with a
    partial aggregation before the join, so the join is tenant-sized.
    """
    calls = SC.decode(tables.scoring_calls(spark, data_dir))
    has_verdict = (F.col("status_code") == 200) & F.col("predicted_label").isNotNull()
    per_company = (calls.where(F.col("company_id").isNotNull())
                   .groupBy("company_id")
                   .agg(F.max_by(F.when(has_verdict, F.col("churn")),
                                 F.when(has_verdict, F.struct("received_at", "request_id")))
                        .alias("verdict"),
                        F.count_if(has_verdict).alias("verdicts")))
    t = tables.tenants(spark, data_dir).select("company_id", "risk_of_churn")
    joined = t.join(per_company, "company_id", "left")
    scored = F.coalesce(F.col("verdicts"), F.lit(0)) > 0
    status = (F.when(scored, "scored").when(F.col("verdicts").isNotNull(), "failed")
              .otherwise("not_scored"))
    return joined.select("company_id",
                         F.when(scored, F.col("verdict")).otherwise(F.col("risk_of_churn"))
                         .alias("risk_of_churn"),
                         status.alias("score_status"))


# The inner request body and the response, decoded in SQL.
CALLS_CTE = """calls AS (
  SELECT request_id, received_at, status_code,
         TRY_CAST(json_extract_string(request_body, '$.body') AS VARCHAR) AS body,
         response_body
  FROM scoring_calls),
decoded AS (
  SELECT request_id, received_at, status_code,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.companyID') END AS company_id,
         CASE WHEN json_valid(response_body) AND status_code = 200
              THEN TRY_CAST(json_extract(response_body, '$.predictions[0].predicted_label') AS INT)
         END AS predicted_label,
         CASE WHEN json_valid(response_body) AND status_code = 200
              THEN TRY_CAST(json_extract(response_body, '$.predictions[0].score') AS DOUBLE)
         END AS score
  FROM calls)"""

SUCCESSFUL_SCORES_SQL = f"""WITH {CALLS_CTE}
SELECT request_id, received_at, company_id, score, predicted_label, predicted_label = 1 AS churn
FROM decoded WHERE status_code = 200 AND score IS NOT NULL AND predicted_label IS NOT NULL
"""

APPLY_CHURN_VERDICTS_SQL = f"""WITH {CALLS_CTE},
latest AS (
  SELECT company_id, predicted_label = 1 AS verdict FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id
                                 ORDER BY received_at DESC, request_id DESC) AS rn
    FROM decoded WHERE status_code = 200 AND predicted_label IS NOT NULL) WHERE rn = 1),
called AS (SELECT DISTINCT company_id FROM decoded WHERE company_id IS NOT NULL)
SELECT t.company_id, CASE WHEN l.company_id IS NOT NULL THEN l.verdict ELSE t.risk_of_churn END
         AS risk_of_churn,
       CASE WHEN l.company_id IS NOT NULL THEN 'scored'
            WHEN c.company_id IS NOT NULL THEN 'failed' ELSE 'not_scored' END AS score_status
FROM tenants t LEFT JOIN latest l ON l.company_id = t.company_id
LEFT JOIN called c ON c.company_id = t.company_id
"""


def churn_verdict_outcomes(spark: SparkSession, data_dir: str, days: int = 60) -> DataFrame:
    """Per month, how many of the companies that the scorer flagged or cleared
    were removed within ``days`` times 24 hours.

    A company's latest verdict in a month counts. ``sensitivity`` is the flagged
    share of those that left, ``specificity`` the cleared share of those that
    stayed; null where there are none.
    """
    verdicts = (SC.verdicts(SC.decode(tables.scoring_calls(spark, data_dir)))
                .where(F.col("company_id").isNotNull())
                .groupBy(F.trunc(utc_date(F.col("received_at")), "month").alias("month"), "company_id")
                .agg(F.max(F.struct("received_at", "request_id", "predicted_label")).alias("last")))
    departures = (tables.tenant_changes(spark, data_dir).where("method = 'DELETE'")
                  .select("company_id", "requested_at").distinct())
    after = F.unix_micros("requested_at") - F.unix_micros("last.received_at")
    outcomes = (verdicts.join(departures, "company_id", "left")
                .groupBy("month", "company_id")
                .agg(F.first("last.predicted_label").alias("label"),
                     F.coalesce(F.bool_or(after.between(1, days * MICROS_PER_DAY)), F.lit(False))
                     .alias("gone")))
    flagged, cleared, gone = F.col("label") == 1, F.col("label") == 0, F.col("gone")
    counts = outcomes.groupBy("month").agg(
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & gone).alias("flagged_left"),
        F.count_if(cleared).alias("cleared"), F.count_if(cleared & gone).alias("cleared_left"))
    return counts.selectExpr(
        "*", "try_divide(flagged_left, flagged_left + cleared_left) as sensitivity",
        "try_divide(cleared - cleared_left, flagged + cleared - flagged_left - cleared_left) as specificity")


CHURN_VERDICT_OUTCOMES_SQL = f"""WITH {CALLS_CTE},
latest AS (
  SELECT *, CAST(date_trunc('month', CAST(received_at AS TIMESTAMP)) AS DATE) AS month FROM decoded
  WHERE status_code = 200 AND predicted_label IS NOT NULL AND company_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_id, month
                             ORDER BY received_at DESC, request_id DESC) = 1),
outcomes AS (
  SELECT month, predicted_label = 1 AS flag, EXISTS (
    SELECT 1 FROM tenant_changes c WHERE c.method = 'DELETE' AND c.company_id = latest.company_id
      AND c.requested_at > received_at AND c.requested_at <= received_at + INTERVAL 1440 HOUR) AS gone
  FROM latest)
SELECT month, count(*) FILTER (flag), count(*) FILTER (flag AND gone),
       count(*) FILTER (NOT flag), count(*) FILTER (NOT flag AND gone),
       count(*) FILTER (flag AND gone) / nullif(count(*) FILTER (gone), 0),
       count(*) FILTER (NOT flag AND NOT gone) / nullif(count(*) FILTER (NOT gone), 0)
FROM outcomes GROUP BY month
"""


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the external scorer and the in-cluster churn model agree.

    Every successful call carries the company the scorer saw; the forest
    trained on the labelled companies scores the same features. Rows per
    industry (``level`` 'industry', the request's industry as is) and one
    overall row (``level`` 'all'): calls compared, agreements, the agreement
    share, and each scorer's share of churn verdicts. Calls whose company
    lacks a numeric feature cannot be scored locally and are left out.
    """
    from tenantpulse.operators import features as FE
    from tenantpulse.operators import models as M

    decoded = SC.decode(tables.scoring_calls(spark, data_dir))
    ok = decoded.where((F.col("status_code") == 200) & F.col("_has_score")
                       & F.col("_has_label"))
    feats = ok.select("request_id", "industry", "predicted_label",
                      F.col("_revenue").alias("revenue"), "employees",
                      F.col("_job30").alias("job30"), F.col("_job90").alias("job90"),
                      F.col("_monthly_fee").alias("monthly_charge"),
                      F.col("_total_fee").alias("total_charge"))
    complete = feats.where(M.has_all_features())
    model = M.fit(FE.complete_rows(tables.training_companies(spark, data_dir)), M.forest())
    local = M.score(model, complete.withColumnRenamed("predicted_label", "external"),
                    ["request_id", "industry", "external"])
    agree = (F.col("predicted_label") == F.col("external"))
    rolled = (local.rollup("industry")
              .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("calls"),
                   F.count_if(agree).alias("agreements"),
                   F.avg((F.col("external") == 1).cast("double")).alias("external_churn"),
                   F.avg((F.col("predicted_label") == 1).cast("double")).alias("local_churn")))
    return rolled.select(F.when(F.col("_g") == 0, "industry").otherwise("all").alias("level"),
                         "industry", "calls", "agreements",
                         (F.col("agreements") / F.col("calls")).alias("agreement"),
                         "external_churn", "local_churn")
