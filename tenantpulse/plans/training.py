"""Jobs over the labelled training companies: profiles, encodings, splits and
the churn rule's quality against the recorded labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantpulse.functions.hashing import split_bucket
from tenantpulse.functions.rules import churn_rule
from tenantpulse.operators import features as FE
from tenantpulse.operators import profiling as PR
from tenantpulse.session import new_run_dir
from tenantpulse.sources import tables


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.training_companies(spark, data_dir)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the training table."""
    return PR.numeric_profile(_training(spark, data_dir), FE.PROFILE_COLUMNS)


PROFILE_NUMERIC_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25,
       quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       CAST(max({c}) AS DOUBLE) AS max
FROM training_companies HAVING count({c}) > 0""" for c in FE.PROFILE_COLUMNS) + ")"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the training table."""
    return PR.column_profile(_training(spark, data_dir))


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per non-null churn label, most frequent first."""
    counts = (_training(spark, data_dir).where(F.col("churn").isNotNull())
              .groupBy("churn").agg(F.count(F.lit(1)).alias("rows")))
    # The window runs over the few distinct labels, not over the table.
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("churn")))
    return counts.select("churn", "rows", rank.cast("int").alias("rank"))


LABEL_COUNTS_SQL = """
SELECT churn, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, churn) AS INT) AS rank
FROM training_companies WHERE churn IS NOT NULL GROUP BY churn
"""


def distinct_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The industry vocabulary in the encoder's (binary string) order."""
    counts = (_training(spark, data_dir).where(F.col("industry").isNotNull())
              .groupBy("industry").agg(F.count(F.lit(1)).alias("rows")))
    # The window runs over the vocabulary, a handful of categories.
    position = F.row_number().over(Window.orderBy("industry")).cast("int")
    return counts.select("industry", position.alias("position"), "rows")


DISTINCT_INDUSTRIES_SQL = """
SELECT industry, CAST(row_number() OVER (ORDER BY industry COLLATE "C") AS INT) AS position,
       count(*) AS rows
FROM training_companies WHERE industry IS NOT NULL GROUP BY industry
"""


def profile_histograms(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Counts in equal-width bins for every numeric column."""
    return PR.histograms(_training(spark, data_dir), FE.PROFILE_COLUMNS, bins)


PROFILE_HISTOGRAMS_SQL = """WITH vals AS (
  UNPIVOT (SELECT CAST(revenue AS DOUBLE) AS revenue, CAST(employees AS DOUBLE) AS employees,
                  CAST(job30 AS DOUBLE) AS job30, CAST(job90 AS DOUBLE) AS job90,
                  CAST(monthly_charge AS DOUBLE) AS monthly_charge,
                  CAST(total_charge AS DOUBLE) AS total_charge, CAST(churn AS DOUBLE) AS churn
           FROM training_companies)
  ON revenue, employees, job30, job90, monthly_charge, total_charge, churn
  INTO NAME "column" VALUE value),
b AS (SELECT "column", min(value) AS lo, max(value) AS hi FROM vals GROUP BY "column"),
grid AS (
  SELECT "column", lo, hi, g.bin FROM b,
         LATERAL (SELECT unnest(CASE WHEN hi = lo THEN [1] ELSE range(1, 31) END) AS bin) g),
counts AS (
  SELECT v."column", CAST(CASE WHEN b.hi = b.lo THEN 1
           ELSE least(floor((v.value - b.lo) / ((b.hi - b.lo) / 30)) + 1, 30) END AS INT) AS bin,
         count(*) AS rows
  FROM vals v JOIN b ON b."column" = v."column" GROUP BY 1, 2)
SELECT g."column", CAST(g.bin AS INT) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 30) END AS lower,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * ((hi - lo) / 30) END AS upper,
       coalesce(c.rows, 0) AS rows
FROM grid g LEFT JOIN counts c ON c."column" = g."column" AND c.bin = g.bin
"""


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows: id beside typed features and a boolean label."""
    rows = FE.complete_rows(_training(spark, data_dir))
    return rows.select("company", "industry",
                       F.array(*[F.col(c).cast("double") for c in FE.NUMERIC_FEATURES])
                       .alias("features"),
                       (F.col("churn") == 1).alias("label"))


PREPARE_TRAINING_TABLE_SQL = """
SELECT company, industry,
       [CAST(revenue AS DOUBLE), CAST(employees AS DOUBLE), CAST(job30 AS DOUBLE),
        CAST(job90 AS DOUBLE), CAST(monthly_charge AS DOUBLE), CAST(total_charge AS DOUBLE)]
         AS features,
       churn = 1 AS label
FROM training_companies
WHERE churn IS NOT NULL AND revenue IS NOT NULL AND employees IS NOT NULL AND job30 IS NOT NULL
  AND job90 IS NOT NULL AND monthly_charge IS NOT NULL AND total_charge IS NOT NULL
"""


def encode_industry_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot industry flags over the vocabulary learned from the table.

    The vocabulary is fitted with MLlib's ``StringIndexer`` (a distributed
    distinct count); only the category labels reach the driver."""
    df = _training(spark, data_dir)
    model = FE.industry_indexer().fit(df)
    size = len(model.labels)
    indexed = model.transform(df)
    return indexed.select("company", "industry",
                          FE.flags_array(F.col("industry_index"), size).alias("flags"))


ENCODE_INDUSTRY_FITTED_SQL = """WITH vocab AS (
  SELECT list(industry ORDER BY industry COLLATE "C") AS v
  FROM (SELECT DISTINCT industry FROM training_companies WHERE industry IS NOT NULL))
SELECT company, industry,
       list_transform(v, lambda x: CAST(coalesce(x = industry, false) AS INT)) AS flags
FROM training_companies, vocab
"""


def split_train_holdout(spark: SparkSession, data_dir: str, seed: int = 10) -> DataFrame:
    """Every company's side of a seeded ~80/20 split and its hash bucket."""
    bucket = split_bucket(F.col("company"), seed)
    return _training(spark, data_dir).select(
        "company", F.when(bucket >= 80, "holdout").otherwise("train").alias("split"),
        bucket.alias("bucket"))


def _bucket_sql(seed: int) -> str:
    return f"CAST(('0x' || substr(md5('{seed}:' || company), 1, 8))::BIGINT % 100 AS INT)"


SPLIT_TRAIN_HOLDOUT_SQL = f"""
SELECT company, CASE WHEN {_bucket_sql(10)} >= 80 THEN 'holdout' ELSE 'train' END AS split,
       {_bucket_sql(10)} AS bucket
FROM training_companies
"""


def sample_holdout(spark: SparkSession, data_dir: str, k: int = 1, seed: int = 0,
                   split_seed: int = 10) -> DataFrame:
    """``k`` random holdout companies without their label.

    The order is a seeded hash of the id, so the choice is the same for the
    same seed on any partitioning, and ``orderBy().limit()`` plans as a top-k
    that keeps only ``k`` rows per task."""
    df = FE.with_split(_training(spark, data_dir), split_seed).where(F.col("holdout"))
    pick = F.xxhash64(F.lit(seed), F.col("company"))
    return (df.orderBy(pick, F.col("company")).limit(k)
            .select("company", "industry", "revenue", "employees", "job30", "job90",
                    "monthly_charge", "total_charge"))


def rule_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled companies with the churn rule's 0/1 prediction."""
    df = _training(spark, data_dir).where(F.col("churn").isNotNull())
    return df.select("company", F.col("churn").cast("int").alias("label"),
                     churn_rule(F.col("industry"), F.col("revenue"), F.col("job30"),
                                F.col("job90")).cast("int").alias("prediction"))


def confusion_counts(pred: DataFrame) -> DataFrame:
    """``tn, fp, fn, tp`` with label 1 the positive class, in one aggregation."""
    lab, pre = F.col("label"), F.col("prediction")
    return pred.agg(F.count_if((lab == 0) & (pre == 0)).alias("tn"),
                    F.count_if((lab == 0) & (pre == 1)).alias("fp"),
                    F.count_if((lab == 1) & (pre == 0)).alias("fn"),
                    F.count_if((lab == 1) & (pre == 1)).alias("tp"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the churn rule against the recorded labels."""
    return confusion_counts(rule_predictions(spark, data_dir))


def rates(counts: DataFrame) -> DataFrame:
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return counts.select(
        F.when(tp + fn != 0, tp / (tp + fn)).alias("sensitivity"),
        F.when(tn + fp != 0, tn / (tn + fp)).alias("specificity"),
        F.when(tp + tn + fp + fn != 0, (tp + tn) / (tp + tn + fp + fn)).alias("accuracy"))


def sensitivity_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensitivity, specificity and accuracy of the churn rule."""
    return rates(confusion_matrix(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute error of the rule's prediction per labelled company."""
    return rule_predictions(spark, data_dir).withColumn(
        "error", F.abs(F.col("prediction") - F.col("label")).cast("int"))


RULE_CTE = """pred AS (
  SELECT company, CAST(churn AS INT) AS label,
         CAST(coalesce(industry IN ('retail', 'consulting', 'IT') AND revenue < 100000, false)
              OR coalesce(job30 < 5, false) OR coalesce(job90 < 20, false) AS INT) AS prediction
  FROM training_companies WHERE churn IS NOT NULL)"""

CONFUSION_MATRIX_SQL = f"""WITH {RULE_CTE}
SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM pred
"""

SENSITIVITY_SPECIFICITY_SQL = f"""WITH {RULE_CTE},
c AS (SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM pred)
SELECT CASE WHEN tp + fn <> 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp <> 0 THEN tn / (tn + fp) END AS specificity,
       CASE WHEN tp + tn + fp + fn <> 0 THEN (tp + tn) / (tp + tn + fp + fn) END AS accuracy
FROM c
"""

PREDICTION_ERRORS_SQL = f"""WITH {RULE_CTE}
SELECT company, label, prediction, CAST(abs(prediction - label) AS INT) AS error FROM pred
"""

EXPORT_SCHEMA = ("churn int, revenue bigint, employees bigint, job30 bigint, job90 bigint, "
                 "monthly_charge bigint, total_charge bigint, "
                 + ", ".join(f"{col} int" for _, col in FE.EXPORT_INDUSTRIES))


def export_layout(df: DataFrame) -> DataFrame:
    """Label first, then the six numbers, then the nine industry flags."""
    return df.select(F.col("churn").cast("int").alias("churn"), *FE.NUMERIC_FEATURES,
                     *FE.export_flags(F.col("industry")))


def write_splits(spark: SparkSession, df: DataFrame, seed: int, out: str) -> DataFrame:
    """Write train/ and validation/ as headerless CSV in the export layout and
    return both read back, tagged with their split."""
    rows = FE.with_split(FE.complete_rows(df), seed)
    for name, cond in (("train", ~F.col("holdout")), ("validation", F.col("holdout"))):
        export_layout(rows.where(cond)).write.mode("overwrite").option("header", False) \
            .csv(os.path.join(out, name))
    parts = [spark.read.schema(EXPORT_SCHEMA).option("header", False)
             .csv(os.path.join(out, name)).select(F.lit(name).alias("split"), "*")
             for name in ("train", "validation")]
    return parts[0].unionByName(parts[1])


def export_training_splits(spark: SparkSession, data_dir: str, seed: int = 1729,
                           output_dir: str | None = None) -> DataFrame:
    """Train and validation sets for an external trainer, as headerless CSV."""
    out = output_dir or new_run_dir(spark, "export_training_splits")
    return write_splits(spark, _training(spark, data_dir), seed, out)


EXPORT_TRAINING_SPLITS_SQL = f"""
SELECT CASE WHEN {_bucket_sql(1729)} >= 80 THEN 'validation' ELSE 'train' END AS split,
       CAST(churn AS INT) AS churn, revenue, employees, job30, job90, monthly_charge, total_charge,
""" + ",\n".join(f"       CAST(coalesce(industry = '{name}', false) AS INT) AS {col}"
                 for name, col in FE.EXPORT_INDUSTRIES) + """
FROM training_companies
WHERE churn IS NOT NULL AND revenue IS NOT NULL AND employees IS NOT NULL AND job30 IS NOT NULL
  AND job90 IS NOT NULL AND monthly_charge IS NOT NULL AND total_charge IS NOT NULL
"""
