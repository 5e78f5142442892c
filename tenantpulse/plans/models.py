"""Training, evaluating, saving and applying churn models."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.operators import features as FE
from tenantpulse.operators import models as M
from tenantpulse.plans.training import write_splits
from tenantpulse.session import new_run_dir
from tenantpulse.sources import tables

SUMMARY_COLUMNS = ["train_rows", "holdout_rows", "tn", "fp", "fn", "tp", "accuracy",
                   "sensitivity", "specificity", "majority_share"]


def _split(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    rows = FE.with_split(FE.complete_rows(tables.training_companies(spark, data_dir)), seed)
    return rows.where(~F.col("holdout")), rows.where(F.col("holdout"))


def _summary(train: DataFrame, holdout_scored: DataFrame) -> DataFrame:
    """Holdout metrics in one aggregation, with the train size as a scalar
    subquery beside them."""
    train_rows = train.agg(F.count(F.lit(1))).scalar()
    return (M.evaluate(holdout_scored)
            .withColumn("train_rows", train_rows)
            .select(*SUMMARY_COLUMNS))


def save(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def train_and_evaluate(spark: SparkSession, data_dir: str, classifier, seed: int,
                       model_dir: str) -> tuple[PipelineModel, DataFrame]:
    train, holdout = _split(spark, data_dir, seed)
    model = M.fit(train, classifier)
    model = PipelineModel.load(save(model, model_dir))
    scored = M.score(model, holdout, ["company", "churn"])
    return model, _summary(train, scored)


def train_churn_forest(spark: SparkSession, data_dir: str, num_trees: int = 100,
                       max_depth: int = 5, seed: int = 10,
                       output_dir: str | None = None) -> DataFrame:
    """Random forest (depth 5, 100 trees) on the seed-10 train rows, evaluated
    on the holdout, saved with its vocabulary to ``<output_dir>/model``."""
    out = output_dir or new_run_dir(spark, "train_churn_forest")
    _, summary = train_and_evaluate(spark, data_dir, M.forest(num_trees, max_depth), seed,
                                    os.path.join(out, "model"))
    return summary


def train_churn_linear(spark: SparkSession, data_dir: str, reg_param: float = 0.01,
                       seed: int = 1729, output_dir: str | None = None) -> DataFrame:
    """Logistic regression on standardised features with the seed-1729 split;
    also writes the train and validation sets as headerless CSV."""
    out = output_dir or new_run_dir(spark, "train_churn_linear")
    write_splits(spark, tables.training_companies(spark, data_dir), seed,
                 os.path.join(out, "splits"))
    _, summary = train_and_evaluate(spark, data_dir, M.linear(reg_param), seed,
                                    os.path.join(out, "model"))
    return summary


def model_round_trip(spark: SparkSession, data_dir: str, seed: int = 10,
                     output_dir: str | None = None) -> DataFrame:
    """Fit, save, reload in a new session, and score the holdout with both."""
    out = output_dir or new_run_dir(spark, "model_round_trip")
    train, holdout = _split(spark, data_dir, seed)
    model = M.fit(train, M.forest())
    path = save(model, os.path.join(out, "model"))
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    _, other_holdout = _split(other, data_dir, seed)
    original = M.score(model, holdout, ["company"])
    again = M.score(reloaded, other_holdout, ["company"])
    return (original.select("company", "score")
            .join(again.select("company", F.col("score").alias("reloaded_score")), "company"))


def score_tenants(model: PipelineModel, tenants: DataFrame) -> DataFrame:
    """``company_id``, ``score`` and ``predicted_label`` of every tenant; those missing
    a numeric feature get null score and label."""
    t = FE.tenant_features(tenants)
    complete = M.has_all_features()
    missing = t.where(~complete).select(
        "company_id", F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("int").alias("predicted_label"))
    return M.score(model, t.where(complete), ["company_id"]).unionByName(missing)


def score_tenants_batch(spark: SparkSession, data_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Score every tenant with a forest trained on all complete labelled rows.
    Tenants missing a numeric feature get null score and label."""
    out = output_dir or new_run_dir(spark, "score_tenants_batch")
    train = FE.complete_rows(tables.training_companies(spark, data_dir))
    model = M.fit(train, M.forest())
    save(model, os.path.join(out, "model"))
    return score_tenants(model, tables.tenants(spark, data_dir))
