"""Retraining the churn model on delivered labelled files.

Both kinds of model are fitted on one split of the delivered companies. The one that is
right more often on the holdout is promoted: saved with its industry vocabulary, loaded
again, and used to score every tenant.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.operators import features as FE
from tenantpulse.operators import models as M
from tenantpulse.plans.common import materialize
from tenantpulse.plans.models import save, score_tenants
from tenantpulse.session import new_run_dir
from tenantpulse.sources.training_csv import read_training_csv

SPLIT_SEED = 10
COUNTS = ["tn", "fp", "fn", "tp"]


def retrain_churn_model(spark: SparkSession, training_path: str, tenants: DataFrame,
                        output_dir: str | None = None) -> DataFrame:
    """Fit a forest and a linear model on the delivered files and promote the better.

    Returns a row per model with its holdout counts (``churn`` is positive), and writes
    to the output folder: ``training`` (the rows used, and under ``reason`` those that were
    not, as delivered), the promoted ``model``, and the tenants' ``scores``.
    """
    out = output_dir or new_run_dir(spark, "retrain_churn_model")
    kept = materialize(spark, FE.with_split(read_training_csv(spark, training_path), SPLIT_SEED),
                       os.path.join(out, "training")).where("reason IS NULL").drop("reason", "fields")
    train, holdout = kept.where("NOT holdout"), kept.where("holdout")
    sizes = train.agg(F.count(F.lit(1))).first()[0]
    models, results = {}, []
    for name, classifier in (("forest", M.forest()), ("linear", M.linear())):
        models[name] = M.fit(train, classifier)
        found = M.evaluate(M.score(models[name], holdout, ["churn"])).first()
        results.append((name, sizes, found["holdout_rows"], *(found[count] for count in COUNTS), found["accuracy"]))
    best = max(results, key=lambda result: result[-1] or 0.0)[0]
    promoted = PipelineModel.load(save(models[best], os.path.join(out, "model")))
    score_tenants(promoted, tenants).write.mode("overwrite").parquet(os.path.join(out, "scores"))
    return spark.createDataFrame(
        [(*result, result[0] == best) for result in results],
        "model string, train_rows bigint, holdout_rows bigint, tn bigint, fp bigint, fn bigint, "
        "tp bigint, accuracy double, promoted boolean")
