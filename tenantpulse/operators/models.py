"""Churn models: fitting, evaluating, saving and scoring with MLlib.

A model is a ``PipelineModel`` of the feature stages (industry vocabulary,
one-hot flags, assembler) and a classifier, so the vocabulary is saved and
loaded with the model and serving never re-derives it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantpulse.operators import features as FE


def forest(num_trees: int = 100, max_depth: int = 5, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, featureSubsetStrategy="sqrt", seed=seed)


def linear(reg_param: float = 0.01) -> LogisticRegression:
    """L2-penalised logistic regression on standardised features."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                              elasticNetParam=0.0, standardization=True)


def fit(train: DataFrame, classifier) -> PipelineModel:
    """Fit the feature stages and the classifier on complete labelled rows."""
    return FE.feature_pipeline(classifier).fit(FE.as_training_frame(train))


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``score`` (probability of churn) and
    ``predicted_label`` (1 when score >= 0.5)."""
    scored = model.transform(FE.as_training_frame(rows))
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, prob.alias("score"),
                         (prob >= 0.5).cast("int").alias("predicted_label"))


def evaluate(scored: DataFrame, label_col: str = "churn") -> DataFrame:
    """One row: confusion counts, accuracy, sensitivity, specificity and the
    share of the most frequent label (the majority-class baseline)."""
    lab, pre = F.col(label_col).cast("int"), F.col("predicted_label")
    c = scored.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if((lab == 0) & (pre == 0)).alias("tn"),
                   F.count_if((lab == 0) & (pre == 1)).alias("fp"),
                   F.count_if((lab == 1) & (pre == 0)).alias("fn"),
                   F.count_if((lab == 1) & (pre == 1)).alias("tp"))
    tp, tn, fp, fn, n = (F.col(x) for x in ("tp", "tn", "fp", "fn", "rows"))
    return c.select(F.col("rows").alias("holdout_rows"), "tn", "fp", "fn", "tp",
                    F.when(n != 0, (tp + tn) / n).alias("accuracy"),
                    F.when(tp + fn != 0, tp / (tp + fn)).alias("sensitivity"),
                    F.when(tn + fp != 0, tn / (tn + fp)).alias("specificity"),
                    F.when(n != 0, F.greatest(tp + fn, tn + fp) / n).alias("majority_share"))


def has_all_features(cols: list[str] | None = None):
    cond = F.lit(True)
    for c in cols or FE.NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return cond
