from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tenantpulse.operators import features
from tenantpulse.plans import models


def test_forest_beats_majority(spark, sf001, tmp_path):
    row = models.train_churn_forest(spark, sf001, output_dir=str(tmp_path)).collect()[0]
    assert row.tn + row.fp + row.fn + row.tp == row.holdout_rows
    assert row.train_rows > row.holdout_rows > 0
    assert row.accuracy > row.majority_share


def test_linear_beats_majority_and_writes_splits(spark, sf001, tmp_path):
    row = models.train_churn_linear(spark, sf001, output_dir=str(tmp_path)).collect()[0]
    assert row.accuracy > row.majority_share
    train = spark.read.csv(str(tmp_path / "splits" / "train"))
    assert len(train.columns) == 16 and train.count() == row.train_rows


def test_round_trip_scores_identically(spark, sf001, tmp_path):
    df = models.model_round_trip(spark, sf001, output_dir=str(tmp_path))
    assert df.count() > 0
    assert df.where(F.col("score") != F.col("reloaded_score")).count() == 0


def test_batch_scores_every_tenant(spark, sf001, tmp_path):
    df = models.score_tenants_batch(spark, sf001, output_dir=str(tmp_path))
    tenants = spark.read.parquet(f"{sf001}/tenants.parquet")
    assert df.count() == tenants.count()
    assert df.select("company_id").distinct().count() == tenants.count()
    bad = df.where((F.col("score") < 0) | (F.col("score") > 1)
                   | ((F.col("score") >= 0.5) != (F.col("predicted_label") == 1)))
    assert bad.count() == 0


def test_scorer_agreement_adds_up(spark, sf001):
    from tenantpulse.plans import scoring_calls
    rows = scoring_calls.scorer_agreement(spark, sf001).collect()
    overall = [r for r in rows if r.level == "all"]
    per = [r for r in rows if r.level == "industry"]
    assert len(overall) == 1 and per
    assert overall[0].calls == sum(r.calls for r in per)
    assert overall[0].agreements == sum(r.agreements for r in per)
    for r in rows:
        assert 0 <= r.agreement <= 1 and r.agreements <= r.calls
    ok = scoring_calls.successful_scores(spark, sf001).count()
    assert 0 < overall[0].calls <= ok


def test_unknown_industries_set_no_flag(spark):
    rows = [(name, *[1.0] * 6) for name in ("IT", "retail", None)]
    schema = "industry string, " + ", ".join(f"{c}_d double" for c in features.NUMERIC_FEATURES)
    stages = Pipeline(stages=features.feature_stages()).fit(spark.createDataFrame(rows, schema))
    probe = spark.createDataFrame([*rows, ("unseen", *[1.0] * 6)], schema)
    flags = {r.industry: r.industry_flags.toArray().tolist() for r in stages.transform(probe).collect()}
    assert flags == {"IT": [1, 0], "retail": [0, 1], None: [0, 0], "unseen": [0, 0]}
