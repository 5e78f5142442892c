"""Training features for churn models.

Features are chosen by name: six numbers and one flag per industry of a
vocabulary learned from the training rows in binary string order. An unseen
or null industry sets no flag. The company id is carried beside the features,
never inside them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantpulse.functions.hashing import is_holdout

NUMERIC_FEATURES = ["revenue", "employees", "job30", "job90", "monthly_charge", "total_charge"]
PROFILE_COLUMNS = [*NUMERIC_FEATURES, "churn"]

# The nine industries of the training data in binary string order, with the
# column names used by the external trainer's CSV layout.
EXPORT_INDUSTRIES = (("IT", "ind_it"), ("consulting", "ind_consulting"), ("energy", "ind_energy"),
                     ("finance", "ind_finance"), ("gov", "ind_gov"), ("health", "ind_health"),
                     ("retail", "ind_retail"), ("service", "ind_service"),
                     ("travel", "ind_travel"))


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with a label and every numeric feature."""
    cond = F.col("churn").isNotNull()
    for c in NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def tenant_features(tenants: DataFrame) -> DataFrame:
    """Tenants renamed to the training table's feature names."""
    return tenants.withColumnsRenamed({"monthly_fee": "monthly_charge",
                                       "total_fee": "total_charge"})


def with_split(df: DataFrame, seed: int, id_col: str = "company") -> DataFrame:
    return df.withColumn("holdout", is_holdout(F.col(id_col), seed))


def industry_indexer() -> StringIndexer:
    """Sorted vocabulary; nulls and unseen values map past its end."""
    return StringIndexer(inputCol="industry", outputCol="industry_index",
                         stringOrderType="alphabetAsc", handleInvalid="keep")


def feature_stages() -> list:
    """Indexer, one-hot encoder (one flag per vocabulary entry; the indexer's
    extra slot for null and unseen values is the last one, which is dropped) and assembler."""
    encoder = OneHotEncoder(inputCols=["industry_index"], outputCols=["industry_flags"],
                            dropLast=True)
    assembler = VectorAssembler(inputCols=[*[f"{c}_d" for c in NUMERIC_FEATURES],
                                           "industry_flags"],
                                outputCol="features", handleInvalid="error")
    return [industry_indexer(), encoder, assembler]


def as_training_frame(df: DataFrame) -> DataFrame:
    """Numeric features as doubles and a 0/1 double label."""
    cols = {f"{c}_d": F.col(c).cast("double") for c in NUMERIC_FEATURES}
    if "churn" in df.columns:
        cols["label"] = (F.col("churn") == 1).cast("double")
    return df.withColumns(cols)


def flags_array(index: Column, size: int) -> Column:
    """0/1 ints, one per vocabulary entry, 1 at ``index``."""
    if size == 0:
        return F.array().cast("array<int>")
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: (i == index).cast("int"))


def export_flags(industry: Column) -> list[Column]:
    return [(F.coalesce(industry == name, F.lit(False))).cast("int").alias(col)
            for name, col in EXPORT_INDUSTRIES]


def feature_pipeline(classifier) -> Pipeline:
    return Pipeline(stages=[*feature_stages(), classifier])

