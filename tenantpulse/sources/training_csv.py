"""The labelled training set as delivered in CSV: a header row with the
names below, then one company per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.functions.numbers import whole_number

# Header names of the training CSV, beside our column names.
TRAINING_CSV_COLUMNS = (("Company", "company"), ("Industry", "industry"),
                        ("Revenue", "revenue"), ("Employees", "employees"),
                        ("#job30", "job30"), ("#job90", "job90"),
                        ("MonthlyCharge", "monthly_charge"), ("TotalCharge", "total_charge"),
                        ("Churn", "churn"))
TEXTS = ("company", "industry")


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every delivered row with our column names and types, and a ``reason`` naming the
    first number or label that can't be read, if any.

    Columns are found by their name in the header, in any order, which all files of a
    delivery must share; a file with another header fails the read. An empty industry is
    null, and so is a number that can't be read. ``fields`` keeps the row as delivered.
    """
    options = {"header": True, "escape": '"', "enforceSchema": False}
    names = spark.read.options(**options).csv(path).columns
    missing = [theirs for theirs, _ in TRAINING_CSV_COLUMNS if theirs not in names]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    schema = ", ".join(f"`{name}` string" for name in names)
    texts = {ours: F.col(f"`{theirs}`") for theirs, ours in TRAINING_CSV_COLUMNS}
    values = {ours: F.nullif(text, F.lit("")) if ours in TEXTS else whole_number(text)
              for ours, text in texts.items()}
    reason = F.coalesce(*(F.when(value.isNull(), F.lit(f"bad_{ours}"))
                          for ours, value in values.items() if ours not in TEXTS))
    return spark.read.options(**options).schema(schema).csv(path).select(
        *(value.alias(ours) for ours, value in values.items()), reason.alias("reason"),
        F.struct(*(text.alias(ours) for ours, text in texts.items())).alias("fields"))
