"""The tenant table in a relational database, through JDBC.

``write_tenants`` recreates the table with ``company_id`` as primary key and
appends the snapshot with Spark's JDBC writer (one connection per task, with
batched inserts). ``read_tenants`` reads it back in parallel: the key space is
cut into ranges at boundaries taken from a range partitioning of the keys, and
each range becomes one predicate, hence one task and one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TENANT_DDL = ("company_id VARCHAR(255) NOT NULL PRIMARY KEY, industry VARCHAR(255), "
              "revenue BIGINT, employees BIGINT, job30 BIGINT, job90 BIGINT, "
              "monthly_fee DOUBLE PRECISION, total_fee DOUBLE PRECISION, "
              "risk_of_churn BOOLEAN, updated_at TIMESTAMP")


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            try:
                stmt.execute(sql)
            except Exception:
                if not sql.startswith("DROP"):
                    raise
        stmt.close()
    finally:
        conn.close()


def write_tenants(spark: SparkSession, tenants: DataFrame, url: str, table: str = "tenant",
                  properties: dict[str, str] | None = None, batch_size: int = 10_000) -> None:
    """Drop and recreate ``table`` with its primary key, then load the snapshot."""
    props = properties or {}
    _execute(spark, url, props, [f"DROP TABLE {table}", f"CREATE TABLE {table} ({TENANT_DDL})"])
    (tenants.write.format("jdbc").mode("append")
     .option("url", url).option("dbtable", table).option("batchsize", batch_size)
     .options(**props).save())


def key_ranges(keys: DataFrame, column: str, parts: int) -> list[str]:
    """Predicates covering the whole key space in ``parts`` ranges (plus nulls).

    Boundaries are the smallest key of each range partition, so only
    ``parts`` strings reach the driver."""
    lows = (keys.select(column).where(F.col(column).isNotNull())
            .repartitionByRange(parts, column)
            .groupBy(F.spark_partition_id().alias("p")).agg(F.min(column).alias("low"))
            .orderBy("low").collect())
    bounds = [r.low for r in lows][1:]
    quoted = ["'" + b.replace("'", "''") + "'" for b in bounds]
    preds = []
    for i in range(len(quoted) + 1):
        lo = f"{column} >= {quoted[i - 1]}" if i > 0 else None
        hi = f"{column} < {quoted[i]}" if i < len(quoted) else None
        preds.append(" AND ".join(p for p in (lo, hi) if p) or f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_tenants(spark: SparkSession, url: str, predicates: list[str], table: str = "tenant",
                 properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
