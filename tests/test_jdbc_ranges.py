from pyspark.sql import functions as F

from tenantpulse.sources.jdbc import key_ranges


def test_key_ranges_cover_every_key_once(spark):
    keys = [f"comp_{i}" for i in range(500)] + ["O'Brien", "", "zz", None]
    df = spark.createDataFrame([(k,) for k in keys], "company_id string")
    preds = key_ranges(df, "company_id", 7)
    assert 2 <= len(preds) <= 8
    hits = df.select("company_id", *[F.expr(p).alias(f"p{i}") for i, p in enumerate(preds)])
    for row in hits.collect():
        matched = [v for v in row[1:] if v]
        assert len(matched) == 1, (row.company_id, preds)
