"""Secret scanning with a ledger of scanned blobs.

Every text is addressed by its SHA-256. The ledger records which rule versions
each blob was scanned with and what they found, so a later run over a corpus
that has grown, or with a new version of one rule, scans only the pairs it has
not seen. Findings are joined back to every document that holds the blob.

Everything runs in DataFrame operations. Positions count code points from 0.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantpulse.llm.common import free_name
from tenantpulse.session import new_run_dir
from tenantpulse.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: leftmost, non-overlapping matches of ``pattern`` whose
    ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key from its first line through its last. Where the last line is
#: missing, the key goes as far as its headers and base64 text, which may be
#: quoted or have escaped line ends.
_KEY_GAP = r"""(?:[\s"'>,+]|\\+[nrt])*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_KEY_GAP}(?:Proc-Type:\s?4,ENCRYPTED|DEK-Info:\s?[A-Z0-9-]+,[0-9A-Fa-f]+"
    r"|[A-Za-z0-9+/=]{16,}+))*+"
    r"""(?:(?<=[A-Za-z0-9+/]{16})(?:\r?\n|\\n)[A-Za-z0-9+/=]{1,15}+(?=\s*$|[\r\n\\"']))?+)""")

RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private_key", 2, PRIVATE_KEY),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("hosting_token", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
BASE_KINDS = ("assign", "access", "hex")
FINDINGS = "array<struct<start:int,order:int,end:int,kind:string>>"
MASK = "[SECRET]"


def _matches(rule: Rule, order: int) -> Column:
    """A rule's findings in ``text``. The text between matches and the matches
    themselves give the positions, as only their lengths add up."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split("text", rule.pattern).alias("before"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))

    def step(done: Column, one: Column) -> Column:
        start = done["at"] + F.length(one["before"])
        end = start + F.length(one["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        keep = F.when(F.length(one["value"]) >= rule.least, F.array(span)).otherwise(
            F.array().cast(FINDINGS))
        return F.struct(end.alias("at"), F.concat(done["spans"], keep).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("spans"))
    zipped = F.filter(found, lambda one: one["match"].isNotNull())
    return F.when(F.col("text").rlike(rule.pattern),
                  F.aggregate(zipped, first, step, lambda done: done["spans"])).otherwise(
                      F.array().cast(FINDINGS))


def scan_new_blobs(spark: SparkSession, docs: DataFrame, ledger: str,
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger folder has not seen, add it there, and return all
    findings of the current rules: ``blob`` and ``spans``, a row per blob."""
    current = F.array(*[F.lit(rule.key) for rule in rules])
    blobs = (docs.select(F.coalesce("text", F.lit("")).alias("text"))
             .select(F.sha2("text", 256).alias("blob"), "text").dropDuplicates(["blob"]))
    schema = f"blob string, scanned array<string>, spans {FINDINGS}"
    seen = spark.read.schema(schema).option("ignoreMissingFiles", "true")
    known = _ledger_exists(spark, ledger)
    if known:
        done = (seen.parquet(ledger).groupBy("blob")
                .agg(F.flatten(F.collect_list("scanned")).alias("done")))
        blobs = (blobs.join(done, "blob", "left")
                 .withColumn("open", F.array_except(current, F.coalesce(
                     "done", F.array().cast("array<string>")))).where(F.size("open") > 0))
    else:
        blobs = blobs.withColumn("open", current)
    spans = F.concat(*[F.when(F.array_contains("open", rule.key), _matches(rule, order))
                       .otherwise(F.array().cast(FINDINGS)) for order, rule in enumerate(rules)])
    blobs.select("blob", F.col("open").alias("scanned"), spans.alias("spans")) \
        .write.mode("append").parquet(ledger)
    keys = F.create_map(*[F.lit(text) for rule in rules for text in (rule.kind, rule.key)])
    rows = seen.parquet(ledger)
    valid = F.filter("spans", lambda span: F.array_contains(
        F.col("scanned"), F.try_element_at(keys, span["kind"])))
    return (rows.select("blob", valid.alias("spans")).where(F.size("spans") > 0).groupBy("blob")
            .agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))


def _ledger_exists(spark: SparkSession, ledger: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger + "/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def with_findings(spark: SparkSession, docs: DataFrame, ledger: str | None = None,
                  rules: tuple[Rule, ...] = RULES, name: str = "secret_spans") -> DataFrame:
    """All documents with their findings in a new column ``name``, in order of
    position; empty for texts that are clean, empty or null. Without a ``ledger``
    folder a new one is begun. Repeated rows and rows without an id are kept."""
    ledger = ledger or new_run_dir(spark, "secret-scan") + "/ledger"
    blob = free_name(docs, "secret_blob")
    found = scan_new_blobs(spark, docs, ledger, rules).toDF(blob, name)
    named = docs.withColumn(blob, F.sha2(F.coalesce("text", F.lit("")), 256))
    clean = F.array().cast(FINDINGS)
    return named.join(found, blob, "left").select(*docs.columns, F.coalesce(name, clean).alias(name))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secret_spans", lambda span: span["kind"] == kind)).cast("long")


def secret_report(spark: SparkSession, docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """For each document the number of secrets of the three base kinds, a digest
    of their positions, and all findings as ``kind:start:end``."""
    scanned = with_findings(spark, docs.select("doc_id", "text"), ledger).drop("text")
    base = F.filter("secret_spans", lambda span: span["kind"].isin(*BASE_KINDS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    return scanned.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"),
                          _joined(F.col("secret_spans")).alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """The documents with every secret in ``text`` replaced by a mark; other
    columns stay, and ``n_chars`` follows the new text if there is one."""

    def step(done: Column, span: Column) -> Column:
        gap = F.greatest(span["start"] - done["at"], F.lit(0))
        text = F.concat(done["text"], F.col("text").substr(done["at"] + 1, gap),
                        F.when(span["start"] >= done["at"], F.lit(MASK)).otherwise(F.lit("")))
        return F.struct(text.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    spans = free_name(docs, "secret_spans")
    first = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    masked = F.aggregate(spans, first, step, lambda done: F.concat(
        done["text"], F.col("text").substr(done["at"] + 1, F.length("text"))))
    rows = with_findings(spark, docs, ledger, name=spans).withColumn(
        "text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text"))
                               .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return secret_report(spark, read_table(spark, data_dir, "documents"))
