"""Secret scans over every version of every text, each content scanned once for each rule set.

Texts are addressed by their SHA-256 digest. A ledger table keeps what was found in each digest
under each version of the rules. A scan takes the texts whose digest the ledger lacks under the
current rules, scans one copy of each, appends the findings to the ledger, and joins the ledger
back to all documents. Unchanged or copied texts cost a digest, not a scan.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicland.llm import hashing
from topicland.llm.storage import staged

# Kinds of secrets in the order in which spans at one place are listed: pattern, the group that
# is measured, and its least length.
RULES = {
    "assign": (
        r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "private_key": (r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, 0),
    "signed_token": (r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0),
}
BASE = ("assign", "access", "hex")
FINDINGS = "array<struct<kind: string, start: int, end: int>>"


def rules_version(rules: dict = RULES) -> str:
    """Changes whenever a rule does, so that changed rules scan everything anew."""
    return hashlib.sha256(repr(sorted(rules.items())).encode()).hexdigest()[:16]


def find(text: str, rules: dict = RULES) -> list[dict]:
    """Spans in ``text`` by start, then in the rules' order; code points, end exclusive.

    A kind's matches don't overlap; one whose measured group is too short is dropped, and the
    search goes on behind it.
    """
    spans = []
    for order, (kind, (pattern, group, least)) in enumerate(rules.items()):
        for found in re.finditer(pattern, text):
            if len(found[group]) >= least:
                spans.append((found.start(), order, found.end(), kind))
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(spans)]


def _scan(rules: dict):
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches):
        done = set()
        for batch in batches:
            for part, texts in hashing.parts(batch, "text"):
                found = {}
                for blob, text in zip(part.column("blob").to_pylist(), texts):
                    if blob not in done:  # equal rows come to the same task
                        done.add(blob)
                        found[blob] = find(text.as_py(), rules)
                yield pa.record_batch([pa.array(found.keys(), pa.binary()), pa.array(found.values(), kind)], ["blob", "findings"])

    return scan


def scan(documents: DataFrame, ledger: str, rules: dict = RULES) -> DataFrame:
    """``doc_id`` and ``findings`` of every row of ``documents``; new findings go to ``ledger``.

    ``ledger`` is a folder in shared storage, made by the first scan. A null text counts as
    empty. Rows may repeat, and one id may have several versions: each row gets the findings of
    its own text. Rows that are equal are scanned once.
    """
    spark, version = documents.sparkSession, rules_version(rules)
    text = F.coalesce("text", F.lit(""))
    blobs = staged(documents.select("doc_id", F.unhex(F.sha2(text.cast("binary"), 256)).alias("blob")), "secret_scan")
    seen = spark.read.schema(f"blob binary, findings {FINDINGS}, rules string")
    # One row stands for all that hold the same text.
    unseen = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    if _exists(spark, ledger):
        unseen = unseen.join(seen.parquet(ledger).where(F.col("rules") == version), "blob", "left_anti")
    texts = documents.select(F.col("doc_id").alias("id"), text.alias("text"))
    new = texts.join(unseen.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc_id"))).where(
        F.unhex(F.sha2(F.col("text").cast("binary"), 256)) == F.col("blob")
    )
    found = new.select("blob", "text").mapInArrow(_scan(rules), f"blob binary, findings {FINDINGS}")
    found.withColumn("rules", F.lit(version)).write.mode("append").parquet(ledger)
    # An interrupted scan, or equal rows that a skewed join dealt to several tasks, may have logged a text twice.
    findings = (
        seen.parquet(ledger)
        .where((F.col("rules") == version) & (F.size("findings") > 0))
        .groupBy("blob")
        .agg(F.first("findings").alias("findings"))
    )
    none = F.expr(f"cast(array() as {FINDINGS})")
    return blobs.join(findings, "blob", "left").select("doc_id", F.coalesce("findings", none).alias("findings"))


def _exists(spark, path: str) -> bool:
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def spans_text(findings, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of the findings (of some ``kinds`` only), comma-joined."""
    if kinds:
        findings = F.filter(findings, lambda s: s["kind"].isin(*kinds))
    parts = F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")
