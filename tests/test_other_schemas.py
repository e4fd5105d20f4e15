"""The operators work for any declared record, not only the example one."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from messages_util import messages_df
from topicland.operators import records

from pyspark.sql.types import LongType, StringType, StructField

ORIGIN = StructType([StructField("source", StringType()), StructField("n_chars", LongType())])
DOCUMENT = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
        StructField("meta", StructType([StructField("lang", StringType()), StructField("origin", ORIGIN)])),
    ]
)


def test_documents_round_trip_through_json(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    source = docs.select(
        "doc_id", "text", F.struct("lang", F.struct("source", "n_chars").alias("origin")).alias("meta")
    )
    as_messages = source.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(F.struct("*")).cast("binary").alias("value"),
        F.lit("docs").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("doc_id").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    decoded = records.decode_json(as_messages, schema=DOCUMENT, defaults={}, keep=["offset"]).drop("offset")
    assert decoded.count() == source.count()
    assert decoded.exceptAll(source).count() == 0 and source.exceptAll(decoded).count() == 0


def test_nested_rules_apply_at_every_level(spark):
    # Documents made up for the test.
    values = [
        '{"doc_id":1,"text":"a","meta":{"lang":"en","origin":{"source":"web","n_chars":"12"}}}',
        '{"doc_id":2,"meta":{"origin":{"source":"web","extra":1}}}',
        '{"doc_id":3,"meta":{"lang":"en","Origin":{}}}',
        '{"doc_id":4,"text":{"t":1}}',
        '{"doc_id":"5.5"}',
        '{"doc_id":6.9,"meta":{"origin":null}}',
    ]
    rows = records.classify(messages_df(spark, values), schema=DOCUMENT, defaults={}).orderBy("offset").collect()
    assert [r.verdict for r in rows] == ["ok", "unknown_field", "unknown_field", "type_mismatch", "type_mismatch", "ok"]
    assert rows[0].meta.origin.n_chars == 12 and rows[5].doc_id == 6 and rows[5].meta.origin is None
