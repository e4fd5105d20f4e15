"""What a load writes to: several outputs, failures between them, other records and writers."""

import itertools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from messages_util import messages_df
from topicland.operators import targets
from topicland.plans import jobs, pipeline
from topicland.sources import tables, topic

NAME = [targets.TableColumn("name", "STRING", True), targets.TableColumn("flinked_at", "BIGINT", False)]


def _stream(spark, base):
    options = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}
    return topic.read_topic(spark, fmt="parquet", path=f"{base}/in", options=options, streaming=True)


def _topic_in_two_batches(spark, base):
    # Made-up messages; the second file holds copies of three, and one that no schema accepts.
    values = ['{"name":"a%d"}' % i for i in range(6)]
    messages_df(spark, values).coalesce(1).write.parquet(f"{base}/in/first")
    later = messages_df(spark, values[3:] + ['{"name":"z"}', '{"other":1}'], first_offset=3)
    later.coalesce(1).write.parquet(f"{base}/in/second")
    return [f"a{i}" for i in range(6)] + ["z"]


def _fanout(base):
    published = jobs.publish_target(str(base))
    columns = [targets.TableColumn(n, "STRING", True) for n in ("name", "planet", "galaxy")] + NAME[1:]
    landing = pipeline.LoadTarget(
        table=f"{base}/table", columns=columns, quarantine=f"{base}/quarantine", also=[published.output()]
    )
    return landing, published


def test_a_table_is_usable_exactly_when_its_loads_succeed(spark, tmp_path, small_dir):
    verdicts = {r.table_name: r.usable for r in jobs.target_table_check(spark, small_dir).collect()}
    definitions = jobs.read_table(spark, small_dir, "target_columns")
    messages = messages_df(spark, ['{"name":"a"}', '{"other":1}'])
    tried = {name: targets.table_columns(definitions, name) for name in verdicts} | {"stamped": NAME}
    for i, (name, columns) in enumerate(tried.items()):
        target = pipeline.LoadTarget(table=f"{tmp_path}/{i}", columns=columns, quarantine=f"{tmp_path}/q{i}")
        if verdicts.get(name, True):
            pipeline.load(messages, target)
            assert tables.read_table(spark, target.table).count() == 1
        else:
            with pytest.raises(targets.TargetRefused):
                pipeline.load(messages, target)
            assert not tables.exists(spark, target.table)


def test_own_records_enrichment_and_writer(spark, tmp_path):
    # Documents made up for the test.
    origin = StructType([StructField("source", StringType()), StructField("n_chars", LongType())])
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType()), StructField("origin", origin)])
    values = ['{"doc_id":1,"text":"é","origin":{"source":"web"}}', '{"doc_id":2,"text":null}', '{"doc_id":3,"origin":{"x":1}}']
    columns = [("doc_id", "BIGINT"), ("text_bytes", "BIGINT"), ("origin_source", "STRING"), ("origin_n_chars", "BIGINT")]
    target = pipeline.LoadTarget(
        table=f"{tmp_path}/notes",
        columns=[targets.TableColumn(n, t, True) for n, t in columns],
        quarantine=f"{tmp_path}/quarantine",
        keep=schema.names,
        schema=schema,
        defaults={"origin.n_chars": 0},
        enrich=lambda rows: rows.withColumn("text_bytes", F.octet_length("text").cast("bigint")),
        append=lambda rows, load, batch: rows.write.mode("overwrite").json(f"{tmp_path}/json/{load}-{batch}"),
    )
    pipeline.load(messages_df(spark, values), target)
    rows = spark.read.schema("doc_id long, text_bytes long, origin_source string, origin_n_chars long").json(f"{tmp_path}/json/*")
    assert sorted(map(tuple, rows.collect())) == [(1, 2, "web", 0), (2, None, None, None)]
    assert tables.read_table(spark, target.quarantine).collect()[0].verdict == "unknown_field"
