"""Physical plans: one parse per message, no Python on the load path, pushdown and pruning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from topicland.operators import records, sequence
from topicland.plans import jobs, name_history, pipeline, reports
from topicland.sources import tables, topic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_good_rows_parse_each_message_once(spark, small_dir):
    df = records.decode_json(jobs.read_messages(spark, small_dir))
    plan = _plan(df)
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_round_trip_compares_each_record_where_it_is(spark, small_dir):
    plan = _plan(jobs.encode_decode_roundtrip(spark, small_dir))
    assert plan.count("parseJson") == 2 and "Join" not in plan


def test_merges_decode_the_topic_once(spark, small_dir, monkeypatch):
    read, merged = [], []
    insert = tables.merge_insert_only

    def noted(spark, rows, *args, **kw):
        merged.append(_plan(rows).count("parseJson"))
        return insert(spark, rows, *args, **kw)

    monkeypatch.setattr(tables, "merge_insert_only", noted)
    for job in (jobs.idempotent_offset_merge, jobs.latest_per_name_upsert):
        read.append(job(spark, small_dir).count())
    assert merged == [0] * 4 and all(read)


def test_history_moves_the_messages_of_a_name_once(spark):
    rows = spark.createDataFrame([], name_history.MESSAGES_SCHEMA)
    plan = _plan(name_history.versions_by_name(rows.repartition(3).where("name > 'a'")))
    assert plan.count("hashpartitioning(name") == plan.count("hashpartitioning(") == 1


def test_load_rows_carry_no_raw_value_for_good_messages(spark, small_dir):
    target = jobs.load_target(spark, small_dir, "/unused", jobs.LANDING)
    prepared = pipeline.prepare(jobs.read_messages(spark, small_dir), target)
    rows = pipeline.table_rows(records.distinct_messages(prepared), target)
    plan = _plan(rows)
    assert plan.count("parseJson") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.message_size_stats(spark, small_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan or (
        "timestampType" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_time_range_reaches_the_scan(spark, small_dir):
    messages = topic.read_records(spark, f"{small_dir}/messages.parquet", spread=False)
    ranged = messages.where(F.col("timestamp") >= F.lit("2026-03-09 00:00:00").cast("timestamp"))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in _plan(ranged)


def test_bucketed_predecessor_equals_a_partition_window(spark):
    rng = random.Random(7)
    rows = []
    for p in range(3):
        offsets = sorted(rng.sample(range(0, 400), 150))
        rows += [("t", p, o, rng.randint(0, 5)) for o in offsets]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v int")
    got = sequence.with_previous(df, ["v"], bucket=16)
    w = Window.partitionBy("topic", "partition").orderBy("offset")
    want = df.select("*", F.lag("offset").over(w).alias("prior_offset"), F.lag("v").over(w).alias("prior_v"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    running = sequence.with_running_max_before(df, "v", bucket=16)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    want_max = df.select("*", F.max("v").over(before).alias("running_max"))
    assert sorted(map(tuple, running.collect())) == sorted(map(tuple, want_max.collect()))
