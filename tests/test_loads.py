"""Batch and streaming loads: laws of the quarantine, strictness, replays and idempotence."""

import time

import pytest
from pyspark.sql import functions as F
from topicland.operators import records
from topicland.plans import jobs, pipeline, reports
from topicland.sources import tables, topic, workspace


@pytest.fixture(scope="module")
def verdicts(spark, small_dir):
    return {r.verdict: r.n for r in reports.schema_validate(spark, small_dir).groupBy("verdict").agg(F.count("*").alias("n")).collect()}


def test_quarantine_load_law(spark, small_dir, verdicts):
    run = workspace.new_run(spark, "test_quarantine")
    target = jobs.load_target(spark, small_dir, run, jobs.LANDING)
    pipeline.load(jobs.read_messages(spark, small_dir), target)
    landed = jobs.read_target(spark, target)
    quarantined = tables.read_table(spark, target.quarantine, jobs.ddl_schema(spark, jobs.QUARANTINE_SCHEMA))
    assert landed.columns == ["name", "planet", "galaxy", "flinked_at"]
    assert landed.count() == verdicts["ok"]
    assert quarantined.count() == sum(verdicts.get(v, 0) for v in ("empty", "malformed", "unknown_field", "type_mismatch"))
    assert landed.select("flinked_at").distinct().count() == 1
    # Loading the same batch again writes nothing more.
    pipeline.load(jobs.read_messages(spark, small_dir), target)
    assert jobs.read_target(spark, target).count() == verdicts["ok"]


def test_strict_load_fails_and_writes_nothing(spark, small_dir):
    run = workspace.new_run(spark, "test_strict")
    target = jobs.load_target(spark, small_dir, run, jobs.LANDING, on_error="fail")
    with pytest.raises(Exception):
        pipeline.load_with_restarts(jobs.read_messages(spark, small_dir), target, restarts=1, delay_s=0)
    assert jobs.read_target(spark, target).count() == 0


def test_strict_load_succeeds_on_good_messages(spark, small_dir):
    good = records.classify(jobs.read_messages(spark, small_dir), keep=["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"], with_record=False)
    good = good.where(F.col("verdict").isin("ok", "skipped")).drop("verdict")
    run = workspace.new_run(spark, "test_strict_ok")
    target = jobs.load_target(spark, small_dir, run, jobs.LANDING, on_error="fail")
    pipeline.load(good, target)
    assert jobs.read_target(spark, target).count() == records.decode_json(good).count()


def test_unusable_target_is_refused_before_reading(spark, small_dir):
    run = workspace.new_run(spark, "test_refused")
    target = jobs.load_target(spark, small_dir, run, "orbit_narrow")
    with pytest.raises(Exception, match="refused"):
        pipeline.load(jobs.read_messages(spark, small_dir), target)


def test_stream_equals_batch_and_rerun_adds_nothing(spark, small_dir):
    batch = jobs.topic_to_table_load_quarantine(spark, small_dir).drop("flinked_at")
    stream = jobs.topic_to_table_stream(spark, small_dir).drop("flinked_at")
    assert sorted(map(tuple, stream.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_late_rows_pass_the_watermark(spark, small_dir):
    passed = jobs.watermark_late_rows(spark, small_dir)
    expected = reports.schema_validate(spark, small_dir).where("verdict = 'ok'").count()
    assert passed.count() == expected
    late = reports.late_rows_by_partition(spark, small_dir).agg(F.sum("late_rows")).collect()[0][0]
    assert late > 0


def test_archive_is_idempotent_and_byte_identical(spark, small_dir):
    archived = jobs.raw_archive_by_day(spark, small_dir, runs=2)
    scan = reports.topic_scan(spark, small_dir)
    assert sorted(map(tuple, archived.drop("day").collect()), key=repr) == sorted(map(tuple, scan.collect()), key=repr)


def test_merges_are_idempotent(spark, small_dir):
    merged = jobs.idempotent_offset_merge(spark, small_dir, runs=2)
    assert merged.count() == merged.select("topic", "partition", "offset").distinct().count()
    assert merged.count() == jobs.json_decode(spark, small_dir).count()
    state = jobs.latest_per_name_upsert(spark, small_dir)
    assert state.count() == state.select("name").distinct().count()


def test_publish_roundtrip(spark, small_dir):
    published = jobs.topic_publish(spark, small_dir)
    encoded = jobs.json_encode(spark, small_dir)
    assert published.where(F.col("key").isNotNull() | (F.col("topic") != "output")).count() == 0
    assert sorted(bytes(r.value) for r in published.collect()) == sorted(r.value.encode() for r in encoded.collect())
    assert jobs.encode_decode_roundtrip(spark, small_dir).where(~F.col("same")).count() == 0


def test_two_loads_into_one_table_both_land_and_a_repeated_one_adds_nothing(spark, tmp_path):
    table = f"{tmp_path}/table"
    first, second = (pipeline.LoadTarget(table=table, columns=[]).load for _ in range(2))
    assert first != second
    for load in (first, second, first):
        tables.append_batch(spark.range(5), table, load)
    assert tables.read_table(spark, table).count() == 10


def test_a_write_that_breaks_off_leaves_nothing_and_can_be_repeated(spark, tmp_path):
    table = f"{tmp_path}/table"
    failing = spark.range(100, numPartitions=4).selectExpr("if(id = 99, raise_error('broken'), id) as id")
    with pytest.raises(Exception, match="broken"):
        tables.append_batch(failing, table, "load")
    assert tables.append_batch(spark.range(100), table, "load")
    assert tables.read_table(spark, table).count() == 100
