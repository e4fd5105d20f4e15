"""Offset ranges, the progress log and the history of names, compared with plain computations."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from messages_util import messages_df
from topicland.operators import sequence, targets
from topicland.plans import jobs, name_history, pipeline
from topicland.sources import tables, topic

T0 = datetime(2026, 3, 10, 12)


def _runs(offsets):
    runs = set()
    for t, p, o in offsets:
        if (t, p, o - 1) not in offsets:
            last = o
            while (t, p, last + 1) in offsets:
                last += 1
            runs.add((t, p, o, last))
    return runs


def test_ranges_equal_brute_force_however_they_are_split(spark):
    draw = random.Random(5)
    offsets = {(t, p, o) for t in "ab" for p in (0, 1) for o in range(60, 400) if draw.random() < 0.7}
    df = spark.createDataFrame([*offsets, *list(offsets)[:50]], "topic string, partition int, offset bigint").cache()
    written = lambda ranges: spark.createDataFrame(ranges.collect(), pipeline.RANGES_SCHEMA)
    parts = [written(sequence.as_ranges(df.where(F.col("offset") % 3 == k))) for k in range(3)]
    folded = written(sequence.merge_ranges(parts[2].union(parts[0]), bucket=64))  # then earlier ranges with newer ones
    folded = written(sequence.merge_ranges(folded.union(parts[1]), bucket=64))
    for ranges in (folded, sequence.merge_ranges(sequence.as_ranges(df), bucket=64)):
        found = [tuple(r) for r in ranges.collect()]
        assert set(found) == _runs(offsets) and len(found) == len(set(found))
    asked = spark.range(450).select(F.lit("a").alias("topic"), F.lit(1).alias("partition"), F.col("id").alias("offset"))
    outside = {tuple(r) for r in sequence.outside_ranges(asked, folded).collect()}
    assert outside == {("a", 1, o) for o in range(450)} - offsets


def test_a_range_over_many_blocks_holds_its_offsets(spark):
    ranges = spark.createDataFrame([("a", 0, 10, 1 << 40)], pipeline.RANGES_SCHEMA)
    asked = spark.createDataFrame([("a", 0, o) for o in (9, 10, 70_000, 1 << 40, (1 << 40) + 1)], "topic string, partition int, offset bigint")
    assert sorted(r.offset for r in sequence.outside_ranges(asked, ranges).collect()) == [9, (1 << 40) + 1]


def test_messages_and_ranges_meet_without_comparing_every_pair(spark):
    offsets = spark.range(1 << 17).select(F.lit("a").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"))
    even = offsets.where("offset % 2 = 0").select("topic", "partition", F.col("offset").alias("first_offset"), F.col("offset").alias("last_offset"))
    found = sequence.outside_ranges(offsets, even, bucket=1 << 15)
    assert found.agg(F.count("*"), F.sum(F.col("offset") % 2)).first()[:] == (1 << 16, 1 << 16)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    lookup = [line for line in plan.splitlines() if "Join LeftAnti" in line]
    assert lookup and not any("<=" in line or ">=" in line for line in lookup)  # a hash or merge join on offsets


def test_an_idle_partition_keeps_its_row_and_watermark(spark, tmp_path):
    log = pipeline.progress_log(f"{tmp_path}/log")
    schema = "topic string, partition int, offset bigint, timestamp timestamp, verdict string"
    batches = [
        [("t", 0, 1, T0, "ok"), ("t", 1, 1, T0 + timedelta(hours=1), "skipped")],
        [("t", 1, 2, T0, "malformed")],
        [],
    ]
    for batch, rows in enumerate(batches):
        for _ in range(2):  # a repeated batch is logged once
            log.append(log.rows(spark.createDataFrame(rows, schema)), "load", batch)
    slack = timedelta(seconds=20)
    found = {(r.batch, r.partition): tuple(r)[3:] for r in tables.read_table(spark, f"{tmp_path}/log").collect()}
    assert found == {
        **{(b, 0): (None, None, 0, 0, 0, T0 - slack) for b in (1, 2)},
        (0, 0): (1, 1, 1, 0, 0, T0 - slack),
        (0, 1): (1, 1, 0, 0, 1, T0 + timedelta(hours=1) - slack),
        (1, 1): (2, 2, 0, 1, 0, T0 + timedelta(hours=1) - slack),
        (2, 1): (None, None, 0, 0, 0, T0 + timedelta(hours=1) - slack),
    }


def _history(rows):
    expected, names = set(), {r[4] for r in rows}
    for name in names:
        own = sorted((r for r in set(rows) if r[4] == name), key=lambda r: (r[3], r[1], r[2], r[0]))
        runs = []
        for r in own:
            if not runs or runs[-1][0] != r[5:]:
                runs.append([r[5:], r[3], 0])
            runs[-1][2] += 1
        ends = [start for _, start, _ in runs[1:]] + [None]
        expected |= {(name, k + 1, *what, start, end, n) for k, ((what, start, n), end) in enumerate(zip(runs, ends))}
    return expected


def test_name_history_equals_brute_force_in_any_split(spark, tmp_path):
    draw = random.Random(3)
    rows = [
        ("t", o % 3, o, T0 + timedelta(minutes=draw.randrange(90)), draw.choice("hhhhhab"), draw.choice(["x", "y", None]), draw.choice([None, "g"]))
        for o in range(300)
    ]
    rows += rows[:20]
    df = spark.createDataFrame(rows, name_history.MESSAGES_SCHEMA).repartition(5).cache()
    splits = {"whole": [df], "parts": [df.where("offset % 2 = 1"), df.where("offset % 3 > 0"), df, df]}
    for split, parts in splits.items():
        for batch, part in enumerate(parts):
            name_history.merge(part, f"{tmp_path}/{split}", "merge", batch)
        found = [tuple(r) for r in tables.read_table(spark, f"{tmp_path}/{split}").collect()]
        assert set(found) == _history(rows) and len(found) == len(set(found))


def test_very_frequent_names_have_the_same_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(name_history, "MANY", 30)
    draw = random.Random(4)
    rows = [("t", o % 2, o, T0 + timedelta(minutes=draw.randrange(50)), draw.choice("hhhhab"), draw.choice(["x", None]), None) for o in range(90)]
    df = spark.createDataFrame(rows, name_history.MESSAGES_SCHEMA)
    for batch, part in enumerate((df.where("offset % 2 = 0"), df)):
        name_history.merge(part, f"{tmp_path}/h", "merge", batch)
    found = [tuple(r) for r in tables.read_table(spark, f"{tmp_path}/h").collect()]
    assert set(found) == _history(rows) and len(found) == len(set(found))


def test_an_interrupted_merge_is_completed_by_its_repetition(spark, tmp_path, monkeypatch):
    rows = [("t", 0, o, T0 + timedelta(minutes=o), "n", str(o // 2), None) for o in range(6)]
    df = spark.createDataFrame(rows, name_history.MESSAGES_SCHEMA)
    with monkeypatch.context() as broken:
        broken.setattr(tables, "rewrite", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            name_history.merge(df, f"{tmp_path}/h", "merge", 0)
    name_history.merge(df, f"{tmp_path}/h", "merge", 0)
    assert {tuple(r) for r in tables.read_table(spark, f"{tmp_path}/h").collect()} == _history(rows)


def test_a_replay_that_broke_off_is_finished_and_the_quarantine_shrinks(spark, tmp_path, monkeypatch):
    target = pipeline.LoadTarget(
        table=f"{tmp_path}/table", columns=[targets.TableColumn("name", "STRING", True)], quarantine=f"{tmp_path}/quarantine"
    )
    pipeline.load(messages_df(spark, ['{"name":"a"}', "bad", "worse", "{"]), target)
    repaired = spark.createDataFrame([(1, T0, '{"name":"b"}'), (2, T0, '{"name":"c"}'), (0, T0, '{"name":"no"}')], "offset long, repaired_at timestamp, value string")
    place = messages_df(spark, [""]).select("topic", "partition")
    repaired = repaired.crossJoin(place).withColumn("value", F.col("value").cast("binary"))
    for step in ("rewrite", "read_batch"):
        with monkeypatch.context() as broken:
            broken.setattr(tables, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                pipeline.replay_quarantine(repaired.where("offset < 2"), target)
    for _ in range(2):
        pipeline.replay_quarantine(repaired, target)
    assert sorted(r.name for r in jobs.read_target(spark, target).collect()) == ["a", "b", "c"]
    assert [r.offset for r in tables.read_table(spark, target.quarantine).collect()] == [3]
    assert sorted(r.offset for r in pipeline.replayed(spark, target).collect()) == [1, 2]
