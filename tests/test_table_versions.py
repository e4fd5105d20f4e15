"""Tables with numbered versions: readers, repeated batches, rewrites and failures between their steps."""

import pytest
from pyspark.sql import functions as F

from topicland.sources import tables


def _ids(spark, table):
    return sorted(r.id for r in tables.read_table(spark, table).collect())


@pytest.fixture
def table(spark, tmp_path):
    path = f"{tmp_path}/table"
    for batch in range(6):
        tables.append_batch(spark.range(3 * batch, 3 * batch + 3), path, "sink", batch)
    return path


def test_compaction_keeps_rows_and_batches_and_leaves_fewer_files(spark, table):
    rows, files = _ids(spark, table), len(tables.read_table(spark, table).inputFiles())
    for _ in range(2):
        tables.compact(spark, table)
        assert _ids(spark, table) == rows
        assert len(tables.read_table(spark, table).inputFiles()) == 1 < files
        assert not tables.append_batch(spark.range(3), table, "sink", 4)
    assert tables.append_batch(spark.range(3), table, "sink", 6)
    assert _ids(spark, table) == sorted([*rows, 0, 1, 2])


def test_a_reader_keeps_the_version_it_opened(spark, table):
    opened = tables.read_table(spark, table)
    tables.rewrite(spark, table, lambda rows: rows.where("id < 2"))
    assert opened.count() == 18 and _ids(spark, table) == [0, 1]


def test_rows_appended_during_a_rewrite_are_kept(spark, table):
    def change(rows):
        tables.append_batch(spark.range(100, 102), table, "other")
        return rows.where("id % 2 = 0")

    tables.rewrite(spark, table, change)
    assert _ids(spark, table) == [*range(0, 18, 2), 100, 101]


def test_of_two_rewrites_at_once_the_second_starts_again(spark, table):
    turns = []

    def change(rows):
        turns.append(1)
        if len(turns) == 1:
            tables.rewrite(spark, table, lambda all_rows: all_rows.where("id > 3"))
        return rows.where("id < 6")

    tables.rewrite(spark, table, change)
    assert len(turns) == 2 and _ids(spark, table) == [4, 5]


@pytest.mark.parametrize("step", ["_write", "_publish"])
def test_a_failure_at_any_step_of_a_rewrite_changes_nothing(spark, table, monkeypatch, step):
    def fail(*_):
        raise OSError("made-up failure for the test")

    with monkeypatch.context() as broken:
        broken.setattr(tables, step, fail)
        with pytest.raises(OSError, match="made-up"):
            tables.compact(spark, table)
        with pytest.raises(OSError, match="made-up"):
            tables.append_batch(spark.range(5), table, "sink", 6)
    assert _ids(spark, table) == [*range(18)]
    assert tables.append_batch(spark.range(18, 19), table, "sink", 6)
    tables.compact(spark, table)
    assert _ids(spark, table) == [*range(19)]


def test_a_number_is_taken_once(spark, table):
    taken = tables.current(spark, table)
    assert not tables._publish(spark, table, taken)
    assert tables.current(spark, table) == taken


def test_a_named_rewrite_is_made_once(spark, table):
    double = lambda rows: rows.union(rows)
    assert tables.rewrite(spark, table, double, "double", 0)
    assert not tables.rewrite(spark, table, double, "double", 0)
    assert len(_ids(spark, table)) == 36


def test_files_of_other_writers_are_read_and_left_alone(spark, table):
    spark.range(50, 52).write.parquet(f"{table}/elsewhere")
    tables.compact(spark, table)
    assert _ids(spark, table) == [*range(18), 50, 51]
    assert spark.read.parquet(f"{table}/elsewhere").count() == 2


def test_columns_added_later_survive_a_compaction(spark, table):
    tables.append_batch(spark.range(18, 19).withColumn("note", F.lit("x")), table, "sink", 6)
    tables.compact(spark, table)
    assert {r.id: r.note for r in tables.read_table(spark, table).collect()} == {**dict.fromkeys(range(18)), 18: "x"}


def test_versions_go_on_after_a_thousand(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_PER_FOLDER", 3)
    for batch in range(7):
        tables.append_batch(spark.range(1), f"{tmp_path}/t", "sink", batch)
    now = tables.current(spark, f"{tmp_path}/t")
    assert now.number == 7 and now.batches == {"sink": [[0, 6]]}
