"""Load jobs compared with a brute-force Python computation over the small tables."""

import datetime
import json

import duckdb
import pytest

import brute_force_rules as R
from topicland.plans import jobs


@pytest.fixture(scope="module")
def good(small_dir):
    rows = duckdb.sql(
        f"""SELECT DISTINCT value, topic, "partition", "offset", timestamp FROM '{small_dir}/messages.parquet'"""
    ).fetchall()
    out = []
    for value, topic, partition, offset, ts in rows:
        value = bytes(value) if value is not None else None
        if R.verdict(value) == "ok":
            ts = ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            out.append(dict(topic=topic, partition=partition, offset=offset, ts=ts, **R.decode(value)))
    return out


@pytest.fixture(scope="module")
def offsets(small_dir):
    return duckdb.sql(f"""SELECT DISTINCT topic, "partition", "offset" FROM '{small_dir}/messages.parquet'""").fetchall()


def _sorted(rows):
    return sorted(rows, key=repr)


def test_backfill_keeps_the_time_range(spark, small_dir, good):
    lo, hi = datetime.datetime(2026, 3, 9), datetime.datetime(2026, 3, 16)
    expected = [(m["topic"], m["partition"], m["offset"], m["name"], m["planet"], m["galaxy"]) for m in good if lo <= m["ts"] < hi]
    got = jobs.backfill_time_range(spark, small_dir, "2026-03-09T00:00:00Z", "2026-03-16T00:00:00Z").collect()
    assert _sorted(map(tuple, got)) == _sorted(expected)


def test_resume_starts_after_the_latest_valid_commit(spark, small_dir, good, offsets):
    commits = duckdb.sql(
        f"""SELECT topic, "partition", committed_offset, committed_at FROM '{small_dir}/committed_offsets.parquet'
            WHERE group_id = 'warehouse-loader'"""
    ).fetchall()
    latest = {}
    for topic, partition, offset, at in commits:
        key = (topic, partition)
        if key not in latest or (at, offset) > latest[key][1:]:
            latest[key] = (offset, at, offset)
    bounds = {}
    for topic, partition, offset in offsets:
        lo, hi = bounds.get((topic, partition), (offset, offset))
        bounds[(topic, partition)] = (min(lo, offset), max(hi, offset))
    start = {}
    for key, (lo, hi) in bounds.items():
        c = latest.get(key, (None,))[0]
        start[key] = c if c is not None and c != -1 and lo <= c <= hi + 1 else lo
    expected = [
        (m["topic"], m["partition"], m["offset"], m["name"], m["planet"], m["galaxy"])
        for m in good
        if m["offset"] >= start[(m["topic"], m["partition"])]
    ]
    got = jobs.resume_from_committed_offsets(spark, small_dir).collect()
    assert _sorted(map(tuple, got)) == _sorted(expected)


def test_wide_and_slim_loads(spark, small_dir, good):
    wide = jobs.wide_table_load(spark, small_dir)
    assert wide.columns[4:] == [
        "ase_internal_valid", "ase_internal_errors", "ase_internal_schemaName", "ase_internal_schemaVersion", "ase_internal_timestamp"
    ]
    expected = []
    for m in good:
        block = m["ase_internal"] or {}
        expected.append(
            (m["name"], m["planet"], m["galaxy"], block.get("valid"), tuple(block["errors"]) if block.get("errors") is not None else None,
             block.get("schemaName"), block.get("schemaVersion"), block.get("timestamp"))
        )
    got = [
        (r.name, r.planet, r.galaxy, r.ase_internal_valid, tuple(r.ase_internal_errors) if r.ase_internal_errors is not None else None,
         r.ase_internal_schemaName, r.ase_internal_schemaVersion, r.ase_internal_timestamp)
        for r in wide.collect()
    ]
    assert _sorted(got) == _sorted(expected)
    slim = jobs.slim_table_load(spark, small_dir)
    assert slim.columns == ["flinked_at", "name", "note"]
    assert _sorted((r.name,) for r in slim.collect() if r.note is None) == _sorted((m["name"],) for m in good)


def test_latest_per_name(spark, small_dir, good):
    best, versions = {}, {}
    for m in good:
        if m["name"] is None:
            continue
        versions[m["name"]] = versions.get(m["name"], 0) + 1
        rank = (m["ts"], m["partition"], m["offset"])
        if m["name"] not in best or rank > best[m["name"]][0]:
            best[m["name"]] = (rank, m)
    expected = [
        (n, m["planet"], m["galaxy"], m["ts"], m["partition"], m["offset"], versions[n]) for n, (_, m) in best.items()
    ]
    got = jobs.latest_per_name_upsert(spark, small_dir).collect()
    assert _sorted(map(tuple, got)) == _sorted(expected)


def test_republished_messages_carry_the_projection(spark, small_dir, good):
    out = jobs.topic_republish(spark, small_dir).collect()
    assert len(out) == len(good) and all(r.key is None and r.topic == "output" for r in out)
    decoded = [json.loads(bytes(r.value)) for r in out]
    assert all(list(d) == ["name", "planet", "galaxy", "flinked_at", "ase_internal"] and d["ase_internal"] is None for d in decoded)
    assert _sorted((d["name"], d["planet"], d["galaxy"]) for d in decoded) == _sorted(
        (m["name"], m["planet"], m["galaxy"]) for m in good
    )


def test_latest_per_name_is_the_same_in_any_split(spark, small_dir, tmp_path_factory):
    from pyspark.sql import functions as F

    from topicland.operators import records

    decoded = records.decode_json(jobs.read_messages(spark, small_dir), keep=["topic", "partition", "offset", "timestamp"])
    rows = decoded.where(F.col("name").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "name", "planet", "galaxy"
    )
    base = str(tmp_path_factory.mktemp("state"))
    odd, even = rows.where(F.col("offset") % 2 == 1), rows.where(F.col("offset") % 2 == 0)
    for i, part in enumerate([odd, even, rows]):
        jobs.merge_latest_per_name(spark, part, f"{base}/history", f"{base}/state", i)
    split = jobs.tables.read_batch(spark, f"{base}/state", "version", 2, jobs.ddl_schema(spark, jobs.STATE_SCHEMA))
    whole = jobs.latest_per_name_upsert(spark, small_dir, merges=1)
    assert sorted(map(tuple, split.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_repaired_messages_leave_the_quarantine_once(spark, small_dir):
    bad = {
        r[1:]
        for r in duckdb.sql(f"""SELECT value, topic, "partition", "offset" FROM '{small_dir}/messages.parquet'""").fetchall()
        if R.verdict(r[0]) not in ("ok", "skipped")
    }
    repairs = duckdb.sql(
        f"""SELECT topic, "partition", "offset", repaired_at, value FROM '{small_dir}/repaired_messages.parquet'"""
    ).fetchall()
    first = {}
    for *place, at, value in sorted((r for r in repairs if R.verdict(r[4]) == "ok"), key=lambda r: r[3:]):
        if tuple(place) in bad:
            first.setdefault(tuple(place), R.decode(value))
    expected = [(*place, m["name"], m["planet"], m["galaxy"]) for place, m in first.items()]
    got = jobs.quarantine_replay(spark, small_dir).drop("flinked_at").collect()
    assert expected and _sorted(map(tuple, got)) == _sorted(expected)
