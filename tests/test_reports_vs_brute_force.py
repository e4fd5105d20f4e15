"""Content reports compared with a brute-force Python computation over the odd tables."""

import collections
import datetime
import re
import unicodedata

import duckdb
import pytest

import brute_force_rules as R
from topicland.plans import jobs, reports

REJECTED = ("empty", "malformed", "unknown_field", "type_mismatch")


@pytest.fixture(scope="module")
def messages(odd_dir):
    rows = duckdb.sql(
        f"""SELECT DISTINCT key, value, topic, "partition", "offset", timestamp FROM '{odd_dir}/messages.parquet'"""
    ).fetchall()
    out = []
    for key, value, topic, partition, offset, ts in rows:
        value = bytes(value) if value is not None else None
        ts = ts.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        verdict = R.verdict(value)
        out.append(
            dict(
                key=bytes(key) if key is not None else None,
                value=value,
                topic=topic,
                partition=partition,
                offset=offset,
                ts=ts,
                verdict=verdict,
                rec=R.decode(value) if verdict == "ok" else None,
                pairs=R.parse_object(value) if value else None,
            )
        )
    return out


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple((k, tuple(x) if isinstance(x, list) else x) for k, x in v.asDict().items())
    return v


def _same(df, expected):
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    assert got == sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)


def test_schema_validate(spark, odd_dir, messages):
    _same(reports.schema_validate(spark, odd_dir), [(m["topic"], m["partition"], m["offset"], m["verdict"]) for m in messages])


def test_json_decode(spark, odd_dir, messages):
    expected = []
    for m in messages:
        if m["verdict"] != "ok":
            continue
        r = m["rec"]
        block = None
        if r["ase_internal"] is not None:
            block = tuple((k, tuple(v) if isinstance(v, list) else v) for k, v in r["ase_internal"].items())
        expected.append((m["topic"], m["partition"], m["offset"], r["name"], r["planet"], r["galaxy"], block))
    _same(jobs.json_decode(spark, odd_dir), expected)


def test_verdict_counts_and_hourly_volume(spark, odd_dir, messages):
    counts = collections.Counter((m["topic"], m["partition"], m["verdict"]) for m in messages)
    _same(reports.verdict_counts_by_partition(spark, odd_dir), [(*k, n) for k, n in counts.items()])
    hours = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for m in messages:
        h = hours[m["ts"].replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += m["verdict"] == "ok"
        h[2] += m["verdict"] in REJECTED
        h[3] += m["verdict"] == "skipped"
        h[4] += len(m["value"]) if m["value"] else 0
    _same(reports.hourly_message_volume(spark, odd_dir), [(k, *v) for k, v in hours.items()])


def test_dead_letters(spark, odd_dir, messages):
    expected = [
        (m["topic"], m["partition"], m["offset"], m["ts"], m["key"],
         m["value"].decode("utf-8", "replace") if m["value"] is not None else None, m["verdict"])
        for m in messages if m["verdict"] in REJECTED
    ]
    _same(reports.dead_letter_messages(spark, odd_dir), expected)


def test_schema_mix_errors_and_invalid_share(spark, odd_dir, messages):
    ok = [m for m in messages if m["verdict"] == "ok"]
    mix, bad = collections.Counter(), collections.Counter()
    occ, held = collections.Counter(), collections.Counter()
    days, days_bad = collections.Counter(), collections.Counter()
    for m in ok:
        a = m["rec"]["ase_internal"]
        if a is None:
            continue
        k = (a["schemaName"], a["schemaVersion"])
        mix[k] += 1
        bad[k] += not a["valid"]
        days[m["ts"].date()] += 1
        days_bad[m["ts"].date()] += not a["valid"]
        errors = [e for e in (a["errors"] or []) if e is not None]
        occ.update(errors)
        held.update(set(errors))
    _same(reports.schema_version_mix(spark, odd_dir), [(*k, n, bad[k]) for k, n in mix.items()])
    _same(reports.error_code_counts(spark, odd_dir), [(e, n, held[e]) for e, n in occ.items()])
    _same(reports.invalid_share_by_day(spark, odd_dir), [(d, n, days_bad[d], days_bad[d] / n) for d, n in days.items()])


def test_unknown_keys_and_presence(spark, odd_dir, messages):
    found = collections.defaultdict(list)
    presence = collections.defaultdict(lambda: [0, 0, 0])
    for m in messages:
        if m["pairs"] is None:
            continue
        top = R._last(m["pairs"])
        for k in top:
            if k not in R.TOP:
                found[("top", k)].append(m["ts"])
        block = top.get("ase_internal")
        if isinstance(block, R._Pairs):
            for k in R._last(block):
                if k not in R.META:
                    found[("ase_internal", k)].append(m["ts"])
        if m["verdict"] != "ok":
            continue
        for f in R.TOP:
            presence[f][0 if f not in top else 1 if top[f] is None else 2] += 1
        if isinstance(block, R._Pairs):
            inner = R._last(block)
            for f in R.META:
                presence["ase_internal." + f][0 if f not in inner else 1 if inner[f] is None else 2] += 1
    _same(reports.unknown_key_inventory(spark, odd_dir), [(*k, len(v), min(v), max(v)) for k, v in found.items()])
    _same(reports.field_presence_profile(spark, odd_dir), [(f, *v) for f, v in presence.items()])


def test_event_time_skew(spark, odd_dir, messages):
    pattern = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})")
    days = collections.defaultdict(lambda: [0, 0, 0, None])
    for m in messages:
        if m["verdict"] != "ok":
            continue
        d = days[m["ts"].date()]
        d[0] += 1
        block = m["rec"]["ase_internal"]
        text = block["timestamp"] if block else None
        record_time = None
        if text is not None and pattern.fullmatch(text):
            try:
                record_time = datetime.datetime.fromisoformat(text.replace("Z", "+00:00"))
                record_time = record_time.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            except ValueError:
                record_time = None
        if record_time is None:
            d[2] += 1
            continue
        d[1] += 1
        skew = abs(m["ts"] - record_time)
        seconds = (skew.days * 86_400 * 10**6 + skew.seconds * 10**6 + skew.microseconds) // 10**6
        d[3] = seconds if d[3] is None else max(d[3], seconds)
    _same(reports.event_time_skew(spark, odd_dir), [(k, *v) for k, v in days.items()])


def test_rollup_and_name_reports(spark, odd_dir, messages):
    def unify(s):
        return None if s is None else unicodedata.normalize("NFC", s).replace("\t", " ").strip().lower()

    ok = [m for m in messages if m["verdict"] == "ok"]
    rolled = collections.Counter()
    for m in ok:
        g, p = unify(m["rec"]["galaxy"]), unify(m["rec"]["planet"])
        rolled[(2, g, p)] += 1
        rolled[(1, g, None)] += 1
        rolled[(0, None, None)] += 1
    _same(reports.planet_galaxy_rollup(spark, odd_dir), [(*k, n) for k, n in rolled.items()])
    landed = duckdb.sql(f"SELECT name FROM '{odd_dir}/landed_rows.parquet'").fetchall()
    in_landed = collections.Counter(r[0] for r in landed if r[0] is not None)
    in_topic = collections.Counter(m["rec"]["name"] for m in ok if m["rec"]["name"] is not None)
    _same(
        reports.landed_vs_topic_names(spark, odd_dir),
        [(n, n in in_landed, n in in_topic, in_landed.get(n, 0), in_topic.get(n, 0)) for n in set(in_landed) | set(in_topic)],
    )
    spellings, occurrences = collections.defaultdict(set), collections.Counter()
    for n, c in (in_landed + in_topic).items():
        u = unicodedata.normalize("NFC", n).strip().lower()
        spellings[u].add(n)
        occurrences[u] += c
    _same(
        reports.name_spelling_collisions(spark, odd_dir),
        [(u, len(s), occurrences[u]) for u, s in spellings.items() if len(s) > 1],
    )


def test_approximate_distinct_names_within_bounds(spark, odd_dir, messages):
    exact = collections.defaultdict(set)
    for m in messages:
        if m["verdict"] == "ok" and m["rec"]["name"] is not None:
            exact[m["ts"].date()].add(m["rec"]["name"])
    got = {r.day: r.names for r in reports.approx_distinct_names_per_day(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for day, names in exact.items():
        n = len(names)
        assert abs(got[day] - n) <= (2 if n < 100 else 0.05 * n), day


def test_size_percentiles_are_ranked_sizes(spark, odd_dir, messages):
    sizes = collections.defaultdict(list)
    for m in messages:
        if m["value"] is not None:
            sizes[(m["topic"], m["partition"])].append(len(m["value"]))
    for r in reports.approx_value_size_percentiles(spark, odd_dir).collect():
        values = sorted(sizes[(r.topic, r.partition)])
        n = len(values)
        assert r.p50 <= r.p95 <= r.p99
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_rejected_by_key(spark, odd_dir, messages):
    per_key = collections.defaultdict(lambda: [0, 0, 0, 0])
    for m in messages:
        k = per_key[m["key"]]
        k[0] += 1
        k[1] += m["verdict"] == "ok"
        k[2] += m["verdict"] in REJECTED
        k[3] += m["verdict"] == "skipped"
    _same(reports.rejected_by_key(spark, odd_dir), [(key, *v, v[2] / v[0]) for key, v in per_key.items()])
