"""Event-time window counts under a watermark, and hourly volume anomalies."""

import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from topicland.plans import jobs, reports
from topicland.schemas import MESSAGE
from topicland.sources import tables, topic

T0 = datetime(2026, 3, 10, 12, 0, tzinfo=timezone.utc)


def _row(offset, seconds, planet):
    value = ('{"name":"n%d","planet":"%s"}' % (offset, planet)).encode()
    return (None, value, "orbit-feed", 0, offset, T0 + timedelta(seconds=seconds), 0)


def test_late_rows_are_dropped_and_closed_windows_are_written(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("windows"))
    first = [_row(0, 5, "a"), _row(1, 30, "a"), _row(2, 65, "b"), _row(3, 200, "a")]
    # Offset 3 is delivered again, offset 6 is on time; the second batch closes the first minutes.
    second = [_row(3, 200, "a"), _row(6, 230, "b")]
    # Offset 4 belongs to the first minute, which closed before it arrived: it is dropped.
    third = [_row(4, 10, "a"), _row(7, 400, "c")]
    for name, rows in (("f1", first), ("f2", second), ("f3", third)):
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{base}/src/{name}")
        time.sleep(1.1)  # the file stream takes files in modification order
    source = topic.read_topic(spark, fmt="parquet", path=f"{base}/src/f*", options={"maxFilesPerTrigger": "1"}, streaming=True)
    query = jobs.start_windowed_counts(source, f"{base}/counts", f"{base}/checkpoint", state_partitions=2)
    query.awaitTermination()
    got = tables.read_table(spark, f"{base}/counts", jobs.ddl_schema(spark, jobs.WINDOW_COUNTS_SCHEMA))
    rows = sorted((r.window_start, r.planet, r.messages) for r in got.collect())
    def minute(m):
        return (T0 + timedelta(minutes=m)).replace(tzinfo=None)

    assert rows == [(minute(0), "a", 2), (minute(1), "b", 1), (minute(3), "a", 1), (minute(3), "b", 1)]


def test_a_spike_hour_is_flagged(spark):
    rows = []
    offset = 0
    for hour in range(48):
        n = 40 if hour == 30 else 4 + hour % 2
        for i in range(n):
            rows.append(("orbit-feed", 0, offset, T0 + timedelta(hours=hour, minutes=i % 60)))
            offset += 1
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    flagged = reports.hourly_anomalies(df).where(F.col("anomaly")).collect()
    assert [r.hour for r in flagged] == [(T0 + timedelta(hours=30)).replace(tzinfo=None)]


def test_ordinary_hours_are_normal_beside_a_burst_of_nearly_all_messages(spark):
    hours = [hour for hour in range(12) for _ in range(8000 if hour == 6 else 3 + hour % 2)]
    rows = [("orbit-feed", 0, offset, T0 + timedelta(hours=hour)) for offset, hour in enumerate(hours)]
    rows.append(("orbit-feed", 0, len(rows), T0 - timedelta(days=30)))  # very late: no month of empty hours
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
    found = reports.hourly_anomalies(df).collect()
    assert len(found) == 13 and [r.hour for r in found if r.anomaly] == [(T0 + timedelta(hours=6)).replace(tzinfo=None)]


def test_messages_with_wrong_dates_change_no_other_hour(spark):
    def hours(*extra):
        rows = [("orbit-feed", 0, o, T0 + timedelta(hours=o // 5)) for o in range(240)]
        rows += [("orbit-feed", 0, 1000 + k, at) for k, at in enumerate(extra)]
        df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp")
        return {r.hour: r.anomaly for r in reports.hourly_anomalies(df).collect()}

    wrong = [datetime(1970, 1, 1, tzinfo=timezone.utc), T0 + timedelta(days=36500)]
    ordinary, found = hours(), hours(*wrong)
    assert len(found) == len(ordinary) + 2 and ordinary.items() <= found.items() and not any(ordinary.values())
