"""Helpers that build small message tables for tests."""

from datetime import datetime, timedelta, timezone

from topicland.schemas import MESSAGE

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def message_rows(values, partition=0, first_offset=0, key=None, seconds=1):
    """Rows of the message table for the given values, one second apart, rising offsets."""
    rows = []
    for i, v in enumerate(values):
        value = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((key, value, "orbit-feed", partition, first_offset + i, START + timedelta(seconds=seconds * i), 0))
    return rows


def messages_df(spark, values, **kw):
    return spark.createDataFrame(message_rows(values, **kw), MESSAGE)
