"""Reading a topic: from a Kafka-compatible broker, or from a table holding its records.

A topic is read from the earliest offset. Connection options (``kafka.*``, including the
SASL/SSL settings of an authenticated cluster) are passed through untouched and never
logged. A table of already fetched records (Parquet with the Kafka source's columns) can
stand in for the broker, batch or streaming; it may hold the same record twice when a
consumer re-fetched it, and :func:`distinct_records` removes those copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicland.schemas import MESSAGE
from topicland.sources import tables

# Client settings of an IAM-authenticated, encrypted cluster (SASL over TLS).
AUTHENTICATED_OPTIONS = {
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "AWS_MSK_IAM",
    "kafka.sasl.jaas.config": "software.amazon.msk.auth.iam.IAMLoginModule required;",
    "kafka.sasl.client.callback.handler.class": "software.amazon.msk.auth.iam.IAMClientCallbackHandler",
}

MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    authenticated: bool = False,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options of a Kafka source that reads ``topic`` from the earliest offset.

    ``authenticated`` adds the SASL/SSL settings; ``extra`` (credentials, trust stores, ...)
    comes from the caller and overrides anything else.
    """
    source = {"subscribe": topic, "startingOffsets": "earliest", "failOnDataLoss": "true"}
    return {**sink_options(bootstrap_servers, authenticated), **source, **(extra or {})}


def sink_options(
    bootstrap_servers: str, authenticated: bool = False, extra: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Options for publishing to a broker; the messages themselves name their topic."""
    login = AUTHENTICATED_OPTIONS if authenticated else {}
    return {"kafka.bootstrap.servers": bootstrap_servers, **login, **(extra or {})}


def read_topic(
    spark: SparkSession,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read a topic with the source's own columns, batch or streaming, from the earliest offset.

    ``fmt="kafka"`` reads a broker; any file format reads a table of fetched records at
    ``path`` (``options`` such as ``maxFilesPerTrigger`` or ``pathGlobFilter`` pass through).
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
        if not streaming:
            options.setdefault("endingOffsets", "latest")
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).options(**options)
    if fmt != "kafka":
        reader = reader.schema(MESSAGE)
    df = reader.load(path) if path is not None else reader.load()
    return df.select(*MESSAGE_COLUMNS)


def read_records(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Batch read of a table of fetched topic records (Parquet, Kafka source columns).

    ``spread`` re-splits a scan that yields fewer tasks than the cluster has cores (a topic
    dump in one large row group), so the JSON work runs on every core; a scan that is
    already split, as any large input is, is left alone and costs no shuffle.
    """
    df = spark.read.parquet(path).select(*MESSAGE_COLUMNS)
    return spread_scan(df) if spread else df


def spread_scan(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame whose scan has fewer partitions than the default parallelism."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): re-fetched copies are equal in every column."""
    return df.distinct()


# Columns of a published message: no key, the encoded value, the topic.
PUBLISHED_SCHEMA = "key binary, value binary, topic string"


def as_messages(encoded: DataFrame, topic: str, value: str = "value") -> DataFrame:
    """Keyless messages for ``topic`` from a column of encoded text."""
    return encoded.select(
        F.lit(None).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"), F.lit(topic).alias("topic")
    )


def publish(
    messages: DataFrame,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    load: str = "publish",
    batch: int = 0,
) -> None:
    """Write messages (``key, value, topic``) to a topic.

    ``fmt="kafka"`` produces to a broker (at-least-once: a retried task may repeat a
    message); any other format appends them to a table at ``path`` as one keyed batch,
    written once.
    """
    if fmt == "kafka":
        messages.write.format("kafka").options(**(options or {})).save()
    else:
        tables.append_batch(messages, path, load, batch)
