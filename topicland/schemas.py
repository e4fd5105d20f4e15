"""Declared shapes of the ingest: the message envelope, the record and its loaded forms.

The record schema is closed and bound by exact name: a key the schema does not declare
rejects the message. Every operator takes the schema as an argument, so another record
type only needs another ``StructType`` and its defaults.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a record fetched from a topic, as a Kafka source hands them over.
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Coordinates that identify one message; copies at equal coordinates are equal.
COORDINATES = ["topic", "partition", "offset"]

# The producer's metadata block nested in every record.
META = StructType(
    [
        StructField("valid", BooleanType()),
        StructField("errors", ArrayType(StringType())),
        StructField("schemaName", StringType()),
        StructField("schemaVersion", IntegerType()),
        StructField("timestamp", StringType()),
    ]
)

# The example record: three strings and the metadata block.
RECORD = StructType(
    [
        StructField("name", StringType()),
        StructField("planet", StringType()),
        StructField("galaxy", StringType()),
        StructField("ase_internal", META),
    ]
)

# Primitive fields of the record class take these values when their object is present
# but the key is missing or JSON null (a boolean is false, an int is 0).
RECORD_DEFAULTS = {
    "ase_internal.valid": False,
    "ase_internal.schemaVersion": 0,
}

# Name of the processing-time stamp added by the load.
STAMP_COLUMN = "flinked_at"

# The enriched record, in declaration order: the strings, the stamp, then the block.
ENRICHED = StructType(
    [
        StructField("name", StringType()),
        StructField("planet", StringType()),
        StructField("galaxy", StringType()),
        StructField(STAMP_COLUMN, LongType()),
        StructField("ase_internal", META),
    ]
)

# Fields the reporting queries keep from the record by default.
KEPT_FIELDS = ["name", "planet", "galaxy"]

# Verdicts of strict validation, in the order they are tried.
VERDICTS = ["empty", "skipped", "malformed", "unknown_field", "type_mismatch", "ok"]
# Verdicts that reject a message (everything but ok and skipped).
REJECTED = ["empty", "malformed", "unknown_field", "type_mismatch"]
