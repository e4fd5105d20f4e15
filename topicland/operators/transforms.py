"""Row transforms of the load: projection, processing-time stamp, flatten and JSON encode.

Each is a plain ``DataFrame -> DataFrame`` function of built-in expressions: one row in,
one row out, no shuffle, so the same code serves a batch backfill and every micro-batch of
a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from topicland.functions.time import now_millis
from topicland.schemas import ENRICHED, KEPT_FIELDS, RECORD, STAMP_COLUMN


def project(
    df: DataFrame,
    keep: Sequence[str] = KEPT_FIELDS,
    schema: StructType = RECORD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The enrichment projection: keep ``keep`` fields, set every other record field to NULL.

    Record fields not kept keep their column and type but hold NULL, as the enriched record
    does with its nested block. ``carry`` lists other columns to pass through (coordinates).
    """
    cols: list[Column] = [F.col(c) for c in carry]
    for f in schema.fields:
        if f.name in keep:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def stamp(df: DataFrame, column: str = STAMP_COLUMN, at_millis: int | None = None) -> DataFrame:
    """Add the processing time in epoch milliseconds.

    Spark folds ``current_timestamp`` to one value per query run, and a streaming query
    takes it from the micro-batch's logged time, so every row of a batch shares the stamp
    and a replayed batch writes the same one. ``at_millis`` fixes the clock instead.
    """
    value = F.lit(at_millis).cast("bigint") if at_millis is not None else now_millis()
    return df.withColumn(column, value)


def enrich(
    df: DataFrame,
    keep: Sequence[str] = KEPT_FIELDS,
    at_millis: int | None = None,
    carry: Sequence[str] = (),
    schema: StructType = ENRICHED,
) -> DataFrame:
    """Projection then stamp, with the columns in the enriched record's declaration order."""
    record = StructType([f for f in schema.fields if f.name != STAMP_COLUMN])
    out = stamp(project(df, keep, record, carry), STAMP_COLUMN, at_millis)
    return out.select(*carry, *[f.name for f in schema.fields])


def flatten(df: DataFrame, sep: str = ".", structs: Sequence[str] | None = None) -> DataFrame:
    """Lift the fields of struct columns to top-level ``parent{sep}child`` columns.

    Scalar and list columns stay as they are, in order; a struct column is replaced by its
    fields, which are NULL when the struct is NULL. Lists are not exploded. Two columns
    that would get the same name are an error.
    """
    cols: list[Column] = []
    names: list[str] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType) and (structs is None or f.name in structs):
            for c in f.dataType.fields:
                name = f"{f.name}{sep}{c.name}"
                cols.append(F.col(f.name).getField(c.name).alias(name))
                names.append(name)
        else:
            cols.append(F.col(f.name))
            names.append(f.name)
    folded = [n.lower() for n in names]
    clashes = sorted({n for n in folded if folded.count(n) > 1})
    if clashes:
        raise ValueError(f"flattened column names collide: {clashes}")
    return df.select(*cols)


def encode_json(df: DataFrame, columns: Sequence[str] | None = None, name: str = "value") -> DataFrame:
    """Encode the given columns (default: all) as one compact JSON object per row.

    Keys follow the column order and nested struct field order, NULLs are written as
    ``null`` (never left out), strings are escaped as JSON requires. Other columns of the
    input are dropped unless they are listed.
    """
    columns = list(columns) if columns is not None else df.columns
    body = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return df.select(body.alias(name))


def encode_record(
    df: DataFrame, carry: Sequence[str] = (), columns: Sequence[str] | None = None, name: str = "value"
) -> DataFrame:
    """Like :func:`encode_json`, keeping ``carry`` columns beside the encoded value."""
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in carry]
    body = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return df.select(*carry, body.alias(name))
