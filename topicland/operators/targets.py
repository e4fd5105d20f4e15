"""Target tables: checking their definitions and fitting load rows to their columns.

A target table is described by rows of ``table_name, ordinal, column_name, data_type,
nullable``. Values bind to columns by case-insensitive name. A table is refused before any
row is written when

* a column name holds anything but ASCII letters, digits and underscore (``bad_name``);
* a column matching a record field cannot hold the field's type without loss (``type``);
* a NOT NULL column matches a field that may be NULL, or matches no field (``not_null``).
"""

from __future__ import annotations

from collections.abc import Sequence
import re
from dataclasses import dataclass

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from topicland.schemas import META, STAMP_COLUMN

NAME_RULE = "[A-Za-z0-9_]+"  # the whole name

# Fields a load can offer a table: the kept strings, the stamp, and the flattened block.
LOADED_FIELDS = StructType(
    [
        StructField("name", StringType(), True),
        StructField("planet", StringType(), True),
        StructField("galaxy", StringType(), True),
        StructField(STAMP_COLUMN, LongType(), False),
    ]
    + [StructField(f"ase_internal_{f.name}", f.dataType, True) for f in META.fields]
)


@dataclass(frozen=True)
class TableColumn:
    name: str
    data_type: str
    nullable: bool


class TargetRefused(ValueError):
    """A target table that a load cannot write, with the reason."""


_INTEGRAL_WIDTH = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}


def widens(source: DataType, target: DataType) -> bool:
    """Whether every value of ``source`` fits ``target`` unchanged."""
    if source == target:
        return True
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return widens(source.elementType, target.elementType)
    for integral, digits in _INTEGRAL_WIDTH.items():
        if isinstance(source, integral):
            if type(target) in _INTEGRAL_WIDTH:
                return _INTEGRAL_WIDTH[type(target)] >= digits
            if isinstance(target, DecimalType):
                return target.precision - target.scale >= digits
            if isinstance(target, DoubleType):
                return digits <= 10
            return False
    if isinstance(source, FloatType):
        return isinstance(target, DoubleType)
    return False


def _ddl_type(text: str) -> DataType:
    return DataType.fromDDL(text)


def _takes(text: str | None, source: DataType | None) -> bool:
    """Whether ``text`` names a type that Spark knows and that holds every value of ``source`` (if any) unchanged."""
    try:
        return text is not None and (source is None or widens(source, _ddl_type(text))) and bool(_ddl_type(text))
    except ParseException:
        return False


def table_columns(target_columns: DataFrame, table: str) -> list[TableColumn]:
    """Column definitions of one table, in ordinal order (a table has few columns)."""
    rows = (
        target_columns.where(F.col("table_name") == table)
        .select("ordinal", "column_name", "data_type", "nullable")
        .distinct()
        .orderBy("ordinal")
        .collect()
    )
    if not rows:
        raise TargetRefused(f"target table {table!r} is not defined")
    return [TableColumn(r.column_name, r.data_type, bool(r.nullable)) for r in rows]


def check_columns(columns: Sequence[TableColumn], offered: StructType) -> tuple[str | None, int]:
    """The first failing rule (or None) and how many columns match an offered field."""
    by_name = {f.name.lower(): f for f in offered.fields}
    if any(not _name_ok(c.name) for c in columns):
        return "bad_name", _matched(columns, by_name)
    for c in columns:
        f = by_name.get(c.name.lower())
        if not _takes(c.data_type, f and f.dataType):
            return "type", _matched(columns, by_name)
    for c in columns:
        f = by_name.get(c.name.lower())
        if not c.nullable and (f is None or f.nullable):
            return "not_null", _matched(columns, by_name)
    return None, _matched(columns, by_name)


def _matched(columns: Sequence[TableColumn], by_name: dict) -> int:
    return sum(1 for c in columns if c.name.lower() in by_name)


def _name_ok(name: str) -> bool:
    return re.fullmatch(NAME_RULE, name) is not None


def conform(df: DataFrame, columns: Sequence[TableColumn], carry: Sequence[str] = ()) -> DataFrame:
    """Fit rows to a table's columns by case-insensitive name, refusing an unusable table."""
    refuse_unusable(df, columns, carry)
    return fit(df, columns, carry)


def refuse_unusable(df: DataFrame, columns: Sequence[TableColumn], carry: Sequence[str] = ()) -> None:
    """Raise :class:`TargetRefused` if the table cannot take rows of ``df``'s schema."""
    reason, _ = check_columns(columns, StructType([f for f in df.schema.fields if f.name not in carry]))
    if reason is not None:
        raise TargetRefused(f"target table refused: {reason}")


def fit(df: DataFrame, columns: Sequence[TableColumn], carry: Sequence[str] = ()) -> DataFrame:
    """Rows with a table's columns, for a table that :func:`refuse_unusable` has let pass.

    Output columns are the table's, in order, with its names and types; columns without a
    value are NULL and fields the table lacks are dropped. ``carry`` columns (message
    coordinates, say) are kept in front and take no part in the binding.
    """
    by_name = {f.name.lower(): f.name for f in df.schema.fields if f.name not in carry}
    out = [F.col(c) for c in carry]
    for c in columns:
        source = by_name.get(c.name.lower())
        value = F.col(source) if source is not None else F.lit(None)
        out.append(value.cast(_ddl_type(c.data_type)).alias(c.name))
    return df.select(*out)


def target_schema(columns: Sequence[TableColumn]) -> StructType:
    return StructType([StructField(c.name, _ddl_type(c.data_type), c.nullable) for c in columns])


def check_targets(target_columns: DataFrame, offered: StructType = LOADED_FIELDS) -> DataFrame:
    """One verdict row per target table: ``table_name, usable, reason, matched``.

    Runs as a Spark aggregation over the definitions joined to the offered fields (a fixed
    list of a few names, broadcast). Spark reads each distinct type once, as a load would; there
    are few.
    """
    spark: SparkSession = target_columns.sparkSession
    fields = spark.createDataFrame(
        [(f.name.lower(), f.nullable) for f in offered.fields], "field_key string, field_nullable boolean"
    )
    named = [r.data_type for r in target_columns.select("data_type").distinct().collect()]
    types = spark.createDataFrame(
        [(t, _takes(t, None), [f.name.lower() for f in offered.fields if _takes(t, f.dataType)]) for t in named],
        "named string, known boolean, takes array<string>",
    )
    cols = target_columns.select("table_name", "ordinal", "column_name", "data_type", "nullable").distinct()
    cols = cols.join(F.broadcast(types), F.col("data_type").eqNullSafe(F.col("named")))
    joined = cols.join(F.broadcast(fields), F.lower("column_name") == F.col("field_key"), "left")
    ok_type = F.col("known") & (F.col("field_key").isNull() | F.array_contains("takes", F.col("field_key")))
    per_column = joined.select(
        "table_name",
        (~F.col("column_name").rlike(rf"^{NAME_RULE}\z")).alias("bad_name"),
        (~ok_type).alias("bad_type"),
        (~F.col("nullable") & (F.col("field_key").isNull() | F.col("field_nullable"))).alias("bad_null"),
        F.col("field_key").isNotNull().alias("matches"),
    )
    agg = per_column.groupBy("table_name").agg(
        F.bool_or("bad_name").alias("bad_name"),
        F.bool_or("bad_type").alias("bad_type"),
        F.bool_or("bad_null").alias("bad_null"),
        F.count_if("matches").cast("int").alias("matched"),
    )
    reason = (
        F.when(F.col("bad_name"), "bad_name").when(F.col("bad_type"), "type").when(F.col("bad_null"), "not_null")
    )
    return agg.select("table_name", reason.isNull().alias("usable"), reason.alias("reason"), "matched")
