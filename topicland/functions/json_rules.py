"""Strict JSON rules as Spark column expressions.

A message value is parsed once into a ``VARIANT`` with ``try_parse_json``; every later
decision (the verdict, the decoded record, presence and coercion facts) reads that
variant with built-in functions, so the whole rule set runs inside the JVM without a
Python UDF. The rules follow a closed, declared ``StructType``:

* a message is an object (leading white space allowed, text after it ignored);
* every key at every object level must be declared with exactly that case;
* a string field takes a string, a number or a boolean (the latter two as their JSON
  text), never an object or an array;
* a boolean field takes true, false, the texts 'true' and 'false', or a number
  (0 is false);
* an int field takes a number whose value cut toward zero fits 32 bits, or integer
  text within 32 bits;
* a list field takes an array whose elements suit the element type;
* JSON null is accepted everywhere and decodes to NULL or the declared default.

A number that becomes text, or whose kind is asked for, is taken as the message writes it
(:func:`as_written`): a variant keeps a number's value only, so ``2.0`` and ``-0`` would read
``2`` and ``0``.

Repeated keys: the last one counts. That needs ``spark.sql.variant.allowDuplicateKeys``,
which :func:`enable_last_key_wins` sets on the session before a parse is planned.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# JSON white space: the characters a strict parser skips between tokens.
JSON_WHITESPACE = " \t\r\n"

_NUMERIC_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def enable_last_key_wins(spark: SparkSession) -> None:
    """Make variant parsing keep the last copy of a repeated key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def message_text(value: Column) -> Column:
    """The message value as text (binary values are read as UTF-8)."""
    return value.cast("string")


def parse(text: Column) -> Column:
    """Strict parse of the first JSON value of the text; NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def object_keys(text: Column) -> Column:
    """Keys of the leading JSON object of the text, repeats included; NULL for a non-object."""
    return F.json_object_keys(text)


def field(v: Column, name: str) -> Column:
    """The variant stored under ``name`` in object ``v``; SQL NULL when the key is absent."""
    return F.try_variant_get(v, "$['" + name + "']", "variant")


def kind(v: Column) -> Column:
    """Type name of a variant (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``OBJECT<..>``, ``VOID``...)."""
    return F.schema_of_variant(v)


def is_object(k: Column) -> Column:
    return k.startswith("OBJECT")


def is_array(k: Column) -> Column:
    return k.startswith("ARRAY")


def is_number(k: Column) -> Column:
    return k.isin(_NUMERIC_KINDS) | k.startswith("DECIMAL")


def is_integer_number(k: Column) -> Column:
    """A number written without fraction or exponent (variant keeps those as integers)."""
    return k.isin(["TINYINT", "SMALLINT", "INT", "BIGINT"]) | k.rlike(r"^DECIMAL\(\d+,0\)$")


def json_kind(k: Column, written: Column) -> Column:
    """Coarse JSON kind of a value: string, integer, fraction, boolean, null, object, array.

    ``written`` is the value's text in the message, needed for numbers only: one with a point
    or an exponent is a fraction, whatever its value.
    """
    return (
        F.when(k.isNull(), F.lit(None))
        .when(k == "STRING", "string")
        .when(k == "BOOLEAN", "boolean")
        .when(k == "VOID", "null")
        .when(is_number(k) & written.rlike("[.eE]"), "fraction")
        .when(is_integer_number(k), "integer")
        .when(is_number(k), "fraction")
        .when(is_object(k), "object")
        .when(is_array(k), "array")
        .otherwise("other")
    )


def _absent_or_null(k: Column) -> Column:
    return k.isNull() | (k == "VOID")


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def _cast_text(text: Column, sql_type: str) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(sql_type))


def _scalar_ok(v: Column, k: Column, dtype: DataType) -> Column:
    """Whether a present, non-null value can take a scalar declared type."""
    if isinstance(dtype, StringType):
        return ~(is_object(k) | is_array(k))
    if isinstance(dtype, BooleanType):
        return (k == "BOOLEAN") | is_number(k) | ((k == "STRING") & _as_text(v).isin("true", "false"))
    if isinstance(dtype, (IntegerType, LongType)):
        sql_type = "int" if isinstance(dtype, IntegerType) else "bigint"
        number_ok = is_number(k) & F.try_variant_get(v, "$", sql_type).isNotNull()
        text_ok = (k == "STRING") & _cast_text(_as_text(v), sql_type).isNotNull()
        return number_ok | text_ok
    raise TypeError(f"unsupported declared type {dtype.simpleString()}")


def _decode_scalar(v: Column, k: Column, dtype: DataType, written: Column) -> Column:
    if isinstance(dtype, StringType):
        return F.when(is_number(k), written).otherwise(_as_text(v))
    if isinstance(dtype, BooleanType):
        return F.when(k == "STRING", _as_text(v) == "true").otherwise(F.try_variant_get(v, "$", "boolean"))
    if isinstance(dtype, (IntegerType, LongType)):
        sql_type = "int" if isinstance(dtype, IntegerType) else "bigint"
        return F.when(k == "STRING", _cast_text(_as_text(v), sql_type)).otherwise(
            F.try_variant_get(v, "$", sql_type)
        )
    raise TypeError(f"unsupported declared type {dtype.simpleString()}")


def _name(prefix: str, path: str) -> str:
    return prefix + path.replace(".", "__")


def value_of(path: str) -> Column:
    """Column holding the variant at ``path`` (planned by :func:`field_stages`)."""
    return F.col(_name("_v_", path))


def kind_of(path: str) -> Column:
    """Column holding the kind of the variant at ``path``."""
    return F.col(_name("_k_", path))


def items_of(path: str) -> Column:
    """Column holding the elements, as variants, of the array at ``path``."""
    return F.col(_name("_a_", path))


# Everything up to the next number outside a string, then that number.
_NEXT_NUMBER = r'''(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'''


def as_written(path: str) -> Column:
    """The scalar at ``path``, or the list's elements, as the message writes them.

    Only set for messages that hold a number in a place where its text matters.
    """
    return F.col("_written." + ".".join(f"`{name}`" for name in path.split(".")))


def _text_type(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType([StructField(f.name, _text_type(f.dataType)) for f in dtype.fields])
    return ArrayType(StringType()) if isinstance(dtype, ArrayType) else StringType()


def _number_text_matters(path: str, dtype: DataType) -> Column:
    k = kind_of(path)
    if isinstance(dtype, StructType):
        return _any([_number_text_matters(f"{path}.{f.name}", f.dataType) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return F.coalesce(F.exists(items_of(path), lambda e: is_number(kind(e))), F.lit(False))
    plain = F.lit(False) if isinstance(dtype, StringType) else k.isin(["TINYINT", "SMALLINT", "INT", "BIGINT"])
    return F.coalesce(is_number(k) & ~plain, F.lit(False))


def _written(schema: StructType, text: Column) -> Column:
    """The message with every leaf as text; read only where :func:`as_written` is needed."""
    matters = _any([_number_text_matters(f.name, f.dataType) for f in schema.fields])
    quoted = F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"')
    return F.when(matters, F.from_json(quoted, _text_type(schema))).alias("_written")


def field_stages(schema: StructType, json: Column, text: Column) -> list[list[Column]]:
    """Projections that pull each declared field out of the parsed message exactly once.

    Stage ``i`` extracts the variants at depth ``i`` and the kinds (and array items) of
    depth ``i - 1``, so every later rule reads a ready column instead of walking the
    variant again. The last stage adds the numbers as written.
    """
    stages: list[list[Column]] = []
    level = [(f.name, f.dataType, field(json, f.name)) for f in schema.fields]
    previous: list[tuple[str, DataType]] = []
    while level or previous:
        stage = [expr.alias(_name("_v_", path)) for path, _, expr in level]
        for path, dtype in previous:
            stage.append(kind(value_of(path)).alias(_name("_k_", path)))
            if isinstance(dtype, ArrayType):
                items = F.try_variant_get(value_of(path), "$", "array<variant>")
                stage.append(items.alias(_name("_a_", path)))
        stages.append(stage)
        previous = [(path, dtype) for path, dtype, _ in level]
        nxt = []
        for path, dtype, _ in level:
            if isinstance(dtype, StructType):
                for f in dtype.fields:
                    nxt.append((f"{path}.{f.name}", f.dataType, field(value_of(path), f.name)))
        level = nxt
    return [*stages, [_written(schema, text)]]


def _type_ok_at(path: str, dtype: DataType) -> Column:
    k = kind_of(path)
    if isinstance(dtype, StructType):
        children = _all([_type_ok_at(f"{path}.{f.name}", f.dataType) for f in dtype.fields])
        return _absent_or_null(k) | (is_object(k) & children)
    if isinstance(dtype, ArrayType):
        elem_type = dtype.elementType
        good = F.forall(items_of(path), lambda e: _element_ok(e, elem_type))
        return _absent_or_null(k) | (is_array(k) & good)
    return _absent_or_null(k) | _scalar_ok(value_of(path), k, dtype)


def _element_ok(e: Column, dtype: DataType) -> Column:
    k = kind(e)
    if isinstance(dtype, (StructType, ArrayType)):
        raise TypeError("lists of objects or lists are not supported in a record schema")
    return _absent_or_null(k) | _scalar_ok(e, k, dtype)


def type_ok(schema: StructType) -> Column:
    """Whether every declared field of the (object) message can take its declared type."""
    return _all([_type_ok_at(f.name, f.dataType) for f in schema.fields])


def _undeclared_at(path: str, dtype: StructType) -> Column:
    v, k = value_of(path), kind_of(path)
    declared = F.array(*[F.lit(f.name) for f in dtype.fields])
    here = F.size(F.array_except(object_keys(F.to_json(v)), declared)) > 0
    inner = [_undeclared_at(f"{path}.{f.name}", f.dataType) for f in dtype.fields if isinstance(f.dataType, StructType)]
    return F.coalesce(is_object(k) & _any([here] + inner), F.lit(False))


def undeclared(schema: StructType, top_keys: Column) -> Column:
    """Whether the message, or an object at a declared struct field, has an undeclared key."""
    declared = F.array(*[F.lit(f.name) for f in schema.fields])
    here = F.coalesce(F.size(F.array_except(top_keys, declared)) > 0, F.lit(False))
    inner = [_undeclared_at(f.name, f.dataType) for f in schema.fields if isinstance(f.dataType, StructType)]
    return _any([here] + inner)


def undeclared_keys(path: str, dtype: StructType) -> Column:
    """The undeclared keys of the object at ``path`` (NULL when it is not an object)."""
    declared = F.array(*[F.lit(f.name) for f in dtype.fields])
    keys = object_keys(F.to_json(value_of(path)))
    return F.when(is_object(kind_of(path)), F.array_except(keys, declared))


def _decode_at(path: str, dtype: DataType, defaults: Mapping[str, Any]) -> Column:
    k = kind_of(path)
    if isinstance(dtype, StructType):
        return F.when(is_object(k), _decode_struct(path + ".", dtype, defaults))
    if isinstance(dtype, ArrayType):
        elem_type = dtype.elementType
        written = as_written(path)
        return F.when(
            is_array(k),
            F.transform(items_of(path), lambda e, i: _decode_scalar(e, kind(e), elem_type, F.get(written, i))),
        )
    return _decode_scalar(value_of(path), k, dtype, as_written(path))


def _decode_struct(prefix: str, dtype: StructType, defaults: Mapping[str, Any]) -> Column:
    parts = []
    for f in dtype.fields:
        path = prefix + f.name
        value = _decode_at(path, f.dataType, defaults)
        if path in defaults:
            value = F.coalesce(value, F.lit(defaults[path]).cast(f.dataType))
        parts.append(value.cast(f.dataType).alias(f.name))
    return F.struct(*parts)


def decode(schema: StructType, defaults: Mapping[str, Any] | None = None) -> Column:
    """The decoded record (a struct of ``schema``), with the coercions above and defaults."""
    return _decode_struct("", schema, defaults or {})


def _as_declared(dtype: DataType) -> str:
    """Pattern of the kinds whose values suit the declared type without any coercion."""
    if isinstance(dtype, StructType):
        names = [f for f in dtype.fields if f.name.isascii() and f.name.isidentifier()]  # a kind quotes other names
        fields = "|".join(f"{f.name}: (?:{_as_declared(f.dataType)}|VOID)" for f in names)
        return f"OBJECT<(?:(?:{fields})(?:, |(?=>)))*+>"
    if isinstance(dtype, ArrayType):
        return "ARRAY<(?:STRING|VOID)>" if isinstance(dtype.elementType, StringType) else "VOID"
    return {StringType: "STRING", BooleanType: "BOOLEAN", IntegerType: "BIGINT", LongType: "BIGINT"}.get(type(dtype), "VOID")


def _int_paths(schema: StructType, parent: str = "$") -> list[str]:
    paths = []
    for f in schema.fields:
        path = f"{parent}['{f.name}']"
        if isinstance(f.dataType, StructType):
            paths += _int_paths(f.dataType, path)
        elif isinstance(f.dataType, IntegerType):
            paths.append(path)
    return paths


def is_as_declared(parsed: Column, schema: StructType) -> Column:
    """Whether a parsed message has declared keys only, each with a value of its declared type or null.

    Such a message is ok; one that isn't may still be, after a coercion. The kind of the whole message
    tells it at once, but for the range of 32-bit numbers.
    """
    fits = [F.try_variant_get(parsed, path, "bigint").between(-(2**31), 2**31 - 1) for path in _int_paths(schema)]
    right_kinds = kind(parsed).rlike(f"^{_as_declared(schema)}$")
    return _all([right_kinds, *[F.coalesce(fit, F.lit(True)) for fit in fits]])


def texts(parsed: Column, schema: StructType, defaults: Mapping[str, Any]) -> Column:
    """The decoded record of a message that is as declared, for a ``schema`` of strings only."""
    parts = []
    for f in schema.fields:
        text = F.try_variant_get(parsed, "$['" + f.name + "']", "string")
        parts.append((F.coalesce(text, F.lit(defaults[f.name]).cast("string")) if f.name in defaults else text).alias(f.name))
    return F.struct(*parts)


def verdict(value: Column, text: Column, parsed: Column, keys: Column, schema: StructType) -> Column:
    """The first verdict that applies to a message value.

    ``text`` is the value as text, ``parsed`` its strict parse and ``keys`` the keys of its
    leading object (see :func:`parse` and :func:`object_keys`); the field columns of
    :func:`field_stages` must be in scope.
    """
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    return (
        F.when(value.isNull() | (F.length(value) == 0), "empty")
        .when(trimmed == "null", "skipped")
        .when(parsed.isNull() | keys.isNull(), "malformed")
        .when(undeclared(schema, keys), "unknown_field")
        .when(~type_ok(schema), "type_mismatch")
        .otherwise("ok")
    )


def _all(cols: list[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & F.coalesce(c, F.lit(False))
    return out


def _any(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out
