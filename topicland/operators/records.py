"""Validate and decode topic messages against a closed record schema.

Every message is parsed once. The facts a query needs (verdict, decoded fields, presence
and coercion facts) are computed from that one parse in a single narrow stage, before any
shuffle, so a shuffle carries the small derived columns and never the raw value unless the
query asks for it.

The derived columns are emitted through a one-row ``inline`` generator. The generator is a
barrier for Catalyst's predicate pushdown: without it a filter such as ``verdict = 'ok'``
would be inlined below the projection and the parse would run twice.

Copies of a message (equal ``topic, partition, offset``) are equal in every column, so
``distinct`` over the derived columns removes them with a hash aggregate that combines on
the map side; the rows it shuffles are hashed on all columns, which spreads a hot key or a
hot partition evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from topicland.functions import json_rules as J
from topicland.schemas import COORDINATES, RECORD, RECORD_DEFAULTS, REJECTED

# Columns of the parse that derived facts may refer to.
TEXT, JSON, KEYS = "_text", "_json", "_keys"
# Whether a message is as declared, and then its record; the parse is NULL for such a message.
AS_DECLARED, TEXTS = "_as_declared", "_texts"

Facts = Mapping[str, Column]


class Parsed:
    """Handles on one parsed message, for building derived columns."""

    def __init__(self, value: Column, schema: StructType, defaults: Mapping[str, Any]):
        self.value = value
        self.text = F.col(TEXT)
        self.json = F.col(JSON)
        self.keys = F.col(KEYS)
        self.schema = schema
        self.defaults = defaults

    def verdict(self) -> Column:
        return J.verdict(self.value, self.text, self.json, self.keys, self.schema)

    def record(self, fields: Sequence[str] | None = None) -> Column:
        """The decoded record (or only ``fields`` of it) as a struct, meaningful where the verdict is ok."""
        schema = self.schema if fields is None else StructType([f for f in self.schema.fields if f.name in fields])
        return J.decode(schema, self.defaults)

    def leaf(self, path: str) -> Column:
        """Raw variant at a declared dotted path of the message (SQL NULL when absent)."""
        return J.value_of(path)

    def leaf_kind(self, path: str) -> Column:
        """Kind of the variant at a declared dotted path (SQL NULL when absent)."""
        return J.kind_of(path)

    def json_kind(self, path: str) -> Column:
        """JSON kind of the scalar at a declared dotted path (SQL NULL when absent)."""
        return J.json_kind(J.kind_of(path), J.as_written(path))

    def item_kinds(self, path: str) -> Column:
        """JSON kinds of the elements of the list at a declared dotted path."""
        written = J.as_written(path)
        return F.transform(J.items_of(path), lambda e, i: J.json_kind(J.kind(e), F.get(written, i)))


def derive(
    messages: DataFrame,
    facts: Callable[[Parsed], Facts],
    keep: Sequence[str] = COORDINATES,
    schema: StructType = RECORD,
    defaults: Mapping[str, Any] = RECORD_DEFAULTS,
    value_column: str = "value",
    then: Callable[[], Facts] | None = None,
    texts: StructType | None = None,
) -> DataFrame:
    """Parse each message once and return ``keep`` columns plus the named derived facts.

    ``then`` adds facts computed from the first ones (by column name) and the raw
    ``value_column``, in a projection of their own so no fact is evaluated twice.

    With ``texts``, a part of the schema with strings only, messages that are as declared are told
    apart first. The facts find their record in ``TEXTS``, and no parse to look into field by field,
    which takes most of the time.
    """
    J.enable_last_key_wins(messages.sparkSession)
    value = F.col(value_column)
    text = J.message_text(value)
    carried = [] if value_column in keep else [value]
    parsed = messages.select(
        *keep,
        *carried,
        text.alias(TEXT),
        J.parse(text).alias(JSON),
        J.object_keys(text).alias(KEYS),
    )
    if texts is not None:
        json, known = F.col(JSON), F.col(AS_DECLARED)
        parsed = messages.select(*keep, *carried, text.alias(TEXT), J.parse(text).alias(JSON))
        parsed = parsed.select("*", J.is_as_declared(json, schema).alias(AS_DECLARED))
        parsed = parsed.select(
            *keep,
            *carried,
            TEXT,
            AS_DECLARED,
            F.when(~known, json).alias(JSON),
            F.when(~known, J.object_keys(F.col(TEXT))).alias(KEYS),
            F.when(known, J.texts(json, texts, defaults)).alias(TEXTS),
        )
    for stage in J.field_stages(schema, F.col(JSON), F.col(TEXT)):
        parsed = parsed.select("*", *stage)
    named = facts(Parsed(value, schema, defaults))
    names = list(named)
    computed = parsed.select(*keep, *carried, *[c.alias(n) for n, c in named.items()])
    if then is not None:
        later = then()
        computed = computed.select("*", *[c.alias(n) for n, c in later.items()])
        names += list(later)
    barrier = F.inline(F.array(F.struct(*[F.col(n) for n in names])))
    return computed.select(*keep, barrier)


def classify(
    messages: DataFrame,
    keep: Sequence[str] = COORDINATES,
    schema: StructType = RECORD,
    defaults: Mapping[str, Any] = RECORD_DEFAULTS,
    with_record: bool = True,
    extra: Callable[[Parsed], Facts] | None = None,
    raw_if_rejected: bool = False,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """``keep`` columns, ``verdict``, the decoded record fields (top level) and ``extra`` facts.

    ``fields`` limits decoding to those top-level fields (default: all). ``raw_if_rejected``
    adds ``raw``: the message value where the verdict rejects it, else NULL. The verdict
    always checks every field.
    """
    chosen = [f for f in schema.fields if with_record and (fields is None or f.name in fields)]
    only_texts = bool(chosen) and extra is None and all(isinstance(f.dataType, StringType) for f in chosen)

    def facts(p: Parsed) -> dict[str, Column]:
        out = {"verdict": p.verdict()}
        if chosen:
            out["_record"] = p.record([f.name for f in chosen])
        if only_texts:
            known = {"verdict": F.lit("ok"), "_record": F.col(TEXTS)}
            out = {name: F.when(F.col(AS_DECLARED), known[name]).otherwise(fact) for name, fact in out.items()}
        if extra is not None:
            out.update(extra(p))
        return out

    def then() -> dict[str, Column]:
        return {"raw": F.when(F.col("verdict").isin(REJECTED), F.col("value"))}

    texts = StructType(chosen) if only_texts else None
    df = derive(messages, facts, keep, schema, defaults, then=then if raw_if_rejected else None, texts=texts)
    if chosen:
        decoded = [F.col("_record." + f.name).alias(f.name) for f in chosen]
        other = [c for c in df.columns if c != "_record"]
        df = df.select(*other, *decoded)
    return df


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: copies at equal coordinates are equal, so drop exact repeats."""
    return df.distinct()


def validate_json(
    messages: DataFrame,
    schema: StructType = RECORD,
    on_error: str = "fail",
    keep: Sequence[str] = COORDINATES,
) -> DataFrame:
    """Give each message its verdict; with ``on_error="fail"`` a rejected message fails the job.

    ``on_error="tag"`` keeps every message with its verdict for reports and quarantine.
    """
    df = classify(messages, keep, schema, with_record=False)
    if on_error == "fail":
        df = fail_on_rejected(df)
    elif on_error != "tag":
        raise ValueError("on_error must be 'fail' or 'tag'")
    return df


def fail_on_rejected(df: DataFrame) -> DataFrame:
    """Raise, at execution, on the first message whose verdict rejects it.

    ``raise_error`` sits inside the filter condition, so Catalyst cannot prune it even when
    no column of the result is used.
    """
    bad = F.col("verdict").isin(REJECTED)
    coords = [F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in COORDINATES if c in df.columns]
    message = F.concat(F.lit("message rejected ("), F.col("verdict"), F.lit(") at "), F.concat_ws("/", *coords))
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def decode_json(
    messages: DataFrame,
    schema: StructType = RECORD,
    defaults: Mapping[str, Any] = RECORD_DEFAULTS,
    keep: Sequence[str] = COORDINATES,
    on_error: str = "skip",
) -> DataFrame:
    """Decoded records of the distinct messages whose verdict is ok.

    ``on_error="fail"`` raises on any rejected message instead of leaving it out.
    """
    df = classify(messages, keep, schema, defaults)
    if on_error == "fail":
        df = fail_on_rejected(df)
    df = distinct_messages(df)
    return df.where(F.col("verdict") == "ok").drop("verdict")
