"""A brute-force, pure-Python statement of the message rules, used to check the Spark ones.

It works on one message at a time with the standard ``json`` module and is only meant for
the small inputs the tests build.
"""

from __future__ import annotations

import json
import re

TOP = ["name", "planet", "galaxy", "ase_internal"]
META = ["valid", "errors", "schemaName", "schemaVersion", "timestamp"]
STRINGS_META = ["schemaName", "timestamp"]
WS = " \t\r\n"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
_MISSING = object()


class _Pairs(list):
    """Key/value pairs of one JSON object in source order, repeats kept."""


class _Whole(int):
    """An integer that remembers how the message writes it."""


class _Fraction(float):
    """A number with a point or an exponent that remembers how the message writes it."""


def _number(kind):
    def parse(text):
        number = kind(text)
        number.text = text
        return number

    return parse


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


_decoder = json.JSONDecoder(
    object_pairs_hook=_Pairs,
    parse_constant=_reject_constant,
    parse_int=_number(_Whole),
    parse_float=_number(_Fraction),
)


def _last(pairs: _Pairs) -> dict:
    out = {}
    for k, v in pairs:
        out.pop(k, None)
        out[k] = v
    return out


def parse_object(value: bytes | None):
    """The leading object as pairs, or None when the value is not a strict JSON object."""
    text = value.decode("utf-8", errors="replace")
    try:
        obj, _ = _decoder.raw_decode(text.lstrip(WS))
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, _Pairs) else None


def _is_num(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _string_ok(x) -> bool:
    return not isinstance(x, (_Pairs, list))


def _bool_ok(x) -> bool:
    return x is None or isinstance(x, bool) or _is_num(x) or x in ("true", "false")


def _int_value(x):
    if _is_num(x):
        v = int(x)  # cut toward zero
        return v if INT_MIN <= v <= INT_MAX else None
    if isinstance(x, str) and re.fullmatch(r"[+-]?[0-9]+", x):
        v = int(x)
        return v if INT_MIN <= v <= INT_MAX else None
    return None


def verdict(value: bytes | None) -> str:
    if value is None or len(value) == 0:
        return "empty"
    text = value.decode("utf-8", errors="replace")
    if text.strip(WS) == "null":
        return "skipped"
    pairs = parse_object(value)
    if pairs is None:
        return "malformed"
    top = _last(pairs)
    if any(k not in TOP for k in top):
        return "unknown_field"
    meta = top.get("ase_internal")
    if isinstance(meta, _Pairs) and any(k not in META for k in _last(meta)):
        return "unknown_field"
    for f in ("name", "planet", "galaxy"):
        if not _string_ok(top.get(f)):
            return "type_mismatch"
    if meta is not None and meta is not _MISSING and "ase_internal" in top:
        if not isinstance(meta, _Pairs):
            return "type_mismatch"
        m = _last(meta)
        for f in STRINGS_META:
            if not _string_ok(m.get(f)):
                return "type_mismatch"
        if not _bool_ok(m.get("valid")):
            return "type_mismatch"
        sv = m.get("schemaVersion")
        if sv is not None and _int_value(sv) is None:
            return "type_mismatch"
        errs = m.get("errors")
        if errs is not None:
            if not isinstance(errs, list) or isinstance(errs, _Pairs) or any(isinstance(e, (_Pairs, list)) for e in errs):
                return "type_mismatch"
    return "ok"


def _text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, str):
        return x
    return x.text


def decode(value: bytes) -> dict:
    """The decoded record of a message whose verdict is ok."""
    top = _last(parse_object(value))
    out = {f: _text(top.get(f)) for f in ("name", "planet", "galaxy")}
    meta = top.get("ase_internal")
    if not isinstance(meta, _Pairs):
        out["ase_internal"] = None
        return out
    m = _last(meta)
    valid = m.get("valid")
    if isinstance(valid, str):
        valid = valid == "true"
    elif _is_num(valid):
        valid = valid != 0
    errs = m.get("errors")
    out["ase_internal"] = {
        "valid": bool(valid) if valid is not None else False,
        "errors": None if errs is None else [_text(e) for e in errs],
        "schemaName": _text(m.get("schemaName")),
        "schemaVersion": _int_value(m.get("schemaVersion")) if m.get("schemaVersion") is not None else 0,
        "timestamp": _text(m.get("timestamp")),
    }
    return out
