"""A plain-Python statement of the payload rules, used to check the Spark jobs.

It parses each message with the standard ``json`` module (which accepts
bare NaN) and applies the record rules field by field.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime
from decimal import Decimal, InvalidOperation

from loanflow.schema import IDENTITY_FIELDS, LEGACY_KEYS, RECORD_SCHEMA

_TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")


def status(value: bytes | None):
    """(reason or None, list of record dicts)."""
    if value is None:
        return "null_value", []
    try:
        doc = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return "not_json", []
    if isinstance(doc, dict):
        return None, [doc]
    if isinstance(doc, list) and all(isinstance(x, dict) for x in doc):
        return None, doc
    return "bad_shape", []


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _whole(v):
    if isinstance(v, bool):
        return None
    try:
        d = Decimal(str(v))
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def _pad(digits: str) -> str:
    sign, body = ("-", digits[1:]) if digits.startswith("-") else ("", digits)
    room = 8 - len(sign)
    return sign + (body if len(body) >= room else body.rjust(room, "0"))


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, float) and v == int(v) and abs(v) >= 1e7:
        return repr(v).upper().replace("E+", "E")
    return json.dumps(v, separators=(",", ":"))


def typed(rec: dict) -> dict:
    out = {}
    for f in RECORD_SCHEMA.fields:
        name = f.name
        v = rec.get(name)
        if _missing(v) and name in LEGACY_KEYS:
            v = rec.get(LEGACY_KEYS[name])
        if _missing(v):
            out[name] = None
            continue
        if name == "ope_id":
            w = _whole(v)
            out[name] = _pad(str(w)) if w is not None else _text(v)
        elif name == "zip_code":
            if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
                out[name] = v
            else:
                w = _whole(v)
                out[name] = str(w) if w is not None else _text(v)
        elif name in IDENTITY_FIELDS:
            out[name] = _text(v)
        elif name == "processed_timestamp":
            m = _TS.match(v) if isinstance(v, str) else None
            out[name] = datetime.fromisoformat(m.group(0).replace("T", " ")) if m else None
        else:
            w = _whole(v)
            limit = 2**31 if f.dataType.simpleString() == "int" else 2**63
            out[name] = w if w is not None and -limit <= w < limit else None
    return out
