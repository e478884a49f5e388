"""Brute-force model of the envelope rules, used only to check the Spark jobs.

It parses one line at a time with Python's ``json`` module, so it shares no
code or parsing engine with the library.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

_BLANK = re.compile(r"[ \t\n\x0b\f\r]*")
_DEC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


class Obj(list):
    """A JSON object as an ordered list of (name, value) pairs."""


class _Repeated(ValueError):
    pass


def _pairs(pairs):
    names = [k for k, _ in pairs]
    if len(names) != len(set(names)):
        raise _Repeated("repeated name")
    return Obj(pairs)


def _reject_constant(name):
    raise ValueError(name)


def java_double(x: float) -> str:
    """Number text as the JVM JSON generator writes a double."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    r = repr(x)
    if 1e-3 <= abs(x) < 1e7:
        return r if "." in r else r + ".0"
    sign, digits, exp = Decimal(r).as_tuple()
    ds = "".join(map(str, digits))
    e = len(ds) + exp - 1
    ds = ds.rstrip("0") or "0"
    return ("-" if sign else "") + ds[0] + "." + (ds[1:] or "0") + "E" + str(e)


def plain(v):
    """Nested ``Obj`` values back to dicts and lists."""
    if isinstance(v, Obj):
        return {k: plain(x) for k, x in v}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def _compact(v):
    if isinstance(v, Obj):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _compact(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_compact(x) for x in v) + "]"
    if isinstance(v, float):
        return java_double(v)
    return json.dumps(v, ensure_ascii=False)


def text_of(v):
    """Value text: strings as is, numbers and booleans as JSON text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    return _compact(v)


def load_strict(value: str):
    """Parse one JSON value with unique names everywhere; raise ValueError."""
    return json.loads(value, object_pairs_hook=_pairs, parse_constant=_reject_constant)


def parse_line(value: str, key: str = "RowsData"):
    """Return ('blank', None), ('bad', reason) or ('good', parsed dict)."""
    if _BLANK.fullmatch(value):
        return "blank", None
    try:
        obj = load_strict(value)
    except _Repeated:
        return "bad", "repeated key"
    except ValueError:
        return "bad", "malformed"
    if not isinstance(obj, Obj):
        return "bad", "not an object"
    keys = [k for k, _ in obj]
    top = dict(obj)
    arr = top.get(key)
    has_real = key in top and arr is not None
    items = []
    if has_real:
        if not isinstance(arr, list) or isinstance(arr, Obj):
            return "bad", "array is not an array"
        for el in arr:
            if not isinstance(el, Obj):
                return "bad", "element is not an object"
            items.append(el)
    pos = keys.index(key) if has_real else None
    env = [(k, x) for k, x in obj if k != key]
    if has_real:
        header, trailer = keys[:pos], keys[pos + 1:]
    else:
        header, trailer = [k for k, _ in env], []
    if not env and key in top:
        layout = "none"
    elif not has_real or not trailer:
        layout = "header"
    elif not header:
        layout = "trailer"
    else:
        layout = "both"
    return "good", {
        "keys": keys,
        "obj": obj,
        "envelope": {k: text_of(x) for k, x in env},
        "items": [[(k, text_of(x)) for k, x in it] for it in items],
        "raw_items": items,
        "array_pos": pos,
        "header": header,
        "trailer": trailer,
        "layout": layout,
    }


def above(text, threshold) -> bool:
    """Numeric-text threshold test: trimmed, plain decimal, finite, > threshold."""
    if text is None:
        return False
    t = text.strip(" \t\n\x0b\f\r")
    if not _DEC.fullmatch(t):
        return False
    d = Decimal(t)
    if not math.isfinite(float(d)):
        return False
    return d > Decimal(str(threshold))
