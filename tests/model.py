"""A plain-Python model of the record rules, row by row.

It restates the decoding, masking, alert, reward and ingest rules directly in
Python, independent of the Spark implementation, so tests can compare whole
query outputs against it on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

ORDER_FIELDS = [
    ("orderId", "text"), ("productName", "text"), ("quantity", "int"), ("price", "double"),
    ("customerEmail", "text"), ("timestamp", "time"),
]
PURCHASE_FIELDS = [
    ("purchaseId", "text"), ("firstName", "text"), ("lastName", "text"), ("customerId", "text"),
    ("creditCardNumber", "text"), ("itemPurchased", "text"), ("department", "text"), ("employeeId", "text"),
    ("quantity", "int"), ("price", "double"), ("purchaseDate", "time"), ("zipCode", "text"), ("storeId", "text"),
]


class Num(str):
    """A JSON number kept as its text."""


class Fault(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


def parse(text):
    if text is None:
        raise Fault("null value")
    if re.fullmatch(r"\s*", text):
        raise Fault("empty value")
    decoder = json.JSONDecoder(
        parse_float=Num, parse_int=Num, parse_constant=_no_constants
    )
    try:
        text = text.strip(" \t\r\n")
        obj, end = decoder.raw_decode(text)
        if end < len(text):
            raise ValueError("text after the record")
    except ValueError as exc:
        raise Fault("malformed") from exc
    if obj is None:
        raise Fault("null record")
    if not isinstance(obj, dict):
        raise Fault("not an object")
    return obj


def _num_text(n: Num) -> str:
    """Text of a JSON number as the VARIANT reader gives it."""
    if re.fullmatch(r"-?[0-9]+", n):
        return str(int(n))
    if "e" in n.lower():
        return repr_java(float(n))
    from decimal import Decimal

    d = Decimal(n)
    text = format(d.normalize(), "f") if d != 0 else "0"
    return text


def repr_java(x: float) -> str:
    """Double.toString: plain decimal in [1e-3, 1e7), else d.dddE<exp>."""
    from decimal import Decimal

    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        return r if "." in r else r + ".0"
    t = Decimal(repr(abs(x))).normalize().as_tuple()
    ds = "".join(map(str, t.digits))
    exp10 = t.exponent + len(ds) - 1
    body = ds[0] + "." + (ds[1:] or "0")
    return f"{'-' if x < 0 else ''}{body}E{exp10}"


def decode_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Num):
        return _num_text(v)
    if isinstance(v, str):
        return v
    raise Fault("not text")


def decode_int(v):
    if v is None:
        return 0
    if isinstance(v, Num):
        if re.fullmatch(r"-?[0-9]+", v):
            n = int(v)
            if INT_MIN <= n <= INT_MAX:
                return n
            raise Fault("int range")
        d = float(v)
        if INT_MIN <= d <= INT_MAX:
            return int(d)
        raise Fault("int range")
    if isinstance(v, str) and not isinstance(v, bool):
        if re.fullmatch(r"[+-]?[0-9]+", v) and INT_MIN <= int(v) <= INT_MAX:
            return int(v)
    raise Fault("not int")


def decode_double(v):
    if v is None:
        return 0.0
    if isinstance(v, Num):
        return float(v)
    if isinstance(v, str) and not isinstance(v, bool):
        if v == "NaN":
            return float("nan")
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return float(v)
    raise Fault("not double")


_TIME = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?Z?")


def decode_time(v):
    if v is None:
        return None
    if isinstance(v, str) and not isinstance(v, Num):
        m = _TIME.fullmatch(v)
        if not m:
            raise Fault("time")
        y, mo, d, h, mi, s, f = m.groups()
        micros = int((f or "").ljust(6, "0")[:6]) if f else 0
        try:
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), micros)
        except ValueError as exc:
            raise Fault("time") from exc
    if isinstance(v, list) and 5 <= len(v) <= 7 and all(isinstance(x, Num) and re.fullmatch(r"-?[0-9]+", x) for x in v):
        parts = [int(x) for x in v]
        sec = parts[5] if len(parts) > 5 else 0
        nanos = parts[6] if len(parts) > 6 else 0
        try:
            return dt.datetime(parts[0], parts[1], parts[2], parts[3], parts[4], sec, nanos // 1000)
        except ValueError as exc:
            raise Fault("time") from exc
    raise Fault("time")


_DECODE = {"text": decode_text, "int": decode_int, "double": decode_double, "time": decode_time}


def decode(text, fields):
    """The record's fields as a dict, or raise Fault."""
    obj = parse(text)
    return {name: _DECODE[kind](obj.get(name)) for name, kind in fields}


def try_decode(text, fields):
    try:
        return decode(text, fields), None
    except Fault as f:
        return None, str(f)


def mask(card: str) -> str:
    parts = card.split("-")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 4:
        return "xxxx"
    return "xxxx-xxxx-xxxx-" + parts[3]


def total(q, p) -> float:
    return float(q) * float(p)


def above(t: float, threshold: float = 100.0) -> bool:
    return (not math.isnan(t)) and t > threshold


def points(t: float) -> int:
    if math.isnan(t):
        return 0
    if t >= INT_MAX:
        return INT_MAX
    if t <= INT_MIN:
        return INT_MIN
    return int(t)


def wrap32(x: int) -> int:
    return ((x + 2**31) % 2**32) - 2**31


def two_decimals(x: float) -> str:
    """%.2f on the shortest round-trip digits, half-up."""
    from decimal import ROUND_HALF_UP, Decimal

    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    return str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def text_or_null(v) -> str:
    return "null" if v is None else str(v)


def loyalty_id(last, first) -> str:
    return f"{text_or_null(last)},{text_or_null(first)}"


def distinct_by(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(key(r), r)
    return list(seen.values())
