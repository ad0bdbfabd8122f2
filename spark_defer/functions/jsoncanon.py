"""Strict JSON decoding and canonical text for one payload.

This is the per-row helper behind the payload columns. It is plain Python on
purpose: payloads must be parsed as strict JSON (nothing after the value, no
NaN, no single quotes), repeated keys keep the last value, and integral numbers
of any size must be written exactly. Spark's VARIANT parser accepts trailing
text and turns ``1e3`` into ``1000.0`` and very large integers into doubles, so
it cannot produce the canonical text by itself.

Canonical text: no white space, object members sorted by key in code point
order at every depth, arrays in order, strings written as literal UTF-8 with
only quote, backslash and control characters escaped, and every number whose
value is an integer of up to ``PLAIN_DIGITS`` digits written as that integer in
plain decimal. Other numbers are written as their exact, normalised decimal
value, with an exponent where the digits would be many, so equal values give
equal text and no number's text is much longer than what was received.
"""

from __future__ import annotations

import json
import re
import sys
from json.decoder import scanstring

BOM = "﻿"

# Integers of more digits are written with an exponent.
PLAIN_DIGITS = 1000
# A payload whose short-written numbers would grow by more characters than this has those of over 20 digits written with an
# exponent too, so that its text can always be held.
MAX_GROWTH = 100_000_000

REASON_NULL = "null_value"
REASON_MALFORMED = "malformed_json"
REASON_ROOT = "root_not_object"
REASON_INPUTS = "inputs_not_object"


class _Grown(Exception):
    """The plain text of a payload's numbers is too long."""


class _Number:
    """A JSON number that is no integer or a long one, kept as its exact normalised decimal text."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text

    def __eq__(self, other):
        return isinstance(other, _Number) and other.text == self.text

    def __hash__(self):
        return hash(self.text)


class _Reading:
    """What has been seen of the payload at hand, and how many digits its integers may have in plain text."""

    fraction = False
    growth = 0
    digits = PLAIN_DIGITS

    @classmethod
    def start(cls, digits: int = PLAIN_DIGITS) -> None:
        cls.fraction, cls.growth, cls.digits = False, 0, digits


def _parse_int(text: str):
    return int(text) if len(text) <= 20 else _parse_float(text)


def _exact(text: str) -> _Number:
    _Reading.fraction = True
    return _Number(text)


def _parse_float(text: str):
    """The value of a number that may have a fraction or an exponent, worked out on its digits."""
    mantissa, _, power = text.lower().partition("e")
    whole, _, fraction = mantissa.lstrip("-").partition(".")
    digits = (whole + fraction).lstrip("0")
    coeff = digits.rstrip("0")
    if not coeff:
        return 0
    exponent = int(power or 0) - len(fraction) + len(digits) - len(coeff)
    sign, n = "-" if text[0] == "-" else "", len(coeff)
    point = n + exponent  # position of the decimal point in coeff
    if exponent >= 0 and point <= _Reading.digits:
        _Reading.growth += max(0, point - len(text))
        if _Reading.growth > MAX_GROWTH:
            raise _Grown
        return int(sign + coeff + "0" * exponent)
    if exponent < 0 < point:
        body = coeff[:point] + "." + coeff[point:]
    elif exponent < 0 and point > -20:
        body = "0." + "0" * (-point) + coeff
    else:
        body = coeff[0] + ("." + coeff[1:] if n > 1 else "") + f"E{point - 1}"
    return _exact(sign + body)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def make_decoder() -> json.JSONDecoder:
    """A strict decoder: exact numbers, no NaN or Infinity."""
    return json.JSONDecoder(parse_float=_parse_float, parse_int=_parse_int, parse_constant=_reject_constant)


# Kept, because making an encoder takes a good part of the time that a payload takes.
_encoder = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"), sort_keys=True, check_circular=False)
_encode_string = json.encoder.encode_basestring  # escapes only quote, backslash, < U+0020


def parse(text: str, decoder: json.JSONDecoder | None = None):
    """Parse one payload text strictly; raise ValueError when it is not one JSON value."""
    if text.startswith(BOM):
        text = text[1:]
    try:
        return (decoder or make_decoder()).decode(text)
    except RecursionError:
        return _parse_deep(text)


def read(text: str, decoder: json.JSONDecoder | None = None):
    """:func:`parse`, with all numbers short enough for the payload's text to be held."""
    try:
        _Reading.start()
        return parse(text, decoder)
    except _Grown:
        _Reading.start(20)
        return parse(text, decoder)


_TOKEN = re.compile(
    r'[ \t\n\r]*(?:(?P<mark>[\[\]{},:"])|(?P<number>-?(?:0|[1-9][0-9]*)(?P<float>(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))'
    r"|(?P<word>true|false|null)|(?P<end>$(?!\n)))")
_WORDS = {"true": True, "false": False, "null": None}


def _parse_deep(text: str):
    """The same for a text nested too deeply for the decoder, with a stack of open arrays and objects."""
    root: list = []
    stack, keys, at, want = [root], [], 0, "value"
    while True:
        token = _TOKEN.match(text, at)
        if not token:
            raise ValueError("not JSON")
        at, mark, top = token.end(), token["mark"], stack[-1]
        if want == "done":
            if token["end"] is None:
                raise ValueError("text after the value")
            return root[0]
        if mark == '"' and want in ("value", "first", "key", "first key"):
            value, at = scanstring(text, at, True)
            if "key" in want:
                keys.append(value)
                want = "colon"
                continue
        elif mark == ":" and want == "colon":
            want = "value"
            continue
        elif mark == "," and want == "next":
            want = "key" if isinstance(top, dict) else "value"
            continue
        elif mark == ("}" if isinstance(top, dict) else "]") and want in ("next", "first", "first key") and len(stack) > 1:
            stack.pop()
            want = "next" if len(stack) > 1 else "done"
            continue
        elif mark in ("[", "{") and want in ("value", "first"):
            value = {} if mark == "{" else []
        elif mark is None and token["end"] is None and want in ("value", "first"):
            number = token["number"]
            value = _WORDS[token["word"]] if number is None else (_parse_float if token["float"] else _parse_int)(number)
        else:
            raise ValueError("not JSON")
        if isinstance(top, dict):
            top[keys.pop()] = value
        else:
            top.append(value)
        if mark in ("[", "{"):
            stack.append(value)
            want = "first key" if mark == "{" else "first"
        else:
            want = "next" if len(stack) > 1 else "done"


def _dump_slow(obj) -> str:
    """Canonical text of a value of any depth; the stack holds values and finished pieces of text, last first."""
    parts, stack = [], [(False, obj)]
    while stack:
        finished, item = stack.pop()
        if finished:
            parts.append(item)
        elif isinstance(item, dict):
            stack.append((True, "}"))
            for i, key in reversed(list(enumerate(sorted(item)))):
                stack += [(False, item[key]), (True, ("," if i else "") + _encode_string(key) + ":")]
            parts.append("{")
        elif isinstance(item, list):
            stack.append((True, "]"))
            for i in range(len(item) - 1, -1, -1):
                stack += [(False, item[i]), (True, "," if i else "")]
            parts.append("[")
        elif isinstance(item, _Number):
            parts.append(item.text)
        else:
            parts.append(_encode_string(item) if isinstance(item, str) else json.dumps(item))
    return "".join(parts)


def dump(obj, has_fraction: bool) -> str:
    """Write a decoded value as canonical text."""
    try:
        out = None if has_fraction else _encoder.encode(obj)
    except RecursionError:
        out = None
    if out is None:
        out = _dump_slow(obj)
    return writable(out)


def writable(text: str) -> str:
    """The text with lone surrogates, which UTF-8 cannot hold, as the escapes they came from."""
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        return text.encode("utf-8", "backslashreplace").decode("utf-8")
    return text


def root_type(obj) -> str:
    if isinstance(obj, dict):
        return "object"
    if isinstance(obj, list):
        return "array"
    if isinstance(obj, str):
        return "string"
    if isinstance(obj, bool):
        return "boolean"
    if obj is None:
        return "null"
    return "number"


def mark(obj: dict, field: str = "second", value: str = "Y") -> dict:
    """Return a copy of an object payload with inputs.<field> set, creating inputs if needed."""
    inputs = obj.get("inputs")
    new_inputs = {field: value} if inputs is None else {**inputs, field: value}
    return {**obj, "inputs": new_inputs}


def check(text, decoder: json.JSONDecoder | None = None):
    """Parse one payload and check its shape: ``(reason, root_type, value, has_fraction)``.

    ``reason`` is None for a valid payload. A payload that cannot be parsed has no root type.
    """
    if text is None:
        return REASON_NULL, None, None, False
    try:
        obj = read(text, decoder)
    except ValueError:
        return REASON_MALFORMED, None, None, False
    kind, reason = root_type(obj), None
    if kind != "object":
        reason = REASON_ROOT
    elif not isinstance(obj.get("inputs"), dict | None):
        reason = REASON_INPUTS
    return reason, kind, obj, _Reading.fraction


def decode(text, decoder: json.JSONDecoder | None = None):
    """Decode one payload.

    Returns ``(reason, root_type, canonical, marked)``. ``reason`` is None for a
    valid payload; ``canonical`` is set for every parsed value; ``marked`` only
    for valid payloads.
    """
    reason, kind, obj, fraction = check(text, decoder)
    canonical = None if kind is None else dump(obj, fraction)
    return reason, kind, canonical, dump(mark(obj), fraction) if reason is None else None


def member(obj, path: tuple[str, ...], kind: type):
    """The member at a path of keys if it is a string (``str``) or an integer of 64 bits (``int``), else None."""
    for key in path:
        obj = obj.get(key) if isinstance(obj, dict) else None
    if type(obj) is not kind:
        return None
    if kind is str:
        return writable(obj)
    return obj if -(2**63) <= obj < 2**63 else None


def paths(text, decoder: json.JSONDecoder | None = None):
    """The distinct (path, json_type) pairs of a payload, for schema profiling.

    A path joins member keys from the root with '.', and appends '[*]' for each
    array level. The root itself is not a path.
    """
    try:
        obj = read(text, decoder)
    except ValueError:
        return None
    found = set()

    stack = [(obj, None)]
    while stack:
        value, path = stack.pop()
        t = root_type(value)
        if path is not None:
            found.add((path, t))
        if t == "object":
            stack += [(v, k if path is None else path + "." + k) for k, v in value.items()]
        elif t == "array":
            child = "[*]" if path is None else path + "[*]"
            stack += [(v, child) for v in value]
    return sorted(found)


def allow_long_integers() -> None:
    """Let the interpreter read and write integers of any length."""
    if hasattr(sys, "set_int_max_str_digits"):
        sys.set_int_max_str_digits(0)


allow_long_integers()
