"""Strict JSON-object validation for lines of a JSON-lines export.

A line is valid when its whole text is one JSON object under RFC 8259: white space around
tokens is allowed, but not NaN or Infinity, leading zeros, plus signs or unescaped control
characters. Spark's JSON reader is deliberately lenient (it accepts NaN, for one), so the
check runs as a vectorized pandas UDF with Python's standard parser in strict mode.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import ship_with_tasks

ship_with_tasks(__name__)


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


_WS = " \t\n\r"


def strict_decoder() -> json.JSONDecoder:
    """A JSON decoder that rejects NaN and Infinity and raw control characters in strings."""
    return json.JSONDecoder(parse_constant=_reject_constant, strict=True)


def is_json_object(text, decoder: json.JSONDecoder | None = None) -> bool:
    """True when ``text`` is exactly one RFC 8259 JSON object, with optional white space."""
    if text is None:
        return False
    body = text.strip(_WS)
    if not body.startswith("{"):
        return False
    decoder = decoder or strict_decoder()
    try:
        value, end = decoder.raw_decode(body)
    except (ValueError, RecursionError):
        return False
    return end == len(body) and isinstance(value, dict)


@F.pandas_udf(T.BooleanType())
def json_object_valid(lines: pd.Series) -> pd.Series:
    """Vectorized ``is_json_object`` over a column of strings."""
    decoder = strict_decoder()
    return lines.map(lambda text: is_json_object(text, decoder)).astype(bool)
