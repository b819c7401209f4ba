"""Canonical JSON text of landed records.

A landed payload is the item as compact JSON with members sorted by key at
every level, strings escaped minimally, non-ASCII kept and numbers exactly
as the source wrote them.  Spark's VARIANT sorts keys but normalises numbers
(``0.0`` becomes ``0``), which would change the record hash, so this one
step runs as an Arrow-batched pandas UDF: a small helper applied to the
items of one page envelope at a time, inside Spark tasks.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Ship this module's code with the UDFs, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number:
    """A JSON number kept as the literal text of the source."""

    __slots__ = ("text",)

    def __init__(self, text: str):
        self.text = text


def canonical_dumps(value) -> str:
    """Compact JSON with sorted keys and numbers as written (see module doc)."""
    if isinstance(value, dict):
        return "{" + ",".join(
            json.dumps(k, ensure_ascii=False) + ":" + canonical_dumps(value[k]) for k in sorted(value)
        ) + "}"
    if isinstance(value, list):
        return "[" + ",".join(canonical_dumps(v) for v in value) + "]"
    if isinstance(value, _Number):
        return value.text
    if value is True:
        return "true"
    if value is False:
        return "false"
    if value is None:
        return "null"
    return json.dumps(value, ensure_ascii=False)


def canonical_loads(text: str):
    """Parse JSON keeping every number as its literal text."""
    return json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_Number)


def canonical_items(body: str | None) -> list[str] | None:
    """Canonical text of each element of the envelope's ``data`` list (None when absent)."""
    if body is None:
        return None
    try:
        doc = canonical_loads(body)
    except ValueError:
        return None
    data = doc.get("data") if isinstance(doc, dict) else None
    if not isinstance(data, list):
        return None
    return [canonical_dumps(item) for item in data]


def canonical_text(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        return canonical_dumps(canonical_loads(text))
    except ValueError:
        return None


@F.pandas_udf(T.ArrayType(T.StringType()))
def _items_udf(bodies: pd.Series) -> pd.Series:
    return bodies.map(canonical_items)


@F.pandas_udf(T.StringType())
def _text_udf(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_text)


def envelope_items(body: Column) -> Column:
    """``array<string>``: canonical JSON of each item of an envelope body's ``data`` list."""
    return _items_udf(body)


def canonical_json(text: Column) -> Column:
    """Canonical JSON of a JSON text (numbers as written), null when it does not parse."""
    return _text_udf(text)


def text_at(payload: str, path: str) -> str | None:
    """Text of the value at a path like ``$.pins[0].latitude``: strings as they are, all else as canonical JSON."""
    value = canonical_loads(payload)
    for name, place in re.findall(r"\.(\w+)|\[(\d+)\]", path):
        value = value[name] if name else value[int(place)]
    return value if isinstance(value, str) else canonical_dumps(value)


@F.pandas_udf(T.StringType())
def _text_at_udf(payloads: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series(map(text_at, payloads, paths), dtype=object)


def value_as_written(payload: Column, path: Column) -> Column:
    """Text of the value at ``path`` with numbers as the source wrote them; the value must be there."""
    return _text_at_udf(payload, path)
