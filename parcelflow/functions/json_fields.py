"""Which fields JSON texts have, counted batch by batch."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa

TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _reject(constant: str):
    raise ValueError(f"{constant} is not JSON")


def field_types(text: str) -> Counter[tuple[str, str]]:
    """How often each (path, type) occurs in a JSON text: ``$`` is the whole, ``.key`` a member, ``[]`` any element.

    Empty where the text is not exactly one JSON value, or nested deeper than the parser goes.
    """
    try:
        value = json.loads(text, parse_constant=_reject, parse_int=float)
    except (ValueError, RecursionError):
        return Counter()
    found: Counter[tuple[str, str]] = Counter()
    todo = [("$", value)]
    while todo:
        path, value = todo.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, dict):
            todo += [(f"{path}.{key}", v) for key, v in value.items()]
        elif isinstance(value, list):
            todo += [(f"{path}[]", v) for v in value]
    return found


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(``endpoint``, ``path``, ``type``, ``n_responses``, ``n_values``) of rows (endpoint, body), one row per field and batch."""
    names = ["endpoint", "path", "type", "n_responses", "n_values"]
    for batch in batches:
        responses, values = Counter(), Counter()
        for endpoint, body in zip(*(c.to_pylist() for c in batch.columns)):
            for (path, kind), n in field_types(body).items():
                # An escape may stand for half a character, which has no UTF-8 form.
                key = endpoint, path.encode("utf-8", "replace").decode(), kind
                responses[key] += 1
                values[key] += n
        columns = list(zip(*responses)) or [[]] * 3
        arrays = [pa.array(c, pa.string()) for c in columns]
        yield pa.RecordBatch.from_arrays([*arrays, pa.array(responses.values(), pa.int64()), pa.array(values.values(), pa.int64())], names=names)
