"""Texts that people wrote, taken from JSON messages.

Spark's JSON functions accept text that the JSON standard doesn't allow (and refuse repeated
names), so messages are read with Python's strict decoder, in Arrow batches.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_BOM = b"\xef\xbb\xbf"


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")


# Numbers are checked but never computed, so their length doesn't matter.
_DECODER = json.JSONDecoder(parse_constant=_refuse, parse_int=len, parse_float=len)


# Here only the kind of a number matters.
_TYPE_DECODER = json.JSONDecoder(parse_constant=_refuse, parse_int=len, parse_float=lambda digits: 0.0)
_TYPES = {str: "string", bool: "boolean", list: "array", dict: "object", type(None): "null", int: "integer", float: "decimal"}


def _json_object(value: bytes, decoder: json.JSONDecoder) -> dict | None:
    """The JSON object that ``value`` holds after at most one byte-order mark, or None."""
    try:
        found = decoder.decode(value.removeprefix(_BOM).decode("utf-8"))
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def _storable(text: str) -> str:
    """Half of a surrogate pair can't be stored as UTF-8."""
    return text.encode("utf-8", "replace").decode()


def message_texts(value: bytes, fields: tuple[str, ...]) -> list[str] | None:
    """The string members of a JSON object named in ``fields``; None if it can't be read.

    The value must be UTF-8 and, after at most one byte-order mark, one JSON object, not nested
    deeper than Python's recursion limit. Of a repeated name the last member counts.
    """
    found = _json_object(value, _DECODER)
    if found is None:
        return None
    return [_storable(found[name]) for name in fields if isinstance(found.get(name), str)]


def message_fields(value: bytes) -> set[tuple[str, str]]:
    """Name and type of each member of a JSON object; none if it can't be read."""
    return {(_storable(name), _TYPES[type(x)]) for name, x in (_json_object(value, _TYPE_DECODER) or {}).items()}


def with_message_texts(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Records (topic, partition, offset, value) with ``texts``, null where unreadable."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if v is None else message_texts(v, fields) for v in batch.column("value").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.list_(pa.string()))],
                                             [*batch.schema.names, "texts"])

    columns = records.select("topic", "partition", "offset", "value")
    return columns.mapInArrow(read, "topic string, partition int, offset long, value binary, texts array<string>")


def fields_of_messages(records: DataFrame) -> DataFrame:
    """One row (topic, log_append_time, field, type) per member of each record's JSON object."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *f) for i, v in enumerate(batch.column("value").to_pylist()) if v is not None for f in message_fields(v)]
            rows, names, types = zip(*found) if found else ((), (), ())
            of_record = batch.select(["topic", "log_append_time"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*of_record.columns, pa.array(names, pa.string()), pa.array(types, pa.string())],
                                             ["topic", "log_append_time", "field", "type"])

    return records.select("topic", "log_append_time", "value").mapInArrow(
        read, "topic string, log_append_time timestamp, field string, type string")
