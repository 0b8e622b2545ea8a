"""Offset ledger expressions: the stored JSON ranges and colon-separated lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One stored offset range, in the field names of the stored JSON.
RANGE_FIELDS = ("topic", "partition", "fromOffset", "untilOffset")
RANGE_SCHEMA = "struct<topic:string,partition:int,fromOffset:bigint,untilOffset:bigint>"

# Sentinel of the topic reader's starting position meaning "earliest offset".
EARLIEST = -2


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_array(text: Column | str) -> Column:
    """True when the whole text is one valid JSON array (surrounding white space allowed).

    As the only element of another array it leaves no room for text behind it. Single quotes
    and numbers like NaN aren't JSON; an object may name a member twice.
    """
    t = _col(text)
    strict = F.from_json(t, "array<string>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    alone = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    return F.coalesce(F.json_array_length(t).isNotNull() & alone & strict.isNotNull(), F.lit(False))


def parse_ranges(text: Column | str) -> Column:
    """Parse stored ranges into ``array<struct<topic,partition,fromOffset,untilOffset>>``.

    Null, invalid and non-array text give null. Elements are parsed one by one, so
    one that isn't an object is null and leaves the others as they are. A field of the wrong type, such as a
    fractional or quoted offset or a partition beyond 32 bits, parses as null.
    """
    t = _col(text)
    return F.when(is_json_array(t), F.transform(F.from_json(t, "array<string>"), lambda e: F.from_json(e, RANGE_SCHEMA)))


def usable_ranges(text: Column | str) -> Column:
    """Parsed ranges without elements that are null or lack a field."""
    return F.filter(parse_ranges(text), lambda r: r.isNotNull()
                    & r["topic"].isNotNull() & r["partition"].isNotNull()
                    & r["fromOffset"].isNotNull() & r["untilOffset"].isNotNull())


def strict_int(text: Column | str, type_name: str) -> Column:
    """Decimal integer with optional sign and nothing else, else null.

    Unlike a plain cast, surrounding spaces make the text invalid; values out of
    range for ``type_name`` give null.
    """
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast(type_name))


def offset_line_fields(line: Column | str) -> tuple[Column, Column, Column]:
    """(topic, partition, offset) of a ``topic:partition:<skipped>:offset`` line."""
    parts = F.split(_col(line), ":", -1)
    topic = F.get(parts, 0)
    partition = strict_int(F.get(parts, 1), "int")
    offset = strict_int(F.get(parts, 3), "bigint")
    return topic, partition, offset


def range_line(topic: Column | str, partition: Column | str,
               from_offset: Column | str, until_offset: Column | str) -> Column:
    """A range as the colon-separated line ``topic:partition:from:until``."""
    return F.concat_ws(":", _col(topic), _col(partition).cast("string"),
                       _col(from_offset).cast("string"), _col(until_offset).cast("string"))
