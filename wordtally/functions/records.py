"""Encodings of the word record: protobuf bytes, JSON texts and store keys.

The record is a proto2 message with field 1 ``word`` (string) and field 2
``count`` (int32). Its wire form is built from column expressions, so no codec
library or Python UDF is needed: tag byte 0A, varint of the word's UTF-8 length,
the word's bytes, tag byte 10, varint of the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# proto2 wire tags of the two fields: (1 << 3) | 2 for a length-delimited
# string, (2 << 3) | 0 for a varint.
WORD_TAG_HEX = "0A"
COUNT_TAG_HEX = "10"

# A 64-bit varint takes at most ten 7-bit groups.
_MAX_VARINT_BYTES = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


INT32_MIN, INT32_MAX = -2_147_483_648, 2_147_483_647


def _beyond_int32(c: Column) -> Column:
    return (c > INT32_MAX) | (c < INT32_MIN)


def _int32_error(c: Column) -> Column:
    return F.raise_error(F.concat(F.lit("count exceeds 32 bits: "), c.cast("string")))


def to_int32(count: Column | str) -> Column:
    """A count as the record's 32-bit integer; a larger count fails the job.

    The check does not rely on ANSI casts, so a count never wraps whatever the
    session's settings.
    """
    c = _col(count)
    return F.when(_beyond_int32(c), _int32_error(c)).otherwise(c).cast("int")


def varint_hex(value: Column | str) -> Column:
    """Upper-case hex of the protobuf varint of an integer column.

    The value is taken as a signed 64-bit integer whose bits are read unsigned,
    so a negative int32 takes ten bytes, as protobuf encodes it. Byte i holds
    bits 7i..7i+6 with the top bit set when more bytes follow.

    All ten 7-bit groups are rendered with the top bit set, which makes each
    exactly two hex digits; the varint is the first ``n`` of them, where ``n``
    comes from the bit length, with the top bit of the last one cleared.
    """
    v = _col(value).cast("bigint")
    n = F.ceil(F.length(F.bin(v)) / 7).cast("int")
    groups = F.concat(*[F.hex(F.shiftrightunsigned(v, 7 * i).bitwiseAND(0x7F).bitwiseOR(0x80))
                        for i in range(_MAX_VARINT_BYTES)])
    head = groups.substr(F.lit(1), n * 2 - 2)
    last_high = F.translate(groups.substr(n * 2 - 1, F.lit(1)), "89ABCDEF", "01234567")
    last_low = groups.substr(n * 2, F.lit(1))
    # Most lengths and counts fit one byte; only the others build the groups.
    one_byte = F.lpad(F.hex(v), 2, "0")
    return (F.when((v >= 0) & (v < 128), one_byte)
            .when(v.isNotNull(), F.concat(head, last_high, last_low)))


def varint_bytes(value: Column | str) -> Column:
    """The protobuf varint of an integer column, as bytes."""
    return F.unhex(varint_hex(value))


def protobuf_bytes(word: Column | str, count: Column | str) -> Column:
    """The record's protobuf bytes, with no length prefix; a null field is omitted."""
    w = _col(word)
    c = _col(count)
    nothing = F.lit(b"")
    word_part = F.when(w.isNull(), nothing).otherwise(
        F.concat(F.lit(bytes.fromhex(WORD_TAG_HEX)), varint_bytes(F.octet_length(w)), w.cast("binary")))
    # The range check runs once here; the varint expression refers to its
    # input many times, so it gets the plain column.
    count_part = (F.when(c.isNull(), nothing)
                  .when(_beyond_int32(c), _int32_error(c).cast("binary"))
                  .otherwise(F.concat(F.lit(bytes.fromhex(COUNT_TAG_HEX)), varint_bytes(c))))
    return F.concat(word_part, count_part)


def protobuf_hex(word: Column | str, count: Column | str) -> Column:
    """Upper-case hex of the record's protobuf bytes."""
    return F.hex(protobuf_bytes(word, count))


def record_json(word: Column | str, count: Column | str) -> Column:
    """Compact JSON ``{"word":...,"count":...}`` with proper string escaping."""
    return F.to_json(F.struct(_col(word).alias("word"), _col(count).alias("count")))


def legacy_record_json(word: Column | str, count: Column | str) -> Column:
    """The wide JSON layout that exposes the generated message class's fields.

    ``bitField0_`` is 3 (both fields set), ``memoizedSize`` the protobuf byte
    length; the field order and the empty ``unknownFields`` object are fixed.
    """
    w = _col(word)
    c = _col(count)
    size = F.octet_length(protobuf_bytes(w, c))
    # JSON string literal of the word: to_json of {"v": word} without its 5-char
    # head '{"v":' and its closing brace.
    wrapped = F.to_json(F.struct(w.alias("v")))
    word_json = wrapped.substr(F.lit(6), F.length(wrapped) - 6)
    return F.concat(
        F.lit('{"bitField0_":3,"word_":'), word_json,
        F.lit(',"count_":'), c.cast("string"),
        F.lit(',"memoizedIsInitialized":1,"unknownFields":{"fields":{},"fieldsDescending":{}},"memoizedSize":'),
        size.cast("string"),
        F.lit(',"memoizedHashCode":0}'))


def record_key(word: Column | str, root: str = "./output", name: str = "word") -> Column:
    """Store key of the protobuf entry: ``root/name_word`` (no slash for an empty root)."""
    prefix = f"{root}/{name}_" if root else f"{name}_"
    return F.concat(F.lit(prefix), _col(word))


def json_key(word: Column | str, root: str = "./output", name: str = "word") -> Column:
    """Store key of the JSON entry: the protobuf key followed by ``.txt``."""
    return F.concat(record_key(word, root, name), F.lit(".txt"))
