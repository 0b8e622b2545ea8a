"""Text column expressions: UTF-8 repair, word extraction and space splitting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of ASCII letters and digits; case is kept.
WORD_PATTERN = "[A-Za-z0-9]+"
# Everything else, one code point at a time, is a separator.
NON_WORD_CHAR = "[^A-Za-z0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Bytes to text as UTF-8, each maximal ill-formed subsequence becoming U+FFFD.

    Null stays null and empty stays empty; valid bytes (a byte-order mark, tabs,
    carriage returns) decode unchanged. The platform charset plays no part.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8_bytes(value: Column | str) -> Column:
    """True when non-null bytes are well-formed UTF-8."""
    return F.is_valid_utf8(_col(value).cast("string"))


def ascii_words(text: Column | str) -> Column:
    """Array of the maximal ASCII letter-digit runs of ``text`` (null for null)."""
    return F.regexp_extract_all(_col(text), F.lit(WORD_PATTERN), 0)


def word_occurrences(text: Column | str) -> Column:
    """Number of words in ``text``; null text has none."""
    return F.coalesce(F.size(ascii_words(text)), F.lit(0))


def normalize_ascii(text: Column | str) -> Column:
    """Replace each code point other than A-Z, a-z and 0-9 with one space."""
    return F.regexp_replace(_col(text), NON_WORD_CHAR, " ")


def split_at_spaces(text: Column | str) -> Column:
    """Split at every single space, dropping trailing empty tokens.

    This is the classic ``String.split(" ")`` rule: leading and inner empty
    tokens are kept, trailing ones dropped. The empty string gives one empty
    token, a non-empty string of spaces gives none. Only U+0020 splits.
    """
    t = _col(text)
    trimmed = F.rtrim(t)  # rtrim removes U+0020 only
    return (F.when(t.isNull(), F.lit(None))
            .when((t != "") & (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def strip_one_cr(line: Column | str) -> Column:
    """Remove at most one trailing carriage return, as a line reader does."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def contains_keyword(text: Column | str, keyword: str) -> Column:
    """True when the lower-cased text contains the lower-cased keyword."""
    return F.lower(_col(text)).contains(keyword.lower())


def first_code_point(word: Column | str) -> Column:
    """The first code point of a string (substring counts code points)."""
    return F.substring(_col(word), 1, 1)
