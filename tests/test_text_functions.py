"""Edge cases of decoding, tokenising and keyword matching, on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordtally.functions.text import (ascii_words, contains_keyword, decode_utf8, normalize_ascii,
                                      split_at_spaces, strip_one_cr)


def java_split(s: str) -> list[str]:
    """The classic single-space split: trailing empty tokens removed."""
    parts = s.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return [] if parts == [""] and s != "" else parts


SPLIT_CASES = ["Hello, hello  world!", "", "   ", " a_b-c ", "café 42", "a\tb  c", "x", " ",
               "a ", " a", "  a  b  ", " a", "emoji 😼 here", "tail\r"]


@pytest.mark.parametrize("line", SPLIT_CASES)
def test_split_at_spaces_matches_single_space_split(spark, line):
    got = spark.createDataFrame([(line,)], "s string").select(split_at_spaces("s").alias("t")).first().t
    assert got == java_split(line)


def test_split_documented_examples(spark):
    df = spark.createDataFrame([(s,) for s in ["Hello, hello  world!", "", "   ", " a_b-c ", "café 42"]], "s string")
    rows = df.select("s", split_at_spaces(normalize_ascii("s")).alias("n"), split_at_spaces("s").alias("r")).collect()
    got = {r.s: (r.n, r.r) for r in rows}
    assert got["Hello, hello  world!"] == (["Hello", "", "hello", "", "world"], ["Hello,", "hello", "", "world!"])
    assert got[""] == ([""], [""])
    assert got["   "] == ([], [])
    assert got[" a_b-c "] == (["", "a", "b", "c"], ["", "a_b-c"])
    assert got["café 42"] == (["caf", "", "42"], ["café", "42"])


def test_null_line_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,)], "s string")
    assert df.select(F.explode(split_at_spaces("s"))).count() == 0
    assert df.select(F.explode(ascii_words("s"))).count() == 0


def test_normalize_keeps_length_in_code_points(spark):
    df = spark.createDataFrame([("a😼b_c é",), ("café",), ("a_b-c",)], "s string")
    got = [r.n for r in df.select(normalize_ascii("s").alias("n")).collect()]
    assert got == ["a b c  ", "caf ", "a b c"]


def test_words_are_ascii_letter_digit_runs(spark):
    text = 'The the café a_b 3.14 \\u00e9 {"k":1} 😼x'
    got = spark.createDataFrame([(text,)], "s string").select(ascii_words("s").alias("w")).first().w
    assert got == ["The", "the", "caf", "a", "b", "3", "14", "u00e9", "k", "1", "x"]


# Byte strings made up for the test, most of them deliberately ill-formed UTF-8.
@pytest.mark.parametrize("raw", [
    b"a\xffb", b"\xf0\x9f\x98", b"\xf0\x9f\x98a", b"\xc0\xaf", b"\xed\xa0\x80", b"\xf4\x90\x80\x80",
    b"\xe2\x82", b"\xe2\x82\xac", b"\xef\xbb\xbfhi\r\n", b"", b"x\x80\x80y", b"\xe0\x80\xaf", b"\tok  ",
])
def test_decode_replaces_maximal_ill_formed_subsequences(spark, raw):
    got = spark.createDataFrame([(bytearray(raw),)], "v binary").select(decode_utf8("v").alias("s")).first().s
    assert got == raw.decode("utf-8", errors="replace")


def test_decode_passes_null_through(spark):
    assert spark.createDataFrame([(None,)], "v binary").select(decode_utf8("v").alias("s")).first().s is None


def test_payload_words_of_dirty_bytes(spark):
    # Made-up payloads: invalid UTF-8, a null and a JSON body with an escaped newline.
    rows = [(bytearray(b"a\xffb"),), (None,), (bytearray(b'{"msg":"a b\\nc","n":1.5}'),)]
    df = spark.createDataFrame(rows, "v binary")
    got = [r.w for r in df.select(F.explode(ascii_words(decode_utf8("v"))).alias("w")).collect()]
    assert got == ["a", "b", "msg", "a", "b", "nc", "n", "1", "5"]


@pytest.mark.parametrize("line,hit", [("ERROR: x", True), ("Error while", True), ("no errors", True),
                                      ("terror", True), ("err or", False), ("", False)])
def test_keyword_ignores_case(spark, line, hit):
    got = spark.createDataFrame([(line,)], "s string").select(contains_keyword("s", "error").alias("h")).first().h
    assert got is hit


def test_keyword_is_a_parameter(spark):
    df = spark.createDataFrame([("Warning: disk",), ("error",)], "s string")
    assert [r.s for r in df.where(contains_keyword("s", "WARNING")).collect()] == ["Warning: disk"]


@pytest.mark.parametrize("line,expected", [("a\r", "a"), ("a\r\r", "a\r"), ("a", "a"), ("\r", ""), ("a\rb", "a\rb")])
def test_strip_one_cr(spark, line, expected):
    assert spark.createDataFrame([(line,)], "s string").select(strip_one_cr("s").alias("s")).first().s == expected
