"""Jobs over text files stored one row per line in ``file_lines``.

Tokenising follows the classic space-split rule (``split_at_spaces``): leading
and inner empty tokens are kept, trailing ones dropped, an empty line gives one
empty token and a line of spaces none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import json_key, protobuf_bytes, record_json, record_key, to_int32
from ..functions.text import (contains_keyword, normalize_ascii, split_at_spaces,
                              strip_one_cr, word_occurrences)
from ..operators.phrases import key_terms, neighbour_counts, phrases
from ..operators.words import count_words, explode_words
from ..session import new_run_dir
from ..sources.text_files import file_lines, read_text_files, text_lines

# DuckDB fragments of the oracle queries.
STRIP_CR_SQL = "regexp_replace(line, chr(13) || '$', '')"
NORMALIZED_SQL = "regexp_replace(line, '[^A-Za-z0-9]', ' ', 'g')"


def _split_sql(text: str) -> str:
    return (f"CASE WHEN {text} <> '' AND rtrim({text}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({text}, ' '), ' ') END")


TEXT_LINES_SQL = f"SELECT path, line_no, {STRIP_CR_SQL} AS line FROM file_lines"

NORMALIZE_TEXT_SQL = f"SELECT path, line_no, {NORMALIZED_SQL} AS normalized FROM file_lines"

SPLIT_TOKENS_SQL = f"""
WITH t AS (SELECT path, line_no, {_split_sql('line')} AS tokens FROM file_lines)
SELECT path, line_no, (i + 1)::INTEGER AS pos, tokens[i + 1] AS token
FROM t, range(0, len(tokens)) r(i)"""

UNIT_PAIRS_SQL = f"""
WITH t AS (SELECT path, line_no, {_split_sql(NORMALIZED_SQL)} AS tokens FROM file_lines)
SELECT path, line_no, (i + 1)::INTEGER AS pos, tokens[i + 1] AS word, 1 AS one
FROM t, range(0, len(tokens)) r(i)"""

DROP_EMPTY_WORDS_SQL = f"""
SELECT path, line_no, pos, word FROM ({UNIT_PAIRS_SQL}) WHERE word <> ''"""

WORD_COUNT_KEEP_EMPTY_SQL = f"""
SELECT word, count(*)::BIGINT AS "count"
FROM (SELECT unnest({_split_sql(NORMALIZED_SQL)}) AS word FROM file_lines) GROUP BY word"""

WORD_COUNT_RAW_SQL = f"""
WITH l AS (SELECT {STRIP_CR_SQL} AS line FROM file_lines)
SELECT word, count(*)::BIGINT AS "count"
FROM (SELECT unnest({_split_sql('line')}) AS word FROM l) GROUP BY word"""

LINE_FREQUENCY_SQL = f"""
SELECT {STRIP_CR_SQL} AS line, count(*)::BIGINT AS "count" FROM file_lines GROUP BY 1"""

KEYWORD_LINES_SQL = """
SELECT path, line_no, line FROM file_lines WHERE contains(lower(line), 'error')"""

FILE_LINE_STATS_SQL = f"""
WITH l AS (SELECT path, {STRIP_CR_SQL} AS line FROM file_lines)
SELECT path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \t]*'))::BIGINT AS blank_lines,
       sum(len(regexp_extract_all(line, '[A-Za-z0-9]+')))::BIGINT AS words,
       count(*) FILTER (WHERE contains(lower(line), 'error'))::BIGINT AS error_lines
FROM l GROUP BY path"""

WORD_PHRASES_SQL = """
WITH l AS (SELECT regexp_extract_all(line, '[A-Za-z0-9]+') AS w FROM file_lines),
p AS (SELECT w[i] AS first, w[i + 1] AS second FROM l, range(1, len(w)) r(i)),
c AS (SELECT first, second, count(*)::DOUBLE AS k FROM p GROUP BY ALL),
t AS (SELECT *, sum(k) OVER (PARTITION BY first) AS a, sum(k) OVER (PARTITION BY second) AS b,
             sum(k) OVER () AS n FROM c),
o AS (SELECT *, [k, a - k, b - k, n - a - b + k] AS seen,
             [a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n] AS expected FROM t),
s AS (SELECT *, 2 * list_sum([CASE WHEN seen[i] > 0 THEN seen[i] * ln(seen[i] / expected[i]) ELSE 0 END
                              FOR i IN [1, 2, 3, 4]]) AS score FROM o)
SELECT first, second, k::BIGINT AS "count", score FROM s WHERE k >= 5 AND k * n > a * b AND score >= 10.83"""

FILE_KEY_TERMS_SQL = """
WITH w AS (SELECT path, unnest(regexp_extract_all(line, '[A-Za-z0-9]+')) AS word FROM file_lines),
c AS (SELECT path, word, count(*) AS "count" FROM w GROUP BY ALL),
s AS (SELECT *, round("count" * ln((SELECT count(DISTINCT path) FROM file_lines)
                                   / count(*) OVER (PARTITION BY word)), 6) AS score FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM s WHERE score > 0)
SELECT path, rank::INTEGER AS rank, word, "count"::BIGINT AS "count", score FROM r WHERE rank <= 10"""


def text_lines_of_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per line, at most one trailing carriage return removed."""
    return text_lines(file_lines(spark, root))


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Each line with every code point outside A-Z, a-z, 0-9 replaced by one space."""
    return file_lines(spark, root).select("path", "line_no", normalize_ascii("line").alias("normalized"))


def _positioned(lines: DataFrame, tokens, name: str) -> DataFrame:
    return lines.select("path", "line_no", F.posexplode(tokens).alias("pos0", name)).select(
        "path", "line_no", (F.col("pos0") + 1).cast("int").alias("pos"), name)


def split_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each stored line split at single spaces, with 1-based positions."""
    return _positioned(file_lines(spark, root), split_at_spaces("line"), "token")


def unit_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each normalised token paired with the count 1."""
    tokens = _positioned(file_lines(spark, root), split_at_spaces(normalize_ascii("line")), "word")
    return tokens.withColumn("one", F.lit(1))


def drop_empty_words(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty normalised tokens with their positions among all tokens."""
    tokens = _positioned(file_lines(spark, root), split_at_spaces(normalize_ascii("line")), "word")
    return tokens.where(F.col("word") != "")


def word_count_keep_empty(spark: SparkSession, root: str) -> DataFrame:
    """Counts of normalised tokens, the empty token included."""
    lines = file_lines(spark, root)
    tokens = lines.select(F.explode(split_at_spaces(normalize_ascii("line"))).alias("word"))
    return count_words(tokens)


def word_count_raw(spark: SparkSession, root: str) -> DataFrame:
    """Counts of raw space-separated tokens: punctuation, accents and empties stay."""
    lines = file_lines(spark, root)
    tokens = lines.select(F.explode(split_at_spaces(strip_one_cr("line"))).alias("word"))
    return count_words(tokens)


def line_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How often each distinct whole line occurs; the result stays distributed."""
    lines = file_lines(spark, root)
    return lines.groupBy(strip_one_cr("line").alias("line")).agg(F.count(F.lit(1)).alias("count"))


def keyword_lines(spark: SparkSession, root: str, keyword: str = "error") -> DataFrame:
    """Lines that contain ``keyword`` regardless of case, as stored."""
    return (file_lines(spark, root).where(contains_keyword("line", keyword))
            .select("path", "line_no", "line"))


def file_line_stats(spark: SparkSession, root: str, keyword: str = "error") -> DataFrame:
    """Per file: lines, blank lines, word occurrences and keyword lines."""
    lines = text_lines(file_lines(spark, root))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").rlike(r"^[ \t]*\z")).alias("blank_lines"),
        F.sum(word_occurrences("line")).cast("bigint").alias("words"),
        F.count_if(contains_keyword("line", keyword)).alias("error_lines"))


def word_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring words that occur together more often than chance explains."""
    return phrases(neighbour_counts(file_lines(spark, root), "line"))


def file_key_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each file apart from the other files."""
    lines = file_lines(spark, root)
    return key_terms(count_words(explode_words(lines, "line", "path"), "path"), lines, "path")


def word_store_entries(lines: DataFrame, folder: str = "folder", name: str = "readme") -> DataFrame:
    """Word counts of ``lines`` with their protobuf and JSON store entries.

    Counts are 32-bit in the record; a larger count fails the cast instead of
    wrapping.
    """
    counts = count_words(explode_words(lines, "line"))
    recs = counts.select("word", to_int32("count").alias("count"))
    return recs.select(
        "word", "count",
        record_key("word", folder, name).alias("record_key"),
        protobuf_bytes("word", "count").alias("record"),
        json_key("word", folder, name).alias("json_key"),
        record_json("word", "count").alias("record_json"))


def write_word_store(entries: DataFrame, out_dir: str) -> None:
    """Write the entries as a keyed table into a new folder.

    Spark creates the folder if missing; an existing folder is an error, so a
    caller's data is never replaced.
    """
    entries.write.mode("errorifexists").parquet(out_dir)


def text_folder_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of each text file at ``folder``, a file or a folder with any files below it."""
    lines = read_text_files(spark, folder)
    return count_words(explode_words(lines, "line", "path"), "path")


def file_word_store(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Count the words of all files and store one protobuf and one JSON entry per word.

    The entries are written to ``out_dir`` (a new run folder by default) and
    read back, with the protobuf bytes shown as upper-case hex.
    """
    out_dir = out_dir or new_run_dir(spark, "file_word_store")
    write_word_store(word_store_entries(file_lines(spark, root)), out_dir)
    stored = spark.read.parquet(out_dir)
    return stored.select("word", "count", "record_key", F.hex("record").alias("record_hex"),
                         "json_key", "record_json")
