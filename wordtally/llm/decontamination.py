"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: each number, name and unit is replaced by a placeholder of
its type. A document that shares windows of template words with a benchmark item
in the same alignment holds the item's wording. The values behind the placeholders
then have to correspond: what stands for one value of the item must be one value in the document
throughout, as when a question was only given new parameters.

A benchmark's windows are few, and Spark, which knows their stored size, sends them to
where the texts are read; it shuffles the texts' windows only for a benchmark too
large for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.common import read_table, stored

WINDOW_WORDS = 8
# Of a window's words, at least so many are literal; the others may be placeholders.
LITERAL_WORDS = 4
# Share of an item's windows that a document holds in one alignment.
MIN_SHARE = 0.3
# Share of the placeholders whose values correspond.
MIN_CONSISTENT = 0.75

UNITS = ("%", "cm", "mm", "km", "m", "kg", "g", "mg", "lb", "oz", "l", "ml", "s", "ms", "h", "min",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "meters", "metres", "miles",
         "feet", "inches", "dollars", "euros", "cents", "percent", "degrees", "usd", "eur")
MARK = "\u0002"


def marked_words(text: Column) -> Column:
    """Lower-case words of a text; a placeholder is a mark, its type (n, u or p) and the value."""
    marked = F.translate(text, MARK, " ")
    # Any capitalised word may be a name, also the first of a sentence; the values tell later.
    marked = F.regexp_replace(marked, r"(?<![\p{L}\p{N}])(\p{Lu}\p{Ll}+)(?!\p{L})", f"{MARK}p$1")
    marked = F.regexp_replace(marked, r"\d+(?:[.,:/]\d+)*+", f"{MARK}n$0")
    marked = F.regexp_replace(marked, rf"{MARK}(n[\d.,:/]+) ?((?i:{'|'.join(UNITS)}))(?!\p{{L}})", f"{MARK}$1 {MARK}u$2")
    return F.regexp_extract_all(F.lower(marked), F.lit(rf"{MARK}\S*[\p{{L}}\p{{N}}%]|[\p{{L}}\p{{N}}]+"), F.lit(0))


def _templates(words: Column) -> Column:
    """Hash of each word, or of its placeholder's type."""
    return F.transform(words, lambda w: F.xxhash64(F.when(w.startswith(MARK), F.substring(w, 1, 2)).otherwise(w)))


def _plain(words: Column) -> Column:
    """Hash of each word or value, never equal to a template's."""
    return F.transform(words, lambda w: F.xxhash64(
        F.lit("plain"), F.when(w.startswith(MARK), F.substring(w, 3, 2**30)).otherwise(w)))


def _windows(templates: Column, width: int | Column = WINDOW_WORDS) -> Column:
    """Hash of each window of template words."""
    last = F.size(templates) - width + 1
    return F.when(last >= 1, F.transform(
        F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(templates, i, width)))) \
        .otherwise(F.array().cast("array<bigint>"))


def _item_windows(questions: DataFrame) -> DataFrame:
    """(item_id, n_windows, width, plain, place, window) of questions given by item_id and item_words.

    Where too few windows have enough literal words, as in short questions and sums, the
    values stay in the windows; an item shorter than a window is one.
    """
    words = F.col("item_words")
    used = F.filter(F.transform(_windows(_templates(words)), lambda x, i: F.struct(
        i.alias("place"), x.alias("window"), F.size(F.filter(F.slice(words, i + 1, WINDOW_WORDS), lambda w: ~w.startswith(MARK)))
        .alias("literal"))), lambda x: x["literal"] >= LITERAL_WORDS)
    width = F.least(F.size(words), F.lit(WINDOW_WORDS))
    sized = (questions.where(F.size(words) > 0).withColumn("used", used).withColumn("width", width)
             .withColumn("plain", (F.size("used") == 0) | (F.size("used") < MIN_SHARE * (F.size(words) - WINDOW_WORDS + 1))))
    template = sized.where("not plain").select("item_id", F.size("used").alias("n_windows"), "width", "plain", F.explode("used").alias("x")) \
        .select("item_id", "n_windows", "width", "plain", "x.place", "x.window")
    plain = sized.where("plain").withColumn("windows", _windows(_plain(words), F.col("width"))) \
        .select("item_id", F.size("windows").alias("n_windows"), "width", "plain", F.posexplode("windows").alias("place", "window"))
    return template.unionByName(plain)


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, with the item.

    Returns one row per document and item: doc_id, doc_key (hash of id and text),
    item_id, share (of the item's windows found in one alignment), first_word
    (where the document's first one starts) and consistent (share of corresponding placeholder values, 1 without any). Null texts and items without
    words match nothing; repeated rows give one result; documents
    without an id are found, too, and keep their null id.
    """
    questions = stored(benchmark.select(F.col(item_id).alias("item_id"), marked_words(F.col(item_text).cast("string"))
                                        .alias("item_words")).distinct(), "benchmark-words")
    items = stored(_item_windows(questions), "benchmark-windows")
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")) \
        .withColumn("doc_key", F.xxhash64("doc_id", "text"))
    words = source.select("doc_id", "doc_key", marked_words(F.col("text")).alias("words"))
    windows = (words.select("doc_id", "doc_key", _templates(F.col("words")).alias("template"))
               .select("doc_id", "doc_key", F.posexplode(_windows(F.col("template"))).alias("at", "window")))
    # Widths of windows with values: none for most benchmarks, WINDOW_WORDS at most.
    for width in sorted(r.width for r in items.where("plain").select("width").distinct().collect()):
        windows = windows.union(words.select("doc_id", "doc_key", _plain(F.col("words")).alias("plain"))
                                .select("doc_id", "doc_key", F.posexplode(_windows(F.col("plain"), width))))
    hits = windows.join(items, "window")
    aligned = (hits.groupBy("doc_id", "doc_key", "item_id", "n_windows", "width", (F.col("at") - F.col("place")).alias("shift"))
               .agg(F.countDistinct("place").alias("found"), F.min("at").alias("first_word"),
                    F.min("place").alias("from_place"), F.max("place").alias("to_place"))
               .where(F.col("found") >= MIN_SHARE * F.col("n_windows")))
    aligned = stored(aligned, "aligned-windows")

    # Values behind the placeholders between the first and the last shared window.
    texts = (source.join(aligned.select("doc_key").distinct(), "doc_key", "left_semi").dropDuplicates(["doc_key"])
             .select("doc_key", marked_words(F.col("text")).alias("words")))
    length = F.col("to_place") - F.col("from_place") + F.col("width")
    both = (aligned.join(texts, "doc_key").join(questions, "item_id")
            .withColumn("pairs", F.arrays_zip(
                F.slice("item_words", F.col("from_place") + 1, length).alias("asked"),
                F.slice("words", F.col("first_word") + 1, length).alias("given")))
            .withColumn("slots", F.filter("pairs", lambda p: p["asked"].startswith(MARK) & p["given"].startswith(MARK))))
    # Each placeholder counts if its value's first counterpart is its own counterpart, both ways.
    first = F.transform("slots", lambda p: (
        (F.element_at(F.filter("slots", lambda q: q["asked"] == p["asked"]), 1)["given"] == p["given"])
        & (F.element_at(F.filter("slots", lambda q: q["given"] == p["given"]), 1)["asked"] == p["asked"])).cast("int"))
    share = F.when(F.size("slots") == 0, 1.0).otherwise(
        F.aggregate(first, F.lit(0), lambda a, b: a + b) / F.size("slots"))
    return (both.withColumn("consistent", share).where(F.col("consistent") >= MIN_CONSISTENT)
            .groupBy("doc_id", "doc_key", "item_id")
            .agg(F.max(F.struct((F.col("found") / F.col("n_windows")).alias("share"), "first_word", "consistent")).alias("best"))
            .select("doc_id", "doc_key", "item_id", "best.*"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    leaks = stored(find_leaks(docs, benchmark).select("doc_key").distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"].cast("string")) == leaks["doc_key"], "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark table."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark")).drop("doc_key")
