"""Groups of identical texts, against their definition. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import duckdb
from pyspark.sql import functions as F

from wordtally.llm import exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, count int"


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    best = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), i == best[t or ""], hashlib.sha256((t or "").encode()).hexdigest())
                   for i, t in rows), key=str)


def test_groups_equal_their_definition(spark):
    draw = random.Random(4)
    rows = [(i, "text %d" % draw.choice([0, 0, 1, draw.randrange(5000)])) for i in range(9000)]
    rows += [(-1, None), (-2, ""), (-3, " "), (-4, "é" * 70_000), (-5, "é" * 70_000), (-6, "é"), (7, "text 0"),
             (7, "text 0"), (None, "text 1"), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(7)
    found = exact_duplicates.exact_duplicates(docs)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)

    left = exact_duplicates.without_exact_duplicates(docs)
    assert left.columns == docs.columns
    winners = {(t or "", r[1]) for r in expected(rows) for i, t in rows if hashlib.sha256((t or "").encode()).hexdigest() == r[4]}
    assert sorted(((r.text or "", r.doc_id) for r in left.collect()), key=str) == sorted(winners, key=str)


def test_frequent_texts_are_found_and_rare_ones_left(spark):
    """More distinct texts than the summary holds: the hot ones are in it all the same."""
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.expr(
        "sha2(string(if(id % 3 = 0, -1, if(id % 10 = 1, -2, id))), 256)").alias("text_sha256"))
    found = {(r.keep_id, r.group_size) for r in exact_duplicates.frequent_winners(docs).collect()}
    twenty = [i for i in range(60_000) if i % 3 and i % 10 == 1]
    assert {(59_997, 20_000), (max(twenty), len(twenty))} <= found
    assert len(found) <= exact_duplicates.TRACKED


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates.exact_duplicates(docs).count() == 0
    assert exact_duplicates.without_exact_duplicates(docs).count() == 0


def test_copies_of_the_documents_table_equal_sql(spark, sf001, odd):
    for root in (sf001, odd):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
        wanted = con.execute(exact_duplicates.EXACT_DUPLICATES_SQL).fetchall()
        found = exact_duplicates.document_copies(spark, root)
        assert found.dtypes == [("doc_id", "bigint"), ("keep_id", "bigint"), ("group_size", "bigint"), ("kept", "boolean"),
                                ("text_sha256", "string")]
        assert sorted(map(tuple, found.collect())) == sorted(wanted)
