"""Operators on documents, against brute force and with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordtally.llm import decontamination, fingerprints, mixing, near_duplicates, token_files
from wordtally.llm.common import n_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, document string, score int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", "y", 1) for i, t, s in rows], SCHEMA)


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


# --- mixing -----------------------------------------------------------------

def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, cap=2.0) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / total > cap * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: cap * sizes[s] for s in above}
        left -= sum(cap * sizes[s] for s in above)
        free -= above
    return target


def test_mix_meets_its_targets(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(["w"] * draw.choice([1, 5, 5, 30, draw.randint(1, 400)])), draw.choice(["a", "a", "a", "b", "c", None]))
            for i in range(600)] + [(700, None, "a"), (701, "", None), (5, "w w", "b"), (5, "w w", "b")]
    found = mixing.mix_documents(table(spark, rows), n_words(F.col("text"))).select(
        "document.doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(found) == len(rows)
    sizes = {s: sum(len(WORDS.findall(t or "")) for _, t, x in rows if x == s) for s in {r[2] for r in rows}}
    targets = expected_targets(sizes)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(targets[source])
        assert sum(r.copies * r.size for r in own) == pytest.approx(targets[source], rel=0.03)
        assert all(0 <= r.copies <= 2 for r in own)


def test_mix_of_nothing(spark):
    assert mixing.mix_documents(table(spark, []), n_words(F.col("text"))).count() == 0
    assert mixing.mixed_corpus(table(spark, [(1, "a b", None)])).columns == table(spark, []).columns


# --- near duplicates --------------------------------------------------------

def brute_groups(rows, words=5):
    sets = []
    for _, text, _ in rows:
        w = WORDS.findall((text or "").lower())
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = {i: i for i, _, _ in rows}
    changed = True
    links = [(a[0], b[0]) for (a, x), (b, y) in itertools.combinations(zip(rows, sets), 2)
             if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group, [len(s) for s in sets]


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(9)
    rows = [(i, " ".join(prose(i, draw.randint(3, 60))), "a") for i in range(20, 50)]
    for i in range(50, 150):  # copies with up to a few words changed, chains included
        words = draw.choice(rows)[1].split()
        for _ in range(draw.randint(0, 2)):
            words[draw.randrange(len(words))] = "changed%d" % draw.randrange(99)
        rows.append((i, " ".join(words).upper() if i % 3 else "  ".join(words), "a"))
    rows += [(1, "", "a"), (2, " \n", "a"), (3, None, "a"), (4, "one two", "a"), (5, "One\ttwo", "a")]
    draw.shuffle(rows)
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    groups, sizes = brute_groups(rows)
    assert {i: r.component_id for i, r in found.items()} == groups
    assert [found[i].n_shingles for i, _, _ in rows] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_near_duplicates_of_odd_rows(spark):
    rows = [(7, "a b c d e f", "x"), (7, "a b c d e f", "x"), (7, "g h i j k l", "x"), (9, "g h i j k l", "x"), (None, "g h i j k l", "x")]
    docs = table(spark, rows)
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == \
        [(0, 0, True), (7, 7, True), (7, 7, True), (7, 7, True), (9, 7, False)]
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id or 0 for r in left.collect()) == [0, 7]
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_a_large_group_of_near_copies_is_one_group(spark):
    base = prose(1, 80)
    rows = [(i, " ".join(base[:i % 80] + ["x%d" % i] + base[i % 80 + 1:]), "a") for i in range(1500)]
    found = near_duplicates.near_duplicates(table(spark, rows)).agg(F.max("component_id"), F.sum(F.col("kept").cast("int"))).first()
    assert tuple(found) == (0, 1)


def test_all_separately_edited_copies_join_their_original(spark):
    """The copies are less like each other than the threshold, so only the original joins them."""
    draw, base = random.Random(12), prose(2, 200)
    rows = [(500, " ".join(base), "a")]
    for i in [*range(500), *range(501, 1001)]:
        words = list(base)
        for at in draw.sample(range(5, 195), 4):
            words[at] = "x%d" % draw.randrange(10**9)
        rows.append((i, " ".join(words), "a"))
    # Each copy alone with the original is one group, so all of them are.
    assert all(set(brute_groups([rows[0], copy])[0].values()) == {min(500, copy[0])} for copy in rows[1:])
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(table(spark, rows)).collect()}
    assert found == {i: 0 for i in range(1001)}


# --- token files ------------------------------------------------------------

TEXTS = [None, "", "it's a dog's. life!!! ok...", "É. à,, b.c..d x1.5 5.6 ''s", "<|endoftext|> a<|endoftext|>b", "\x1c a\x85b c",
         "€., ǘ é.", "日本語。テスト 123", "\n\n  x  \n", "The the THE the, the. " * 3000]


@pytest.mark.parametrize("bits", [1, 3, 8, 13, 16, 17, 20])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(1).integers(0, 2**bits, 1001).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_ids(packed, bits, 1001) == ids).all()
    assert (token_files.unpack_ids(packed, bits, 13, 507) == ids[507:520]).all()


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(100 - i, t, "a") for i, t in enumerate(TEXTS)] + [(3, " ".join(prose(4, 500)), "a")]
    found = sorted(token_files.token_corpus(table(spark, rows)).collect(), key=lambda r: r.doc_id)
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_corpus(table(spark, [])).count() == 0


# --- fingerprints -----------------------------------------------------------

def test_window_entropies_equal_their_definition():
    raw = np.random.default_rng(0).integers(97, 110, 300).astype(np.uint8)
    for at, found in enumerate(fingerprints.window_entropies(raw)):
        share = np.unique(raw[at:at + fingerprints.WINDOW], return_counts=True)[1] / fingerprints.WINDOW
        assert found == pytest.approx(-(share * np.log2(share)).sum(), abs=1e-5)


def test_fingerprints_of_edits_and_next_documents(spark):
    rows = [(i, " ".join(prose(i, 30 * i)), "a") for i in range(1, 12)] + [(20, None, "a"), (21, "é", "a"), (22, " ".join(prose(3, 90)), "a")]
    found = {r.doc_id: r for r in fingerprints.compare_with_next(table(spark, rows), parts=4).collect()}
    texts = [t or "" for _, t, _ in rows]
    for (doc_id, _, _), text, following in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        edited = text[:len(text) - len(text) // 4] + following[:len(text) // 4]
        row = found[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        # What is taken over from the unedited text changes nothing.
        assert row.edited_fingerprint == fingerprints.fingerprint(fingerprints.selected_windows(edited.encode())[1]).tobytes().hex()
        if len(text) > 500:
            assert row.near_edited > 0.5 > 0.2 > row.near_next
    assert found[3].fingerprint == found[22].fingerprint


def test_fingerprints_of_one_and_no_document(spark):
    only = fingerprints.compare_with_next(table(spark, [(4, "abc " * 99, "a")])).collect()
    assert [(r.doc_id, r.near_next) for r in only] == [(4, 1.0)]
    assert fingerprints.compare_with_next(table(spark, [])).count() == 0


# --- benchmark leaks --------------------------------------------------------

QUESTION = "A farmer named Alice has 12 apples and gives 5 km of rope to Bob before Alice walks home with 12 friends in the evening rain."


def leaks(spark, texts):
    items = spark.createDataFrame([(1, QUESTION), (2, None), (3, "too short"), (1, QUESTION)], "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.find_leaks(table(spark, [(i, t, "a") for i, t in texts]), items).collect()}


def test_questions_are_found_with_other_values(spark):
    filler = " ".join(prose(8, 60))
    renamed = QUESTION.replace("Alice", "Carol").replace("12", "7,500").replace("Bob", "Dan").replace("km", "miles")
    # One value of the question stands for several here, so this is another text in the same mould.
    mixed = "A farmer named Carol has 3 apples and gives 4 kg of rope to Carol before Erin walks home with 9 friends in the evening rain."
    texts = [(1, filler + ". " + QUESTION + " " + filler), (3, renamed), (4, mixed), (5, filler), (6, None),
             (7, ""), (None, QUESTION), (1, "again")]
    assert leaks(spark, texts) == {(1, 1), (3, 1), (None, 1)}


def test_names_that_start_sentences_can_change(spark):
    asked = "Tom has 5 apples. Mary gives him 3 more apples. Tom then eats 2 of them. How many apples are left?"
    changed = asked.replace("Tom", "Sam").replace("Mary", "Nina").replace("5", "9").replace("3", "4")
    items = spark.createDataFrame([(1, asked)], "item_id long, text string")
    texts = [asked, changed, "Solve this.\n" + changed + "\nThen rest.", "Tom has 5 dogs. Mary walks them. How many apples are left?"]
    found = decontamination.find_leaks(table(spark, [(i, t, "a") for i, t in enumerate(texts)]), items).collect()
    assert {r.doc_id for r in found} == {0, 1, 2}


def test_short_questions_and_sums_are_found(spark):
    asked = ["Who wrote Hamlet?", "What is 12 + 7 * 3 - 4 + 18 / 6 - 5 + 2?"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    texts = ["Now then. " + asked[0] + " Nobody knows.", "Question: " + asked[1], "Who wrote Macbeth?",
             "What is 13 + 8 * 4 - 5 + 19 / 7 - 6 + 3?"]
    found = decontamination.find_leaks(table(spark, [(i, t, "a") for i, t in enumerate(texts)]), items).collect()
    assert {(r.doc_id, r.item_id, r.share) for r in found} == {(0, 0, 1.0), (1, 1, 1.0)}


def test_leaking_documents_go(spark):
    docs = table(spark, [(1, QUESTION, "a"), (1, "another text of the same id", "a"), (2, None, "a")])
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    left = decontamination.without_leaks(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2]
    assert decontamination.without_leaks(docs, items.limit(0)).count() == 3
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
