"""Token alignment against a plain version that compares all tokens of a text. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from wordtally.llm import token_alignment as ta

SCHEMA = "doc_id long, text string, row string, links int"


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pair(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        return ta.TokenizerPair(a.read(), b.read())


def spans(ids, table):
    at, found = 0, []
    for i in ids:
        found.append((i, at, at + len(table[i])))
        at += len(table[i])
    return found


def plain(pair, text):
    """Groups and links of a text: every token of A against every token of B."""
    raw = (" " + (text or "")).encode()
    a = pair.a.encode(" " + (text or ""), add_special_tokens=False).ids
    b = pair.b.encode(text or "")
    if not text or b"".join(pair.bytes_a[i] for i in a) != raw or b"".join(pair.bytes_b[i] for i in b) != raw:
        return None
    a, b = spans(a, pair.bytes_a), spans(b, pair.bytes_b)
    links = [(x, y) for x, s, e in a for y, t, f in b if max(s, t) < min(e, f)]
    groups, start = [], 0
    for end in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in t if start <= s and e <= end) for t in (a, b)))
        start = end
    return len(a), len(b), groups, links


def word(draw):
    return "".join(draw.choices("abcdeéñ字ß'", k=draw.randint(1, 9)))


def test_alignment_equals_all_pairs_of_tokens(spark, files, pair):
    draw = random.Random(8)
    texts = [None, "", " ", "▁", "a▁b", "<|endoftext|> <s></s>", "tab\tand  two\n\n spaces ", "\U0001f642" * 9,
             "\x00", "Ünïcödé ½ 字字 don't", "a \x1c b \xa0 c\u2003 d \x85 , e . 5 's  's", "a▁ b", "same text", "same text"]
    texts += [" ".join(word(draw) for _ in range(draw.randint(1, 60))) for _ in range(30)]
    rows = [(i // 2 if i else None, t, "x", 1) for i, t in enumerate(texts)]
    found = ta.score_alignments(ta.aligned_documents(spark.createDataFrame(rows, SCHEMA), *files), 32_000)
    wanted = [plain(pair, t) for t in texts]
    docs = Counter(p for w in wanted if w for p in set(w[3]))
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(n, most.get(a, 0))
    expected = [(i, 0, 0, 0, 0, 0, 0, "") if w is None else
                (i, w[0], w[1], len(w[2]), len(w[3]), sum(docs[p] == most[p[0]] for p in w[3]), sum(docs[p] for p in w[3]),
                 hashlib.sha256(";".join(w[2]).encode()).hexdigest()) for (i, *_), w in zip(rows, wanted)]
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_fragments_join_in_any_order(pair):
    """Ranges that cut tokens and groups anywhere give the same whole, however they are bracketed."""
    draw = random.Random(2)
    text = " ".join(word(draw) for _ in range(80))
    (ids,) = pair.encode([text])
    whole = ta.aligned(pair, *ids)
    total = len(text.encode()) + 1
    for _ in range(60):
        cuts = sorted(draw.sample(range(1, total), draw.randint(1, 40)))
        parts = [ta.range_fragment(pair, *ids, s, e) for s, e in zip([0, *cuts], [*cuts, total])]
        left = reduce(lambda x, y: ta.joined(pair, x, y), parts, ta.Fragment(True))
        while len(parts) > 1:
            at = draw.randrange(len(parts) - 1)
            parts[at:at + 2] = [ta.joined(pair, parts[at], parts[at + 1])]
        for found in (left, ta.joined(pair, ta.Fragment(True), parts[0])):
            assert (found.groups, found.n_a, found.n_b, found.n_groups) == (whole.groups, whole.n_a, whole.n_b, whole.n_groups)
            assert (found.pairs == whole.pairs).all() and (found.times == whole.times).all()
            assert not len(found.tail_a) + len(found.tail_b)


def test_long_documents_equal_uncut_ones(spark, files, pair, monkeypatch):
    draw = random.Random(5)
    texts = [" ".join(word(draw) for _ in range(40_000)), "字" * 100_000, "a  b " * 60_000, "x" * 40_000 + " y" * 40_000,
             " ".join(["one two"] * 20_000) + "▁"]
    assert [len(list(ta.text_ranges(t))) > 1 for t in texts] == [True, False, True, True, True]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    monkeypatch.setattr(ta, "JOINED", 2)
    found = {r.doc_id: r for r in ta.aligned_documents(docs, *files).collect()}
    for i, text in enumerate(texts):
        (ids,) = pair.encode([text])
        whole = ta.aligned(pair, *ids) if ids else ta.Fragment()
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (whole.n_a, whole.n_b, whole.n_groups)
        assert found[i].groups_sha256 == (hashlib.sha256(whole.groups[:-1]).hexdigest() if ids else "")
        assert [x.pair for x in found[i].links] == whole.pairs.tolist()
        assert np.array_equal([x.times for x in found[i].links], whole.times)


def test_words_are_forgotten_beyond_a_bound(pair, monkeypatch):
    draw = random.Random(3)
    texts = [" ".join(word(draw) for _ in range(20)) for _ in range(30)]
    first = [x.groups for x in pair.align(texts)]
    monkeypatch.setattr(ta, "KNOWN_WORDS", 5)
    assert [x.groups for t in texts for x in pair.align([t])] == first
    assert first == [ta.aligned(pair, *ids).groups for ids in pair.encode(texts)]


def test_no_documents(spark, files):
    assert ta.score_alignments(ta.aligned_documents(spark.createDataFrame([], SCHEMA), *files), 32_000).count() == 0
