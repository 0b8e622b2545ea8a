"""Operators on web pages and the classifiers. All pages and texts are made up for the tests."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest

from wordtally.llm import languages, main_text, quality, toxicity, url_rules
from wordtally.llm.composed_pages import compose_page

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
         ("example.com", "/en/x", "allow")]


# --- address rules ----------------------------------------------------------

def brute_rule(host: str, path: str):
    fit = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fit, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return (best[0] + best[1], best[2]) if best else (None, "allow")


def test_rules_equal_brute_force(spark):
    draw = random.Random(2)
    hosts = ["com", "example.com", "www.example.com", "a.www.example.com", "notexample.com", "example.net", "net", "example.com.org", "foo.com!bar", "a.net!x",
             "WWW.Example.COM", "ex-ample.com", "", "x..com"]
    urls = [f"http{draw.choice(['', 's'])}://{draw.choice(hosts)}{draw.choice(['', '/', '/en/', '/en', '/en/xy', '/es/1', '?/en/', '#a'])}"
            for _ in range(400)] + [None, "", "no scheme/en/", "a://b://c/en/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, url_rules.RULES)
    found = url_rules.judge_urls(pages, rules).select("page.page_id", "host", "path", "rule", "verdict").collect()
    assert len(found) == len(urls)
    for row in found:
        rest = (urls[row.page_id] or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *brute_rule(host, path)), urls[row.page_id]


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, url_rules.RULES)
    assert [r.verdict for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()] == ["block"]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


# --- main text --------------------------------------------------------------

PAGE = """<html><head><title>Title</title><style>p{}</style></head><body><div class="cookie-notice"><p>We use cookies.</p></div>
<nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav><article><h1>The river &amp; the town</h1>
<p>The river had risen   for three days before anyone in the town noticed it.<p>By the evening, <b>two</b> bridges&nbsp;were
closed<br>and the market moved uphill.</p><script>var a = "<p>no</p>";</script></article>
<div class="comments"><p>Great post!</p></div><footer>&copy; 2021 Example</footer></body></html>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x"), (1, PAGE, "x")], "page_id long, html string, text string")
    found = main_text.main_texts(pages).select("page.page_id", "text").collect()
    want = ("The river & the town\nThe river had risen for three days before anyone in the town noticed it.\n"
            "By the evening, two bridges were closed and the market moved uphill.")
    assert sorted((r.page_id, r.text) for r in found if r.page_id < 4) == [(1, want), (1, want), (2, ""), (3, "")]
    assert main_text.main_texts(pages.limit(0)).count() == 0


@pytest.mark.parametrize("tag", ["<svg class=x />", "<button>no", "<select-box>", "<template/>", "<svg><g><path d=1></g></svg>",
                                 "<select><option>no<option>no</select>", "<button><b>no</b></button>"])
def test_text_after_controls_and_drawings_stays(tag):
    found = main_text.page_blocks(f"<article><p>One.</p>{tag}<p>Two.</p></article><p>Three.</p>")
    assert [b.text for b in found] == ["One.", "Two.", "Three."]


@pytest.mark.parametrize("tag", ["<a title=Ann's>", '<img alt="6" tall">', "<a title='>'>", '<i class="open>'])
def test_text_after_stray_quotes_stays(tag):
    found = main_text.page_blocks(f"<article>{tag}<p>One.</p><p>It's two.</p></article>")
    assert [b.text for b in found] == ["One.", "It's two."]


def test_every_word_and_level_counts():
    def features(page):
        return main_text.block_features(main_text.page_blocks(page)[0]).tolist()
    words, deep = "word " * 40, "<div class='a b c d e f g h i'>" * 70
    assert features(f"<p>{words}one") != features(f"<p>{words}two")
    assert features(f"<nav>{deep}text") != features(f"<main>{deep}text")
    assert features(f"<div class='{'x ' * 20}menu'>text") != features(f"<div class='{'x ' * 20}story'>text")
    assert [b.text for b in main_text.page_blocks(f"<p>One.</p><nav>{deep}x</nav><p>Two.")] == ["One.", "x", "Two."]


def test_blocks_of_unseen_layouts():
    labeller, draw = main_text.trained_labeller(), np.random.default_rng(4711)
    right = kept = wanted = 0
    for _ in range(200):
        page, article = compose_page(draw)
        got = main_text.article_texts([page], labeller)[0].split("\n")
        own = [b.text for b in main_text.page_blocks(page) if b.text in article]
        kept, wanted, right = kept + len(got), wanted + len(own), right + sum(t in article for t in got)
    assert right / kept > 0.95 and right / wanted > 0.98


# --- language ---------------------------------------------------------------

def test_markup_is_removed_in_linear_time():
    started = time.process_time()
    assert languages._MARKUP.sub("", "a <b>c</b> <script>" + "<script>" * 50_000 + "d") == "a c "
    assert languages._MARKUP.sub("", "<" * 50_000) == ""
    assert time.process_time() - started < 2


SAMPLES = {"en": "the cat and the dog were in the garden with their friends while it was raining",
           "de": "der hund und die katze waren im garten mit ihren freunden während es geregnet hat",
           "fr": "le chien et le chat étaient dans le jardin avec leurs amis pendant que il pleuvait"}


def test_language_from_all_evidence(spark):
    docs = spark.createDataFrame([(text, lang) for lang, text in SAMPLES.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    rows = [(i, f"http://{lang}{i % 3}.example.com/{lang}/{i}", f'<html lang="{lang}"><p>{text[5:60]}</p>')
            for i, (lang, text) in enumerate(list(SAMPLES.items()) * 10)]
    rows += [(100, "http://de0.example.com/de/1", None),          # address and host only
             (101, "http://other.example.org/", "<html lang=en><p>" + SAMPLES["fr"]),  # the text outweighs a wrong declaration
             (102, None, ""), (0, rows[0][1], rows[0][2])]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = languages.page_languages(pages, docs).select("page.page_id", "language", "probability", "text_language").collect()
    assert len(found) == len(rows) and all(0 < r.probability <= 1 for r in found)
    by_id = {r.page_id: r.language for r in found}
    assert [by_id[i] for i in range(30)] == list(SAMPLES) * 10
    assert (by_id[100], by_id[101]) == ("de", "fr")
    assert languages.page_languages(pages.limit(0), docs).count() == 0
    assert languages.page_languages(pages, docs.limit(0)).where("language is null").count() == len(rows)


# --- classifiers ------------------------------------------------------------

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label int, quality string"


def documents(spark, bad_text, n=400):
    """Every fourth document has text of the bad kind; half of all are labelled."""
    draw = random.Random(6)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices("aeinorst", k=draw.randint(2, 8))) for _ in range(draw.randint(20, 90))]
        text = bad_text(words, draw) if i % 4 == 0 else " ".join(words) + "."
        rows.append((i, text, draw.choice(["en", None]), draw.choice(["a", "b"]), len(text), 5, "x"))
    odd = [(n, None, None, None, None, None, None), (n + 1, "", "en", "a", 0, 1, "x"), (1, rows[1][1], "en", "a", 9, 1, "x"),
           (None, "no id", "en", "a", 5, 1, "x"), (n + 2, "long " * 50_000, "en", "a", 250_000, 1, "x")]
    labels = [(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(n) if i % 8 < 5] + [(None, 1, 0), (3, None, None)]
    return spark.createDataFrame(rows + odd, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), n


def test_quality_of_unlabelled_documents(spark):
    docs, labels, n = documents(spark, lambda words, draw: "!! ".join(words[:9] * 5).upper())
    found = quality.score_quality(docs, labels).select("document.doc_id", "quality", "kept").collect()
    assert len(found) == n + 5 and all(0 <= r.quality <= 1 for r in found)
    unseen = [r for r in found if r.doc_id is not None and r.doc_id < n and r.doc_id % 8 >= 5]
    assert np.mean([r.kept for r in unseen if r.doc_id % 4]) > 0.97
    assert np.mean([r.kept for r in found if r.doc_id is not None and r.doc_id < n and r.doc_id % 4 == 0]) < 0.05
    left = quality.good_documents(docs, labels)
    assert left.columns == docs.columns
    assert quality.good_documents(docs, labels.limit(0)).count() == n + 5
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_toxicity_of_held_out_documents(spark):
    def insult(words, draw):
        at = draw.randrange(len(words))
        return " ".join(words[:at] + [draw.choice(["blorgface", "blorghead", "zwikkel,"])] + words[at:])

    docs, labels, n = documents(spark, insult)
    found = toxicity.score_toxicity(docs, labels.where("doc_id % 3 <> 0")).select("document.doc_id", "score", "flagged").collect()
    assert len(found) == n + 5 and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.doc_id is not None and r.doc_id < n and r.doc_id % 3 == 0]
    toxic = np.array([r.doc_id % 4 == 0 for r in held])
    predicted = np.array([r.score >= toxicity.TOXIC_SCORE for r in held])
    assert predicted[toxic].mean() > 0.9 and predicted[~toxic].mean() < 0.1
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("score > 0").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_copies_are_learned_from_once():
    draw = random.Random(4)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(20)]
    near = [text.rsplit(" ", 3)[0] + " x y z" for text in texts]
    kept = toxicity.first_of_copies([toxicity.word_features(t) for t in [*texts, *texts, *near, "", None]])
    assert kept[:20].all() and not kept[20:40].any() and kept[40:60].sum() <= 2
    assert kept[60] and not kept[61]


# --- all stages -------------------------------------------------------------

def test_pipeline_over_stored_tables(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = sorted(corpus_pipeline.run(spark, root).collect(), key=lambda r: r.start)
    assert found and [r.start for r in found[1:]] == [r.start + r.n_tokens for r in found[:-1]]
