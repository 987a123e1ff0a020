"""Phrase mining, ranked search and article extraction against brute-force versions.

All documents and pages here are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from switchboard.llm.collocations import collocations
from switchboard.llm.main_text import extract_main_text, main_text
from switchboard.llm.ranked_search import build_index, search

COLUMNS = "doc_id long, text string, lang string, id string, term string, f int, m int"  # the last four clash with inner names
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    """Prose with set phrases, copies and odd rows, in two languages."""
    rng = random.Random(3)
    phrases = ["New York", "state of the art", "of the", "as well as", "ér uno", "the the the"]
    def prose(n):
        return " ".join(rng.choice(phrases) if rng.random() < .3 else rng.choice("the a of is x1 Ér zwölf".split()) + rng.choice(["", "", ".", ",", "\t"])
                        for _ in range(n))
    out = [(prose(rng.randrange(1, 90)), rng.choice(["en", "de", None])) for _ in range(60)]
    out += [out[0]] * 25  # copies tie in every ranking
    return out + [(None, "en"), ("", None), (" .,\n", "en"), (" ", "de"), ("state of the art " * 3000, "en"), ("en de en de", "de"), ("de en de en", "en")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, lang, "x", None, 1, 7) for i, (text, lang) in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "zwölf without an id", "de", None, None, None, None)], COLUMNS)


def test_collocations_match_counts_of_all_phrases(docs, texts):
    f, total = Counter(), Counter()
    for text, lang in [*texts, ("zwölf without an id", "de")]:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    frequent = {key: a for key, a in f.items() if a >= 5}
    longer = defaultdict(int)
    for (lang, p), a in frequent.items():
        for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
            longer[lang, inner] = max(longer[lang, inner], a)
    found = defaultdict(list)
    for (lang, p), a in frequent.items():
        if len(p) > 1 and 100 * longer[lang, p] < 80 * a:
            score, k = min((2000000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
            found[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    want = {(lang, rank, p.decode(), -a, left, right, total[lang], -score)
            for lang, rows in found.items() for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:20], 1)}
    assert {lang for lang, *_ in want} == {"en", "de", "und"}
    assert {tuple(r) for r in collocations(docs, least=5, per_language=20).collect()} == want


def test_search_matches_scores_of_all_documents(spark, docs, texts):
    items = [(1, "state of the Art the"), (2, "zwölf New York"), (2, "zwölf New York"), (3, None), (4, "?!"), (5, "unknown"), (None, "ér"), (6, "the")]
    counts = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in [*enumerate(t for t, _ in texts), (None, "zwölf without an id")]]
    counts = [(i, tf, tf.total()) for i, tf in counts if tf]
    n_docs, n_terms = len(counts), sum(n for *_, n in counts)
    df = Counter(term for _, tf, _ in counts for term in tf)
    want = set()
    for item, text in set(items):
        scores = []
        for i, tf, n in counts:
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 12 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in tf)
            if score > 0:
                scores.append((-score, i is not None, i))
        want |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:20], 1)}
    index, indexed = build_index(docs)
    found = search(index, indexed, spark.createDataFrame(items, "item_id int, text string"))
    assert indexed == n_docs and index.selectExpr("sum(size(ids))").first()[0] == n_docs
    assert {tuple(r) for r in found.collect()} == want


PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style></head><body class="with-sidebar">
<header><a href="/">Site</a> All the news, every day.</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav>
<div id="wrap"><div class="cookie-notice">We use cookies, as everyone does. Accept them.</div>
<article><h1>A  headline</h1><script>var t = "<p>no</p>";</script><p>First &amp; long paragraph, with <b>bold
text</b>; and <a href="x">a link</a>.<br>It goes on.<p>Second paragraph without an end tag, but with commas, and stops.
<ul><li>one thing<li>another thing</ul><form><label>Your mail</label><input name=a></form></article>
<aside>About the author, who writes a lot. Really a lot.</aside>
<div id="comments"><p>I liked this article a lot, and I write long comments, too. Very long ones.</p></div></div>
<footer>&copy; 2025, the site. All rights reserved.</footer></body></html>"""
ARTICLE = ("A headline\nFirst & long paragraph, with bold text; and a link. It goes on.\n"
           "Second paragraph without an end tag, but with commas, and stops.\none thing\nanother thing")


def test_articles_lose_what_is_around_them(spark):
    pages = [(1, PAGE, "x"), (1, PAGE, "y"), (2, None, None), (3, "", "z"), (4, "no <markup", "z"), (5, PAGE[:PAGE.index("<ul><li>one")], "z"),
             (None, "<p>1 &lt; 2", None), (6, "<form id=all><p>A site within a form, in one piece.</p></form>", "z"), (7, "<nav>menu</nav>", "z")]
    found = extract_main_text(spark.createDataFrame(pages, "page_id int, html string, text string"))
    assert sorted(found.collect(), key=str) == sorted([
        (1, ARTICLE), (1, ARTICLE), (2, ""), (3, ""), (4, "no"), (5, ARTICLE[:ARTICLE.index("\none")]), (None, "1 < 2"),
        (6, "A site within a form, in one piece."), (7, "")], key=lambda row: f"Row(id={row[0]}, text={row[1]!r})")


def test_long_broken_pages_are_read_whole():
    assert main_text("<div>" * 3000 + "<p>deep.</p>" * 20000).count("deep.") == 20000
    assert main_text('<a "' * 30000) == main_text("<!--" * 30000) == ""


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0")
    index, indexed = build_index(none)
    items = spark.createDataFrame([(1, "the")], "item_id int, text string")
    assert search(index, indexed, items).count() == collocations(none).count() == 0
    assert extract_main_text(none, "doc_id", "text").count() == 0
    index, indexed = build_index(docs)
    assert search(index, indexed, items.where("item_id = 0")).count() == 0
