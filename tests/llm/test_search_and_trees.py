"""Ranked search, conversation trees and page texts against plain Python on
small made-up tables with odd rows in them."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import pytest

from meterflow.llm import main_text, page_tree, ranked_search, turn_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return [t.translate(UPPER_TO_LOWER) for t in TERM.findall(text or "")]


def ranked(docs, items, top=10):
    """Every document scored for every item."""
    held = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs if terms(t)]
    n, length = len(held), sum(x[2] for x in held)
    df = Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in items:
        scored = []
        for doc_id, tf, own in held:
            m = 10 + 90 * own * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                        for t in set(terms(text)) if tf[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item, i + 1, None if null else d, -s) for i, (s, null, d) in enumerate(sorted(scored)[:top])]
    return sorted(out, key=str)


def search_rows():
    words = "the of and river stone ÉCLAIR éclair bridge lamp 42 x".split()
    docs = [(i, " ".join(words[(i * j + j // 3) % len(words)] for j in range(1, 3 + i % 40))) for i in range(150)]
    docs += [(1000 + i, "the river, the stone") for i in range(120)]  # copies
    return [*docs, (500, None), (501, ""), (502, "!?"), (None, "lamp lamp"), (7, "lamp bridge"), (503, "the " * 5000 + "lamp")]


ITEMS = [(1, "The LAMP of the river"), (2, "Éclair? éclair!"), (3, None), (4, ""), (5, "unheard"), (6, "42 x and"), (6, "stone"), (1, "The LAMP of the river"), (None, "bridge")]


@pytest.mark.parametrize("sizes", [(16384, 64), (40, 4)])
@pytest.mark.parametrize("block_terms", [10**6, 3])
def test_search_matches_scoring_every_document(spark, monkeypatch, sizes, block_terms):
    monkeypatch.setattr(ranked_search, "TREE_DOCUMENTS", sizes[0])
    monkeypatch.setattr(ranked_search, "LEAF_DOCUMENTS", sizes[1])
    docs = spark.createDataFrame([(i, t, "clash") for i, t in search_rows()], "doc_id long, text string, path string").repartition(3)
    items = spark.createDataFrame([(i, t, "clash") for i, t in ITEMS], "item_id long, text string, m string")
    got = ranked_search.rank_documents(docs, items, block_terms=block_terms)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(search_rows(), list(dict.fromkeys(ITEMS)))


def test_search_without_documents_or_items(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(none, items).collect() == []
    assert ranked_search.rank_documents(some, items.limit(0)).collect() == []


def test_subtrees_below_the_tenth_score_are_left_out():
    import numpy as np

    paths = [np.array([t], ">u4").tobytes() for t in [0] * 200 + [1] * 200]
    one = np.array([1], "<i4").tobytes()
    tree = ranked_search.DocumentTree(np.arange(400), np.full(400, 100), paths, [one] * 400, 2)
    bound = tree.limits[:, [1]] @ np.array([5])
    assert len(tree.spans) > 2 and sorted(set(bound.tolist()))[0] == 0
    weights = np.array([0, 5])
    assert [d for _, d in tree.search(np.array([1]), np.array([5]), weights, [], 10)] == list(range(200, 210))


# Chat turns made up for the tests.
TURNS = [
    *[(c, t, r, x) for c in range(30) for t, (r, x) in enumerate([("system", "Be kind."), ("user", f"Question {c % 4}"), ("assistant", f"Answer {c % 3}")])],
    *[(c, 0, "system", "Be kind.") for c in range(100, 140)],
    (200, None, "user", None), (200, 1, None, "é" * 50), (201, None, "user", ""), (201, 1, "", "é" * 50), (202, 5, "user", "same"), (202, 5, "user", "same"),
    (None, 0, "user", "nobody's"), (-3, 0, "user", "long " * 5000),
]


def tree_of(turns):
    convs, members, ends, children = defaultdict(list), defaultdict(list), defaultdict(list), Counter()
    for c, t, r, x in turns:
        if c is not None:
            convs[c].append((t is not None, t or 0, r or "", x or ""))
    for c in sorted(convs):
        said = tuple(x[2:] for x in sorted(convs[c]))
        ends[said].append(c)
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
    for node in members:
        children[node[:-1]] += bool(node)
    leaves, saved = Counter(), Counter()
    for node in members:
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items()), key=str)


@pytest.mark.parametrize("stretch", [10_000, 7, 1])
def test_conversation_tree_matches_plain_sets(spark, monkeypatch, stretch):
    monkeypatch.setattr(turn_tree, "TREE_CONVERSATIONS", stretch)
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS], "conv_id long, turn long, role string, text string, ids string")
    got = turn_tree.conversation_tree(turns)
    assert got.columns == turn_tree.NODE_COLUMNS
    assert sorted(map(tuple, got.collect()), key=str) == tree_of(TURNS)


def test_empty_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_tree.conversation_tree(none).collect() == []
    turnless = spark.createDataFrame([(4, [], []), (2, [], [])], "conv_id long, ids array<long>, sizes array<long>")
    assert [tuple(r)[:7] for r in turn_tree.prefix_nodes(turnless).collect()] == [(2, 0, None, 2, 0, 1, 0)]


# Web pages made up for the tests.
PLAIN_PAGE = """<html><body><div>Home Shop Contact us</div><div>Visit our shop, open every day from nine to five.</div>{extra}
<div><h2>{title}</h2><p>{text}</div><div>All rights reserved by the makers of this site</div></body></html>"""
MARKED_PAGE = """<!DOCTYPE html><body class="has-sidebar"><header><h1>Site</h1></header><div id="sideBar"><p>Latest news</div><main><article class=post>
<header><h1>A &amp; B</h1></header><p>One<br>two&nbsp; three <a href="/x">link</a>, <b>bold<p>next &#233;</b> &lt;tag&gt;<script>var x = "</p>";</script>
<form><p>Sign up<input></form><ul class="share-links"><li>Post</ul><ul><li>first<li>second</ul><table><tr><td>cell</table></article>
<section class="comments"><article><p>Nice!</article></section></main><footer>&copy; us</footer>"""


def test_marked_article():
    assert main_text.main_text(MARKED_PAGE) == "A & B\nOne two three link, bold\nnext é <tag>\nfirst\nsecond\ncell"


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("no markup &amp; more", "no markup & more"), ("<p>cut <b", "cut"), ("<script>never closed", ""), ("a<!-- never closed", "a"),
    ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"), ("</div></p><p>stray</i> ends", "stray ends"), ("<p title='>'>quoted</p>", "quoted"),
    ('<p>1 < 2 and <a href="x>broken</a></p>', "1 < 2 and broken")])
def test_odd_html(html, text):
    assert main_text.main_text(html) == text


def test_wrapper_tells_template_from_article(spark):
    """Nothing in these pages names their parts; only comparing them does."""
    pages = [(i, "http://a.example.org/%d" % i, PLAIN_PAGE.format(
        title=f"Title {i}", text=f"Text number {i} " * (1 + i % 5), extra="<div>Now: a sale of everything we have in store</div>" if i % 3 == 0 else "")) for i in range(40)]
    odd = [(100, None, "<p>alone</p>"), (101, "http://b.example.org", None), (None, "not a url", "<p>x</p>"), (1, pages[1][1], pages[1][2])]
    rows = spark.createDataFrame([(*p, "clash") for p in pages + odd], "page_id long, url string, html string, host string").repartition(5)
    got = defaultdict(list)
    for r in main_text.extract_main_text(rows).collect():
        got[r["page_id"]].append(r["text"])
    want = {i: [f"Title {i}\n" + " ".join([f"Text number {i}"] * (1 + i % 5))] for i in range(40)}
    want[1] *= 2
    assert dict(got) == want | {100: ["alone"], 101: [""], None: ["x"]}
    assert main_text.extract_main_text(rows.limit(0)).collect() == []


def test_tree_matching_skips_regions_that_one_page_lacks():
    tree = lambda html: page_tree.parse(html)[0].children[0]
    a, b = tree("<body><div><ul></ul></div><div><table></table></div>"), tree("<body><div><table></table></div>")
    assert page_tree.match_weight(a, b) == 9
    assert [(x.label, y.label) for x, y in page_tree.align(a, b)] == [("body", "body"), ("div", "div"), ("table", "table")]
