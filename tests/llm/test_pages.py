"""Main text and urls of web pages."""

from itertools import product

import numpy as np

from tunestar.llm import url_filter
from tunestar.llm.boosted_trees import fit_trees
from tunestar.llm.html_text import default_extractor, extract_text, parse
from tunestar.llm.training_pages import _Page
from tunestar.llm.url_filter import Rule, Segmenter, judge_urls

# A page made up for the test.
PAGE = """<html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice">We use cookies.</div>
<div class=ad>Buy this, it is good.</div><article><h1>Big &amp; bold</h1><p><b>First
 block,&nbsp;with <i>mark</i>up.<br><p>Second &lt;block&gt;.</p><form><label>Your mail</label><input></form></article>
<aside><p>Read also this, and that.</p></aside><section id=comments><p>I liked it, thanks for writing.</p></section>
<footer>&copy; example</footer>"""


def test_main_text(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (1, "u", PAGE), (4, "u", "<<p a='>&#xZ; <!-- x"), (5, "u", "<div>" * 3000)]
    found = extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    text = "Big & bold\nFirst block, with markup.\nSecond <block>."
    assert [(r["text"], r["n_chars"]) for r in found if r["page_id"] == 1] == [(text, len(text))] * 2
    assert {r["page_id"]: r["text"] for r in found if r["page_id"] in (2, 3)} == {2: "", 3: ""}
    assert len(found) == 6


def test_names_after_many_others_count():
    utilities = " ".join(f"mt-{i} flex" for i in range(60))
    assert parse(f'<div class="{utilities} sidebar">x</div>').names[-1][-1] == "sidebar"


def test_states_of_wrappers_say_nothing_about_the_article():
    # Articles made up for the test.
    paragraphs = ["The harbour was quiet, and the boats lay still.", "Nobody spoke of the storm that had passed, or of the one to come."]
    article = "<h1>Quiet harbour</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs * 3)
    around = '<nav><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></nav>{}<footer>&copy; Harbour News</footer>'
    text = "\n".join(["Quiet harbour", *paragraphs * 3])
    pages = [f'<body class="{name}">{around.format(f"<article>{article}</article>")}</body>' for name in ("has-sidebar", "page no-banner", "with-comments hasAds")]
    pages += [f"<body>{around.format(f'<div class={name}><article>{article}</article></div>')}</body>" for name in ("no-banner", "has-sidebar", "without-ads")]
    bare = f'<body><div><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></div><div>{article}</div><div>&copy; Harbour News</div></body>'
    assert default_extractor().extract([*pages, bare]) == [text] * 7


def test_held_out_layouts():
    extractor = default_extractor()
    pages = [_Page(seed).html() for seed in range(9000, 9060)]
    right = 0
    for page, text in zip(pages, extractor.extract(pages), strict=True):
        tree = parse(page)
        main = " ".join("".join(t for e, _, t in tree.text if tree.main[e]).split())
        right += "".join(main.split()) == "".join(text.split())
    assert right >= 0.9 * len(pages)


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).uniform(size=(2000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    trees = fit_trees(x[:1500], y[:1500])
    assert ((trees.log_odds(x[1500:]) > 0) == y[1500:]).mean() > 0.95


def test_segmentation():
    segmenter = Segmenter({"free": 50, "bets": 20, "now": 30, "bet": 10})
    assert segmenter.split("freebetsnow") == ("free", "bets", "now")
    assert segmenter.split("") == ()


def test_url_verdicts(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    urls = [
        ("http://Shop.Example.com/en/1?x=/", "shop.example.com", "/en/1", "example.com/en/", "block"),
        ("https://m.www.example.com/en/", "m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://x.com", "x.com", "", None, "allow"),
        ("http://x.com?u=http://y.org/", "x.com", "", None, "allow"),
        ("http://casinobets.example.org/de/9", "casinobets.example.org", "/de/9", None, "block"),
        (None, "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
    ]
    rows = [(i, url[0]) for i, url in enumerate(urls)] + [(100 + i, f"http://news{i % 9}.example.org/de/{i}") for i in range(200)]
    found = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), rules).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert tuple(found[i])[1:5] == (host, path, rule, verdict)
    assert all(found[100 + i]["verdict"] == "allow" for i in range(200))


def test_rare_words_count_in_large_tables(spark, monkeypatch):
    # With few frequent words, all evidence comes by the join and must not change.
    urls = [(i, f"http://{a}{b}.example.org/{c}/{i}") for i, (a, b, c) in enumerate(product(["casino", "garden", "poker", "river"], ["club", "shop"], "xyz"))]
    urls += [(100 + i, f"http://{name}-notes.example.org/jackpots") for i, name in enumerate(["quiet", "quiet"])] + [(0, urls[0][1]), (200, None)]
    table = spark.createDataFrame(urls, "page_id bigint, url string")

    def judged():
        return sorted((r["page_id"], r["verdict"], round(r["log_odds"], 9)) for r in judge_urls(table, []).collect())

    expected = judged()
    assert len(expected) == len(urls)
    monkeypatch.setattr(url_filter, "FREQUENT", 3)
    assert {r[0] for r in judged() if r[1] == "block"} == {r[0] for r in expected if r[1] == "block"} != set()
