"""The trained model finds the article in layouts that it was not trained on."""

from __future__ import annotations

import random

import numpy as np

from cellspark.llm.html import parse
from cellspark.llm.main_text import ContentModel, Forest, extract, main_texts, train_on, training_page

# A made-up page.
PAGE = """<!doctype html><html><head><title>x</title></head><body><div id="cookie-banner">We use cookies <button>OK</button></div>
<header><a href="/">Site</a></header><nav><ul><li><a href=2>Home</a><li><a href=3>News</a></ul></nav>
<div class="post-content"><h1>Title &amp; more</h1><p>First part with <a href=x>a link</a> and&nbsp;
 space.</p><script>var p = "<p>no</p>"</script><p>The second part is long enough to be real text, you know.<ul><li>item one<li>item two</ul></div>
<section id="comments"><div class="comment"><p>I liked this long article very much, thank you for all this text.</p></div></section>
<form><label>Mail</label><input></form><footer>(c) 2020</footer></body></html>"""
TEXT = "Title & more\nFirst part with a link and space.\nThe second part is long enough to be real text, you know.\nitem one\nitem two"


def test_pages_of_the_table_and_others(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    model = train_on(pages)
    odd = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, PAGE, "c")], "page_id long, html string, text string")
    got = extract(odd, model)
    assert got.columns == ["page_id", "text"]
    assert {r.page_id: r.text for r in got.collect()} == {1: "", 2: "", 3: TEXT}
    html = {r.page_id: r.html for r in pages.collect()}
    for r in extract(pages, model).collect():
        article = html[r.page_id].partition("<article>")[2].partition("</article>")[0]
        assert r.text == "\n".join(t for _, t, _ in parse(article).blocks)
    assert extract(pages.limit(0), model).count() == 0
    rng, texts = random.Random(5), ["some words of a text that was not seen in training at all " * 4]
    right = 0
    for _ in range(200):
        page = training_page(texts, rng)
        want = [t[:-1] for _, t, _ in parse(page).blocks if t.endswith("")]
        right += main_texts([page.replace("", "")], model)[0].split("\n") == want
    assert right >= 170


def test_scripts_hold_no_tags():
    for raw in ("<script>for(i=0;i<n;i++){a[i]=0}</script>", "<SCRIPT>if(a<b)c='<!--'</Script >", "<style>/* it's <b */</style>", "<textarea>x <y</textarea>", "<noscript><style>a<b</style></noscript>"):
        page = parse(f"<body><p>before</p>{raw}<p>after</p><script>x()</script><p>end</p></body>")
        assert [t for _, t, _ in page.blocks] == ["before", "after", "end"], raw


def test_messages_give_exact_marginals():
    tree = parse("<div><p>a<p>b</div><ul><li>c</ul>")
    rng = np.random.default_rng(2)
    model = ContentModel(rng.normal(size=4096), rng.normal(size=(64, 2, 2)))
    forest = Forest.of([tree])
    n = len(tree.nodes)
    weight = np.zeros((n, 2))
    total = 0.0
    for k in range(2**n):
        y = [k >> i & 1 for i in range(n)]
        score = sum(model.node[f] for f, o in zip(forest.feature, forest.owner, strict=True) if y[o])
        score += sum(model.edge[forest.tag[i], y[forest.parent[i]], y[i]] for i in range(1, n))
        total += np.exp(score)
        for i in range(n):
            weight[i, y[i]] += np.exp(score)
    assert np.allclose(model.marginals(forest)[0], weight / total)
