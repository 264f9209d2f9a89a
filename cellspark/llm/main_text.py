"""Main text of web pages by a graphical model over the page's element tree.

Each block element is content or not. Its own marks (tag, the words of its class and id, length and
links of its text) give a node potential, and every pair of parent and child a potential that
depends on the child's tag. Two sweeps of sum-product messages, from the leaves up and back down,
give each element's probability of being content. The same sweeps give the gradient in training.

Training pages are labelled by the way they are made: texts of given pages are set into layouts drawn at
random, with menus, notices, adverts, comments and so on around an article.
"""

from __future__ import annotations

import html
import random
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellspark.llm.html import Page, parse

FEATURES = 4096
TAGS = 64
#: Pages whose text serves in training pages, and training pages made.
SAMPLE, TRAINING_PAGES = 200, 1500

ARTICLE_NAMES = "article content main post entry story body text page single news blog copy prose maincontent".split()
#: Kinds of other parts: tags and names that such parts bear.
OTHER_PARTS = {
    "menu": ("nav ul div header menu", "nav menu navigation navbar breadcrumb breadcrumbs toolbar topbar links tabs pagination toc skip"),
    "header": ("header div", "header masthead banner top branding logo site title search"),
    "footer": ("footer div section", "footer bottom copyright legal colophon imprint credits foot"),
    "sidebar": ("aside div section", "sidebar side widget related recommended popular trending more rail teaser recent tags archive secondary complementary"),
    "notice": ("div section aside dialog", "cookie consent notice banner gdpr privacy alert popup modal overlay newsletter subscribe paywall message disclaimer"),
    "advert": ("div aside section figure", "ad ads advert advertisement sponsored promo sponsor promotion banner dfp adslot adsbygoogle partner commercial"),
    "form": ("form div fieldset", "form search login signup subscribe contact newsletter register input"),
    "comments": ("div section ol ul article", "comments comment respond replies discussion disqus thread reply responses feedback reader user"),
    "share": ("div ul p", "share social sharing follow buttons tools meta byline author print"),
}


def training_page(texts: list[str], rng: random.Random) -> str:
    """A page of random layout whose article blocks end with the mark U+E000."""

    def words(n: int) -> str:
        w = rng.choice(texts).split() or ["a"]
        i = rng.randrange(len(w))
        return html.escape(" ".join(w[i : i + n]))

    def name(choices: str) -> str:
        own = rng.choice(choices.split())
        if rng.random() < 0.4:
            own += rng.choice(["-", "_", " "]) + rng.choice("box area wrap wrapper container inner list item block section slot unit zone left right 1 2".split())
        return rng.choice([f' class="{own}"', f" id='{own}'", f' class="{own}"', f' class="x{rng.randrange(99)} {own}"'])

    def part(kind: str) -> str:
        tags, names = OTHER_PARTS[kind]
        tag = rng.choice(tags.split())
        bare = tag in ("nav", "footer", "aside", "form", "header", "menu", "dialog") and rng.random() < 0.5
        mark = "" if bare else name(names)
        n = rng.randint(1, 7)
        if kind == "comments":
            item = rng.choice(["div", "li", "p", "article"])
            inner = "".join(f"<{item}{name(names) if rng.random() < 0.7 else ''}><p>{words(rng.randint(3, 80))}</p></{item}>" for _ in range(n))
        elif kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and rng.random() < 0.5:
            inner = "<ul>" + "".join(f'<li><a href="/{i}">{words(rng.randint(1, 6))}</a></li>' for i in range(n)) + "</ul>"
        elif kind == "form":
            inner = f"<label>{words(2)}</label><input name=q><button>{words(1)}</button>"
        else:
            inner = rng.choice([words(rng.randint(2, 40)), f"<p>{words(rng.randint(3, 60))}</p>", f"<h4>{words(3)}</h4><p>{words(20)}</p>"])
        if rng.random() < 0.3:
            inner = f"<h{(n := rng.randint(2, 4))}>{words(rng.randint(1, 4))}</h{n}>{inner}"
        return f"<{tag}{mark}>{inner}</{tag}>"

    def block() -> str:
        text = words(rng.choice([2, 8, 30, 90])) + "\ue000"
        kind = rng.random()
        if kind < 0.7:
            return f"<p>{text}" + "</p>" * (rng.random() < 0.8)
        if kind < 0.8:
            return f"<h2>{text}</h2>"
        if kind < 0.9:
            return f"<{(t := rng.choice(['ul', 'ol']))}>" + f"<li>{text}</li>" * rng.randint(1, 4) + f"</{t}>"
        return rng.choice([f"<blockquote>{text}</blockquote>", f"<div>{text}</div>", f"<table><tr><td>{text}</td></tr></table>", f"<section><p>{text}</p></section>"])

    if rng.random() < 0.1:  # nothing but text
        return rng.choice(["", "<html><body>"]) + rng.choice([words(60) + "", "".join(block() for _ in range(3))])
    body = [f"<h1>{words(8)}\ue000</h1>"] + [block() for _ in range(rng.randint(1, 12))]
    for kind in rng.sample(["advert", "share", "sidebar", "notice", "comments"], rng.choice([0, 0, 1, 2])):
        body.insert(len(body) if kind == "comments" else rng.randint(1, len(body)), part(kind))
    tag = rng.choice(["article", "main", "div", "div", "section"])
    mark = "" if tag in ("article", "main") and rng.random() < 0.7 else name(" ".join(ARTICLE_NAMES))
    page = f"<{tag}{mark}>{''.join(body)}</{tag}>"
    before = [part(k) for k in rng.sample(["menu", "header", "notice", "advert", "form"], rng.randint(0, 4))]
    after = [part(k) for k in rng.sample(["sidebar", "comments", "advert", "form", "footer", "share"], rng.randint(0, 4))]
    if rng.random() < 0.3:
        page = f"<div{name('wrapper container page layout row site')}>{page}{part('sidebar')}</div>"
    return f"<html><head><title>{words(5)}</title></head><body>{''.join(before)}{page}{''.join(after)}</body></html>"


class Forest(NamedTuple):
    """Trees of many pages side by side: features of each node, and nodes by depth."""

    parent: np.ndarray
    tag: np.ndarray
    feature: np.ndarray
    owner: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(cls, pages: list[Page]) -> Forest:
        parent, tag, feature, owner, depth = [], [], [], [], []
        for page in pages:
            first = len(parent)
            chars, linked = [0] * len(page.nodes), [0] * len(page.nodes)
            for node, text, links in page.blocks:
                chars[node] += len(text)
                linked[node] += links
            for i, n in enumerate(page.nodes):
                parent.append(first + n.parent if i else -1)
                depth.append(depth[first + n.parent] + 1 if i else 0)
                tag.append(zlib.crc32(n.tag.encode()) % TAGS)
                size = chars[i].bit_length()
                marks = ["", "t" + n.tag, f"s{size}", f"l{4 * linked[i] // chars[i] if chars[i] else 9}", *("w" + w for w in set(n.words))]
                feature += [zlib.crc32(m.encode()) % FEATURES for m in marks]
                owner += [first + i] * len(marks)
        depth_of = np.array(depth)
        return cls(np.array(parent), np.array(tag), np.array(feature), np.array(owner), [np.flatnonzero(depth_of == d) for d in range(max(depth) + 1)])


class ContentModel(NamedTuple):
    #: Log potential of a node for being content, per feature.
    node: np.ndarray
    #: Log potentials by child's tag, parent's state and child's state.
    edge: np.ndarray

    def marginals(self, f: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Per node, the probability of each state; and of each pair of states with its parent."""
        n = len(f.parent)
        local = np.zeros((n, 2))
        local[:, 1] = np.bincount(f.owner, weights=self.node[f.feature], minlength=n)
        pair = self.edge[f.tag]
        up, below = np.zeros((n, 2)), local.copy()
        for nodes in reversed(f.levels[1:]):
            up[nodes] = np.logaddexp(pair[nodes, :, 0] + below[nodes, None, 0], pair[nodes, :, 1] + below[nodes, None, 1])
            np.add.at(below, f.parent[nodes], up[nodes])
        belief, joint = below.copy(), np.zeros((n, 2, 2))
        for nodes in f.levels[1:]:
            rest = belief[f.parent[nodes]] - up[nodes]
            both = rest[:, :, None] + pair[nodes] + below[nodes][:, None, :]
            down = np.logaddexp(rest[:, 0, None] + pair[nodes, 0], rest[:, 1, None] + pair[nodes, 1])
            belief[nodes] = below[nodes] + down
            both -= both.max(axis=(1, 2), keepdims=True)
            joint[nodes] = np.exp(both) / np.exp(both).sum(axis=(1, 2), keepdims=True)
        belief -= belief.max(axis=1, keepdims=True)
        return np.exp(belief) / np.exp(belief).sum(axis=1, keepdims=True), joint


def labelled(page: str) -> tuple[Page, np.ndarray]:
    """A training page and its nodes' labels.

    A node with text of its own is content if that text is marked. Of the others, those that hold
    marked text are, up to the one around the heading; frames around that are not.
    """
    tree = parse(page)
    inside, own = np.zeros(len(tree.nodes), bool), np.zeros(len(tree.nodes), int)
    for node, text, _ in tree.blocks:
        own[node] = 1 if text.endswith("\ue000") else -1
    for i in range(len(tree.nodes) - 1, 0, -1):
        inside[tree.nodes[i].parent] |= inside[i] or own[i] > 0
    frame = next((tree.nodes[i].parent for i, n in enumerate(tree.nodes) if n.tag == "h1" and own[i] > 0), 0)
    while frame > 0:
        frame = tree.nodes[frame].parent
        inside[frame] = False
    label = np.where(own != 0, own > 0, inside)
    blocks = [(n, t.rstrip("\ue000"), min(links, len(t))) for n, t, links in tree.blocks]
    return Page(tree.nodes, blocks), label


def train(texts: list[str], pages: int = TRAINING_PAGES, rounds: int = 120) -> ContentModel:
    """A model fitted to `pages` labelled pages made of the texts, by ascent on the labels' likelihood."""
    rng = random.Random(11)
    made = [labelled(training_page(texts or ["a few words of text"], rng)) for _ in range(pages)]
    forest, label = Forest.of([p for p, _ in made]), np.concatenate([y for _, y in made]).astype(int)
    child = np.flatnonzero(forest.parent >= 0)
    place = (forest.tag[child], label[forest.parent[child]], label[child])
    seen_edge, seen_node = np.zeros((TAGS, 2, 2)), np.bincount(forest.feature, weights=label[forest.owner], minlength=FEATURES)
    np.add.at(seen_edge, place, 1)
    model = ContentModel(np.zeros(FEATURES), np.zeros((TAGS, 2, 2)))
    squares = [np.full(FEATURES, 1e-3), np.full((TAGS, 2, 2), 1e-3)]
    for _ in range(rounds):
        p, joint = model.marginals(forest)
        edge = seen_edge.copy()
        np.subtract.at(edge, forest.tag[child], joint[child])
        slopes = [seen_node - np.bincount(forest.feature, weights=p[forest.owner, 1], minlength=FEATURES) - 0.3 * model.node, edge - 0.3 * model.edge]
        for value, slope, square in zip(model, slopes, squares, strict=True):
            square += slope**2
            value += 0.5 * slope / np.sqrt(square)
    return model


def main_texts(pages: list[str], model: ContentModel) -> list[str]:
    """Content blocks of each page in page order, one to a line."""
    trees = [parse(p) for p in pages]
    if not trees:
        return []
    content = model.marginals(Forest.of(trees))[0][:, 1] > 0.5
    out, first = [], 0
    for t in trees:
        out.append("\n".join(text for node, text, _ in t.blocks if content[first + node]))
        first += len(t.nodes)
    return out


def train_on(pages: DataFrame, sample: int = SAMPLE) -> ContentModel:
    """A model whose training pages hold texts of at most `sample` of the given pages."""
    place = F.xxhash64("page_id")
    pages = pages.where("html is not null")
    last = pages.select(place.alias("place")).orderBy("place").limit(sample).agg(F.max("place")).first()[0]  # tasks send numbers, not pages
    rows = pages.where(place <= F.lit(last)).select(F.substring("html", 1, 20000)).limit(sample).collect()
    texts = [text for r in rows for _, text, _ in parse(r[0]).blocks]
    return train(sorted(set(texts)))


def extract(pages: DataFrame, model: ContentModel) -> DataFrame:
    """`pages` (html and any other columns) with text, the main text, in place of html and any column text.

    A page that is null, empty or has no content gives an empty text.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = main_texts([p or "" for p in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rows = pages.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in kept)).alias("row"), "html")
    out = rows.mapInArrow(read, f"row {rows.schema['row'].dataType.simpleString()}, text string")
    return out.select(*(F.col("row")[c].alias(c) for c in kept), "text")
