"""Main text of web pages: boosted trees judge DOM nodes, a tree-wide decoding settles them."""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.boosting import Trees, fit
from starmart.llm.corpus import table

#: Comments, declarations and tags; in a tag, quotes enclose a value only right after its equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+")
#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "select", "object", "canvas"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end an open element of the same group when they start.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
#: Words in class, id and role names that speak for or against main text.
GOOD_WORDS = {"article", "body", "content", "entry", "main", "post", "story", "text"}
BAD_WORDS = {
    "navigation": {"nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toc", "links", "tags"},
    "page frame": {"header", "masthead", "topbar", "footer", "bottom", "copyright", "legal", "logo"},
    "side": {"sidebar", "side", "aside", "widget", "related", "recommended", "popular", "complementary", "share", "social"},
    "advert": {"ad", "ads", "advert", "advertisement", "banner", "promo", "sponsor", "sponsored", "promotion"},
    "notice": {"cookie", "cookies", "consent", "notice", "popup", "modal", "alert", "overlay", "gdpr"},
    "form": {"form", "search", "login", "signup", "subscribe", "newsletter", "contact"},
    "comment": {"comment", "comments", "reply", "replies", "respond", "disqus", "discussion"},
}
TAGS = (("nav", "menu"), ("header",), ("footer",), ("aside",), ("form", "fieldset", "button"), ("article", "main"),
        ("p", "blockquote", "pre"), ("h1", "h2", "h3", "h4", "h5", "h6"), ("ul", "ol", "li", "dl"), ("table", "tr", "td", "th"))


class Node:
    """A block element, with the text that stands directly in it as (place on the page, text)."""
    __slots__ = ("tag", "attributes", "up", "below", "texts", "linked", "chars", "links", "tags")

    def __init__(self, tag: str, attributes: str, up: "Node | None"):
        self.tag, self.attributes, self.up = tag, attributes, up
        self.below, self.texts, self.linked = [], [], 0
        if up is not None:
            up.below.append(self)


def parse(page: str) -> Node:
    """Block elements of ``page`` as a tree; open or stray tags are mended as browsers do for common cases."""
    top = node = Node("", "", None)
    at, place, link = 0, 0, False
    opened = Counter()
    found = MARKUP.search(page)
    while at < len(page):
        end = found.start() if found else len(page)
        if end > at:
            text = html.unescape(page[at:end])
            node.texts.append((place, text))
            node.linked += len(text) * link
        if not found:
            break
        at = found.end()
        closing, tag = found[1], (found[2] or "").lower()
        if tag in SILENT and not closing:
            if not found[3].endswith("/"):
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif tag == "a":
            link = not closing
        elif tag == "br":
            node.texts.append((place, " "))
        elif tag and tag not in INLINE:
            place += 1  # whatever follows is another block
            if closing:
                if opened[tag]:
                    while node.tag != tag:
                        opened[node.tag] -= 1
                        node = node.up
                    opened[tag] -= 1
                    node, link = node.up, False
            elif tag not in EMPTY:
                if node.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6") or node.tag in SIBLINGS.get(tag, ()):
                    opened[node.tag] -= 1
                    node = node.up
                    if node.tag in SIBLINGS.get(tag, ()):
                        opened[node.tag] -= 1
                        node = node.up
                node = Node(tag, found[3], node)
                opened[tag] += 1
                link = False
        found = MARKUP.search(page, at)
    return top


def in_order(top: Node) -> list[Node]:
    """All nodes, each before those below it."""
    nodes, stack = [], [top]
    while stack:
        node = stack.pop()
        nodes.append(node)
        stack.extend(reversed(node.below))
    return nodes


def described(nodes: list[Node]) -> np.ndarray:
    """Features of every node: densities of its subtree, attribute words, depth, siblings and its parent's densities."""
    for node in reversed(nodes):
        node.chars = sum(len(t.strip()) for _, t in node.texts) + sum(n.chars for n in node.below)
        node.links = node.linked + sum(n.links for n in node.below)
        node.tags = 1 + sum(n.tags for n in node.below)
    rows, seen = np.zeros((len(nodes), len(TAGS) + len(BAD_WORDS) + 14)), {}
    whole = max(1, nodes[0].chars)
    places = {id(n): i for node in nodes for i, n in enumerate(node.below)}
    for row, node in zip(rows, nodes):
        up = node.up or node
        depth, above = seen.get(id(up), (0, 0))
        words = set()
        for groups in ATTRIBUTE.findall(node.attributes) if node.attributes else ():
            words.update(w.lower() for w in TOKEN.findall("".join(groups)))
        bad = [float(not words.isdisjoint(w)) for w in BAD_WORDS.values()]
        kinds = [float(node.tag in group) for group in TAGS]
        against = above or any(bad) or any(kinds[:5])
        seen[id(node)] = depth + 1, against
        row[:] = [*kinds, *bad, not words.isdisjoint(GOOD_WORDS), above, depth, np.log1p(node.chars), node.links / max(1, node.chars),
                  np.log1p(node.chars / node.tags), node.chars / max(1, up.chars), node.chars / whole, len(up.below),
                  places.get(id(node), 0) / max(1, len(up.below)), np.log1p(node.tags), up.links / max(1, up.chars), np.log1p(up.chars / up.tags),
                  float(up.tag in ("article", "main"))]
    return rows


def decode(nodes: list[Node], likely: np.ndarray) -> list[bool]:
    """The likeliest choice of nodes with main text in which nothing is kept below a dropped node.

    Dropping a node drops all below it; keeping it lets each child choose.
    From the leaves up both totals of log-likelihoods are known, and from the
    top down every node takes the better one that its parent allows.
    """
    likely = np.clip(likely, 1e-6, 1 - 1e-6)
    yes, no = np.log(likely), np.log(1 - likely)
    number = {id(node): i for i, node in enumerate(nodes)}
    for i in range(len(nodes) - 1, 0, -1):
        up = number[id(nodes[i].up)]
        yes[up] += max(yes[i], no[i])
        no[up] += no[i]
    kept = [True]
    for i, node in enumerate(nodes[1:], 1):
        kept.append(bool(kept[number[id(node.up)]] and yes[i] > no[i]))
    return kept


def text_of(nodes: list[Node], kept: list[bool]) -> str:
    """Text of the kept nodes: blocks in page order, one a line, white space as single spaces."""
    blocks: dict[int, list[str]] = {}
    for node, keep in zip(nodes, kept):
        if keep:
            for place, text in node.texts:
                blocks.setdefault(place, []).append(text)
    lines = (" ".join("".join(blocks[place]).split()) for place in sorted(blocks))
    return "\n".join(line for line in lines if line)


def extract(pages: list[str | None], model: Trees) -> list[str]:
    """Main text of whole pages; empty for NULL or a page without any."""
    trees = [in_order(parse(page or "")) for page in pages]
    likely = model.probability(np.vstack([described(nodes) for nodes in trees])) if trees else np.zeros(0)
    ends = np.cumsum([len(nodes) for nodes in trees])
    return [text_of(nodes, decode(nodes, likely[end - len(nodes):end])) for nodes, end in zip(trees, ends)]


# ---------------------------------------------------------------------------
# Training pages
# ---------------------------------------------------------------------------

def training_page(rng: random.Random) -> str:
    """An invented page in one of many layouts; elements with main text carry the attribute ``data-main``."""
    def words(low, high):
        return " ".join("".join(rng.choice("aeioubcdlmnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def named(*names):
        return f' {rng.choice(["class", "id"])}="{rng.choice(names)}{rng.choice(["", "-1", "-box", " wide"])}"' if rng.random() < 0.8 else ""

    def links(n):
        return "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(n))

    def paragraphs(low, high, main=" data-main"):
        return "".join(f"<p{main}>{words(1, 8) if rng.random() < 0.3 else words(8, 90)}.</p>" for _ in range(rng.randint(low, high)))
    div = lambda name, inside, tag="div": f"<{tag}{named(*name)}>{inside}</{tag}>"
    short = lambda: rng.choice([words(3, 30), f"<p>{words(3, 40)}</p>", f'<p>{words(2, 12)} <a href="/x">{words(1, 3)}</a></p>'])
    advert = lambda: div(sorted(BAD_WORDS["advert"]), short(), rng.choice(["div", "div", "aside", "section"]))
    extras = [
        lambda: div(["nav", "menu", "navbar"], f"<ul>{links(rng.randint(3, 9))}</ul>", rng.choice(["nav", "div"])),
        lambda: f"<header{named('header', 'masthead', 'top')}><h1>{words(1, 4)}</h1>{short()}</header>", advert, advert,
        lambda: div(["cookie", "notice", "consent", "banner"], f"{short()}<button>{words(1, 2)}</button>"),
        lambda: f"<form{named('search', 'login', 'newsletter')}><label>{words(1, 4)}</label><input><button>{words(1, 2)}</button></form>",
        lambda: div(["sidebar", "side", "widget", "related"], f"<h3>{words(1, 3)}</h3>{short()}<ul>{links(rng.randint(2, 7))}</ul>",
                    rng.choice(["aside", "div"]))]
    comments = lambda: div(["comments", "discussion", "replies"], f"<h3>{words(1, 2)}</h3>" + "".join(
        div(["comment", "reply"], paragraphs(1, 2, ""), rng.choice(["div", "li", "article"])) for _ in range(rng.randint(1, 5))),
        rng.choice(["div", "section"]))
    body = f"<h1 data-main>{words(1, 12)}</h1>{paragraphs(1, 9)}"
    if rng.random() < 0.1:
        body += paragraphs(20, 60)
    if rng.random() < 0.15:
        body = f"<h1 data-main>{words(1, 6)}</h1><p data-main>{words(1, 6)}.</p>"
    if rng.random() < 0.4:
        body += f"<h2 data-main>{words(2, 6)}</h2>{paragraphs(1, 4)}"
    if rng.random() < 0.3:
        body += f"<ul data-main>{''.join(f'<li data-main>{words(3, 20)}</li>' for _ in range(rng.randint(2, 6)))}</ul>"
    if rng.random() < 0.2:
        body += f"<table data-main><tr data-main><td data-main>{words(1, 5)}</td><td data-main>{words(1, 5)}</td></tr></table>"
    if rng.random() < 0.3:
        body += rng.choice([advert, comments, extras[-1], extras[5]])() + paragraphs(1, 2)
    tag = rng.choice(["article", "article", "main", "div", "section"])
    body = f"<{tag}{named('content', 'post', 'entry', 'story', 'main', 'text')} data-main>{body}</{tag}>"
    before, after = ("".join(rng.choice(extras)() for _ in range(rng.randint(0, 4))) for _ in range(2))
    after = (comments() if rng.random() < 0.4 else "") + after
    inside = before + body + after
    if rng.random() < 0.4:
        inside = f"<div{named('wrapper', 'page', 'container')} data-main>{inside}</div>"
    footer = f"<footer{named('footer', 'bottom')}>{short()}</footer>" if rng.random() < 0.8 else ""
    return f"<html data-main><body data-main>{inside}{footer}</body></html>"


@lru_cache(maxsize=1)
def node_model(pages: int = 600, seed: int = 7) -> Trees:
    """Trees fitted on the nodes of invented pages, as real ones come without labels; the same on every run."""
    rng, x, y = random.Random(seed), [], []
    for _ in range(pages):
        nodes = in_order(parse(training_page(rng)))[1:]
        x.append(described([nodes[0].up, *nodes])[1:])
        y += ["data-main" in n.attributes for n in nodes]
    return fit(np.vstack(x), np.array(y, float), trees=80, depth=5)


def main_text(page: str, model: Trees) -> Column:
    """:func:`extract` of a column of pages."""
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        # Some pages at a time: the trees judge all their nodes at once.
        parts = [extract(pages.iloc[i:i + 128].tolist(), model) for i in range(0, len(pages), 128)]
        return pd.Series([t for part in parts for t in part], dtype=object)
    return text(page)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    The text leaves out menus, headers, footers, sidebars, notices, adverts,
    forms and reader comments.  A NULL or empty page has an empty text;
    repeated rows are extracted each; an empty table gives no rows.
    """
    return (pages.select("page_id", "url", main_text("html", node_model()).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_pages(table(spark, folder, "pages"))
