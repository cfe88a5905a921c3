"""Main text of web pages by message passing over the element tree.

Every block element of a page and every run of text in it is a node that is either main
content or not. A node's own evidence comes from its tag, the words in its class, id and role,
and, for text, its length and the share of it that is linked. Potentials between parent and
child say how strongly neighbours agree. The tree has no cycles, so one pass of sum-product
messages from the leaves up and one from the root down give each node's exact probability.

The weights are trained on labelled pages: by default on pages composed here from the usual
parts of a site in many arrangements, in which every text is known to be article or not.
"""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass, field
from functools import lru_cache
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
SKIPPED = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object",
           "select", "button", "textarea", "canvas", "audio", "video", "annotation", "annotation-xml"}
# Skipped elements that end where they stand if their tag closes itself.
SELF_CLOSING = {"svg", "annotation", "annotation-xml"}
# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stand within a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "label"}
# Formulas stand within a line too.
INLINE |= {"math", "semantics", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo",
           "mover", "mpadded", "mphantom", "mprescripts", "mroot", "mrow", "ms", "mspace", "msqrt", "mstyle", "msub",
           "msubsup", "msup", "mtable", "mtd", "mtext", "mtr", "munder", "munderover"}
# Elements that end an open one of the same group when they start.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}

# A comment, a tag or another declaration. Quotes enclose a value only right behind an equals
# sign; elsewhere they are letters like others. A tag that never closes runs to the end of the page.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)"""
                  r"""((?>=\s*(?>"[^"]*"|'[^']*'|[^\s>]*)|[^>=]+)*+)(?:>|\Z)|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Tree:
    """Nodes in page order, parents before children; ``text`` is None for elements."""

    parent: list[int] = field(default_factory=lambda: [-1])
    evidence: list[tuple[str, ...]] = field(default_factory=lambda: [("tag:root",)])
    text: list[str | None] = field(default_factory=lambda: [None])

    def add(self, parent: int, evidence: tuple[str, ...], text: str | None = None) -> int:
        self.parent.append(parent)
        self.evidence.append(evidence)
        self.text.append(text)
        return len(self.parent) - 1


@lru_cache(maxsize=4096)
def _element(tag: str, attributes: str) -> tuple[str, ...]:
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes))
    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())
    return (f"tag:{tag}", *{f"name:{w}" for w in words}, *{f"stem:{w[:5]}" for w in words if len(w) > 5})


def parse(page: str) -> Tree:
    """The tree of block elements and text runs of a page, however badly its tags are closed."""
    tree, stack, run, linked, links, at = Tree(), [("", 0)], [], 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            share = linked / max(1, sum(map(len, run)))
            node = next(n for _, n in reversed(stack) if n >= 0)
            tree.add(node, ("text", f"size:{min(len(text) // 20, 6)}", f"linked:{round(3 * min(share, 1))}",
                            f"ends:{text[-1] in '.!?:”’'}"), text)
        run.clear()
        linked = 0

    def words(until: int) -> None:
        nonlocal linked
        if until > at:
            run.append(page[at:until])
            linked += (until - at) * (links > 0)

    while match := _TAG.search(page, at):
        words(match.start())
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if not tag:
            continue
        if tag in SELF_CLOSING and attributes.endswith("/"):
            continue
        if tag in SKIPPED and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if tag == "head":  # may be left open
                end = end or re.compile(r"(?=<body)", re.I).search(page, at)
            at = end.end() if end else len(page) if tag in ("script", "style") else at
            run.append(" " if run else "")
        elif tag in INLINE or tag in VOID:
            if tag == "a":
                links = max(0, links + (-1 if closing else 1))
            elif tag in VOID and tag != "wbr":
                run.append(" ")
        else:
            flush()
            links = 0
            if closing:
                if any(t == tag for t, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            ends = CLOSES.get(tag, set())
            while len(stack) > 1 and (stack[-1][0] in ends or stack[-1][0] == "p"):
                stack.pop()
            if tag not in ("html", "body"):
                stack.append((tag, tree.add(stack[-1][1], _element(tag, attributes))))
    words(len(page))
    flush()
    return tree


@dataclass
class Model:
    """Weights of the evidence, and of the agreement of a child with its parent."""

    weights: dict[str, float] = field(default_factory=dict)
    #: Score of (parent, child) states for element children and for text children.
    pairs: list[list[list[float]]] = field(default_factory=lambda: [[[0.5, -0.5], [-0.5, 0.5]] for _ in range(2)])

    def marginals(self, tree: Tree) -> tuple[list[float], list[float], list[float]]:
        """Log odds of content of each node, of its subtree alone, and of its parent without it."""
        get = self.weights.get
        below = [sum(get(f, 0.0) for f in e) for e in tree.evidence]
        up = [0.0] * len(below)
        for i in range(len(below) - 1, 0, -1):
            a, s = self.pairs[tree.text[i] is not None], exp(max(-50, min(50, below[i])))
            up[i] = log((exp(a[1][0]) + exp(a[1][1]) * s) / (exp(a[0][0]) + exp(a[0][1]) * s))
            below[tree.parent[i]] += up[i]
        total, rest = below[:], [0.0] * len(below)
        for i in range(1, len(below)):
            rest[i] = total[tree.parent[i]] - up[i]
            a, s = self.pairs[tree.text[i] is not None], exp(max(-50, min(50, rest[i])))
            total[i] += log((exp(a[0][1]) + exp(a[1][1]) * s) / (exp(a[0][0]) + exp(a[1][0]) * s))
        return total, below, rest


def fit(pages: list[tuple[Tree, list[bool]]], rounds: int = 12, rate: float = 0.3) -> Model:
    """Weights under which the labels of the given trees are probable, by gradient steps."""
    model, past = Model(), {}

    def move(key, value: float, step: float) -> float:
        past[key] = past.get(key, 1e-6) + step * step
        return value + rate * step / past[key] ** 0.5

    for _ in range(rounds):
        for tree, labels in pages:
            total, below, rest = model.marginals(tree)
            steps: dict[str, float] = {}
            for i, evidence in enumerate(tree.evidence):
                error = labels[i] - 1 / (1 + exp(-max(-50, min(50, total[i]))))
                for f in evidence:
                    steps[f] = steps.get(f, 0.0) + error
            for kind in (0, 1):
                moved, a = [[0.0, 0.0], [0.0, 0.0]], model.pairs[kind]
                for i in range(1, len(labels)):
                    if (tree.text[i] is not None) == kind:
                        odds = [[exp(max(-50, min(50, x * rest[i] + y * below[i] + a[x][y]))) for y in (0, 1)] for x in (0, 1)]
                        whole = sum(map(sum, odds))
                        for x in (0, 1):
                            for y in (0, 1):
                                moved[x][y] -= odds[x][y] / whole
                        moved[labels[tree.parent[i]]][labels[i]] += 1
                model.pairs[kind] = [[move((kind, x, y), a[x][y], moved[x][y]) for y in (0, 1)] for x in (0, 1)]
            for f, step in steps.items():
                model.weights[f] = move(f, model.weights.get(f, 0.0), step)
    return model


# Parts of a site other than the article: tags they are written with, and names they carry.
PARTS = {
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navigation", "navbar", "breadcrumb", "main-menu", "toc"]),
    "header": (["header", "div"], ["header", "masthead", "site-header", "top-bar", "branding", "logo"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "copyright", "colophon", "bottom", "legal"]),
    "sidebar": (["aside", "div"], ["sidebar", "widget", "related", "recommended", "trending", "more-stories", "side", "popular"]),
    "notice": (["div", "section", "p", "aside"], ["cookie", "notice", "consent", "alert", "banner", "gdpr", "popup", "modal", "warning"]),
    "advert": (["div", "aside", "section", "p"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor", "adsbox"]),
    "form": (["form", "div"], ["newsletter", "subscribe", "signup", "search", "login", "contact-form", "form"]),
    "comments": (["section", "div", "ol", "aside"], ["comments", "comment", "replies", "discussion", "responses", "comment-list", "disqus", "reader-comments"]),
    "share": (["div", "ul"], ["share", "social", "tags", "pagination", "author-box", "tools"]),
}
ARTICLES = ["content", "article", "post", "entry", "story", "main-content", "article-body", "text", "post-body", "body"]
_MARK = ""


def labelled_page(draw: random.Random) -> tuple[Tree, list[bool]]:
    """A composed page and which of its nodes are article."""

    def prose(own: bool, low: int = 1, high: int = 60) -> str:
        mark = _MARK if own else ""
        words = " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 9))) for _ in range(draw.randint(low, high)))
        return mark + words + draw.choice([".", ".", "", "!", "?"])

    def block(own: bool) -> str:
        kind = draw.choice(["p"] * 12 + ["h2", "ul", "blockquote", "div", "pre", "table", "figure"])
        if kind == "ul":
            return "<ul>" + "".join(f"<li>{prose(own, 1, 20)}</li>" for _ in range(draw.randint(1, 5))) + "</ul>"
        if kind == "table":
            return f"<table><tr><td>{prose(own, 1, 4)}</td><td>{prose(own, 1, 4)}</td></tr></table>"
        if kind == "figure":
            return f"<figure><figcaption>{prose(own, 2, 12)}</figcaption></figure>"
        text = prose(own, 1, 8 if kind == "h2" else 80)
        return f"<{kind}>{text if draw.random() < 0.8 else f'<a href=x>{text}</a> ' + prose(own)}</{kind}>"

    def part(name: str) -> str:
        tags, names = PARTS[name]
        tag = draw.choice(tags)
        plain = tag in ("nav", "header", "footer", "aside", "form") and draw.random() < 0.5
        attribute = "" if plain else f' {draw.choice(["class", "class", "id"])}="{draw.choice(names)}"'
        if tag == "p":  # a paragraph cannot hold blocks
            inner = prose(False, 1, 30)
        elif name in ("menu", "share") or name == "sidebar" and draw.random() < 0.6:
            inner = "".join(f"<li><a href=x>{prose(False, 1, 8)}</a></li>" for _ in range(draw.randint(2, 8)))
            inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
        elif name == "comments" or draw.random() < 0.3:
            wrap = draw.choice(["", "", "div", "article", "li"])
            inner = "".join((f"<{wrap}>{{}}</{wrap}>" if wrap else "{}").format(block(False)) for _ in range(draw.randint(1, 5)))
        else:
            inner = prose(False, 1, 30)
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def some(names: list[str], chance: float) -> str:
        return "".join(part(n) for n in names if draw.random() < chance)

    tag = draw.choice(["article", "article", "div", "main", "section"])
    named = tag == "div" or draw.random() < 0.4
    name = f' {draw.choice(["class", "id"])}="{draw.choice(ARTICLES)}"' if named else ""
    title = f"<h1>{prose(True, 1, 12)}</h1>"
    title = f"<header>{title}</header>" if draw.random() < 0.15 else title
    body = [block(True) for _ in range(draw.randint(1, 15))]
    if draw.random() < 0.3:
        body.insert(draw.randint(0, len(body)), part(draw.choice(["advert", "share", "form", "sidebar", "notice"])))
    article = f"<{tag}{name}>{title}{''.join(body)}{some(['comments', 'share'], 0.15)}</{tag}>"
    after = some(["sidebar", "comments", "form", "advert"], 0.35)
    if draw.random() < 0.5:
        wrap = draw.choice(["div", "main", 'div class="container"', 'div id="page"', 'div class="wrapper"'])
        article = f"<{wrap}>{article}{after}</{wrap.split()[0]}>"
        after = ""
    page = some(["notice", "header", "menu", "advert", "form"], 0.5) + article + after + some(["notice", "footer"], 0.7)
    tree = parse(page)
    own, every = [0] * len(tree.parent), [0] * len(tree.parent)
    for i in range(len(tree.parent) - 1, -1, -1):
        if tree.text[i] is not None:
            every[i], own[i] = len(tree.text[i]), len(tree.text[i]) * (_MARK in tree.text[i])
        if i:
            own[tree.parent[i]] += own[i]
            every[tree.parent[i]] += every[i]
    return tree, [2 * a > b for a, b in zip(own, every)]


@lru_cache(maxsize=1)
def default_model(pages: int = 800) -> Model:
    """The model trained on composed pages."""
    draw = random.Random(5)
    return fit([labelled_page(draw) for _ in range(pages)], rate=0.6)


def main_text(page: str, model: Model) -> str:
    """The article of one page: its blocks in page order, one a line."""
    tree = parse(page)
    total = model.marginals(tree)[0]
    return "\n".join(t for t, odds in zip(tree.text, total) if t is not None and odds > 0)


def extract_text(df: DataFrame, html: str = "html", model: Model | None = None) -> DataFrame:
    """``df`` with ``text``, the main text of ``html``; an input column ``text`` is replaced.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line feeds. A null, empty or textless page gives an empty text. Whole pages
    are read, whatever their length.
    """
    model = model or default_model()

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", model) for p in pages], pa.string())

    return df.withColumn("text", texts(F.col(f"`{html}`")))
