"""Main text of web pages by a graphical model over the page's tree.

Every block element is a node that is content or not. How likely each is depends on the element's own
features and on its parent: content mostly lies in content. Lists, tables and the like hold content and menus alike, so
their tags say nothing by themselves. Messages passed up and then down the
tree (sum-product) give each node's exact marginal probability, and the text of the
likely nodes is kept, in page order.

The potentials are counts over all labelled pages, which are those that mark their content with
``article`` or ``main``. Pages without such marks are judged by the same potentials.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.texts import map_texts, read_table

CONTENT_TAGS = ("article", "main")
BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "menu", "nav")
BLOCK_TAGS = (
    "address", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
    "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
)
#: Elements that take the meaning of what they stand in.
NEUTRAL_TAGS = (
    "address", "blockquote", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "li", "ol",
    "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
)
HIDDEN_TAGS = ("button", "head", "iframe", "noscript", "script", "select", "style", "svg", "template", "textarea", "title")
#: Hidden elements that hide nothing behind the next block if they are never closed.
BROKEN_OFF_TAGS = ("button", "svg")
#: Elements that hold the page as a whole; text directly in them is a paragraph of its own.
PAGE_TAGS = ("body", "html")
NODES = {*CONTENT_TAGS, *BOILERPLATE_TAGS, *BLOCK_TAGS}

#: Parts of class and id names that sites give to what surrounds their content.
HINTS = (
    "ad", "ads", "advert", "banner", "breadcrumb", "comment", "comments", "consent", "cookie", "disclaimer", "footer",
    "header", "menu", "modal", "nav", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social",
    "sponsor", "sponsored", "subscribe", "widget",
)

#: Labelled nodes that each hint or tag of known meaning counts for before any page is seen.
KNOWN_WEIGHT = 50.0
SMOOTHING = 0.5
#: Chance that a child differs from its parent at least, so that a menu in a wrapper doesn't refuse the text beside it.
DIFFERENT = 0.02


class Node:
    """A block; ``inside`` names the mark that it stands in: content, surroundings by tag, or by a hint.

    A node that is ``free`` says nothing of its parent, nor that of it: a mark starts here, or the parent is the page.
    """

    __slots__ = ("free", "hint", "inside", "links", "parent", "size", "tag")

    def __init__(self, tag: str, parent: int, hint: str, inside: str, free: bool) -> None:
        self.tag, self.parent, self.hint, self.size, self.links = tag, parent, hint, 0, 0
        self.free = free or bool(hint) or tag in BOILERPLATE_TAGS or tag in CONTENT_TAGS
        if tag in BOILERPLATE_TAGS:
            inside = "surroundings"
        elif hint and inside != "surroundings":
            inside = "hint"
        elif tag in CONTENT_TAGS:
            inside = "content"
        self.inside = inside

    def features(self, judged: bool) -> list[str]:
        """All features, or those by which the node is judged.

        An article may list links and a form hold long texts, so marked nodes are not judged by these.
        """
        found = [f"inside={self.inside}"] if self.inside else []
        if self.tag not in NEUTRAL_TAGS:
            found.append(f"tag={self.tag}")
        if self.hint:
            found.append(f"hint={self.hint}")
        if self.size and not (judged and self.inside in ("content", "surroundings")):
            found += [f"links={'most' if 2 * self.links > self.size else 'few'}", f"length={min(4, len(str(self.size)))}"]
        return found


class PageTree(HTMLParser):
    """Block elements (parents before children) and the text runs between their boundaries."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, "", "", True)]
        self.blocks: list[tuple[int, str]] = []
        self.open, self.hidden, self.link = [0], [], 0
        self.run: list[str] = []
        self.linked = 0
        self.html, self.lines = html, [0]
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.run:
            at = self.open[-1]
            if text := " ".join("".join(self.run).split()):
                if self.nodes[at].tag in PAGE_TAGS:
                    self.nodes.append(Node("p", at, "", self.nodes[at].inside, True))
                    at = len(self.nodes) - 1
                self.blocks.append((at, text))
                self.nodes[at].size += len(text)
            self.nodes[at].links += self.linked
            self.run, self.linked = [], 0

    def ends_at_block(self, tag: str) -> bool:
        """Whether the hidden ``tag`` ends at the block that starts here, since it is a head or never closed."""
        if tag not in BROKEN_OFF_TAGS:
            return tag == "head"
        if len(self.lines) == 1:
            self.lines += [m.end() for m in re.finditer("\n", self.html)]
        line, column = self.getpos()
        found = re.compile(rf"<(/?){tag}\b", re.IGNORECASE).search(self.html, self.lines[line - 1] + column)
        return not (found and found[1])  # one that starts before the last is closed leaves the last open

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN_TAGS:
            self.hidden.append(tag)
            return
        if tag in NODES:
            while self.hidden and self.ends_at_block(self.hidden[-1]):
                self.hidden.pop()
        if self.hidden and self.hidden[-1] != "head":
            return
        if tag in NODES:
            self.end_block()
            top = self.nodes[self.open[-1]].tag
            if top == "p" or (tag == top and tag in ("li", "td", "tr", "dt", "dd")):
                self.open.pop()
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            words = [] if tag in PAGE_TAGS else names.replace("-", " ").replace("_", " ").split()
            hint, parent = next((w for w in words if w in HINTS), ""), self.open[-1]
            self.nodes.append(Node(tag, parent, hint, self.nodes[parent].inside, self.nodes[parent].tag in PAGE_TAGS))
            if tag != "hr":
                self.open.append(len(self.nodes) - 1)
        elif tag == "a":
            self.link += 1
        elif tag in ("br", "img"):
            self.run.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN_TAGS:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
        elif tag == "a":
            self.link = max(0, self.link - 1)
        elif tag in NODES:
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.nodes[self.open[i]].tag == tag), None)
            if at:
                self.end_block()
                del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.run.append(data)
            if self.link:
                self.linked += len(data)

    def labels(self) -> list[int] | None:
        """Which nodes lie in marked content; None if the page marks none."""
        if not any(n.tag in CONTENT_TAGS for n in self.nodes):
            return None
        return [int(node.inside == "content") for node in self.nodes]


FREE = [[0.5, 0.5], [0.5, 0.5]]


class ContentModel:
    """Log potentials of features and of parent-child pairs, from counts by label."""

    def __init__(self, counts: dict[tuple[str, int], float]) -> None:
        known = {f"tag={tag}": 0 for tag in BOILERPLATE_TAGS} | {f"hint={hint}": 0 for hint in HINTS}
        known |= {f"tag={tag}": 1 for tag in CONTENT_TAGS}
        known |= {"inside=content": 1, "inside=surroundings": 0, "inside=hint": 0}
        total, kinds = Counter(counts), Counter()
        for (feature, label), n in counts.items():
            kinds[feature.split("=")[0], label] += n

        def value(feature: str, label: int) -> float:
            prior = KNOWN_WEIGHT if known.get(feature) == label else 0.0
            seen = kinds[feature.split("=")[0], label] + (KNOWN_WEIGHT if feature in known else 0.0)
            return math.log((total[feature, label] + prior + SMOOTHING) / (seen + 1))

        for parent in (0, 1):  # before any page is seen, children are like their parent
            total[f"parent={parent}", parent] += KNOWN_WEIGHT
        features = {f for f, _ in counts if not f.startswith("parent=")} | set(known)
        self.features = {f: (value(f, 0), value(f, 1)) for f in features}
        self.pairs = []
        for parent in (0, 1):
            row = [total[f"parent={parent}", y] + SMOOTHING for y in (0, 1)]
            self.pairs.append([max(DIFFERENT, min(1 - DIFFERENT, x / sum(row))) for x in row])

    def marginals(self, tree: PageTree) -> list[float]:
        """Each node's probability of being content, by one pass up and one pass down."""
        nodes, own = tree.nodes, []
        for found in (node.features(judged=True) for node in nodes):
            low, high = (sum(self.features.get(f, (0.0, 0.0))[y] for f in found) for y in (0, 1))
            top = max(low, high)
            own.append([math.exp(low - top), math.exp(high - top)])
        below = [list(x) for x in own]  # own potential times the messages of all children
        up: list[list[float]] = [[1.0, 1.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            pairs = FREE if nodes[i].free else self.pairs
            message = [sum(pairs[p][y] * below[i][y] for y in (0, 1)) for p in (0, 1)]
            scale = sum(message)
            up[i] = [m / scale for m in message]
            parent = below[nodes[i].parent]
            parent[0], parent[1] = parent[0] * up[i][0], parent[1] * up[i][1]
            if (scale := parent[0] + parent[1]) < 1e-100:
                parent[0], parent[1] = parent[0] / scale, parent[1] / scale
        beliefs = [[below[0][0], 0.0]]  # the page as a whole is not content
        for i in range(1, len(nodes)):
            parent = beliefs[nodes[i].parent]
            rest = [parent[p] / up[i][p] if up[i][p] else 0.0 for p in (0, 1)]  # without this child's message
            pairs = FREE if nodes[i].free else self.pairs
            belief = [below[i][y] * sum(rest[p] * pairs[p][y] for p in (0, 1)) for y in (0, 1)]
            scale = sum(belief) or 1.0
            beliefs.append([b / scale for b in belief])
        return [b[1] for b in beliefs]


def train(pages: DataFrame, html: str = "html") -> ContentModel:
    """Count features and parent-child pairs by label over all pages that mark their content."""

    def rows(_: list, texts: list[str]) -> list[list]:
        counts: Counter = Counter()
        for text in texts:
            tree = PageTree(text)
            if (labels := tree.labels()) is None:
                continue
            for node, label in zip(tree.nodes, labels, strict=True):
                counts.update((f, label) for f in node.features(judged=False))
                if not node.free:
                    counts[f"parent={labels[node.parent]}", label] += 1
        return [[f for f, _ in counts], [y for _, y in counts], list(counts.values())]

    # Tags, hints, links and lengths have few values, so few rows reach the driver.
    counted = map_texts(pages, html, html, "feature string, label int, n long", rows)
    totals = counted.groupBy("feature", "label").agg(F.sum("n").alias("n")).collect()
    return ContentModel({(r["feature"], r["label"]): r["n"] for r in totals})


def main_text(html: str, model: ContentModel) -> str:
    """Blocks whose node is more likely content than not, in page order, one per line."""
    tree = PageTree(html)
    content = model.marginals(tree)
    return "\n".join(text for node, text in tree.blocks if content[node] > 0.5)


def extract_content(pages: DataFrame, model: ContentModel, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key`` and the main ``text`` of every row; null or empty html, or html without content, gives ``""``."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def rows(keys: list, texts: list[str]) -> list[list]:
        return [keys, [main_text(t, shared.value) for t in texts]]

    kind = pages.schema[key].dataType.simpleString()
    return map_texts(pages, key, html, f"`{key}` {kind}, text string", rows)


def run_extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, root, "pages").withColumn("page", F.struct("page_id", "url"))
    found = extract_content(pages, train(pages), "page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
