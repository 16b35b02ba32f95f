"""Main text of web pages: boosted trees judge every element, and a decoder makes the choices agree.

An element is described by its tag, the words in its class, id and role, those of its
ancestors, its depth, the text and links under it and its place among its siblings.  The
decoder picks the elements with the highest total log odds such that nothing is taken
from inside an element that was left out of the main text.

The trees learn from a bounded sample of the pages themselves.  Pages that mark their
article with its own tag say which parts are which; copies of them with other tags,
names and extra parts teach the trees pages that are marked otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.llm.boosting import BoostedTrees, train
from storeaudit.llm.staging import table

SAMPLE_PAGES = 400        # pages the trees learn from, at most
SAMPLE_BYTES = 100_000    # longer pages are not learnt from
COPIES = 3                # altered copies of each sampled page

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = set("head script style template noscript title textarea iframe object svg canvas select".split())
INLINE = set("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var".split())
CONTAINERS = set("html body article main section div td th li blockquote aside nav header footer form dd figure".split())
MAIN_TAGS = {"article", "main"}
OTHER_TAGS = set("nav header footer aside form menu dialog button".split())
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li td th blockquote pre dd dt figcaption".split())
MAIN_NAMES = "article content main post entry story body text maincontent".split()
OTHER_NAMES = ("nav navigation menu navbar breadcrumb header masthead banner footer sidebar aside widget notice cookie consent "
               "alert popup newsletter subscribe ad ads advert advertisement sponsor sponsored promo form search login comment "
               "comments reply disqus share social related recommended").split()
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PART = "data-part"  # says in altered copies what an element was


class Page(HTMLParser):
    """Elements in page order, each after its parent, and the texts with the element they stand in."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.parts = ["html"], [-1], [frozenset()], [None]
        self.texts: list[tuple[int, str, bool]] = []  # element, text, whether it is in a link
        self.open, self.hidden, self.links = [("html", 0)], 0, 0
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            self.texts.append((self.open[-1][1], " ", False))
            return
        if tag in UNSEEN:
            self.hidden += 1
        known = {k: v or "" for k, v in attrs if k in ("class", "id", "role", PART)}
        element = self.open[-1][1]
        if tag not in INLINE:
            self._end_open({"p", tag} if tag in ("li", "td", "th", "tr", "dd", "dt", "p") else {"p"})
            element = self.open[-1][1]
        if tag not in INLINE or known:
            names = {n.lower() for k, v in known.items() if k != PART for n in _NAMES.findall(v)}
            self.tags.append(tag)
            self.parents.append(element)
            self.names.append(frozenset(names))
            self.parts.append(known.get(PART))
            element = len(self.tags) - 1
        if tag not in INLINE:
            self.texts.append((element, " ", False))
        self.links += tag == "a"
        self.open.append((tag, element))

    def _end_open(self, tags: set[str]) -> None:
        """End an element that the next one cannot stand in, such as a paragraph left open."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                self._end_from(at)
                return
            if self.open[at][0] in CONTAINERS:
                return

    def _end_from(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.hidden -= tag in UNSEEN
            self.links -= tag == "a"
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._end_from(at)
                break
        if tag not in INLINE:
            self.texts.append((self.open[-1][1], " ", False))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.texts.append((self.open[-1][1], data, self.links > 0))

    def measures(self) -> np.ndarray:
        """One row of features per element."""
        count = len(self.tags)
        own = np.zeros((count, 4))  # letters, letters in links, sentence marks, elements
        own[:, 3] = 1
        for element, text, link in self.texts:
            size = len(text) if text != " " else 0
            own[element, :3] += size, size * link, size and text.count(".") + text.count(",")
        under = own.copy()
        above, depth = np.zeros((count, 2)), np.zeros(count)
        place, last = np.zeros(count), np.zeros(count)
        marks = np.array([[t in MAIN_TAGS, t in OTHER_TAGS, len(n.intersection(MAIN_NAMES)), len(n.intersection(OTHER_NAMES)),
                           t in TEXT_TAGS, t == "li", t in INLINE] for t, n in zip(self.tags, self.names)], float)
        for k in range(1, count):
            parent = self.parents[k]
            depth[k] = depth[parent] + 1
            above[k] = marks[parent, 0] + marks[parent, 2], marks[parent, 1] + marks[parent, 3]
            above[k] = (above[parent] if not above[k].any() else above[k])  # the nearest ancestor that says something
            place[k] = last[parent]
            last[parent] += 1
        for k in range(count - 1, 0, -1):
            under[self.parents[k]] += under[k]
        letters = under[:, 0]
        return np.column_stack([
            marks, above, depth, np.log1p(letters), under[:, 1] / (letters + 1), letters / under[:, 3],
            under[:, 2] / (letters + 1), letters / (letters[0] + 1), place, last, last[self.parents]])

    def main_text(self, log_odds: list[float]) -> str:
        """Text of the best choice of elements, blocks joined by one space."""
        count = len(self.tags)
        taken, left = list(log_odds), [0.0] * count  # best totals under an element if it is taken, or left to its children
        for k in range(count - 1, 0, -1):
            taken[self.parents[k]] += max(taken[k], 0.0)
            left[self.parents[k]] += max(taken[k], left[k])
        main = [taken[0] > left[0]] + [False] * (count - 1)
        out = [False] * count  # left out inside the main text, with all below
        for k in range(1, count):
            parent = self.parents[k]
            out[k] = out[parent] or (main[parent] and taken[k] <= 0)
            main[k] = not out[k] and (main[parent] or taken[k] > left[k])
        return " ".join("".join([t for element, t, _ in self.texts if t == " " or main[element]]).split())


def altered(html: str, draw: np.random.Generator) -> str:
    """A copy of a page whose parts are marked by other tags and names, with parts added inside the article."""
    def name(names: list[str]) -> str:
        return str(draw.choice(names)) + str(draw.choice(["", "-box", "_1", " wrap"]))

    plain = draw.random() < 0.7
    for tag in sorted(MAIN_TAGS | OTHER_TAGS):
        part = "main" if tag in MAIN_TAGS else "other"
        called = f'{draw.choice(["class", "id"])}="{name(MAIN_NAMES if part == "main" else OTHER_NAMES)}"'
        if part == "main" and draw.random() < 0.2:
            called = ""
        new = str(draw.choice(["div", "section"])) if plain else tag
        html = re.sub(rf"<{tag}\b[^>]*>", f'<{new} {PART}="{part}" {called}>', html)
        html = html.replace(f"</{tag}>", f"</{new}>")
    html = re.sub(r'<div class="(?=[^"]*\bad)[^"]*"', lambda _: f'<div {PART}="other" class="{name(OTHER_NAMES)}"', html)
    paragraphs = re.findall(r"<p>([^<]{20,400})", html) or ["More."]
    for _ in range(3):
        tag = str(draw.choice(["div", "aside", "form", "section", "ul", "footer"]))
        called = "" if tag in OTHER_TAGS and draw.random() < 0.5 else f'class="{name(OTHER_NAMES)}"'
        inside = "".join(f"<p>{draw.choice(paragraphs)}</p>" for _ in range(draw.integers(1, 4)))
        added = f'<{tag} {PART}="other" {called}>{inside}</{tag}>'
        places = [m.start() for m in re.finditer(r"<p>|</body>", html)] or [len(html)]
        at = int(draw.choice(places))
        html = html[:at] + added + html[at:]
    return html


def labelled(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Elements that are inside a marked part, and whether that part is the main text."""
    part: list[str | None] = []
    for tag, parent, names, said in zip(page.tags, page.parents, page.names, page.parts):
        own = said or ("main" if tag in MAIN_TAGS else
                       "other" if tag in OTHER_TAGS or names.intersection(OTHER_NAMES) else None)
        above = part[parent] if parent >= 0 else None
        part.append("other" if above == "other" else own or above)
    marked = np.array([p is not None for p in part])
    return np.flatnonzero(marked), np.array([p == "main" for p in part])[marked]


def learn(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> BoostedTrees | None:
    """Trees fitted on at most ``sample_pages`` pages with a marked article; None when no page has one."""
    html = F.col("html")
    marked = pages.filter((F.octet_length(html) <= SAMPLE_BYTES) & html.rlike(r"(?i)<(article|main)\b")).select(
        html, F.xxhash64(html).alias("hash"))
    # the smallest hashes are found first, so that only the sampled pages themselves reach the driver
    last = marked.select("hash").distinct().orderBy("hash").limit(sample_pages).agg(F.max("hash")).first()[0]
    if last is None:
        return None
    sample = (marked.filter(F.col("hash") <= last).groupBy("hash").agg(F.first(html).alias("html"))
              .toPandas().sort_values("hash")["html"])
    draw, rows, main = np.random.default_rng(11), [], []
    for html in sample:
        for text in [html, *(altered(html, draw) for _ in range(COPIES))]:
            page = Page(text)
            at, positive = labelled(page)
            rows.append(page.measures()[at])
            main.append(positive)
    if not rows or not np.concatenate(main).any() or np.concatenate(main).all():
        return None
    return train(np.concatenate(rows), np.concatenate(main))


def main_texts(pages: DataFrame, trees: BoostedTrees | None) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of ``html`` and ``text``.

    Empty for null and empty pages and for pages without main text.  With no trees the
    whole visible text is taken.
    """
    kept = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                found = [Page(h.as_py()) for h in some["html"]]
                rows = np.concatenate([p.measures() for p in found])
                odds = trees.log_odds(rows) if trees else np.ones(len(rows))
                parts = np.split(odds, np.cumsum([len(p.tags) for p in found])[:-1])
                text = [p.main_text(o.tolist()) for p, o in zip(found, parts)]
                yield pa.record_batch([*(some[c] for c in kept), pa.array(text, pa.string())], [*kept, "text"])

    types = ", ".join(f"`{n}` {t}" for n, t in pages.select(kept).dtypes)
    return pages.select(*kept, "html").mapInArrow(run, f"{types}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page of the ``pages`` table, and its length in characters."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return main_texts(pages, learn(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
