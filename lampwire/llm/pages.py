"""Main text of web pages, found by what the pages of a host have in common."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire.llm.common import stored, table
from lampwire.operators.joins import broadcast_if_small

HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"

#: Comments, elements whose content is no markup or not shown, then tags; a tag may be cut off by the end of the page.
#: A quote holds a value together only right after the equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[|\]\]>|<[!?][^>]*(?:>|\Z)
    |<(?P<raw>script|style|title|textarea|template|iframe|noscript|svg|annotation-xml|annotation|select|object)\b[^>]*(?:/>|>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S | re.I | re.X)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
CONTAINERS = frozenset("html body main article section div header footer nav aside form ul ol dl table tbody thead tr td th "
                       "figure fieldset dialog menu details center blockquote".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre br hr address figcaption caption summary legend".split())
VOID = frozenset("br hr img input meta link source wbr area base col embed track param".split())
OFF = frozenset("nav footer aside form menu dialog button head".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: Words in a class or id that mark page parts other than the article.
OTHER_PARTS = frozenset("""
    ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr
    notice notices alert popup modal overlay newsletter subscribe subscription signup login sidebar widget menu nav navbar
    navigation breadcrumb breadcrumbs footer header masthead comment comments disqus replies respond share sharing social
    related recommended pagination pager search
    """.split())
WHOLE = frozenset({"html", "body", "main", "article"})
#: Parts that may be longer than the article itself.
LONG_PARTS = frozenset("comment comments disqus replies respond related recommended cookie cookies consent gdpr".split())
HEADERS = frozenset({"header", "masthead", "banner"})
#: Words beside "header" in the name of an article's own header.
ARTICLE_WORDS = frozenset({"entry", "post", "article", "story", "content"})
#: Names such as "no-sidebar" tell what a page has, not what the container is.
STATE = re.compile(r"\b(?:no|not|has|with|without|hide)[-_]+[a-z]+")


class Page:
    """The text blocks of a page, each with the container it stands in.

    A class or id can name a page part, as in "sidebar", or the layout around the
    article, as in "content-sidebar-wrap".  So text in containers with such names is
    read too, and ``_drop_parts`` decides when the whole page is known.
    """

    def __init__(self, html: str):
        self.parents, self.tags, self.paths, self.off = [-1], [""], [""], [False]
        self.blocks: list[tuple[int, str]] = []
        self.chars = [0]
        #: Per container the innermost one around it whose name marks a page part; these with the names that do.
        self.part, self.names = [0], {0: frozenset()}
        self.titles: list[int] = []
        self._read(html)
        if len(self.names) > 1:
            self._drop_parts()

    def _read(self, html: str) -> None:
        stack, at, text, links, linked, hidden, heading = [0], 0, [], 0, 0, [], False

        def close_block():
            nonlocal text, linked
            if text and (joined := " ".join(unescape("".join(text)).split())):
                self.blocks.append((stack[-1], joined))
                self.chars[stack[-1]] += max(int(heading), len(joined) - 2 * linked)
            text, linked = [], 0

        for found in MARKUP.finditer(html):
            if found.start() > at and not self.off[stack[-1]] and not hidden:
                text.append(html[at:found.start()])
                linked += (found.start() - at) * (links > 0)
            at = found.end()
            if not found["tag"]:
                continue
            tag, ends = found["tag"].lower(), bool(found["end"])
            if tag == "a":
                links = 0 if ends else 1
            if tag not in BLOCKS and tag not in OFF:
                if ends and hidden and hidden[-1] == tag:
                    hidden.pop()
                elif not ends and tag not in VOID and (hidden and hidden[-1] == tag or any(self._judge(tag, found["more"], stack[-1]))):
                    hidden.append(tag)
                continue
            close_block()
            hidden = []
            heading = tag in ("h1", "h2") and not ends
            if tag == "h1" and not ends and not self.off[stack[-1]]:
                self.titles.append(stack[-1])
            if tag not in CONTAINERS and tag not in OFF:
                if not ends and tag not in VOID and any(self._judge(tag, found["more"], stack[-1])):
                    hidden = [tag]
            elif ends:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.tags[stack[depth]] == tag:
                        del stack[depth:]
                        break
            else:
                if tag == "body":  # whatever stood open in the head ends here
                    stack = [x for x in stack if self.tags[x] != "head"]
                stack.append(self._open(tag, found["more"], stack[-1]))
        if at < len(html) and not self.off[stack[-1]] and not hidden:
            text.append(html[at:])
        close_block()

    def _judge(self, tag: str, more: str, parent: int) -> tuple[bool, frozenset[str]]:
        """Whether an element is surely no part of the article, and those of its names that suggest so."""
        if tag in OFF:
            return True, frozenset()
        inside = any(t in ("article", "main") for t in self._above(parent))
        names = {"header"} if tag == "header" and not inside else set()
        if not more or tag in ("html", "body"):
            return False, frozenset(names)
        found = {k.lower(): v.strip("\"'").lower() for k, v in ATTRIBUTE.findall(more)}
        if "hidden" in found or found.get("aria-hidden") == "true" or found.get("role") in ROLES:
            return True, frozenset()
        if re.search(r"display\s*:\s*none", found.get("style", "")):
            return True, frozenset()
        parts = {"comment", "comments"} if tag in WHOLE or inside and tag == "header" else OTHER_PARTS
        if inside or re.fullmatch("h[1-6]", tag):
            parts = parts - HEADERS
        names.update(n for n in f"{found.get('class', '')} {found.get('id', '')}".split()
                     if not parts.isdisjoint(re.split(r"[^a-z]+", STATE.sub("", n))))
        return False, frozenset(names)

    def _drop_parts(self) -> None:
        """Drop the text of page parts, but not that of layout around the article.

        Text is added up by the innermost marked container around it.  The containers
        around the largest sum are layout, and so are their like: page builders put
        each paragraph into a "widget".  What is marked inside layout is judged by itself.
        """
        sums = dict.fromkeys(self.names, 0.0)
        for node, chars in enumerate(self.chars):
            sums[self.part[node]] += chars
        whole = {self.part[n] for n, tag in enumerate(self.tags) if tag in ("main", "article") and not self.off[n]} | {self.part[n] for n in self.titles}
        words = {n: {w for name in names for w in re.split(r"[^a-z]+", name)} for n, names in self.names.items()}

        def weight(part: int) -> float:
            return sums[part] * (10 if part in whole else 1) / (1 if words[part].isdisjoint(LONG_PARTS) else 10)

        around = {n: self.part[self.parents[n]] for n in self.names if n}
        layout = [max(self.names, key=lambda n: (weight(n), -n))]
        while layout[0]:
            layout.insert(0, around[layout[0]])
        depth = {0: 0}  # of the containers that stay
        for n, outer in around.items():
            if outer not in depth:
                continue
            level = depth[outer] + 1
            title = [self.part[t] for t in self.titles] == [n] or not words[n].isdisjoint(ARTICLE_WORDS)
            if level < len(layout) and self.names[n] & self.names[layout[level]]:
                depth[n] = level
            elif title and sums[n] and words[n] & OTHER_PARTS <= HEADERS:
                depth[n] = len(layout)
        self.off = [off or part not in depth for off, part in zip(self.off, self.part, strict=True)]
        self.blocks = [(node, text) for node, text in self.blocks if not self.off[node]]
        self.chars = [0 if off else n for off, n in zip(self.off, self.chars, strict=True)]

    def _above(self, node: int) -> Iterator[str]:
        while node > 0:
            yield self.tags[node]
            node = self.parents[node]

    def _open(self, tag: str, more: str, parent: int) -> int:
        names = next((v.strip("\"'") for k, v in ATTRIBUTE.findall(more) if k.lower() == "class"), "") if more else ""
        kind = ".".join([tag, *sorted(set(re.sub(r"\d+", "", names.lower()).split()))])
        off, marks = (True, None) if self.off[parent] else self._judge(tag, more, parent)
        self.off.append(off)
        self.part.append(len(self.tags) if marks else self.part[parent])
        if marks:
            self.names[len(self.tags)] = marks
        self.parents.append(parent)
        self.tags.append(tag)
        self.paths.append(f"{self.paths[parent]}/{kind}" if tag not in ("html", "body") else "")
        self.chars.append(0)
        return len(self.tags) - 1

    def best(self) -> tuple[str, int]:
        """Path and score of the container that holds the article.

        A container scores the characters in it, less those of links; a heading
        counts even as a link.  From the top, the search goes down while one container
        inside has all of the score, so that no text of the article is left beside
        it.  Only a ``main`` with half of the score is taken at once: by its meaning,
        what stands outside is not the page's own content.
        """
        total, inner = list(self.chars), {}
        for node in range(len(total) - 1, 0, -1):
            total[self.parents[node]] += total[node]
            inner.setdefault(self.parents[node], []).append(node)
        node = next((n for n, tag in enumerate(self.tags) if tag == "main" and 2 * total[n] >= total[0] > 0), 0)
        while total[node] and self.tags[node] != "article":
            only = next((x for x in inner.get(node, ()) if total[x] == total[node]), None)
            if only is None or self.tags[node] == "main" and self.tags[only] != "article":
                break
            node = only
        return self.paths[node], total[node]

    def text(self, path: str) -> tuple[str, int]:
        """The blocks inside all containers with this path, and their score."""
        inside = [False] * len(self.tags)
        for node in range(len(self.tags)):
            inside[node] = self.paths[node] == path or node > 0 and inside[self.parents[node]]
        return ("\n".join(t for node, t in self.blocks if inside[node]),
                sum(n for n, ok in zip(self.chars, inside, strict=True) if ok))


def extract(html: str | None, path: str | None) -> str:
    """A page's text by its host's path, or by its own best container.

    The latter holds if the path leaves out any of that container's text, or lies around
    a ``main`` or ``article``: what stands outside these is not the article.
    """
    page = Page(html or "")
    own, score = page.best()
    named = own.rpartition("/")[2].split(".")[0] in ("main", "article")
    if path and path != own and not (named and own.startswith(f"{path}/")):
        text, found = page.text(path)
        if found >= score > 0:
            return text
    return page.text(own)[0]


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the article of every page, without menus, notices, adverts, comments and other parts.

    Each page votes for the path of tags and classes, numbers left out, that leads
    to its best container; votes are added up per host.  Then all pages are
    extracted by the path that won on their host, unless it leaves out text of
    their own best container.  Blocks are joined by newlines,
    white space within a block becomes one space.  A null page has an empty
    text, a null url counts as a host of its own.  Needs ``page_id, url, html``.

    Returns ``page_id, url, text, n_chars``.
    """
    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best = [Page(h or "").best() for h in batch["html"]]
            yield pd.DataFrame({"host": batch["host"], "path": [p for p, _ in best], "score": [s for _, s in best]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [extract(h, p) for h, p in zip(batch["html"], batch["path"], strict=True)]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    hosted = pages.select("page_id", "url", "html", F.coalesce(F.lower(F.regexp_extract("url", HOST, 1)), F.lit("")).alias("host"))
    votes = (hosted.select("host", "html").mapInPandas(vote, "host string, path string, score long")
             .where("score > 0").groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score")))
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("n", "score", "path")).alias("path")), "host-paths")
    return (hosted.join(broadcast_if_small(winners), "host", "left")
            .select("page_id", "url", "html", "path").mapInPandas(read, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, data: str) -> DataFrame:
    """The main text of every page of a data folder."""
    return main_texts(table(spark, data, "pages"))
