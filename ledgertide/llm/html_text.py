"""Main text of web pages by the container that a host's pages agree on.

Pages of one host share their layout. Each page looks for the innermost container that still
holds its text and votes for that container's path of tags and classes, numbers generalised.
Spark counts the votes per host, and every page is extracted again with its host's winning
path; a page that lacks it uses its own best container.

What is named like a menu, a sidebar or comments is left out. A name that only contains such a
word (has-sidebar) does not count for an element that holds the article or most of the text.

Defined results: a null or empty page has an empty text; pages without a host vote together;
repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgertide.llm.storage import stored
from ledgertide.llm.url_rules import url_parts
from ledgertide.session import ship_package

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.S,
)
NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title".split())
# Elements, and words in classes and ids, whose content is not part of an article.
ASIDE = set("head nav header footer aside form script style textarea title noscript template iframe svg button select dialog".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement advertising sponsor sponsored promo banner cookie cookies consent notice popup modal "
    "menu nav navbar navigation breadcrumb breadcrumbs sidebar header footer comment comments share social related "
    "newsletter subscribe".split()
)
WHOLE = set("html body main article".split())  # never asides, whatever they are called
CONTAINER = set("body article main section div td".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)


class Page:
    """The elements of a page in order, each with a link to its parent, and its blocks of text."""

    def __init__(self, page: str):
        self.parent, self.tag, self.path = [0], [""], [0]
        self.aside = [0]  # 2: never part of an article, 1: by its name perhaps not
        self.holds_article = [True]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, length of link text
        self._read(page)
        self._drop_asides()

    def _add(self, name: str, attributes: str, parent: int) -> int:
        node, path = len(self.parent), self.path[parent]
        names = {n for m in NAMES.findall(attributes) for n in "".join(m).lower().split()} if attributes else set()
        words = {word for n in names for word in re.split("[^a-z]+", n)}
        aside = 2 if name in ASIDE or names & ASIDE_NAMES else 1 if words & ASIDE_NAMES else 0
        if name in CONTAINER:
            classes = CLASS.search(attributes) if attributes else None
            own = sorted(re.sub(r"\d+", "0", "".join(filter(None, classes.groups()))).split()) if classes else []
            path = xxhash.xxh3_64_intdigest(f"{path}>{'.'.join([name, *own])}") >> 1
        self.parent.append(parent)
        self.tag.append(name)
        self.path.append(path)
        self.aside.append(0 if name in WHOLE else aside)
        self.holds_article.append(False)
        if name in ("article", "main"):
            while not self.holds_article[parent]:
                self.holds_article[parent] = True
                parent = self.parent[parent]
        return node

    def _read(self, page: str) -> None:
        open_tags: list[tuple[str, int]] = []  # tag, element
        opened: dict[str, list[int]] = defaultdict(list)  # levels of the open tags, by name
        containers = [-1]  # levels of the open containers
        node, links, text, linked, at = 0, False, [], 0, 0

        def close(level: int) -> int:
            while len(open_tags) > level:
                name, _ = open_tags.pop()
                opened[name].pop()
                if name in CONTAINER:
                    containers.pop()
            return open_tags[-1][1] if open_tags else 0

        def finish() -> None:
            block = " ".join(html.unescape("".join(text)).split())
            if block:
                self.blocks.append((node, block, linked))
            text.clear()

        while at < len(page):
            tag = TAG.search(page, at)
            stop = tag.start() if tag else len(page)
            if stop > at:
                text.append(page[at:stop])
                linked += (stop - at) * links
            if not tag:
                break
            at = tag.end()
            closing, name, attributes = tag.groups()[:3] if tag[2] else tag.groups()[3:]
            if not name:
                continue
            name = name.lower()
            if name not in INLINE:
                finish()
                linked = 0
            elif name == "br":
                text.append(" ")
            elif name == "a":
                links = not closing
            if name in VOID or name in INLINE:
                continue
            # An end tag closes what is open in its element; a paragraph ends the one before.
            if closing or name == "p":
                if opened[name] and (closing or opened[name][-1] > containers[-1]):
                    node = close(opened[name][-1])
                if closing:
                    continue
            if name in RAW:
                end = re.compile(f"</{name}", re.I).search(page, at)
                at = end.start() if end else len(page)
            node = self._add(name, attributes, node)
            opened[name].append(len(open_tags))
            if name in CONTAINER:
                containers.append(len(open_tags))
            open_tags.append((name, node))
        finish()

    def below(self, blocks: list[tuple[int, str, int]]) -> list[int]:
        """How much text outside links ``blocks`` have in and below each element."""
        size = [0] * len(self.parent)
        for node, text, linked in blocks:
            size[node] += max(0, len(text) - linked)
        for node in range(len(size) - 1, 0, -1):
            size[self.parent[node]] += size[node]
        return size

    def _drop_asides(self) -> None:
        def under(gone: list[bool]) -> list[bool]:
            for node in range(1, len(gone)):
                gone[node] = gone[node] or gone[self.parent[node]]
            return gone

        out = under([aside == 2 for aside in self.aside])
        self.blocks = [block for block in self.blocks if not out[block[0]]]
        size = self.below(self.blocks)
        minor = [2 * n < size[0] and not article for n, article in zip(size, self.holds_article)]
        out = under([aside == 1 and small for aside, small in zip(self.aside, minor)])
        self.blocks = [block for block in self.blocks if not out[block[0]]]

    def best_container(self) -> tuple[int | None, int]:
        """The path of the innermost container that still holds the text, and how much that is.

        From the top it goes down into an article or main element with half of the text, or
        another container with four fifths, but never past text of the container's own.
        """
        size, own, inner = self.below(self.blocks), [0] * len(self.parent), defaultdict(list)
        around = [0] * len(self.parent)  # the container that each element lies in, itself included
        for node in range(1, len(around)):
            outer = around[self.parent[node]]
            around[node] = node if self.tag[node] in CONTAINER else outer
            if around[node] == node:
                inner[outer].append(node)
        for node, text, _ in self.blocks:
            own[around[node]] += len(text)
        at = 0
        while self.tag[at] != "article" and (self.tag[at] in ("", "body") or not own[at]):
            enough = [n for n in inner[at] if self.tag[n] != "section" and size[n] and
                      size[n] * 10 >= size[at] * (5 if self.tag[n] in ("article", "main") else 8)]
            if not enough:
                break
            at = max(enough, key=lambda n: (self.tag[n] in ("article", "main"), size[n]))
        return (self.path[at] if at else None), size[at]

    def text(self, path: int | None) -> str:
        """Blocks inside the containers at ``path``, else inside the best one, one per line."""
        for wanted in filter(None, (path, self.best_container()[0])):
            inside = [False]
            for node in range(1, len(self.parent)):
                inside.append(inside[self.parent[node]] or self.path[node] == wanted)
            found = [text for node, text, _ in self.blocks if inside[node]]
            if found:
                return "\n".join(found)
        return "\n".join(text for _, text, _ in self.blocks)


def main_text(page: str | None, path: int | None) -> str:
    """The text of ``page`` inside the containers at ``path``, else inside its own best one."""
    return Page(page or "").text(path)


def extract_pages(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``pages`` with the main text of ``page`` as ``main_text`` in place of any such column."""
    ship_package(pages.sparkSession)
    host, _ = url_parts(url)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [Page(p.as_py() or "").best_container() for p in batch["page"]]
            yield pa.record_batch(
                {"host": batch["host"], "path": pa.array([p for p, _ in best], pa.int64()), "size": pa.array([n for _, n in best], pa.int64())}
            )

    votes = pages.select(host.alias("host"), F.col(page).alias("page")).mapInArrow(vote, "host string, path long, size long")
    votes = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("pages"), F.sum("size").alias("size"))
    # Written first, so Spark knows its size: few hosts go to every task, many are joined by a shuffle.
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("pages", "size", "path")).alias("path")), "host-paths")

    def extract(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, paths in columns:
            yield pa.array([main_text(t.as_py(), p.as_py()) for t, p in zip(texts, paths)], pa.string())

    kept = [F.col(f"row.`{c}`") for c in pages.columns if c != "main_text"]
    whole = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    joined = pages.select(whole, host.alias("host")).join(winners, "host", "left")
    return joined.select(*kept, F.arrow_udf(extract, "string")(F.col("row")[page], "path").alias("main_text"))
