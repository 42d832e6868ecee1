"""Main text of web pages by the text that each tag path carries."""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickforge.sources.tables import read_table

#: Comments, whole elements whose content is no markup, tags, and text.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|noembed|iframe|xmp|template)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | <[a-z/!?][^>]*+(?:>|\Z)
      | (?P<text>[^<]++|<)""", re.I | re.S | re.X)

VOID = {"area", "base", "col", "embed", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Elements inside a line of text; they neither end a block nor count as a step of its path.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}

#: An opening tag ends an open element of these kinds unless one of the second kind lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
        "option": ({"option"}, {"select"})}

#: Elements and names (in class, id or role) of what surrounds an article.
ASIDE = {"nav", "aside", "footer", "button", "select", "dialog", "menu", "svg", "canvas", "object", "audio", "video"}
ASIDE_NAMES = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|header|footer|primary|secondary|social|cookie|post|article|user|reader)[_-])*"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|disqus|footer|gdpr|masthead|menu|"
    r"modal|nav|navbar|navigation|newsletter|notices?|overlay|popup|promo\w*|recommend\w*|related|repl(?:y|ies)|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|teaser|toolbar|topbar|(?:site|page)[_-]header|widgets?)"
    r"(?:[_-](?:area|banner|bar|block|box|buttons?|container|form|inner|items?|links?|list|menu|notice|posts?|section|slot|"
    r"unit|widget|wrap|wrapper|\d+))*(?=\s|$)", re.I)
#: The head of the article itself, though it is named like a page's.
OWN_NAMES = re.compile(r"(?:^|(?<=\s))(?:article|post|entry|story)[_-](?:banner|header|masthead|hero)(?=\s|$)", re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

PUNCTUATION = re.compile(r"[.,;:!?…、。，？！؟،।]")


#: What a name or tag of surroundings leaves of a path's ratio.
NAME_WEIGHT, TAG_WEIGHT = 0.002, 0.0


@dataclass
class Ratio:
    """What the blocks of one path, or those directly inside it, amount to."""
    blocks: int = 0
    chars: int = 0
    marks: int = 0
    linked: int = 0

    def add(self, other: Ratio) -> None:
        self.blocks += other.blocks
        self.chars += other.chars
        self.marks += other.marks
        self.linked += other.linked

    def fused(self) -> float:
        """Characters per block, up to doubled by punctuation, lowered by the share of links.

        Beyond 200 characters it hardly grows, so one long block does not outweigh ordinary paragraphs.
        """
        if not self.chars:
            return 0.0
        size = self.chars / self.blocks
        size = size if size <= 200 else 200 * (1 + math.log(size / 200) / 10)
        return size * (1 + min(1, 50 * self.marks / self.chars)) * (1 - min(1, self.linked / self.chars))


@dataclass
class Path:
    """A tag path: the steps from the root to an element, shared by all elements with the same steps."""
    parent: int
    step: str
    weight: float  # 1, or less if the last step looks like surroundings
    home: int = 0  # the path of the outermost article element around it, if any
    main: bool = False  # inside the main element
    own: Ratio = field(default_factory=Ratio)
    inner: Ratio = field(default_factory=Ratio)


@dataclass
class Page:
    """The tag paths of a page, each after its parent, and its blocks of text as (path, text)."""
    paths: list[Path] = field(default_factory=lambda: [Path(0, "", 1.0)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


class _Reader:
    """Walks the tokens of a page. Each token takes constant time, however deep the page is."""

    def __init__(self) -> None:
        self.page = Page()
        self.known: dict[tuple[int, str, float], int] = {}
        self.stack: list[tuple[str, int, bool]] = []  # tag (empty once closed), path, whether its text is left out
        self.places: dict[str, list[int]] = defaultdict(list)  # where each tag is open in the stack
        self.hidden = 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = self.stack[-1][1] if self.stack else 0
            self.page.blocks.append((path, text))
            self.page.paths[path].own.add(Ratio(1, len(text), len(PUNCTUATION.findall(text)), self.linked))
        self.parts, self.linked = [], 0

    def open(self, tag: str, rest: str) -> None:
        if tag not in INLINE:
            self.end_block()
            self.close("p", {"table", "button"})  # a block cannot stand in a paragraph
        ends, borders = ENDS.get(tag, ((), ()))
        for kind in ends:
            self.close(kind, borders)
        names = " ".join("".join(m) for m in NAMED.findall(rest))
        weight = 1.0
        if tag in ASIDE or tag == "header" and not (self.places["article"] or self.places["main"]):
            weight = TAG_WEIGHT
        elif tag == "form" or tag not in ("html", "body", "article", "main") and ASIDE_NAMES.search(OWN_NAMES.sub("", names)):
            weight = NAME_WEIGHT
        out = weight < 1 and (tag in INLINE or tag in ("button", "select"))
        path = self.stack[-1][1] if self.stack else 0
        if tag not in INLINE:
            path = self.step(path, f"{tag}.{names.split()[0]}" if names.split() and tag == "div" else tag, weight)
        self.hidden += out
        self.places[tag].append(len(self.stack))
        self.stack.append((tag, path, out))

    def step(self, parent: int, step: str, weight: float) -> int:
        key = (parent, step, weight)
        if key not in self.known:
            self.known[key] = new = len(self.page.paths)
            above = self.page.paths[parent]
            self.page.paths.append(Path(parent, step, weight, above.home or (new if step == "article" else 0),
                                        above.main or step == "main"))
        return self.known[key]

    def close(self, tag: str, borders: set[str] | tuple = ()) -> None:
        at = self.places[tag][-1] if self.places[tag] else -1
        if at < 0 or any(self.places[b] and self.places[b][-1] > at for b in borders):
            return
        if tag in INLINE:
            self.places[tag].pop()
            self.hidden -= self.stack[at][2]
            self.stack[at] = ("", self.stack[at][1], False)
            return
        self.end_block()
        while len(self.stack) > at:
            gone, _, out = self.stack.pop()
            self.hidden -= out
            if gone:
                self.places[gone].pop()

    def text(self, raw: str) -> None:
        if self.hidden:
            return
        text = html.unescape(raw)
        self.parts.append(text)
        if self.places["a"]:
            self.linked += len(text.strip())


def read_page(page: str) -> Page:
    """The tag paths and blocks of a page in order, without scripts and styles."""
    reader = _Reader()
    for token in TOKEN.finditer(page):
        tag = (token["tag"] or "").lower()
        if token["text"]:
            reader.text(token["text"])
        elif tag == "br":
            reader.parts.append(" ")
        elif tag == "hr":
            reader.end_block()
        elif tag and token["end"]:
            reader.close(tag)
        elif tag and tag not in VOID and not token["rest"].endswith("/"):
            reader.open(tag, token["rest"])
    reader.end_block()
    return reader.page


def name_weights(paths: list[Path]) -> list[float]:
    """What the names and tags along each path leave of its ratio.

    A path that holds the article keeps its weight whatever its name. That is
    one with most of the text of the page's articles (else of its main element,
    else of the page) and ten times as much of it as stands outside all
    surroundings. Where no article is marked, a tag like ``nav`` never holds it.
    """
    home = any(p.home and p.own.chars for p in paths)
    main = not home and any(p.main and p.own.chars for p in paths)
    held = [p.own.chars if (p.home or not home) and (p.main or not main) else 0 for p in paths]
    total, free, plain = sum(held), 0, [True] * len(paths)
    for i, p in enumerate(paths):
        plain[i] = plain[p.parent] and p.weight == 1
        free += held[i] if plain[i] else 0
    for i in range(len(paths) - 1, 0, -1):
        held[paths[i].parent] += held[i]
    weights = [1.0] * len(paths)
    for i, p in enumerate(paths):
        wraps = held[i] > total / 2 and held[i] > 10 * free and (home or main or p.weight > 0)
        weights[i] = weights[p.parent] * (1.0 if wraps else p.weight)
    return weights


def path_ratios(paths: list[Path], weights: list[float]) -> list[float]:
    """Smoothed ratio of each path, times its weight.

    A path counts at least as much as the blocks directly inside each element
    around it, less half for each ``div`` or ``section`` on the way and a tenth
    for other steps, so headings, short paragraphs, lists and tables stay with
    their article. What stands directly in the page's body lends nothing.
    """
    for i, p in enumerate(paths[1:], 1):
        if weights[i] == weights[p.parent]:
            paths[p.parent].inner.add(p.own)
    lent = [0.0] * len(paths)
    ratios = [paths[0].own.fused()] + [0.0] * (len(paths) - 1)
    for i, p in enumerate(paths[1:], 1):
        passed = lent[p.parent] * (0.5 if p.step.startswith(("div", "section")) else 0.9)
        ratios[i] = weights[i] * max(p.own.fused(), passed)
        lent[i] = max(passed, 0.0 if p.step in ("html", "body") else p.inner.fused())
    return ratios


def main_text(page: str | None, least: float = 0.3) -> str:
    """The article of a page, its blocks joined by an empty line; empty for a null or empty page.

    Text length, punctuation and links are summed for each tag path from the
    root to the text, fused into one ratio, weighed by what the names along the
    path say, and smoothed along the tree. Paths below ``least`` of the highest
    ratio are dropped, but none of an article element of which a path is kept,
    unless its name tells it apart.
    """
    read = read_page(page or "")
    weights = name_weights(read.paths)
    ratios = path_ratios(read.paths, weights)
    used = {path for path, _ in read.blocks}
    bound = least * max((ratios[i] for i in used), default=0)
    kept = {i for i in used if ratios[i] >= (bound if weights[i] == 1 else max(bound, 1.0))}  # 1: a single letter
    homes = {read.paths[i].home for i in kept} - {0}
    return "\n\n".join(text for i, text in read.blocks
                       if i in kept or weights[i] == 1 and read.paths[i].home in homes)


def extract_main_text(pages: DataFrame, page: str = "html", name: str = "text") -> DataFrame:
    """Replace the column of whole pages by their main text, which replaces any column ``name``."""
    kept = pages.drop(name, page).columns
    schema = T.StructType([*pages.select(kept).schema.fields, T.StructField(name, T.StringType(), False)])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py()) for p in batch.column(page)]
            yield batch.select(kept).append_column(name, pa.array(texts, pa.string()))

    return pages.select(*kept, page).mapInArrow(extract, schema)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    texts = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.selectExpr("page_id", "url", "text", "cast(length(text) as long) as n_chars")
