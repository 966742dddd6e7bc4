"""Main text of HTML pages by tree scoring.

Each page is read into a tree of elements. Every paragraph passes points for its length and its commas to its
ancestors, fewer the farther up; a container's points are discounted by the share of its text that is inside links.
The container with the most points leads to the article: all of the article or main element around it, together with
those siblings that score or read alike, or all of a page that has neither, except blocks of links. Menus, headers,
footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out before, unless they turn
out to be wrapped around the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rivulet import tables

# Elements whose contents are never article text.
DROPPED = frozenset("script style noscript template nav footer aside button select textarea input svg iframe object head dialog menu".split())
# Elements that mostly stand around an article, but can also hold it.
WRAPPERS = frozenset(("form", "header"))
# Elements whose contents are characters only, up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul br".split()
)
# Blocks that can hold an article.
CONTAINERS = BLOCKS - {"p", "br", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt"}
# An open paragraph ends where one of these begins.
ENDS_PARAGRAPH = BLOCKS - {"br", "td", "th", "tr", "tbody", "thead", "tfoot", "summary", "figcaption", "html", "body"}
# Start tags that end an open element of the same kind.
SAME_KIND = {"li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
# Names in class, id or role that mark parts around an article. A name counts as a whole: it may join several of these
# words and words of place or form, but "has-sidebar" or "article-header" say something else.
_AROUND = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|"
    r"pagination|popup|promo[a-z]*|related|share|sharing|sidebar|social|sponsor[a-z]*|subscribe|toolbar|widget|complementary|contentinfo|search)\d*"
)
_PLACE = (
    r"(?:site|page|global|main|top|bottom|left|right|primary|secondary|posts?|articles?|entry|story|stories|section|list|links?|items?|buttons?|icons?|bar|box|block|"
    r"area|container|wrapper|wrap|inner|outer|slot|unit|form|signup|thread|\d+)"
)
AROUND = re.compile(rf"(?!(?:article|post|entry|story|section)[-_]+header)(?:{_PLACE}[-_]+)*{_AROUND}(?:[-_]+(?:{_AROUND}|{_PLACE}))*")
# Reader comments can be longer than the article, so their length never makes them one.
COMMENTS = re.compile(r"(?<![a-z])(?:comments?|disqus)(?![a-z])")
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*(?:\"|\Z)|=\s*'[^']*(?:'|\Z)|[^>])*)(?:>|\Z)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)|'([^']*)|([^\s>]*))[\"']?)?")
INVISIBLE = re.compile(r"display\s*:\s*none", re.I)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
SPACE = re.compile(r"\s+")
SIBLING_SHARE = 0.2
# Elements that hold an article by their meaning, the narrowest first.
ARTICLES = ("article", "main")
# Text of so many characters reads as a paragraph.
PARAGRAPH = 25
# Elements nested deeper than this count as side by side, so that endless unclosed tags stay cheap.
DEEPEST = 300


class Element:
    """An element of the page. ``parts`` holds its text pieces and child elements in page order. An element is left out
    if ``skipped``; ``wrapper`` says that it may still turn out to hold the article."""

    __slots__ = ("depth", "length", "linked", "name", "parent", "parts", "points", "skipped", "wrapper")

    def __init__(self, name: str, parent: Element | None, skipped: bool = False, wrapper: bool = False):
        self.name, self.parent, self.skipped, self.wrapper = name, parent, skipped, wrapper
        self.parts: list[str | Element] = []
        self.points, self.length, self.linked = 0.0, 0, 0
        self.depth = parent.depth + 1 if parent else 0


def attributes(text: str) -> dict[str, str]:
    """The attributes of a start tag by name; of a repeated one, the first."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values))
    return found


def in_article(node: Element | None) -> bool:
    while node is not None and node.name not in ARTICLES:
        node = node.parent
    return node is not None


def parse(page: str) -> Element:
    """Reads a page into a tree, closing what its author left open. Never fails: stray markup is skipped."""
    root = here = Element("html", None)
    at = 0
    while found := TAG.search(page, at):
        if found.start() > at:
            here.parts.append(unescape(page[at : found.start()]))
        at = found.end()
        closing, name = found[1], (found[2] or "").lower()
        if not name or name in ("html", "body"):
            continue
        if closing:
            node = here
            while node.parent is not None and node.name != name:
                if node.name in ("td", "th", "table") and name not in BLOCKS:
                    node = root
                    break
                node = node.parent
            if node.parent is not None:
                here = node.parent
            continue
        if name in ENDS_PARAGRAPH:
            node = here
            while node.parent is not None and node.name not in BLOCKS:
                node = node.parent
            if node.name == "p":
                here = node.parent
        for kind in SAME_KIND.get(name, ()):
            node = here
            while node.parent is not None and node.name not in ("ul", "ol", "dl", "table", "select", kind):
                node = node.parent
            if node.name == kind:
                here = node.parent
                break
        given = attributes(found[3]) if found[3] else {}
        names = " ".join(given.get(x, "") for x in ("class", "id", "role")).lower().split()
        around = [x for x in names if AROUND.fullmatch(x)] if name not in ARTICLES else []
        if around and name in HEADINGS and in_article(here):  # the article's own heading, whatever it is called
            around = []
        hidden = "hidden" in given or given.get("aria-hidden", "").lower() == "true" or INVISIBLE.search(given.get("style", ""))
        gone = name in DROPPED or bool(hidden)
        marked = bool(around) or name in WRAPPERS
        node = Element(name, here, gone or marked, marked and not gone and not any(map(COMMENTS.search, around)))
        here.parts.append(node)
        if name in VOID or found[3].endswith("/") and name in ("svg", "path"):
            continue
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            if name == "title":
                node.skipped = True
            at = end.end() if end else len(page)
            continue
        if node.depth < DEEPEST or node.skipped:
            here = node
    if at < len(page):
        here.parts.append(unescape(page[at:]))
    return root


def keep_wrappers(root: Element) -> None:
    """Takes back the mark of marked elements that hold the article.

    These are elements with a main element, forms with an article, headers of an article, and whatever has most of the
    page's text outside links while no article stands elsewhere.
    """
    tree, open_ = [], [root]
    while open_:
        node = open_.pop()
        tree.append(node)
        open_.extend(x for x in reversed(node.parts) if isinstance(x, Element) and (x.wrapper or not x.skipped))
    if not any(n.skipped for n in tree):
        return
    prose = {n: 0 if n.name == "a" else sum(len(x.strip()) for x in n.parts if isinstance(x, str)) for n in tree}
    holds = {n: {n.name} & set(ARTICLES) for n in tree}
    seen = dict.fromkeys(tree, 0)  # articles with text in an element that no marked element hides
    for node in reversed(tree):  # children first
        seen[node] += node.name in ARTICLES and prose[node] > 0
        if node.parent is not None:
            prose[node.parent] += prose[node] if node.name != "a" else 0
            holds[node.parent] |= holds[node]
            seen[node.parent] += 0 if node.skipped else seen[node]
    articles = seen[root]
    # Per element: whether it is marked or in a marked one, and how many articles it is in.
    hidden, within = {root: False}, {root: 0}
    for node in tree[1:]:
        within[node] = within[node.parent] + (node.name in ARTICLES)
        if node.skipped and not hidden[node.parent]:
            most = prose[node] >= PARAGRAPH and 2 * prose[node] > prose[root] and articles <= within[node]
            if most or "main" in holds[node] or (node.name == "form" and "article" in holds[node]) or (node.name == "header" and within[node]):
                node.skipped = False
                articles += seen[node]
        hidden[node] = hidden[node.parent] or node.skipped


def elements(root: Element) -> list[Element]:
    """All elements that are not left out, parents before children."""
    out, open_ = [], [root]
    while open_:
        node = open_.pop()
        out.append(node)
        open_.extend(x for x in reversed(node.parts) if isinstance(x, Element) and not x.skipped)
    return out


def blocks(root: Element) -> list[str]:
    """The text of a container in page order, one string per block, white space folded."""
    out, line = [], []

    def end() -> None:
        if text := SPACE.sub(" ", "".join(line)).strip():
            out.append(text)
        line.clear()

    todo: list[str | Element | None] = [root]
    while todo:
        part = todo.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            line.append(part)
        elif not part.skipped:
            block = part.name in BLOCKS
            if block:
                end()
                todo.append(None)
            todo.extend(reversed(part.parts))
    end()
    return out


def score(root: Element) -> Element | None:
    """Gives every container its points and returns the best, or None for a page without text."""
    tree = elements(root)
    for node in reversed(tree):  # children first
        own = sum(len(x.strip()) for x in node.parts if isinstance(x, str))
        node.length += own
        if node.name == "a":
            node.linked = node.length
        if own and node.name != "a":
            text = "".join(x for x in node.parts if isinstance(x, str))
            points = own / 100 + text.count(",") + text.count("、") + (1 if own >= PARAGRAPH else 0)
            above, share = node if node.name in CONTAINERS else node.parent, 1.0
            while above is not None and share > 0.05:
                above.points += points * share
                share *= 0.5 if above.name in CONTAINERS else 0.97  # inline markup and open paragraphs hardly count
                above = above.parent
        if node.parent is not None:
            node.parent.length += node.length
            node.parent.linked += node.linked
    for node in tree:
        node.points *= 1 - node.linked / max(node.length, 1)
    containers = [n for n in tree if n.name in CONTAINERS and n.length]
    return max(containers, key=lambda n: n.points, default=None)


def whole_article(best: Element) -> Element:
    """The element that holds all of the article whose best container is given: the outermost article around it, or else
    the outermost main element, or else the whole page, from which blocks made of links are then left out."""
    above = [best]
    while above[-1].parent is not None:
        above.append(above[-1].parent)
    for name in ARTICLES:
        if named := [n for n in above if n.name == name]:
            return named[-1]
    for inner, outer in zip(above, above[1:], strict=False):
        for part in outer.parts:
            if isinstance(part, Element) and part is not inner and part.name in BLOCKS and not re.fullmatch("h[1-6]", part.name):
                part.skipped = part.skipped or 2 * part.linked > part.length
    return above[-1]


def main_text(page: str | None) -> str:
    """The article of one page as plain text; empty where there is none."""
    if not page:
        return ""
    root = parse(page)
    keep_wrappers(root)
    best = score(root)
    if best is None:
        return ""
    best = whole_article(best)
    if best.parent is None:
        return " ".join(blocks(best))
    out = []
    for part in best.parent.parts:
        if part is best:
            out += blocks(best)
        elif isinstance(part, Element) and not part.skipped and part.length:
            density = part.linked / part.length
            heading = re.fullmatch("h[1-6]", part.name)
            prose = part.name in ("p", "blockquote", "pre") and density < 0.25
            if heading or prose or (part.points >= max(1.0, SIBLING_SHARE * best.points) and density < 0.25):
                out += blocks(part)
    return " ".join(out)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: (page_id, url, text, n_chars), one row per input row.

    A null or empty page has an empty text. Other columns are ignored, whatever their names.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            text = frame["html"].map(main_text)
            yield frame[["page_id", "url"]].assign(text=text.astype(object), n_chars=text.map(len).astype("int64"))

    kind = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars bigint")


def extracted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all stored pages."""
    return extract_main_text(tables.read(spark, data_dir, "pages"))
