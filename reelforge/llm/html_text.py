"""Extract the main text of web pages by their line-block distribution.

Markup is stripped so that each block of a page becomes one line; menus, forms,
adverts and the like leave an empty line, and so do rules and empty paragraphs.
The text lengths over a sliding window of lines rise steeply where the article
starts (the first surge point) and fall to nothing where it ends (the dive point
after the last surge).  All lines between the two are the text, short ones too.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, and elements whose content is never text to read.
UNREAD = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)",
    re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z/][^<>]*\Z""")
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# The id of these is a place to link to, such as a heading's own words.
ANCHORS = INLINE | frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset(["article", "main"])
ASIDES = frozenset("nav header footer aside menu dialog button select".split())
# A form can also wrap a whole page.
WRAPPERS = frozenset(["form"])
# Whole classes, ids and roles that mark a part of the page as not being the article.
ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary contentinfo cookie cookies "
                        "cookie-banner cookie-notice footer main-menu main-nav masthead menu nav navbar navigation newsletter notice "
                        "pagination popup promo related related-posts share sidebar site-footer site-header social sponsor sponsored "
                        "subscribe".split())
# The same for what readers write, which can be longer than the article.
COMMENT_NAMES = frozenset("comment comments comment-list comments-area disqus disqus_thread respond".split())


def aside_names(tag: str, attributes: str) -> set[str]:
    """The names of an element that mark it as not being the article."""
    found = {name for kind, *values in NAMES.findall(attributes) if kind.lower() != "id" or tag not in ANCHORS
             for name in "".join(values).lower().split()}
    return found & (ASIDE_NAMES | COMMENT_NAMES)


class Zones:
    """The parts of a page that may not belong to its article, as a tree; zone 0 is the page.

    Menus, comments and the like never belong to it.  Other parts are only named like
    something beside the article, and belong to it if they hold most of the text.
    """

    def __init__(self) -> None:
        self.parent, self.never, self.size = [0], [False], [0]

    def add(self, parent: int, never: bool) -> int:
        self.parent.append(parent)
        self.never.append(never)
        self.size.append(0)
        return len(self.parent) - 1

    def left_out(self) -> list[int]:
        """For each zone the outermost one around it that is not text to read; 0 if it is read."""
        for zone in range(len(self.parent) - 1, 0, -1):
            if not self.never[zone]:
                self.size[self.parent[zone]] += self.size[zone]
        out = [0]
        for zone in range(1, len(self.parent)):
            beside = self.never[zone] or 2 * self.size[zone] <= self.size[0]
            out.append(out[self.parent[zone]] or (zone if beside else 0))
        return out


def page_lines(page: str) -> tuple[list[str], bool]:
    """The page as one line per block, and whether its article is marked as such.

    If it is, text outside it leaves empty lines.  Lines made of links alone are empty
    too, unless they are in a marked article.  Every part that is left out, with all
    it holds, leaves one empty line.
    """
    zones = Zones()
    lines: list[tuple[str | None, bool, bool, int]] = []
    parts: list[tuple[str, int]] = []
    # Open elements: name, the zone around them, whether they hold the article.  A closing tag also ends what was left open in them.
    opened: list[tuple[str, int, bool]] = []
    places: dict[str, list[int]] = {}
    blocks, articles = [-1], set()
    zone, inside, link, plain, at, last = 0, 0, 0, False, 0, ""

    def end_block() -> None:
        nonlocal plain
        texts: dict[int, list[str]] = {}
        for text, of in parts:
            texts.setdefault(of, []).append(text)
        for of, pieces in texts.items():
            if text := " ".join(html.unescape("".join(pieces)).split()):
                lines.append((text, inside > 0, plain, of))
                zones.size[of] += len(text)
        parts.clear()
        plain = False

    for tag in TAG.finditer(page):
        between = page[at:tag.start()]
        if between:
            parts.append((between, zone))
            plain = plain or not link and not between.isspace()
        name, at = (tag[2] or "").lower(), tag.end()
        if not name:
            continue
        closing, inline = bool(tag[1]), name in INLINE
        empty = closing and name == last == "p" and not html.unescape(between).strip()
        last = "" if closing else name
        if name == "br":
            parts.append((" ", zone))
        elif not inline:
            end_block()
            link = 0
            if empty or name == "hr":
                lines.append(("", inside > 0, False, zone))
        elif name == "a":
            link = max(0, link + (-1 if closing else 1))
        if closing:
            # An inline element does not end the block that it is in.
            if (held := places.get(name)) and (not inline or held[-1] > blocks[-1]):
                for _ in range(len(opened) - held[-1]):
                    ended, zone, article = opened.pop()
                    places[ended].pop()
                    inside -= article
                while blocks[-1] >= len(opened):
                    blocks.pop()
        elif name not in VOID and not tag[3].endswith("/"):
            names = aside_names(name, tag[3]) if tag[3] and name not in ("html", "body") else set()
            places.setdefault(name, []).append(len(opened))
            if not inline:
                blocks.append(len(opened))
            opened.append((name, zone, name in CONTAINERS))
            if name in ASIDES or name in WRAPPERS or names:
                zone = zones.add(zone, name in ASIDES or not names.isdisjoint(COMMENT_NAMES))
                lines.append((None, inside > 0, False, zone))
            if name in CONTAINERS:
                inside += 1
                articles.add(zone)
    parts.append((page[at:], zone))
    plain = plain or not page[at:].isspace()
    end_block()

    left_out = zones.left_out()
    marked = any(not left_out[z] for z in articles)
    found, before = [], 0
    for text, in_article, is_plain, of in lines:
        if left_out[of]:
            if left_out[of] != before:
                found.append("")
        elif text is not None:
            found.append(text if (in_article if marked else is_plain) else "")
        before = left_out[of]
    return found, marked


def between_surge_and_dive(lines: list[str], window: int, surge: int) -> list[str]:
    """Lines with text from the first to the last window that reaches ``surge`` characters, and those next to them.

    The article reaches on to both sides until the lines beside it are empty.  If
    no window reaches ``surge``, the page is short as a whole and all of it is text.
    """
    lengths = [len(x) for x in lines]
    surges = [i for i in range(len(lengths)) if sum(lengths[i:i + window]) >= surge]
    if not surges:
        return [x for x in lines if x]
    start, end = surges[0], surges[-1]
    while not lengths[start]:
        start += 1
    while any(lengths[max(0, start - window + 1):start]):
        start -= 1
    while any(lengths[end:end + window]):
        end += 1
    return [x for x in lines[start:end] if x]


def main_text(page: str | None, window: int = 3, surge: int = 80) -> str:
    """The article of a page, its blocks joined by an empty line; empty if it has none.

    In an article that is marked as such any text is a surge, however short.
    """
    lines, marked = page_lines(UNREAD.sub(" ", page or ""))
    return "\n\n".join(between_surge_and_dive(lines, window, 1 if marked else surge))


def extract_main_text(page: Column) -> Column:
    """Main text of whole pages; a null page counts as an empty one."""
    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return run(page)
