"""Extract the visible text lines of a web page and classify each by its enclosing markup."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone of a line: unclassified, article content, or boilerplate.
UNMARKED, ARTICLE, FURNITURE = range(3)

# Elements that break a line, have no end tag, or are implicitly closed by the next of their type.
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())

# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe widget".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_ZONE_HINT_ATTRIBUTES = re.compile(r"class|id|role|style", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*(?=[0-9])([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    text: str
    zone: int


def extract_page_lines(html: str | None) -> list[Line]:
    """Return each block's text in document order, with entities decoded and whitespace collapsed.

    Tolerates unclosed tags, unmatched end tags and truncated pages.
    """
    tokens = _MARKUP.split(html or "")
    elements, lines, fragments, zone = _OpenElements(), [], [tokens[0]], UNMARKED

    def flush_line() -> None:
        if text := " ".join("".join(map(_decode_entities, fragments)).split()):
            lines.append(Line(text, zone))
        fragments.clear()

    for closing, tag, attributes, text in zip(
        *(tokens[offset::5] for offset in range(2, 6))
    ):
        if tag:
            tag = tag.lower()
            if tag in _BLOCKS and fragments:
                flush_line()
            if closing:
                elements.close(tag)
            else:
                elements.open(tag, attributes)
        if not text:
            continue
        if zone == FURNITURE != elements.zone:
            flush_line()
        if not fragments:
            zone = elements.zone
        # Drop inline boilerplate, such as a button in the middle of a line.
        if elements.zone != FURNITURE or zone == FURNITURE:
            fragments.append(text)
    flush_line()
    return lines


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _OpenElements:
    def __init__(self):
        # One (tag, parent zone, nearest enclosing block) entry per open element.
        self._stack: list[tuple[str, int, str]] = []
        self._counts = Counter()
        self.zone, self._block = UNMARKED, ""

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag not in _BLOCKS and attributes.endswith("/"):
            return
        if tag in _BLOCKS:
            self.close("p")
            if tag == self._block and tag in _OPTIONAL_END_TAGS:
                self.close(tag)
        self._stack.append((tag, self.zone, self._block))
        self._counts[tag] += 1
        self.zone = _classify_zone(tag, attributes, self.zone)
        self._block = tag if tag in _BLOCKS else self._block

    def close(self, tag: str) -> None:
        closed_tag = None if self._counts.get(tag) else tag
        while closed_tag != tag:
            closed_tag, self.zone, self._block = self._stack.pop()
            self._counts[closed_tag] -= 1


def _classify_zone(tag: str, attributes: str, parent_zone: int) -> int:
    # Classes on these tags describe the whole page layout, e.g. "has-sidebar".
    if tag in ("html", "body", "main"):
        return ARTICLE if parent_zone == ARTICLE else UNMARKED
    if parent_zone == FURNITURE or tag in _BOILERPLATE_TAGS:
        return FURNITURE
    words = ()
    if attributes and _ZONE_HINT_ATTRIBUTES.search(attributes):
        attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
        words = re.findall(
            "[a-z]+", " ".join(attrs.get(n, "") for n in ("class", "id", "role"))
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        keywords = {"comment"} if tag == "article" else _BOILERPLATE_KEYWORDS
        if is_hidden or not keywords.isdisjoint(words):
            return FURNITURE
    # A header inside an article contains the headline, so it is not boilerplate.
    if (
        parent_zone != ARTICLE
        and tag != "article"
        and (tag == "header" or "header" in words)
    ):
        return FURNITURE
    return ARTICLE if tag == "article" else parent_zone


def declared_language(html: Column) -> Column:
    """Extract the ``html`` element's ``lang`` attribute, such as ``en-GB``; empty if missing."""
    return F.regexp_extract(
        html, r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z_-]+)""", 1
    )


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info, port or leading ``www.``; null if missing."""
    host = F.regexp_extract(
        F.lower(url), r"^\s*(?:[a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def url_path(url: Column) -> Column:
    """Extract the URL's path and query string."""
    return F.regexp_extract(url, r"//[^/?#]*([^#]*)", 1)
