"""Segment an HTML page into text blocks and annotate each with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# A block's zone: the marked-up article, boilerplate (`FURNITURE`), or not indicated by the markup.
ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"
# Zones used only during parsing: hidden content, forms, and the header inside an article.
_HIDDEN = "hidden"
_FORM = "form"
_ARTICLE_HEADER = "article header"

# HTML elements grouped by their role in text extraction.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Keywords in a class, id or role that indicate boilerplate, and full names that indicate an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share side sidebar signup social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_ARTICLE_BODY_PATTERN = re.compile(
    r"(article|entry|main|post|story)[-_]*(body|content|text)"
)
_MODIFIER_SUFFIX_PATTERN = re.compile(r"(^|[-_])(has|with|no|tag|category)[-_].*")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def extract_blocks(html: str) -> list[dict]:
    """Return the visible blocks in document order, each with text, link_chars, zone and heading.

    Character references are decoded and whitespace is collapsed. Unclosed elements end with
    their parent, and a tag or comment truncated by the end of the page is dropped.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html))
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks


def _classify_zone(
    tag: str, attributes: dict[str, str | None], parent_zone: str
) -> str:
    """Return an element's zone, based on its tag, its attributes and its parent's zone."""
    if parent_zone == _HIDDEN or tag in _HIDDEN_TAGS:
        return _HIDDEN
    names, keywords = [], ()
    if attributes and tag not in ("html", "body"):
        style = (attributes.get("style") or "").replace(" ", "").lower()
        if (
            "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        ):
            return _HIDDEN
        attr_values = (
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        names = (
            re.sub("(?<=[a-z])(?=[A-Z])", "-", " ".join(attr_values)).lower().split()
        )
        keywords = re.findall(
            "[a-z]+", " ".join(_MODIFIER_SUFFIX_PATTERN.sub("", name) for name in names)
        )
    if tag == "main":
        return ARTICLE
    if parent_zone in (ARTICLE, _ARTICLE_HEADER) and tag in _HEADINGS:
        return ARTICLE
    if parent_zone == ARTICLE and (tag == "header" or "header" in keywords):
        return _ARTICLE_HEADER
    # A name like `post-body` overrides a layout class like `sidebar-left`; `main` alone does not.
    is_article_body = any(map(_ARTICLE_BODY_PATTERN.fullmatch, names))
    if tag in _BOILERPLATE_TAGS or not (
        is_article_body or _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
    ):
        return FURNITURE
    if parent_zone in (UNMARKED, _FORM) and (
        is_article_body or not _ARTICLE_KEYWORDS.isdisjoint([tag, *names])
    ):
        return ARTICLE
    return _FORM if tag == "form" and parent_zone != FURNITURE else parent_zone


class _BlockParser(HTMLParser):
    """Collects text blocks from `HTMLParser` events."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[dict] = []
        # Stack of open elements, as (tag, zone, tag of the nearest block element).
        self._open = [("", UNMARKED, "")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._block: dict | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            while (open_block := self._open[-1][2]) == "p" or (
                tag in _IMPLICITLY_CLOSED_BY.get(open_block, "").split()
            ):
                self.handle_endtag(open_block)
            self.end_block()
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            _, parent_zone, block_tag = self._open[-1]
            zone = _classify_zone(tag, dict(attrs), parent_zone)
            self._open.append((tag, zone, tag if tag in _BLOCK_TAGS else block_tag))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        # A misnested inline end tag does not close block elements opened after its start tag.
        closes_blocks = tag in _BLOCK_TAGS or tag in _HIDDEN_TAGS or tag == "a"
        while self._open_tags[tag] and (
            closes_blocks or self._open[-1][0] not in _BLOCK_TAGS
        ):
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        _, zone, block_tag = self._open[-1]
        if zone == _HIDDEN:
            return
        if visible_text := data.strip():
            zone = zone if zone in (ARTICLE, UNMARKED) else FURNITURE
            if self._block and self._block["zone"] != zone:
                if zone == FURNITURE:
                    return
                self.end_block()
            if not self._block:
                self._block = {
                    "link_chars": 0,
                    "zone": zone,
                    "heading": block_tag in _HEADINGS,
                }
            if self._open_tags["a"]:
                self._block["link_chars"] += len(" ".join(visible_text.split()))
            self._after_break = False
        self._pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the standard parser raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the current block to `blocks` if it contains any text."""
        if self._block:
            self.blocks.append(
                self._block | {"text": " ".join("".join(self._pieces).split())}
            )
        self._block, self._pieces = None, []
