"""Parse an HTML page into lines of text in a single pass with the standard library parser.

Pages often have no line breaks, so a line is the text that a browser would render as one block.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements that are part of the prose, and those that contain a section of the page.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td".split()
)
# Elements without an end tag, and elements whose content is not readable page text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object script select style svg template "
    "textarea title video".split()
)
# Tags, ARIA roles and class name keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disqus foot footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
HEADER_KEYWORDS = frozenset("head header".split())
# Modifier classes such as "has-sidebar" describe an element without identifying its purpose.
_MODIFIER_CLASS_RE = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|tag|category)[-_]", re.IGNORECASE
)
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHARREF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"th": {"td", "th"}, "tr": {"td", "th", "tr"}}


@dataclass(eq=False)
class Block:
    """A block element and the range of lines it contains. ``furniture`` flags boilerplate."""

    tag: str
    parent: Block | None
    start: int
    stop: int = 0
    furniture: bool = False
    # The nearest enclosing container and article or main element, including this block itself.
    container: Block | None = None
    article: Block | None = None


@dataclass
class Line:
    """The text of one block, with the tag count since the previous line and link text length."""

    text: str
    n_tags: int
    link_chars: int
    block: Block
    is_headline: bool = False


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.block = Block("html", None, 0)
        self.block.container = self.block
        self.blocks = [self.block]
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool]] = []
        self.n_open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.title = ""
        self.n_unseen = self.n_tags = self.link_chars = 0
        self.in_link = self.after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in PROSE_TAGS or tag in CONTAINER_TAGS
        if not self.n_unseen and (is_block or (tag == "br" and self.after_break)):
            self.end_line()
            while is_block and self.block.tag in {"p", *_IMPLIED_END_TAGS.get(tag, ())}:
                self.close_through(self.block.tag)
        self.n_tags += 1
        if tag in VOID_TAGS:
            if tag == "br" and not self.n_unseen:
                self.pieces.append(" ")
                self.after_break = True
            return
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = self.is_furniture(tag, attributes)
        is_ignored = not is_block and (is_boilerplate or tag in IGNORED_TAGS)
        if is_block:
            self.open_block(tag, attributes, is_boilerplate)
        elif tag == "a":
            self.in_link = "href" in attributes
        self.open.append((tag, is_ignored))
        self.n_open[tag] += 1
        self.n_unseen += is_ignored

    def handle_endtag(self, tag: str) -> None:
        self.n_tags += 1
        if tag in HEADING_TAGS and self.block.tag in HEADING_TAGS:
            tag = self.block.tag
        if self.n_open[tag]:
            self.close_through(tag)

    def handle_data(self, data: str) -> None:
        if self.n_open["title"]:
            self.title = self.title or " ".join(data.split())
        elif not self.n_unseen:
            self.pieces.append(data)
            self.link_chars += len(" ".join(data.split())) if self.in_link else 0
            self.after_break = self.after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises if malformed."""
        return self.parse_bogus_comment(i, report)

    def is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in ("html", "body", "main") or self.n_open["pre"] or self.n_open["code"]:
            return False
        tokens = {tag} & {"header"}
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            # Skip a heading's id, which is usually generated from its text.
            if not _MODIFIER_CLASS_RE.search(name) and not (
                tag in HEADING_TAGS and name == attributes.get("id")
            ):
                tokens.update(token.lower() for token in _NAME_TOKEN_RE.findall(name))
        return bool(
            tag in BOILERPLATE_TAGS
            or tokens & BOILERPLATE_KEYWORDS
            or (
                tokens & HEADER_KEYWORDS
                and not self.block.article
                and tag not in HEADING_TAGS
            )
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )

    def open_block(
        self, tag: str, attributes: dict[str, str], is_boilerplate: bool
    ) -> None:
        block = Block(tag, self.block, len(self.lines), furniture=is_boilerplate)
        block.container = block if tag in CONTAINER_TAGS else self.block.container
        article_markers = {tag, attributes.get("role")} & {"article", "main"}
        block.article = block if article_markers else self.block.article
        self.blocks.append(block)
        self.block = block

    def close_through(self, target_tag: str) -> None:
        """Close the innermost open ``target_tag`` and any unclosed elements inside it."""
        tag = None
        while tag != target_tag:
            tag, is_ignored = self.open.pop()
            self.n_open[tag] -= 1
            self.n_unseen -= is_ignored
            self.in_link = self.in_link and tag != "a"
            if tag in PROSE_TAGS or tag in CONTAINER_TAGS:
                if not self.n_unseen:
                    self.end_line()
                self.block.stop = len(self.lines)
                self.block = self.block.parent

    def end_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            self.lines.append(Line(text, self.n_tags, self.link_chars, self.block))
            self.n_tags = 0
        self.pieces, self.link_chars = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines in document order and its blocks with parents before children.

    Blocks inherit the boilerplate flag from their parent. The flag is first cleared on ancestors
    of ``main``, regardless of their names, and on forms that wrap an article. The headline is the
    longest heading that appears in the page title or is an ``h1`` in an article or main element.
    """
    parser = _LineParser()
    parser.feed(_LONG_CHARREF_RE.sub(r"&#\1", html.removeprefix("\ufeff")))
    # Any buffered input is either trailing text, which is flushed, or truncated markup.
    if not re.match(r"<[!?/a-zA-Z]", parser.rawdata):
        parser.close()
    while parser.open:
        parser.close_through(parser.open[-1][0])
    parser.end_line()
    root, *blocks = parser.blocks
    root.stop = len(parser.lines)

    main_ancestors, article_ancestors = set(), set()
    for block in reversed(blocks):
        if block in main_ancestors or (
            block.tag == "form" and block in article_ancestors
        ):
            block.furniture = False
        if block.tag == "main" or block in main_ancestors:
            main_ancestors.add(block.parent)
        if block.tag == "article" or block in article_ancestors:
            article_ancestors.add(block.parent)
    for block in blocks:
        block.furniture |= block.parent.furniture
    headlines = [
        line
        for line in parser.lines
        if line.block.tag in HEADING_TAGS and not line.block.furniture
        if line.text in parser.title or (line.block.tag == "h1" and line.block.article)
    ]
    if headlines:
        max(headlines, key=lambda line: len(line.text)).is_headline = True
    return parser.lines, parser.blocks
