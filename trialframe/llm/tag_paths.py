"""Split an HTML page into text blocks, each labeled with its tag path from the root.

This is a lenient scanner, not a full HTML parser. It runs in linear time, even on malformed markup.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Flow tags structure body text; region tags divide a page into regions.
FLOW_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
REGION_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags, and keywords in an element's class, id or role, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr header hidden masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "respond responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_WORDS = frozenset("article articlebody content entry main post story".split())
# Layout-only keywords, which do not distinguish an element's role from that of its siblings.
LAYOUT_WORDS = frozenset(
    "block box cell clearfix col column container grid inner panel row wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
          |(iframe|noscript|script|style|template|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)
          |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
          |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_LABELS = re.compile(
    r"""(?:^|\s)(?:class|id|itemprop|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# A class such as "has-sidebar" describes a wrapper's layout and not the element itself.
_MODIFIERS = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_][\w-]*")
_HIDDEN = re.compile(
    r"""\shidden(?=\s*(?:=|/?$))|aria-hidden\s*=\s*["']?true|display\s*:\s*none"""
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_ENDS["tr"] = {"td", "th", "tr"}


@dataclass(eq=False)
class TagPath:
    """A path of block-level elements, with aggregate statistics for the text blocks directly under it.

    ``region`` is the nearest ancestor, or this path itself, that is a page region rather than a flow element.
    """

    tag: str = ""
    parent: TagPath | None = None
    region: TagPath | None = None
    furniture_signs: frozenset[str] = frozenset()
    in_article: bool = False
    hints_content: bool = False
    is_numbered: bool = False
    has_headline: bool = False
    children: dict[tuple[str, frozenset[str] | int], TagPath] = field(
        default_factory=dict
    )
    elements: int = 0
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    def child(self, tag: str, label_words: frozenset[str] = frozenset()) -> TagPath:
        """Get or create the child path keyed by ``tag`` and ``label_words``.

        Regions whose labels are missing or contain numbers are keyed by position instead.
        """
        is_main = tag == "main" or label_words == {"main"}
        is_article = tag == "article" or "articlebody" in label_words
        paragraph_path = self.region.children.get(("p", frozenset()))
        continues_text = not is_article and (
            self.in_article or tag == "td" and paragraph_path is not None
        )
        is_region = tag in REGION_TAGS and not (
            continues_text and (not label_words or label_words & CONTENT_WORDS)
        )
        is_numbered = (
            is_region and (not label_words or "#" in label_words) and tag != "section"
        )
        key = (tag, len(self.children) if is_numbered else label_words)
        if key not in self.children:
            # Some sites wrap a whole page in a form.
            inherited_markers = (
                frozenset()
                if is_main
                else self.furniture_signs - ({"form"} if is_article else set())
            )
            path = self.children[key] = TagPath(
                tag,
                self,
                self.region,
                inherited_markers | self.signs_of(tag, label_words),
            )
            path.in_article, path.is_numbered = (
                self.in_article or is_article,
                is_numbered,
            )
            path.hints_content = (
                self.hints_content or is_main or bool(label_words & CONTENT_WORDS)
            )
            if is_region:
                path.region = path
            path.region.has_headline |= tag == "h1"
        return self.children[key]

    def signs_of(self, tag: str, label_words: frozenset[str]) -> set[str]:
        """Return a child element's boilerplate markers. Article headers are exempt because they hold the headline."""
        markers = ({tag} & BOILERPLATE_TAGS) | (label_words & BOILERPLATE_WORDS)
        return (
            markers - {"header"}
            if self.in_article or label_words & (CONTENT_WORDS - {"main"})
            else markers
        )


class Block(NamedTuple):
    path: TagPath
    text: str


class _OpenElement(NamedTuple):
    tag: str
    path: TagPath
    is_link: bool
    is_muted: bool


def scan_blocks(page: str) -> list[Block]:
    """Return the page's non-empty text blocks in order, with HTML entities decoded and whitespace collapsed."""
    scanner, position = _BlockScanner(), 0
    for markup in _MARKUP.finditer(page):
        scanner.text(page[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            scanner.close(tag.lower())
        elif tag:
            scanner.open(tag.lower(), attributes.lower())
    scanner.text(page[position:])
    scanner.end_block()
    return scanner.blocks


class _BlockScanner:
    """Tracks the stack of open elements and the current text block while scanning a page."""

    _PUNCTUATION = re.compile("[.,;:!?…。，、；：！？]")

    def __init__(self) -> None:
        root = TagPath(elements=1)
        root.region = root
        self.blocks: list[Block] = []
        self._open = [_OpenElement("", root, False, False)]
        self._depths = Counter()
        self._parts: list[str] = []
        self._link_chars, self._after_break = 0, False

    def text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_muted:
            self._parts.append(html.unescape(raw_text))
            self._link_chars += len(self._parts[-1].strip()) * self._open[-1].is_link
            self._after_break &= raw_text.isspace()

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in FLOW_TAGS or tag in REGION_TAGS
        if is_block or tag == "hr" or tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if (
            tag in VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        while is_block and (
            self._open[-1].path.tag in {"p", *_IMPLIED_ENDS.get(tag, ())}
        ):
            self.close(self._open[-1].path.tag)
        label_words, (_, path, is_link, skip_text) = (
            _extract_label_words(attributes),
            self._open[-1],
        )
        if is_block:
            path = path.child(tag, label_words)
            path.elements += 1
        else:
            skip_text = skip_text or bool(path.signs_of(tag, label_words))
        self._open.append(
            _OpenElement(
                tag, path, is_link or tag == "a" and "href" in attributes, skip_text
            )
        )
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost matching element and its open descendants. An unmatched tag at most ends the block."""
        if tag in FLOW_TAGS or tag in REGION_TAGS:
            self.end_block()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            if self._open[-1].path is not self._open[-2].path:
                self.end_block()
            self._depths[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            path = self._open[-1].path
            if path.tag == "li" and self._link_chars >= len(text):
                path = path.child("a")
            path.blocks += 1
            path.chars += len(text)
            path.link_chars += min(self._link_chars, len(text))
            path.punctuation += len(self._PUNCTUATION.findall(text))
            self.blocks.append(Block(path, text))
        self._parts, self._link_chars, self._after_break = [], 0, False


def _extract_label_words(attributes: str) -> frozenset[str]:
    """Extract the words from an element's class, id, itemprop and role, replacing numbers with ``#``."""
    if not attributes:
        return frozenset()
    labels = _MODIFIERS.sub("", " ".join(_LABELS.findall(attributes)))
    words = [word or "#" for word in re.findall("([a-z]+)|[0-9]+", labels)]
    return (
        frozenset([*words, "hidden"] if _HIDDEN.search(attributes) else words)
        - LAYOUT_WORDS
    )
