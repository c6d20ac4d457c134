"""Tokenize an HTML page and classify each token for main content extraction.

A token's class is a *zone* and a *kind*. The zone comes from the page's landmarks: inside its ``<article>``, outside
its ``<article>`` or ``<main>``, or unmarked. Boilerplate (``FURNITURE``) is any element marked up as a menu, advert,
comment or similar. It counts as a single tag, and its text is never content. Malformed markup is parsed in linear time.
"""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

ZONES = ("unmarked", "article", "outside")
UNMARKED, ARTICLE, OUTSIDE = range(len(ZONES))
KINDS = (
    "word",
    "link_word",
    "inline",
    "paragraph",
    "cell",
    "box",
    "container",
    "menu",
    "furniture",
)
WORD, LINK_WORD, INLINE, PARAGRAPH, CELL, BOX, CONTAINER, MENU, FURNITURE = range(
    len(KINDS)
)

PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 br hr pre blockquote figure figcaption address".split()
)
CELL_TAGS = frozenset(
    "ul ol li dl dt dd table caption thead tbody tfoot tr th td".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div center hgroup details summary fieldset".split()
)
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BLOCK_TAGS = PARAGRAPH_TAGS | CELL_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "template svg canvas object audio video select button datalist".split()
)
RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in "script style title textarea noscript noframes iframe".split()
}
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
CLOSED_BY = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
CLOSED_BY["tr"] = ["td", "th", "tr"]

MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Keywords in a class, id or role that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    """ad ads adv advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu menubar
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies share sharing sidebar
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class name prefixes that describe an element's state or topic, as in has-sidebar or category-social.
MODIFIER_NAMES = frozenset("has no with without tag category".split())
LONG_CHARREF_PATTERN = re.compile(r"(?<=&#)[0-9]{12,}")


class Token(NamedTuple):
    """A tag, or a run of ``count`` words. ``block`` is the index of the text block that contains or follows it."""

    zone: int
    kind: int
    count: int
    block: int


class Page(NamedTuple):
    """A page's tokens and the decoded, whitespace-normalized text of each block."""

    tokens: list[Token]
    blocks: list[str]


class _Element:
    n_words = 0
    has_blocks = has_title = is_row = is_furniture = False
    zone = UNMARKED

    def __init__(self, name: str, attributes: str, parent: "_Element | None"):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.last_child = None
        self.in_link = (
            name == "a"
            and "href" in attributes.lower()
            or bool(parent and parent.in_link)
        )
        self.in_article = bool(
            parent and (parent.in_article or parent.name == "article")
        )


def parse_page(markup: str) -> Page:
    """Parse HTML into tokens and text blocks."""
    elements, events = _parse(markup)
    _mark_boilerplate(elements)
    _mark_zones(elements, events)
    return _tokenize(events)


def _lex(markup: str) -> Iterator[tuple[str, str | None, bool, str]]:
    """Yield each tag as its preceding text, name, end-tag flag and attributes."""
    pos = 0
    while tag := MARKUP_PATTERN.search(markup, pos):
        slash, name, attributes = tag.groups()
        text = markup[pos : tag.start()]
        pos = tag.end()
        name = name and name.lower()
        if name in RAW_TEXT_ENDS:
            if not slash and not attributes.endswith("/"):
                pos = RAW_TEXT_ENDS[name].search(markup, pos).end()
            name = None
        yield text, name, bool(slash), attributes
    yield markup[pos:], None, False, ""


def _parse(markup: str) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Return all elements, parents first, and the parse events: (element, text) for text, (element, None) for a tag."""
    stack = [_Element("html", "", None)]
    elements = stack.copy()
    events = []
    n_open = defaultdict(int)
    block_stack = stack.copy()

    def close_element(name: str | None) -> None:
        while len(stack) > 1:
            element = stack.pop()
            n_open[element.name] -= 1
            element.parent.n_words += element.n_words
            element.parent.has_title |= element.has_title or element.name in (
                "h1",
                "main",
            )
            events.append((element, None))
            if element is block_stack[-1]:
                block_stack.pop()
            if element.name == name:
                return

    for text, name, is_end_tag, attributes in _lex(markup):
        if text:
            stack[-1].n_words += len(text.split())
            events.append((stack[-1], text))
        if is_end_tag and n_open[name]:
            close_element(name)
        elif is_end_tag and name in ("p", "br"):
            elements.append(_Element("br", "", stack[-1]))
            events.append((elements[-1], None))
        elif name and not is_end_tag:
            is_block = name in BLOCK_TAGS and name != "br"
            for implied_end_tag in ("p", *CLOSED_BY.get(name, ())) if is_block else ():
                if block_stack[-1].name == implied_end_tag:
                    close_element(implied_end_tag)
            parent = stack[-1]
            element, sibling = _Element(name, attributes, parent), parent.last_child
            if sibling and (sibling.name, sibling.attributes) == (name, attributes):
                sibling.is_row = element.is_row = True
            parent.last_child = element
            block_stack[-1].has_blocks |= is_block
            elements.append(element)
            events.append((element, None))
            if name not in VOID_TAGS and not (
                name in NON_TEXT_TAGS and attributes.endswith("/")
            ):
                stack.append(element)
                n_open[name] += 1
                if is_block:
                    block_stack.append(element)
    close_element(None)
    return elements, events


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag boilerplate elements. A wrapper with the title and most of the words is exempt regardless of its markers."""
    for element in elements[1:]:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(element.attributes)
        }
        wraps_page = element.name in ("html", "body", "main") or (
            element.has_title and 2 * element.n_words > elements[0].n_words
        )
        element.is_furniture = (
            element.parent.is_furniture
            or element.name in NON_TEXT_TAGS
            or (not wraps_page and _has_boilerplate_markers(element, attributes))
        )


def _has_boilerplate_markers(element: _Element, attributes: dict[str, str]) -> bool:
    if element.name in BOILERPLATE_TAGS:
        return not (element.name == "header" and element.in_article)
    if (
        element.name == "article"
        and element.in_article
        and 2 * element.n_words <= element.parent.n_words
    ):
        return True
    if not attributes:
        return False
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    if HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")):
        return True
    # Ignore heading ids, which are generated from the text, and inline classes, which are used for syntax highlighting.
    attr_keys = (
        ("class", "role") if element.name in PARAGRAPH_TAGS else ("class", "role", "id")
    )
    names = (
        " ".join(attributes.get(key, "") for key in attr_keys).split()
        if element.name in BLOCK_TAGS
        else ()
    )
    for name in names:
        parts = [part.lower() for part in NAME_PART_PATTERN.findall(name)]
        is_page_header = (
            parts in (["header"], ["site", "header"]) and not element.in_article
        )
        if is_page_header or (
            not BOILERPLATE_NAMES.isdisjoint(parts) and parts[0] not in MODIFIER_NAMES
        ):
            return True
    return False


def _mark_zones(
    elements: list[_Element], events: list[tuple[_Element, str | None]]
) -> None:
    """Assign zones from the page's landmark. Prefer the article with the title, then the longest; ignore teasers."""
    candidates = [
        element
        for element in elements
        if element.name in ("article", "main") and not element.is_furniture
    ]
    articles = [
        element
        for element in candidates
        if element.name == "article" and element.n_words
    ]
    landmark = max(
        articles, key=lambda element: (element.has_title, element.n_words), default=None
    )
    if landmark and not landmark.has_title:
        n_words = sum(
            len(text.split())
            for node, text in events
            if text and not (node.is_furniture or node.in_link)
        )
        landmark = landmark if 3 * landmark.n_words >= n_words else None
    landmark = landmark or next(
        (
            element
            for element in candidates
            if element.name == "main" and element.n_words
        ),
        None,
    )
    if landmark:
        elements[0].zone = OUTSIDE
        landmark_zone = ARTICLE if landmark.name == "article" else UNMARKED
        for element in elements[1:]:
            element.zone = landmark_zone if element is landmark else element.parent.zone


def _tag_kind(element: _Element) -> int:
    """Classify a block tag. Repeated text-only containers are paragraphs; table cells with blocks are containers."""
    if element.name in PARAGRAPH_TAGS:
        return PARAGRAPH
    if element.name in CELL_TAGS:
        return CONTAINER if element.name == "td" and element.has_blocks else CELL
    if element.has_blocks:
        return CONTAINER
    return PARAGRAPH if element.is_row else BOX


def _tokenize(events: list[tuple[_Element, str | None]]) -> Page:
    page, pending, texts = Page([], []), [], []

    def flush_block() -> None:
        """Emit the buffered block. If it is mostly link text, classify all its words and preceding tags as a menu."""
        text = " ".join("".join(texts).split())
        texts.clear()
        if not text:
            return
        is_menu = (
            sum(
                count if kind == LINK_WORD else -count
                for _, kind, count in pending
                if kind <= LINK_WORD
            )
            > 0
        )
        for zone, kind, count in pending:
            if kind <= LINK_WORD:
                kind = LINK_WORD if is_menu else WORD
            elif is_menu and kind < CONTAINER:
                kind = MENU
            page.tokens.append(Token(zone, kind, count, len(page.blocks)))
        page.blocks.append(text)
        pending.clear()

    last_boilerplate = None
    for element, text in events:
        if element.is_furniture:
            if (
                not element.parent.is_furniture
                and element.name in BLOCK_TAGS
                and element is not last_boilerplate
            ):
                flush_block()
                pending.append((element.zone, FURNITURE, 1))
                last_boilerplate = element
        elif text:
            texts.append(_decode_entities(text))
            if n_words := len(texts[-1].split()):
                pending.append(
                    (element.zone, LINK_WORD if element.in_link else WORD, n_words)
                )
        elif element.name in BLOCK_TAGS:
            flush_block()
            pending.append((element.parent.zone, _tag_kind(element), 1))
        else:
            pending.append((element.zone, INLINE, 1))
    flush_block()
    page.tokens.extend(Token(*token, len(page.blocks)) for token in pending)
    return page


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating long numeric references to stay within Python's integer digit limit."""
    if "&" not in text:
        return text
    return html.unescape(
        LONG_CHARREF_PATTERN.sub(lambda match: match[0].lstrip("0")[:11] or "0", text)
    )
