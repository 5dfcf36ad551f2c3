"""Parse an HTML page into a layout tree and text blocks, tolerating malformed markup as a browser does."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their role in a page.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption hgroup legend li p pre summary".split()
)
GROUPING_TAGS = set("details dl figure ol table tbody td tfoot th thead tr ul".split())
BOILERPLATE_TAGS = set("aside dialog fieldset footer form header menu nav".split())
BLOCK_TAGS = (
    PROSE_TAGS
    | GROUPING_TAGS
    | BOILERPLATE_TAGS
    | set("article center div main section".split())
)
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("menu", "ol", "ul")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sharing sidebar social sponsor sponsored subscribe""".split()
)
# Classes with these prefixes, e.g. "has-sidebar" or "tag-cookies", describe the article or its layout, not boilerplate.
MODIFIER_PREFIXES = set("category has no tag with without".split())
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])")
DIGITS = re.compile(r"\d+")
# Deeper elements are flattened into their ancestor at this depth. Their text is kept.
MAX_DEPTH = 64


@dataclass(eq=False)
class Element:
    """A layout tree node, with a signature built from its tag, classes, id and role."""

    signature: str
    depth: int = 0
    in_article: bool = False
    children: list["Element"] = field(default_factory=list)


class TagContext(NamedTuple):
    """Parser state derived from the tags that are open at a given position in the page."""

    element: Element
    tag: str = ""
    block: int = 0
    landmark: str = ""
    furniture: str = ""
    heading: str = ""
    is_link: bool = False
    is_hidden: bool = False


class TextBlock(NamedTuple):
    """The text between two block boundaries, with its link density (the fraction of text inside links)."""

    text: str
    link_share: float
    context: TagContext


def parse_page(html: str) -> tuple[Element, list[TextBlock]]:
    """Return the root element and text blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.stack[0].element, parser.blocks


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.stack = [TagContext(Element("body"))]
        self.open_at: dict[str, list[int]] = defaultdict(list)
        self.blocks: list[TextBlock] = []
        self.pieces: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS or tag == "hr":
            self.end_block()
            self._end_implied_by(tag)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self.open_at[tag].append(len(self.stack))
            self.stack.append(self._enter(tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        stack_index = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag in BLOCK_TAGS or 0 < stack_index < self.stack[-1].block:
            self.end_block()
        if stack_index:
            self._close_from(stack_index)

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].is_hidden:
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.stack[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse any ``<![`` section as a comment, as browsers do. The base class fails on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(
                TextBlock(
                    text,
                    min(1.0, self.linked / len(text)),
                    self.stack[self.stack[-1].block],
                )
            )
        self.pieces, self.linked = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> TagContext:
        element, _, block, landmark, boilerplate, heading, is_link, is_hidden = (
            self.stack[-1]
        )
        is_link = "href" in attributes if tag == "a" else is_link
        names = [
            name
            for key in ("class", "id", "role")
            for name in (attributes.get(key) or "").split()
        ]
        has_boilerplate_name = any(map(_is_boilerplate_name, names))
        is_hidden = is_hidden or tag in NON_TEXT_TAGS or _is_hidden(attributes)
        if tag not in BLOCK_TAGS:
            return TagContext(
                element,
                tag,
                block,
                landmark,
                boilerplate,
                heading,
                is_link,
                is_hidden or has_boilerplate_name,
            )

        if tag == "main" or attributes.get("role") == "main":
            landmark, boilerplate = landmark or "main", ""
        elif has_boilerplate_name and tag not in HEADING_TAGS:
            boilerplate = "named"
        elif tag == "article":
            # Some sites wrap the whole page in a form.
            landmark = tag
            boilerplate = "" if boilerplate == "form" else boilerplate
        elif tag in BOILERPLATE_TAGS and boilerplate in ("", "form", "header"):
            boilerplate = tag
        parent = self.stack[-1]
        extends_parent = (
            tag in PROSE_TAGS or (tag in GROUPING_TAGS and landmark and not names)
        ) and boilerplate == parent.furniture
        if not extends_parent and not is_hidden and element.depth < MAX_DEPTH:
            signature = DIGITS.sub("", " ".join([tag, *sorted(names)]))
            element = Element(signature, element.depth + 1, landmark == "article")
            parent.element.children.append(element)
        heading = tag if tag in HEADING_TAGS else heading
        return TagContext(
            element,
            tag,
            len(self.stack),
            landmark,
            boilerplate,
            heading,
            is_link,
            is_hidden,
        )

    def _end_implied_by(self, tag: str) -> None:
        top = self.stack[-1]
        if (
            self.stack[top.block].tag == "p"
            and top.is_hidden == self.stack[top.block].is_hidden
        ):
            self._close_from(top.block)
        if tag in IMPLIED_END_TAGS:
            close_index, scope_index = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_index > scope_index:
                self._close_from(close_index)

    def _innermost(self, tags: set[str] | tuple[str, ...]) -> int:
        """Return the stack index of the innermost open tag in ``tags``, or 0 if none is open."""
        return max(
            [self.open_at[tag][-1] for tag in tags if self.open_at[tag]], default=0
        )

    def _close_from(self, stack_index: int) -> None:
        while len(self.stack) > stack_index:
            self.open_at[self.stack.pop().tag].pop()


def _is_boilerplate_name(name: str) -> bool:
    words = [word.lower() for word in NAME_TOKEN_PATTERN.findall(name)]
    return (
        not BOILERPLATE_KEYWORDS.isdisjoint(words) and words[0] not in MODIFIER_PREFIXES
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    has_hidden_style = bool(
        attributes.get("style") and HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
