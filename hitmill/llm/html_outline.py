"""Parse an HTML page into text blocks and the hashed subtrees that contain them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum

from xxhash import xxh3_64

from hitmill.llm.html_tokens import parse_attributes, tokenize_html

# Tags grouped by layout behaviour, following the HTML standard.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_NON_TEXT_TAGS = {
    *"audio button canvas datalist noscript object select svg template video".split()
}
_BLOCK_TAGS = {
    *"""address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
}
_ROOT_TAGS = {"body", "html"}
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "menu", "nav"}
_BOILERPLATE_NAMES = {
    *"""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu nav navbar
    navigation newsletter notice pagination popup promo related search share sidebar social sponsor
    sponsored subscribe""".split()
}
# Ids are often generated from headings, so an id indicates boilerplate only if all its other words
# are in this set.
_LAYOUT_NAMES = {
    *"area bar bottom box container left main page right section site top".split()
}
# Combined with "sidebar", these may refer to either the sidebar or the layout that contains it.
_WRAPPER_NAMES = {"content", "layout", "wrap", "wrapper"}

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_RELEVANT_ATTRIBUTES = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_SELF_CLOSING = re.compile(r"""[\s"']?/""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+")
_STATE_CLASSES = re.compile(r"\b(?:has|no|with|tag|category)-\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class ElementRole(Enum):
    """An element's semantic role, inferred from its markup.

    `FURNITURE` is boilerplate. `FRAME` may be either boilerplate or a wrapper around the content.
    """

    NONE = 0
    ARTICLE = 1
    MAIN = 2
    FURNITURE = 3
    FRAME = 4


@dataclass
class Subtree:
    """An element whose text spans the blocks in `[first, end)`."""

    digest: int
    first: int
    end: int
    mark: ElementRole


@dataclass
class Outline:
    """A page's text `blocks` in document order and its block-level `subtrees` in post-order."""

    blocks: list[bytes] = field(default_factory=list)
    subtrees: list[Subtree] = field(default_factory=list)


def outline(html: str) -> Outline:
    """Parse a page, skipping non-visible text. Handles malformed and deeply nested HTML.

    A subtree's digest covers its tag and, in order, its text and the digests of its children.
    Attributes are not hashed, since they are often all that differs in a menu across pages.
    """
    parser = _OutlineParser()
    for text, tag, attributes in tokenize_html(html):
        if text:
            parser.add_text(text)
        if tag.startswith("/"):
            parser.end(tag[1:])
        elif tag:
            parser.start(
                tag,
                (
                    parse_attributes(attributes)
                    if _RELEVANT_ATTRIBUTES.search(attributes)
                    else {}
                ),
            )
            if _SELF_CLOSING.fullmatch(attributes[-2:]):
                parser.end(tag)
    parser.close()
    return parser.outline


@dataclass
class _OpenElement:
    """An element that has not been closed yet. `content` is None if its text is skipped."""

    tag: str
    first: int
    mark: ElementRole
    content: xxh3_64 | None


class _OutlineParser:
    """Tracks block-level and skipped elements; other markup does not split a text block."""

    def __init__(self) -> None:
        self.outline = Outline()
        self._open = [_OpenElement("", 0, ElementRole.NONE, xxh3_64())]
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS and not self._in_widget():
            self.end("p")
            while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        elif tag == "br":
            self.add_text(" ")
        is_plain_inline = not (
            attributes or tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or self._unseen()
        )
        if is_plain_inline or tag in _VOID_TAGS or tag in _ROOT_TAGS:
            return
        role = self._mark(tag, attributes)
        # A custom element with a semantic role may wrap a whole page, so treat it as a block.
        is_block = tag in _BLOCK_TAGS or ("-" in tag and role is not ElementRole.NONE)
        is_inline_boilerplate = (
            role is ElementRole.FURNITURE and not is_block and not self._in_code()
        )
        skip_text = (
            tag in _NON_TEXT_TAGS
            or is_inline_boilerplate
            or _is_hidden(attributes)
            or self._unseen()
        )
        if is_block:
            self._end_block()
        if skip_text or is_block:
            hasher = None if skip_text else xxh3_64(tag.encode())
            self._open.append(_OpenElement(tag, len(self.outline.blocks), role, hasher))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def add_text(self, text: str) -> None:
        if not self._unseen():
            self._text.append(text)

    def close(self) -> None:
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    def _unseen(self) -> bool:
        return self._open[-1].content is None

    def _in_widget(self) -> bool:
        return self._unseen() and any(self._open_tags[tag] for tag in _NON_TEXT_TAGS)

    def _in_code(self) -> bool:
        return bool(self._open_tags["pre"])

    def _mark(self, tag: str, attributes: dict[str, str]) -> ElementRole:
        keywords = _extract_semantic_names(attributes) if attributes else set()
        if tag == "main" or attributes.get("role") == "main":
            return ElementRole.MAIN
        if tag == "article" and "comment" not in keywords:
            return ElementRole.ARTICLE
        if tag == "form" or (
            tag == "div" and "sidebar" in keywords and keywords & _WRAPPER_NAMES
        ):
            return ElementRole.FRAME
        is_page_header = "header" in (tag, *keywords) and not self._open_tags["article"]
        is_boilerplate = (
            is_page_header or tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_NAMES
        )
        return ElementRole.FURNITURE if is_boilerplate else ElementRole.NONE

    def _end_block(self) -> None:
        if not self._text or self._unseen():
            return
        block = "".join(self._text).encode().translate(_WHITESPACE_TO_SPACE).strip()
        self._text.clear()
        if block:
            self.outline.blocks.append(
                b" ".join(block.split()) if b"  " in block else block
            )
            self._open[-1].content.update(self.outline.blocks[-1] + b"\n")

    def _close_innermost(self) -> str:
        self._end_block()
        element = self._open.pop()
        end = len(self.outline.blocks)
        self._open_tags[element.tag] -= 1
        if end > element.first:
            digest = element.content.digest()
            self._open[-1].content.update(digest)
            digest_int = int.from_bytes(digest, signed=True)
            self.outline.subtrees.append(
                Subtree(digest_int, element.first, end, element.mark)
            )
        return element.tag


def _extract_semantic_names(attributes: dict[str, str]) -> set[str]:
    """Extract the keywords used to classify an element from its class, role and id."""
    classes = _STATE_CLASSES.sub("", attributes.get("class", ""))
    keywords, id_keywords = (
        {word.lower() for word in _NAME_PARTS.findall(names)}
        for names in (
            f"{classes} {attributes.get('role', '')}",
            attributes.get("id", ""),
        )
    )
    return (
        keywords
        if id_keywords - _BOILERPLATE_NAMES - _LAYOUT_NAMES - {"header"}
        else keywords | id_keywords
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
