"""Parse an HTML page into a tree of layout elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from acrewise.llm import furniture
from acrewise.llm.furniture import SUBHEADING_TAGS, Block

CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section td".split()
)
_GROUP_TAGS = frozenset("dl figure ol table ul".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary th tr".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _GROUP_TAGS | _PARAGRAPH_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps each start tag to the elements it implicitly closes (those with optional end tags).
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Class name tokens that mark a container as equivalent to an `article`.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{100,};?")
_TAG_START = re.compile("<[/!a-zA-Z]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Element:
    """A container, list, table or paragraph with a class. Plain paragraphs merge into the parent."""

    tag: str
    parent: int
    name: str = ""
    is_furniture: bool = False
    has_headline: bool = False
    has_subhead: bool = False
    has_paragraphs: bool = False
    link_chars: int = 0


@dataclass
class Page:
    """A parsed page: its `elements` in document order (body first) and its text `blocks`."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", -1)])
    blocks: list[Block] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, decoding entities and collapsing whitespace."""
    parser = _Parser()
    # HTMLParser raises on unknown marked sections and oversized numeric character references.
    html = _OVERSIZED_CHAR_REF.sub(
        "\N{REPLACEMENT CHARACTER}", html.replace("<![", "<! [")
    )
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    parser.feed(html[: truncated_tag.start()] if truncated_tag else html)
    parser.close()
    parser.end_block()
    elements = parser.page.elements
    blocks = parser.page.blocks
    return Page(
        elements,
        furniture.drop_labelled_boilerplate(blocks, [e.parent for e in elements]),
    )


@dataclass(frozen=True, slots=True)
class _OpenElement:
    tag: str
    element: int
    block: str
    is_unseen: bool


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._open = [_OpenElement("", 0, "body", False)]
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._is_all_link = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while (
                block_tag := self._open[-1].block
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(block_tag)
        parent = self._open[-1]
        if tag == "br" and parent.block in _PARAGRAPH_TAGS:
            self.handle_data(" ")
        elif not parent.is_unseen and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            # Treat line breaks in a container's direct text as paragraph separators.
            if tag == "br" and not self._is_all_link:
                self.page.elements[parent.element].has_paragraphs = True
            self.end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return

        attributes = {name: value or "" for name, value in attrs}
        is_hidden = (
            parent.is_unseen or tag in _NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        if tag == "a" and "href" not in attributes and not is_hidden:
            return
        if is_hidden:
            self._open.append(_OpenElement(tag, parent.element, tag, True))
        elif tag in _BLOCK_TAGS or self._is_inline_furniture(attributes):
            self._open.append(
                _OpenElement(
                    tag, self._element(tag, attributes, parent.element), tag, False
                )
            )
        else:
            self._open.append(_OpenElement(tag, parent.element, parent.block, False))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._n_open[tag]:
            return
        while True:
            current = self._open[-1]
            if current.tag == current.block and not current.is_unseen:
                if current.tag in _BLOCK_TAGS and tag not in _BLOCK_TAGS:
                    return
                self.end_block()
            self._n_open[self._open.pop().tag] -= 1
            if current.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.is_unseen:
            self._text.append(data)
            if self._n_open["a"] and not self._n_open["h1"]:
                self.page.elements[parent.element].link_chars += len(data.strip())
            elif self._is_all_link and data.strip():
                self._is_all_link = False

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            parent = self._open[-1]
            tag = "a" if self._is_all_link else parent.block
            self.page.blocks.append(Block(parent.element, text, tag))
        self._text.clear()
        self._is_all_link = True

    def _is_inline_furniture(self, attributes: dict[str, str]) -> bool:
        """Return whether an inline tag between blocks has a boilerplate class name.

        Tags within a sentence are treated as regular text.
        """
        if (
            "class" not in attributes
            or self._open[-1].block in _PARAGRAPH_TAGS
            or self._n_open["code"]
        ):
            return False
        has_boilerplate_class = not furniture.BOILERPLATE_KEYWORDS.isdisjoint(
            furniture.tokenize_names([attributes["class"]])
        )
        return has_boilerplate_class and all(map(str.isspace, self._text))

    def _element(self, tag: str, attributes: dict[str, str], parent_idx: int) -> int:
        """Add an element for `tag` and return its index. Plain paragraphs reuse their parent."""
        elements = self.page.elements
        name_attrs = (
            ("class", "role") if tag in _PARAGRAPH_TAGS else ("class", "role", "id")
        )
        name_tokens = furniture.tokenize_names(
            attributes[name] for name in name_attrs if name in attributes
        )
        is_heading = tag == "h1" or tag in SUBHEADING_TAGS
        elements[parent_idx].has_paragraphs |= tag in _PARAGRAPH_TAGS and not is_heading
        if tag in _PARAGRAPH_TAGS and not name_tokens:
            element_idx = parent_idx
        else:
            is_boilerplate = (
                tag in furniture.BOILERPLATE_TAGS
                or (tag == "header" and not self._is_in_article(parent_idx))
                or not furniture.BOILERPLATE_KEYWORDS.isdisjoint(name_tokens)
            )
            element_idx = len(elements)
            elements.append(
                Element(tag, parent_idx, " ".join(name_tokens), is_boilerplate)
            )
        elements[element_idx].has_headline |= tag == "h1"
        elements[element_idx].has_subhead |= tag in SUBHEADING_TAGS
        return element_idx

    def _is_in_article(self, parent_idx: int) -> bool:
        has_article_name = not _ARTICLE_WORDS.isdisjoint(
            self.page.elements[parent_idx].name.split()
        )
        return has_article_name or bool(self._n_open["article"] or self._n_open["main"])


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
