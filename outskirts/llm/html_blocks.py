"""Parse HTML, including malformed markup, into visible text blocks and their enclosing elements."""

import re
import sys
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

# Content scores for an element with a content keyword in its class, id or role, a main element, and an article.
NAMED_CONTENT, MAIN, ARTICLE = 0.3, 0.5, 1.0


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADING_TAGS = _name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = HEADING_TAGS | _name_set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_FORMATTING_TAGS = _name_set(
    "b big code em font head i nobr s small strike strong sub sup tt u"
)
_NON_TEXT_TAGS = _name_set(
    "audio button canvas datalist object select svg template video"
)
_RAW_TEXT_ELEMENTS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
# Maps elements with an optional end tag to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": _name_set("li"),
    "tr": _name_set("tr"),
    **dict.fromkeys(("dd", "dt"), _name_set("dd dt")),
    **dict.fromkeys(("td", "th"), _name_set("td th tr")),
}

# Boilerplate confidence by tag. Forms sometimes wrap an entire page, and a nested article is usually a comment.
_TAG_BOILERPLATE_SCORES = {
    **dict.fromkeys(_name_set("aside dialog footer header menu nav"), 1.0),
    "form": 0.5,
    "article": 0.75,
}
# Keywords matched against the class, id and ARIA role.
_BOILERPLATE_NAMES = _name_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation "
    "newsletter notice overlay pager pagination popup promo promotion recommended related replies reply respond "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_CONTENT_NAMES = _name_set("article content entry main post story")

_MARKUP_RE = re.compile(
    r"""<(?:
        (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_ELEMENTS
}
_RAW_TEXT_TAG_PATTERNS = {
    tag: re.compile(rf"<(/?){tag}(?![^\s/>])|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_ELEMENTS
}
_NAME_PARTS_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_RE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateSignal(NamedTuple):
    """Evidence of boilerplate, with a `strength` of at most 1 and the tag or keywords that triggered it."""

    strength: float
    reason: str


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, identified by its index (`number`) in `Page.elements`.

    Attributes:
        box: Index of the nearest block-level ancestor or self.
        holder: Index of the nearest ancestor or self that is block-level or has a boilerplate signal (`mark`).
        claim: Highest content score of the element and its ancestors.
        stop: Exclusive upper bound on the indices of its descendants.
    """

    number: int
    parent: int
    box: int
    holder: int
    tag: str
    mark: BoilerplateSignal | None = None
    claim: float = 0.0
    hidden: bool = False
    linked: bool = False
    stop: int = sys.maxsize


@dataclass(slots=True, eq=False)
class Line:
    """All text between two block-level tags."""

    text: str
    words: int
    link_share: float


@dataclass(slots=True)
class Block:
    """A line, or the part of a line that shares one `holder`. `written` is `text` with its surrounding whitespace."""

    text: str
    written: str
    preceded_by: str
    line: Line
    box: int
    holder: int


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(raw_attributes)
    }


def _classify_element(
    tag: str, attributes: dict[str, str], parent_score: float
) -> tuple[BoilerplateSignal | None, float]:
    """Return an element's strongest boilerplate signal and its own content score.

    The signal strength of a class, id or role name is the fraction of its words that are boilerplate keywords.
    """
    if tag in ("html", "body"):
        return None, 0.0
    # Skip heading ids, which repeat the heading text rather than describe the element's purpose.
    name_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = [
        _NAME_PARTS_RE.findall(name)
        for key in name_attributes
        for name in attributes.get(key, "").split()
    ]
    # A header inside the main content holds its title, so it is not boilerplate.
    exempt_names = {ARTICLE: {"header"}, MAIN: {"header", "article"}}.get(
        parent_score, {"article"}
    )
    signals = (
        [BoilerplateSignal(_TAG_BOILERPLATE_SCORES[tag], tag)]
        if tag in _TAG_BOILERPLATE_SCORES.keys() - exempt_names
        else []
    )
    content_score = 0.0
    for parts in ({part.lower() for part in name} for name in names):
        if matched_keywords := (parts & _BOILERPLATE_NAMES) - exempt_names:
            signals.append(
                BoilerplateSignal(
                    len(matched_keywords) / len(parts),
                    " ".join(sorted(matched_keywords)),
                )
            )
        elif parts & _CONTENT_NAMES:
            content_score = NAMED_CONTENT
    if (
        "article" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        content_score = ARTICLE
    elif "main" in (tag, attributes.get("role")):
        content_score = MAIN
    return max(signals, default=None), content_score


def _is_self_closing(raw_attributes: str) -> bool:
    """Return whether a tag is self-closing. A slash that ends an unquoted attribute value is part of that value."""
    return raw_attributes.endswith(('"/', "'/", " /")) or raw_attributes == "/"


def _find_raw_text_end(html: str, position: int, tag: str, raw_attributes: str) -> int:
    """Return the end offset of a raw text element such as a script or style.

    A self-closing slash is honored only if no matching end tag follows.
    """
    if (
        _is_self_closing(raw_attributes)
        and not _RAW_TEXT_TAG_PATTERNS[tag].search(html, position)[1]
    ):
        return position
    return _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = (
        "style" in attributes
        and _HIDDEN_STYLE_RE.search(attributes["style"]) is not None
    )
    return (
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


class Page:
    """A parsed page, with its text `blocks` and its `elements` in document order after a synthetic root."""

    def __init__(self, html: str):
        self.elements = [Element(0, 0, 0, 0, "")]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open = Counter()
        self._texts: list[tuple[str, Element]] = []
        position = 0
        while markup := _MARKUP_RE.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            is_end_tag, tag, raw_attributes = markup.groups("")
            tag = tag.lower()
            if tag == "br":
                self._add_text(" ")
            elif is_end_tag:
                self._end(tag)
            elif tag in _RAW_TEXT_ELEMENTS:
                position = _find_raw_text_end(html, position, tag, raw_attributes)
            elif tag and (
                tag not in _FORMATTING_TAGS
                or (raw_attributes and _is_hidden(_parse_attributes(raw_attributes)))
            ):
                self._start(tag, raw_attributes)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.hidden:
            # Truncate long numeric character references: Python won't parse an integer with thousands of
            # digits, and eight digits already exceed the Unicode range.
            self._texts.append(
                (
                    (
                        unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text))
                        if "&" in text
                        else text
                    ),
                    self._current,
                )
            )

    def _end_block(self) -> None:
        texts, self._texts = self._texts, []
        if not (
            non_blank := [
                (len(text), element) for text, element in texts if text.strip()
            ]
        ):
            return
        link_density = sum(size for size, element in non_blank if element.linked) / sum(
            size for size, _ in non_blank
        )
        words = "".join([text for text, _ in texts]).split()
        line = Line(" ".join(words), len(words), link_density)
        raw_text = ""
        last_char = ""
        for holder, fragments in groupby(texts, lambda fragment: fragment[1].holder):
            raw_text += "".join([text for text, _ in fragments])
            if text := raw_text.strip():
                self.blocks.append(
                    Block(text, raw_text, last_char, line, non_blank[0][1].box, holder)
                )
                raw_text, last_char = "", text[-1]

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(
                enclosing_tag := self.elements[self._current.box].tag, ()
            ):
                self._end(enclosing_tag)
        elif tag == "a" == self._current.tag:
            self._end(tag)
        if tag in _VOID_TAGS or _is_self_closing(raw_attributes):
            return
        attributes = _parse_attributes(raw_attributes)
        parent, index = self._current, len(self.elements)
        # Ignore the class names of inline elements in code blocks, where they are used for syntax highlighting.
        in_code_block = self._open["pre"] and tag not in _BLOCK_TAGS
        signal, content_score = _classify_element(
            tag, {} if in_code_block else attributes, parent.claim
        )
        self._current = Element(
            index,
            parent.number,
            index if tag in _BLOCK_TAGS else parent.box,
            index if tag in _BLOCK_TAGS or signal else parent.holder,
            tag,
            signal,
            max(content_score, parent.claim),
            parent.hidden
            or tag in _NON_TEXT_TAGS
            or (tag not in ("html", "body") and _is_hidden(attributes)),
            parent.linked or (tag == "a" and "href" in attributes),
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` and its open descendants. An unmatched end tag closes no elements."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._current.tag in _BLOCK_TAGS:
                self._end_block()
            self._open[self._current.tag] -= 1
            self._current.stop = len(self.elements)
            self._current = self.elements[self._current.parent]
