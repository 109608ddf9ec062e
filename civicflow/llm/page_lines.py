"""Strip markup and boilerplate from an HTML page and extract its text blocks as lines."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Elements never rendered as text, elements with no content, and elements that start a new line.
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table td th tr ul".split()
)

# Layout containers, as opposed to elements that structure body text.
CONTAINER_TAGS = frozenset("article div main section td".split())

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer disqus foot footer gdpr header masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)

# Elements whose class or id describes the whole page or is generated from their own text.
_NON_BOILERPLATE_TAGS = frozenset("body h1 h2 h3 h4 h5 h6 html main".split())

# Class names that describe an element's state or subject, not its purpose.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "a": {"a"},
}

# Unclosed markup extends to the end of the page, as in a browser. Matches therefore never fail
# partway, and malformed pages parse in linear time, which `html.parser` does not guarantee.
_MARKUP = re.compile(
    r"""
      <!(?=--) .*? (?: --> | \Z )
    | <(?P<raw> script|style|textarea|title ) (?=[\s>]) (?![^>]*/>)
      .*? (?: </(?P=raw)\b [^>]*+ >? | \Z )
    | <(?P<closing> /? ) (?P<tag> [a-z] [^\s/>]*+ )
      (?P<attrs> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
    | <[!?/] [^>]*+ >?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")


@dataclass(eq=False)
class _Element:
    """An HTML element, with its nearest layout container (``box``) and outermost ``article``.

    Containers share a ``kind`` if they and their ancestor containers have the same tags and the
    same class, id and role words.
    """

    tag: str
    parent: "_Element | None" = None
    box: "_Element | None" = None
    article: "_Element | None" = None
    kind: int = 0
    unseen: bool = False
    furniture: bool = False
    in_main: bool = False
    in_code: bool = False
    holds_headline: bool = False
    chars: int = 0
    opened: int = 0
    closed: float = float("inf")

    def surrounds(self, other: "_Element") -> bool:
        return self.opened <= other.opened < self.closed


@dataclass
class Line:
    """A block's ``text``, its non-link text (``unlinked``), and its number of ``links``."""

    text: str
    unlinked: str
    links: int
    block: _Element

    def continues(self, previous: "Line") -> bool:
        """Return whether this line and the previous one are in equivalent or nested containers.

        Always false across the boundary of an article or of the page's main content.
        """
        same_article = self.block.article is previous.block.article
        if not same_article or self.block.in_main != previous.block.in_main:
            return False
        container = self.block.box
        prev_container = previous.block.box
        is_nested = container.surrounds(prev_container) or prev_container.surrounds(
            container
        )
        return container.kind == prev_container.kind or (
            is_nested and bool(container.tag and prev_container.tag)
        )


def extract_page_lines(html: str) -> list[Line]:
    """Return the page's text lines, excluding boilerplate."""
    extractor = _LineExtractor()
    extractor.read(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    _propagate_flags(extractor.elements)
    return [line for line in extractor.lines if not line.block.furniture]


def _propagate_flags(elements: list[_Element]) -> None:
    """Propagate the boilerplate flag (``furniture``) from parents to their descendants.

    A container holding the headline or main content and most of the page's text is treated as a
    wrapper regardless of its name. A headline in an article's own header belongs to the article.
    """
    root, *descendants = elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.holds_headline |= element.holds_headline
    for element in descendants:
        wraps_headline = (
            element.tag in CONTAINER_TAGS or element.tag == "form"
        ) and element.holds_headline
        element.furniture &= not (wraps_headline and 2 * element.chars > root.chars)
        parent = element.parent
        if element.tag == "h1" and parent.tag == "header" and parent.article:
            parent = parent.parent
        element.furniture |= parent.furniture


class _LineExtractor:
    def __init__(self) -> None:
        root = _Element("")
        root.box = root
        self.elements, self.lines = [root], []
        self._open = [root]
        self._blocks = [root]
        self._open_tags = Counter()
        self._text = []
        self._unlinked = []
        self._links = 0

    def read(self, html: str) -> None:
        """Parse the page into ``elements`` and ``lines``."""
        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if tag := (markup["tag"] or "").lower():
                if not markup["closing"]:
                    self._start(tag, markup["attrs"])
                if markup["closing"] or markup["attrs"].endswith("/"):
                    self._end(tag)
        self._add_text(html[position:])
        self._end_line()

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        stack = self._blocks if tag in BLOCK_TAGS else self._open
        while tag in _CLOSED_BY.get(stack[-1].tag, ()):
            self._end(stack[-1].tag)
        if tag in VOID_TAGS:
            return
        element = _build_element(tag, raw_attrs, self._open[-1], len(self.elements))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        self._links += tag == "a" and not element.unseen
        if tag in BLOCK_TAGS:
            self._blocks.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        while self._open_tags[tag]:
            element = self._open.pop()
            element.closed = len(self.elements)
            self._open_tags[element.tag] -= 1
            if element.tag in BLOCK_TAGS:
                self._end_line()
                self._blocks.pop()
            if element.tag == tag:
                break

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].unseen:
            self._text.append(unescape(text))
            if not self._open_tags["a"]:
                self._unlinked.append(self._text[-1])

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            unlinked = (
                " ".join("".join(self._unlinked).split()) if self._links else text
            )
            self.lines.append(Line(text, unlinked, self._links, self._blocks[-1]))
            self._blocks[-1].chars += len(unlinked)
        self._text, self._unlinked, self._links = [], [], int(self._open_tags["a"] > 0)


def _build_element(tag: str, raw_attrs: str, parent: _Element, index: int) -> _Element:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
    words = {
        word.lower() for word in _NAME_WORDS.findall(_MODIFIER_CLASS.sub("", names))
    }
    has_boilerplate_name = not (
        tag in _NON_BOILERPLATE_TAGS
        or parent.in_code
        or BOILERPLATE_WORDS.isdisjoint(words)
    )
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    element = _Element(
        tag,
        parent,
        parent.box,
        parent.article,
        unseen=parent.unseen
        or tag in NON_TEXT_TAGS
        or is_hidden
        or (has_boilerplate_name and tag not in BLOCK_TAGS),
        furniture=has_boilerplate_name or tag in BOILERPLATE_TAGS,
        in_main=parent.in_main or tag == "main" or attrs.get("role") == "main",
        in_code=parent.in_code or tag in ("code", "pre"),
        holds_headline=tag in ("h1", "main"),
        opened=index,
    )
    if not parent.article and (
        tag == "article" or attrs.get("itemprop") == "articleBody"
    ):
        element.article = element
    if tag in CONTAINER_TAGS:
        element.box, element.kind = element, hash(
            (parent.box.kind, tag, frozenset(words))
        )
    return element
