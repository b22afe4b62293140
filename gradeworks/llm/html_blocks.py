"""Parse an HTML page into text blocks and containers, and score each container as a main content candidate.

The parser makes a single pass and, like a browser, tolerates unclosed tags and duplicate end tags.
"""

import re
from collections import Counter
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements whose content is neither parsed as markup nor extracted as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe".split()
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# These tags are optional in HTML, so paths must not depend on them.
_IMPLIED_TAGS = frozenset("html head body tbody".split())
_CONTAINER_TAGS = frozenset("article main section div td center".split())
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form menu dialog button select label template svg canvas video audio object".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | frozenset(
        "p pre blockquote address ul ol li dl dt dd table tr th caption figure figcaption details summary fieldset "
        "hgroup hr header nav aside footer form menu dialog".split()
    )
)
# Each start tag implicitly closes the listed elements if one of them is the innermost open block.
_AUTO_CLOSE_RULES = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar complementary widget related share "
    "social newsletter subscribe signup login search cookie cookies consent notice alert popup modal dialog "
    "comment comments replies".split()
)
# Class name prefixes that describe a state or a topic, as in has-sidebar or category-ads.
_MODIFIER_WORDS = frozenset("has with no is tag category".split())
_CONTENT_WORDS = frozenset("article main content post entry story".split())

_MAX_PATH_STEPS = 24
# Fraction of a container's score that propagates to its parent container.
_PARENT_SCORE_WEIGHT = 0.7
_CONTENT_BONUS = 1.5


class Element:
    """An open or closed HTML element. Its text is ``blocks[first:end]`` of its page; boilerplate has no text.

    ``furniture`` is the tag of the element that caused this one to be classified as boilerplate, if any.
    ``outer`` is the enclosing container, and ``words`` holds the words in a container's class, id and role.
    """

    def __init__(self, tag: str, parent: "Element | None" = None, first_block: int = 0):
        self.tag = tag
        self.first = first_block
        self.end = first_block
        self.score = 0.0
        self.bonus = 1.0
        self.path = parent.path if parent else tag
        self.block = parent.block if parent and tag not in _BLOCK_TAGS else self
        self.container = (
            parent.container if parent and tag not in _CONTAINER_TAGS else self
        )
        self.outer = parent and parent.container
        self.words = frozenset()
        self.furniture = parent.furniture if parent else None
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.in_article = tag in ("article", "main") or bool(
            parent and parent.in_article
        )


class Page:
    """A parsed page. Containers are listed outermost first, with normalised paths such as ``body>div.post-0>article``."""

    def __init__(self, html: str):
        self._open = [Element("body")]
        self.containers = self._open.copy()
        self._open_tags = Counter()
        self._blocks = []
        self._holders = []
        self._headlines = []
        self._pending = []
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position, (closing, tag, raw_attributes) = markup.end(), markup.groups()
            if not tag or (tag := tag.lower()) in _IMPLIED_TAGS:
                continue
            if tag == "br":
                self._add_text(" ")
            elif closing:
                self._close(tag)
            elif tag not in _RAW_TEXT_END_PATTERNS:
                self._start(tag, raw_attributes)
            elif not raw_attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        self._add_text(html[position:])
        self._end_block()
        while self._open:
            self._pop()

    def best(self, path: str | None = None) -> Element | None:
        """Return the highest-scoring non-empty container, optionally filtered by ``path``. Ties go to the first."""
        candidates = (
            element
            for element in self.containers
            if element.end > element.first and path in (None, element.path)
        )
        return max(
            candidates, key=lambda element: element.score * element.bonus, default=None
        )

    def text(self, container: Element) -> str:
        """Return a container's article text in document order, with entities decoded and whitespace collapsed.

        Templates often split the body into identically named containers around adverts and place the headline
        before it, so those containers and the headline are included too.
        """
        parts = self._parts(container)
        start, end = parts[0].first, parts[-1].end
        return " ".join(
            " ".join(
                self._opening(container, start, end) + self._blocks[start:end]
            ).split()
        )

    def _parts(self, container: Element) -> list[Element]:
        """Return the container, plus matching siblings if it has a content keyword and is not an ``<article>``."""
        if container.tag == "article" or not container.words & _CONTENT_WORDS:
            return [container]
        match_key = container.outer, container.path, container.words
        siblings = (
            element
            for element in self.containers
            if (element.outer, element.path, element.words) == match_key
        )
        return [
            element for element in siblings if element.score > 0 or element is container
        ]

    def _opening(self, container: Element, start: int, end: int) -> list[str]:
        """Return the preceding headline and lead for a body with no headline, if all share a content container."""
        ancestor = container.outer
        while ancestor and ancestor.bonus == 1:
            ancestor = ancestor.outer
        headline = next(
            (
                element
                for element in reversed(self._headlines)
                if element.first < min(end, element.end)
            ),
            None,
        )
        if not ancestor or not headline or not ancestor.first <= headline.first < start:
            return []
        return [
            self._blocks[i]
            for i in range(headline.first, start)
            if self._holders[i] is headline.container
        ]

    def _add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.furniture:
            self._pending.append(unescape(raw_text))
            if not raw_text.isspace():
                element.container.score += (
                    -len(raw_text) / 2 if element.in_link else len(raw_text)
                )

    def _end_block(self) -> None:
        if self._pending:
            if not (block := "".join(self._pending)).isspace():
                self._blocks.append(block)
                self._holders.append(self._open[-1].container)
            self._pending = []

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                block_tag := self._open[-1].block.tag
            ) == "p" or block_tag in _AUTO_CLOSE_RULES.get(tag, ()):
                self._close(block_tag)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self._open[-1]
        element = Element(tag, parent, len(self._blocks))
        self._open.append(element)
        self._open_tags[tag] += 1
        # Some sites wrap the whole page in a form, or in a container named after its sidebar.
        if (
            parent.furniture
            and tag != "main"
            and (tag, parent.furniture) != ("article", "form")
        ):
            return
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attributes)
        }
        words = _extract_attribute_words(attributes)
        element.furniture = tag if _is_boilerplate(element, attributes, words) else None
        if tag == "h1" and not element.furniture:
            self._headlines.append(element)
        if tag in _CONTAINER_TAGS and not element.furniture:
            element.words = words
            if parent.path.count(">") < _MAX_PATH_STEPS:
                classes = sorted(
                    set(_DIGITS.sub("0", attributes.get("class", "").lower()).split())
                )
                element.path = ".".join([f"{parent.path}>{tag}", *classes])
            if tag in ("article", "main") or words & _CONTENT_WORDS:
                element.bonus = _CONTENT_BONUS ** (1 + (tag == "article"))
            self.containers.append(element)

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            # The end tag of an inline element cannot close a block that was opened inside it.
            can_close_blocks = tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS
            while can_close_blocks or self._open[-1].tag not in _BLOCK_TAGS:
                if self._pop() == tag:
                    break

    def _pop(self) -> str:
        element = self._open.pop()
        element.end = len(self._blocks)
        self._open_tags[element.tag] -= 1
        if self._open:
            self._open[-1].container.score += _PARENT_SCORE_WEIGHT * element.score
        return element.tag


def _extract_attribute_words(attributes: dict[str, str]) -> set[str]:
    words = set()
    for key in attributes.keys() & {"class", "id", "role"}:
        for name in attributes[key].split():
            parts = [part.lower() for part in _NAME_PARTS.findall(name)]
            if parts and parts[0] not in _MODIFIER_WORDS:
                words.update(parts)
    return words


def _is_boilerplate(
    element: Element, attributes: dict[str, str], words: set[str]
) -> bool:
    """Return whether the element is boilerplate or hidden. The article's own header counts as content."""
    is_header = element.tag == "header" or "header" in words
    return bool(
        element.tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or (is_header and not element.in_article and not words & _CONTENT_WORDS)
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", ""))
    )
