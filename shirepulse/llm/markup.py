"""Tokenize an HTML page into tags and text runs, each assigned a *zone* that describes its location on the page.

Zones are features, not final classifications: their weights are learned in ``main_text``.

- ``furniture``: boilerplate such as menus, adverts, forms and comments; ``inset`` if nested within the article.
- ``marked`` or ``outside``: inside or outside the element explicitly marked up as the article.
- ``core``, ``beside`` or ``rest``: on pages without a marked article, inside the element whose own paragraphs have
  the most words, inside a sibling that appears to continue the same text, or anywhere else.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Tag names, grouped by how HTML treats them.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption br hr".split()
)
CONTAINER_TAGS = frozenset(
    "html body div section article main header footer nav aside form fieldset dialog menu address center details "
    "summary table caption thead tbody tfoot tr td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer form dialog menu button select template svg object video audio canvas".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("dt", "dd"), ("dt", "dd")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset(("head", "header"))
_ARTICLE_WORDS = frozenset(("article", "content", "entry", "post", "story"))

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Skip names such as "has-sidebar" or "tag-social", which do not describe the element's own role.
_NAME_WORD = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)")
# A character reference with thousands of digits is invalid and exceeds Python's integer parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _infer_role(name: str, attribute_text: str) -> str | None:
    """Infer a role from the tag and attributes: ``furniture`` (boilerplate), ``header``, ``article`` or None."""
    keywords, is_hidden = set(), False
    if attribute_text and name not in ("html", "body"):
        attributes = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attribute_text)
        }
        if (
            attributes.get("role") == "main"
            or attributes.get("itemprop") == "articleBody"
        ):
            return "article"
        names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
        keywords = {word.lower() for word in _NAME_WORD.findall(names)}
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
    if is_hidden or name in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_WORDS:
        return "furniture"
    if name == "header" or name in ("div", "section") and keywords & _HEADER_WORDS:
        return None if keywords & _ARTICLE_WORDS else "header"
    return "article" if name in ("article", "main") else None


class Element:
    """An HTML element with word counts aggregated over its subtree."""

    def __init__(self, name: str, attribute_text: str, parent: "Element | None"):
        self.name, self.role, self.parent = (
            name,
            _infer_role(name, attribute_text),
            parent or self,
        )
        self.look = name, attribute_text
        self.block = self if name in BLOCK_TAGS else parent.block
        self.container = self if name in CONTAINER_TAGS else parent.container
        self.linked = (
            name == "a"
            or parent is not None
            and parent.linked
            and name not in BLOCK_TAGS
        )
        self.has_headline = name == "h1"
        self.has_main = name == "main"
        self.words = self.prose = self.own_prose = 0
        self.is_furniture = self.in_article = self.has_blocks = self.is_titled = False
        self.zone = ""


class Token(NamedTuple):
    """An element's start or end ``tag`` (such as ``p`` or ``/p``), or a run of its ``text`` if ``tag`` is empty."""

    tag: str
    element: Element
    text: str = ""
    words: int = 0


class Page:
    """A tokenized HTML page. Accepts any input, closing unclosed elements roughly where a browser would."""

    def __init__(self, source: str):
        self._current = Element("html", "", None)
        self._open: Counter[str] = Counter()
        self._elements = [self._current]
        self.tokens: list[Token] = []
        position = 0
        while match := _MARKUP.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            name = (match[2] or "").lower()
            if match[1]:
                self._close(name)
            elif name in _RAW_TEXT_END and not match[3].endswith("/"):
                position = _RAW_TEXT_END[name].search(source, position).end()
            elif name:
                self._start(name, match[3])
        self._add_text(source[position:])
        self._count()

    def _add_text(self, text: str) -> None:
        if text:
            text = (
                html.unescape(
                    _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
                )
                if "&" in text
                else text
            )
            self.tokens.append(Token("", self._current, text, len(text.split())))

    def _start(self, name: str, attribute_text: str) -> None:
        if name in BLOCK_TAGS and self._current.block.name == "p" and name != "br":
            self._close("p")
        while self._current.block.name in _IMPLIED_END_TAGS.get(name, ()):
            self._close(self._current.block.name)
        element = Element(name, attribute_text, self._current)
        self._current.block.has_blocks |= name in BLOCK_TAGS
        self._elements.append(element)
        self.tokens.append(Token(name, element))
        if name not in _VOID_TAGS and not (
            attribute_text.endswith("/") and name != "a"
        ):
            self._current = element
            self._open[name] += 1

    def _close(self, name: str) -> None:
        if not self._open[name] and name in ("p", "br"):
            self._start("br", "")
        while self._open[name]:
            element, self._current = self._current, self._current.parent
            self._open[element.name] -= 1
            self.tokens.append(Token(f"/{element.name}", element))
            if element.name == name:
                break

    def _count(self) -> None:
        """Count words, flag boilerplate, and compute ``prose``: the word count excluding boilerplate and links."""
        text_tokens = [token for token in self.tokens if token.words]
        descendants = self._elements[1:]
        for text_token in text_tokens:
            text_token.element.words += text_token.words
        for element in reversed(descendants):
            element.parent.words += element.words
            element.parent.has_headline |= element.has_headline
            element.parent.has_main |= element.has_main
        for element in descendants:
            element.in_article = element.parent.in_article or element.role == "article"
            has_boilerplate_role = (
                element.role == "furniture"
                or element.role == "header"
                and not element.in_article
            )
            wraps_page = (
                element.has_main
                or element.has_headline
                and 2 * element.words > self._elements[0].words
            )
            element.is_furniture = (
                element.parent.is_furniture or has_boilerplate_role and not wraps_page
            )
        seen_title = False
        for text_token in (
            t for t in text_tokens if not (t.element.is_furniture or t.element.linked)
        ):
            text_token.element.prose += text_token.words
            container = text_token.element.container
            block_tag = text_token.element.block.name
            # Treat a div with no block-level children as a paragraph of its parent container.
            container = (
                container
                if container.has_blocks or container.name != "div"
                else container.parent.container
            )
            container.own_prose += text_token.words
            if block_tag == "h1" or block_tag == "h2" and not seen_title:
                container.is_titled = seen_title = True
        for element in reversed(descendants):
            element.parent.prose += element.prose

    def marked_article(self) -> Element | None:
        """Return the innermost element marked up as the article, ignoring teasers, or None if there is none."""
        best = None
        for element in self._elements:
            if (
                element.role == "article"
                and element.prose
                and _is_better_article(element, best or self._elements[0])
            ):
                best = element
        return best

    def assign_zones(self, article: Element | None) -> None:
        """Assign each element a zone relative to ``article``, falling back to the top-scoring core candidate."""
        inner_zone, outer_zone = ("marked", "outside") if article else ("core", "rest")
        content_root = article or max(self._elements, key=_score_core_candidate)
        self._elements[0].zone = outer_zone
        for element in self._elements:
            zone = element.parent.zone
            if element.is_furniture:
                zone = (
                    "inset" if zone in (inner_zone, "beside", "inset") else "furniture"
                )
            elif element is content_root:
                zone = inner_zone
            elif (
                zone == "rest"
                and element.parent is content_root.parent
                and _should_merge_sibling(element, content_root)
            ):
                zone = "beside"
            element.zone = zone


def _is_better_article(candidate: Element, best: Element) -> bool:
    """Return whether ``candidate`` is a better article than the best so far, which is initially the whole page."""
    if best.name == "article":
        return (candidate.has_headline, candidate.prose) > (
            best.has_headline,
            best.prose,
        )
    return (
        candidate.prose * (10 if candidate.has_headline else 2 if best.role else 4)
        > best.prose
    )


def _score_core_candidate(element: Element) -> int:
    return element.own_prose * (
        3 if element.is_titled or element.parent.is_titled else 1
    )


def _should_merge_sibling(sibling: Element, core: Element) -> bool:
    """Return whether ``sibling`` matches the core's markup, or is content under a shared headline outside the core."""
    is_similar = sibling.look == core.look and sibling.own_prose > 0
    if core.parent.has_headline and not core.has_headline:
        return is_similar or sibling.has_headline or sibling.name in PARAGRAPH_TAGS
    return is_similar and core.look not in (("div", ""), ("td", ""))
