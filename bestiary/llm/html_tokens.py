"""HTML tokenizer that splits a page into tag and text tokens with the features used for content scoring."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML elements grouped by how they affect text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th"
    " thead tr ul".split()
)
LAYOUT_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form head header hgroup html main menu"
    " nav section summary".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Tags, ARIA roles and class/id keywords that indicate boilerplate rather than article content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar"
    " widget".split()
)
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
# Classes with these prefixes describe the element's context or topic, not the element itself, e.g. `has-sidebar`.
_QUALIFIERS = frozenset("category has no tag with without".split())
# Generic words allowed alongside a boilerplate keyword in an id. Inside an article, any other word means
# the id names a topic, e.g. `menu-ideas`.
_ID_FILLERS = frozenset(
    "area bar block bottom box container list section slot top wrapper".split()
)
# Classes inside these elements are ignored because they describe table parts or syntax highlighting.
_SELF_DESCRIBING = ("code", "pre", "thead")
# These containers count as menus, regardless of class or id, if they hold only link text and at least this many links.
_MENU_HOLDERS = ("div", "ol", "section", "ul")
_MENU_LINKS = 3

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,}+;?|(&#)0++(?=[0-9]{0,7}+(?![0-9]))")


class Token(NamedTuple):
    """An HTML tag or text segment.

    `zone` is `inside` or `outside` the page's article element, or `unmarked` if the page has none.
    `kind` is `words`, `link` (link text), `tag` or `furniture` (a boilerplate tag).
    `element` is the tag name or, for text, the name of the enclosing block.
    `text` is the token's contribution to the extracted output.
    """

    zone: str
    kind: str
    element: str
    words: int
    text: str


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    parent: "_Element | None"
    block: str
    linked: bool = False
    role: str = ""
    words: int = 0
    links: int = 0
    has_prose: bool = False
    has_headline: bool = False
    is_furniture: bool = False
    in_article: bool = False


# A parse event: (element, tag name, text). Either the tag name or the text is set; the other is empty.
_Event = tuple[_Element, str, str]


def tokenize(html: str) -> list[Token]:
    """Return a page's tokens in document order, dropping the text of scripts, styles, comments and boilerplate."""
    elements, events = _parse(html)
    _mark_menus(elements, events)
    _mark_boilerplate(elements, events)
    has_article = _mark_article(elements, events)
    tokens = []
    for element, tag, text in events:
        # Tags take their parent's zone, so the article's own opening and closing tags count as outside.
        container = element.parent if tag and element.parent else element
        zone = (
            ("inside" if container.in_article else "outside")
            if has_article
            else "unmarked"
        )
        if tag:
            is_block = tag in PROSE_TAGS or tag in LAYOUT_TAGS
            name = tag if is_block or tag in INLINE_TAGS else "other"
            tokens.append(
                Token(
                    zone,
                    "furniture" if element.is_furniture else "tag",
                    name,
                    0,
                    " " * is_block,
                )
            )
        elif not element.is_furniture:
            tokens.append(
                Token(
                    zone,
                    "link" if element.linked else "words",
                    element.block,
                    len(text.split()),
                    text,
                )
            )
    return tokens


def _scan(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ("text", "", content), ("open", name, attributes) and ("close", name, "") tuples in a single pass."""
    position = 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            yield "text", "", html[position : match.start()]
        position = match.end()
        if name := (match[2] or "").lower():
            yield "close" if match[1] else "open", name, match[3]
            if name in _RAW_TEXT_TAGS and not match[1] and not match[3].endswith("/"):
                closing_tag = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(
                    html, position
                )
                position = closing_tag.start() if closing_tag else len(html)
    if position < len(html):
        yield "text", "", html[position:]


def _parse(html: str) -> tuple[list[_Element], list[_Event]]:
    """Parse `html` into elements (parents before children) and events (in document order).

    Unclosed elements are closed implicitly, as in a browser.
    """
    elements = [_Element("", None, "body")]
    stack = [elements[0]]
    open_counts = Counter()
    events = []

    def close_element(name: str) -> _Element:
        while True:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for event_type, name, content in _scan(html):
        if event_type == "text":
            events.append((stack[-1], "", _unescape_text(content)))
        elif event_type == "close" and open_counts[name]:
            events.append((close_element(name), name, ""))
        else:
            if (
                open_counts["p"]
                and name != "br"
                and (name in PROSE_TAGS or name in LAYOUT_TAGS)
            ):
                close_element("p")
            if name in _CLOSED_BY_SIBLING and stack[-1].block == name:
                close_element(name)
            parent = stack[-1]
            block = name if name in PROSE_TAGS or name in LAYOUT_TAGS else parent.block
            role = _classify_element(name, content, open_counts)
            elements.append(
                _Element(name, parent, block, parent.linked or name == "a", role)
            )
            events.append((elements[-1], name, ""))
            if (
                event_type == "open"
                and name not in _VOID_TAGS
                and not (content.endswith("/") and name not in INLINE_TAGS)
            ):
                stack.append(elements[-1])
                open_counts[name] += 1
    return elements, events


def _unescape_text(text: str) -> str:
    """Decode character references. Overlong numeric references are shortened first because `int` rejects them."""
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(lambda match: "&#0" if match[1] else "�", text)
    return unescape(text)


def _classify_element(name: str, attribute_text: str, open_counts: Counter) -> str:
    """Return the element's role: `furniture`, `suspect`, `article`, `main` or an empty string.

    `furniture` means boilerplate, and `suspect` means boilerplate unless the element wraps the article.
    """
    if name in ("html", "body"):
        return ""
    attributes = {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE.findall(attribute_text)
    }
    role = attributes.get("role", "").lower()
    style = attributes.get("style", "")
    is_hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(style)
    )
    if name in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        return "furniture"
    if "main" in (name, role):
        return "main"
    keywords = (
        _extract_class_and_id_words(attributes, open_counts) if attributes else set()
    )
    if (
        name == "form"
        or keywords & _BOILERPLATE_NAMES
        or (name == "article" and open_counts["article"])
    ):
        return "suspect"
    if "article" in (name, role) or attributes.get("itemprop") == "articleBody":
        return "article"
    return "main" if keywords & _ARTICLE_NAMES and name in LAYOUT_TAGS else ""


def _extract_class_and_id_words(
    attributes: dict[str, str], open_counts: Counter
) -> set[str]:
    """Return the words in an element's classes and id that describe its purpose."""

    def split_words(label: str) -> list[str]:
        return [part.lower() for part in _NAME_PART.findall(label)]

    if any(open_counts[name] for name in _SELF_DESCRIBING):
        return set()
    labels = list(map(split_words, attributes.get("class", "").split()))
    id_words = split_words(attributes.get("id", ""))
    if not open_counts["article"] or set(id_words) - _ID_FILLERS <= _BOILERPLATE_NAMES:
        labels.append(id_words)
    return {
        word for label in labels if _QUALIFIERS.isdisjoint(label[:-1]) for word in label
    }


def _count_words(elements: list[_Element], events: list[_Event]) -> int:
    """Set `words` and `has_headline` from each element's non-boilerplate subtree and return the page's word count."""
    for element in elements:
        element.words, element.has_headline = (
            0,
            element.name in ("h1", "main") and not element.is_furniture,
        )
    for element, _, text in events:
        if text and not element.is_furniture:
            element.words += len(text.split())
    for element in reversed(elements[1:]):
        element.parent.words += element.words
        element.parent.has_headline |= element.has_headline
    return elements[0].words


def _mark_menus(elements: list[_Element], events: list[_Event]) -> None:
    for element, _, text in events:
        element.has_prose |= not element.linked and any(map(str.isalnum, text))
    for element in reversed(elements[1:]):
        element.parent.links += element.links + (element.name == "a")
        element.parent.has_prose |= element.has_prose or element.name == "h1"
        if (
            element.name in _MENU_HOLDERS
            and element.links >= _MENU_LINKS
            and not (element.has_prose or element.linked)
        ):
            element.role = "furniture"


def _mark_boilerplate(elements: list[_Element], events: list[_Event]) -> None:
    for element in elements[1:]:
        element.is_furniture = (
            element.parent.is_furniture or element.role == "furniture"
        )
    total_words = _count_words(elements, events)
    for element in elements[1:]:
        wraps_article = element.has_headline and 2 * element.words > total_words
        element.is_furniture |= element.parent.is_furniture or (
            element.role == "suspect" and not wraps_article
        )


def _mark_article(elements: list[_Element], events: list[_Event]) -> bool:
    """Flag the most plausible article element and its descendants. Return False if the markup identifies none."""
    total_words = _count_words(elements, events)
    for role in ("article", "main"):
        marked = [
            element
            for element in elements
            if element.role == role and not element.is_furniture
        ]
        is_only_article = role == "article" and len(marked) == 1
        candidates = [
            elem
            for elem in marked
            if is_only_article or elem.has_headline or 2 * elem.words > total_words
        ]
        if candidates:
            max(candidates, key=lambda element: element.words).in_article = True
            for element in elements[1:]:
                element.in_article |= element.parent.in_article
            return True
    return False
