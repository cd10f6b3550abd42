"""Extract the visible text of an HTML page as one line per block, each tagged with its page region.

Like a browser, the parser tolerates malformed HTML: tags may be unclosed, closed twice or truncated.
"""

import re
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class Region(IntEnum):
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    # Boilerplate: menus, headers, footers, sidebars, notices, ads, forms and comments.
    FURNITURE = 3


class Line(NamedTuple):
    text: str
    region: Region


# Elements that do not start a new line.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp
    small source span strike strong sub sup time tt u var wbr""".split()
)
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are implicitly closed by a sibling with the same tag.
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li option td th tr".split())
# Elements whose content is not body text.
_CONTROL_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice pagination popup
    promo related share sharing sidebar social sponsor sponsored subscribe""".split()
)
# Classes with these prefixes describe a state or topic rather than boilerplate, e.g. "has-sidebar" or "tag-cookies".
_QUALIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class _Element(NamedTuple):
    tag: str
    region: Region
    hidden: bool
    in_link: bool


def _is_boilerplate(tag: str, attributes: dict[str, str], parent: _Element) -> bool:
    labels = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    words = {
        word
        for label in labels
        if not label.startswith(_QUALIFIER_PREFIXES)
        for word in re.split("[^a-z]+", label)
    }
    markers = words & _BOILERPLATE_NAMES | {tag} & _BOILERPLATE_TAGS
    # A header inside the main content or an article contains the title, so it is not boilerplate.
    return bool(
        markers - {"header"}
        if parent.region in (Region.MAIN, Region.ARTICLE)
        else markers
    )


def _open(tag: str, attribute_text: str, parent: _Element) -> _Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text.lower())
    }
    if tag in ("html", "body"):
        return parent._replace(tag=tag)
    if tag == "main" or attributes.get("role") == "main":
        region = Region.MAIN
    elif _is_boilerplate(tag, attributes, parent):
        region = Region.FURNITURE
    else:
        region = (
            max(parent.region, Region.ARTICLE) if tag == "article" else parent.region
        )
    hidden = (
        tag in _CONTROL_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    hidden = (
        parent.hidden
        or bool(hidden)
        or (tag in _INLINE_TAGS and region != parent.region)
    )
    return _Element(
        tag, region, hidden, parent.in_link or (tag == "a" and "href" in attributes)
    )


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self._open = [_Element("", Region.UNMARKED, False, False)]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._only_links = True

    def text(self, text: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._pieces.append(unescape(text))
            self._only_links &= element.in_link or text.isspace()

    def end_line(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            region = self._open[-1].region
            if text:
                is_menu = self._only_links and region != Region.ARTICLE
                self.lines.append(Line(text, Region.FURNITURE if is_menu else region))
            self._pieces, self._only_links = [], True

    def _close(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            for _ in range(len(self._open) - depths[-1]):
                self._depths[self._open.pop().tag].pop()

    def end_tag(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _CONTROL_TAGS
            and not self._open[-1].hidden
        ):
            self.end_line()
        self._close(tag)

    def start_tag(self, tag: str, attributes: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _CONTROL_TAGS
            and not self._open[-1].hidden
        ):
            self.end_tag("p")
        if tag == self._open[-1].tag and (tag == "p" or tag in _SIBLING_CLOSED_TAGS):
            self._close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _CONTROL_TAGS and attributes.endswith("/")
        ):
            parent = self._open[-1]
            inherits_state = not attributes and (
                tag in _INLINE_TAGS or tag in ("p", "li", "div")
            )
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                _Element(tag, *parent[1:])
                if inherits_state
                else _open(tag, attributes, parent)
            )


def extract_text_lines(html: str) -> list[Line]:
    """Return the non-empty text blocks in page order, with character references decoded and whitespace collapsed."""
    parser, position = _LineParser(), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        _, closing, tag, attributes = markup.groups()
        if not tag:
            continue
        if (tag := tag.lower()) == "br":
            parser.text(" ")
        elif closing:
            parser.end_tag(tag)
        else:
            parser.start_tag(tag, attributes)
    parser.text(html[position:])
    parser.end_line()
    return parser.lines
