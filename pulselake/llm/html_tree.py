"""Parses HTML into an element tree, inferring the optional tags that HTML allows authors to omit."""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
BLOCKS = (
    HEADINGS
    | LISTS
    | tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
_VOID = tag_set("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = tag_set("iframe noembed noframes noscript script style textarea title xmp")
_TABLE_PARTS = CELLS | ROW_GROUPS | tag_set("caption tr")
_TABLE_CONTAINERS = ROW_GROUPS | tag_set("table tr")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = CELLS | _TABLE_SCOPE | tag_set("button caption object")

# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": (tag_set("li"), _SCOPE | LISTS),
    "a": (tag_set("a"), _SCOPE | BLOCKS),
    "option": (tag_set("option"), _SCOPE),
    "optgroup": (tag_set("optgroup option"), _SCOPE),
    "tr": (CELLS | tag_set("caption tr"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (tag_set("dd dt"), _SCOPE | tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (tag_set("rp rt"), _SCOPE | tag_set("ruby"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | tag_set("caption"), _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | tag_set("caption"), (_TABLE_PARTS, _TABLE_SCOPE)),
}
# Maps an end tag to the scope boundaries that stop the search for its open element.
_END_TAG_SCOPES = dict.fromkeys(BLOCKS | _SCOPE, _SCOPE) | dict.fromkeys(
    _TABLE_PARTS | _TABLE_SCOPE, _TABLE_SCOPE
)
_END_TAG_SCOPES |= {"li": _SCOPE | LISTS, "template": tag_set("")}
_INLINE_END_TAG_SCOPE = _SCOPE | BLOCKS
# Limits the search depth in the open-element stack, so parsing stays linear on pathologically nested input.
_LOOKBACK = 512

_MARKUP = re.compile(
    r"""<(?: (?P<end>/?) (?P<tag>[A-Za-z][^\s/>]*) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_DECIMAL_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An element with its text and child elements in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def _decode_char_references(text: str) -> str:
    """Decode character references, first truncating long numbers that could exceed Python's int conversion limit."""
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Element("body")
        self._open = [self.root]
        self._open_counts: Counter[str] = Counter()

    def add(self, node: Element | str) -> None:
        self._open[-1].children.append(node)

    def start(self, element: Element, self_closing: bool) -> None:
        tag = element.tag
        if tag in ("html", "head", "body", "colgroup") or (
            tag in _TABLE_PARTS and not self._open_counts["table"]
        ):
            return
        if tag in BLOCKS:
            self._close(("p",), _SCOPE)
        while tag in _IMPLIED_END_TAGS and self._close(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in _TABLE_PARTS:
            while (
                self._open[-1].tag not in _TABLE_CONTAINERS
                and self._open[-1].tag != "template"
            ):
                self._pop()
            if tag in CELLS and self._open[-1].tag != "tr":
                self._push(Element("tr"))
        is_foreign = (
            tag in ("math", "svg")
            or self._open_counts["math"]
            or self._open_counts["svg"]
        )
        if tag in _VOID or tag in _RAW_TEXT or (self_closing and is_foreign):
            self.add(element)
        else:
            self._push(element)

    def end(self, tag: str) -> None:
        closed = self._close(
            HEADINGS if tag in HEADINGS else (tag,),
            _END_TAG_SCOPES.get(tag, _INLINE_END_TAG_SCOPE),
        )
        if not closed and tag in ("br", "p"):
            self.add(Element(tag))

    def _push(self, element: Element) -> None:
        self.add(element)
        self._open.append(element)
        self._open_counts[element.tag] += 1

    def _pop(self) -> None:
        self._open_counts[self._open.pop().tag] -= 1

    def _close(
        self, target_tags: Collection[str], boundary_tags: frozenset[str]
    ) -> bool:
        """Close the innermost open element in `target_tags` and its descendants, unless a boundary tag comes first."""
        if any(map(self._open_counts.get, target_tags)):
            for depth, element in zip(
                range(1, _LOOKBACK), reversed(self._open), strict=False
            ):
                if element.tag in target_tags:
                    for _ in range(depth):
                        self._pop()
                    return True
                if element.tag in boundary_tags:
                    break
        return False


def parse(html: str) -> tuple[Element, list[Element]]:
    """Parse possibly malformed HTML and return its root and its raw-text elements, such as `title` and `style`."""
    html = (
        html.removeprefix("﻿")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder = _TreeBuilder()
    raw_text_elements = []
    position = 0
    while match := _MARKUP.search(html, position):
        if position < match.start():
            builder.add(_decode_char_references(html[position : match.start()]))
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            element = Element(tag.lower())
            for name, *values in _ATTRIBUTE.findall(attributes):
                element.attributes.setdefault(name.lower(), "".join(values))
            builder.start(element, attributes.endswith("/"))
            if element.tag in _RAW_TEXT:
                end_match = _RAW_TEXT_END[element.tag].search(html, position)
                content = html[position : end_match.start()]
                position = end_match.end()
                element.children.append(
                    _decode_char_references(content)
                    if element.tag in ("textarea", "title")
                    else content
                )
                raw_text_elements.append(element)
    builder.add(_decode_char_references(html[position:]))
    return builder.root, raw_text_elements
