"""The subset of the CSS cascade that determines on-screen text visibility and layout."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count
from typing import NamedTuple

from pulselake.llm.html_tree import Element

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align|list-style)(?:-type)?\s*:\s*([\w-]+)(\s*!\s*important)?"
)
_CONDITION = re.compile(r"""([.#]?[\w-]++|\*)|\[([\w-]++)(?:=["']?([\w-]*+)["']?)?\]""")
_COMPOUND = re.compile(f"(?:{_CONDITION.pattern})+")
# Specificity counts a selector's ids, classes and tags. An inline `style` attribute outranks any selector.
_INLINE_SPECIFICITY = (float("inf"),)


class _Declaration(NamedTuple):
    """A CSS declaration, ordered by cascade precedence. For each property, the one that sorts last applies."""

    important: bool
    specificity: tuple
    order: int
    name: str
    value: str


@dataclass(slots=True, eq=False)
class Step:
    """One compound selector in a selector chain.

    When an element meets every condition in `needs`, the declarations apply or `then` is passed to its children.
    """

    needs: frozenset[str]
    children_only: bool
    then: "Step | None"
    declarations: list[_Declaration]


def _is_screen_media(media: str) -> bool:
    return any(
        query.strip() in ("", "all", "screen", "only screen")
        for query in media.lower().split(",")
    )


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str]]:
    """Yield the selector list and declaration block of each rule that applies to all screens."""
    parts = re.split(r"([{}])", _COMMENT.sub("", stylesheet))
    open_blocks = []
    for text, brace in zip(parts[::2], parts[1::2], strict=False):
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            if open_blocks or not (
                prelude.startswith("@media")
                and _is_screen_media(prelude.removeprefix("@media"))
            ):
                open_blocks.append(prelude)
        elif open_blocks and (selectors := open_blocks.pop()) and not open_blocks:
            yield selectors, text


def _parse_conditions(compound: str) -> Iterator[str]:
    for match in _CONDITION.finditer(compound):
        name, attribute, value = match.groups()
        if name:
            yield name if name[0] in ".#" else name.lower()
        else:
            yield (
                f"[{attribute.lower()}]"
                if value is None
                else f"[{attribute.lower()}={value}]"
            )


def _element_conditions(element: Element) -> set[str]:
    attributes = element.attributes
    class_selectors = (f".{name}" for name in attributes.get("class", "").split())
    attr_selectors = (
        selector
        for name, value in attributes.items()
        for selector in (f"[{name}]", f"[{name}={value}]")
    )
    return {
        "*",
        element.tag,
        f"#{attributes.get('id', '')}",
        *class_selectors,
        *attr_selectors,
    }


class Styles:
    """Resolves element styles from the rules in a page's `style` elements.

    Supports tag, class, id and attribute selectors on an element and its ancestors. Unsupported selectors, such as
    pseudo-classes, match nothing. Partial matches are propagated down the tree, so matching never has to walk an
    element's ancestors, regardless of depth.
    """

    def __init__(self, stylesheets: Iterable[Element]) -> None:
        self._first_steps: dict[str, list[Step]] = {}
        self._order = count()
        for stylesheet in stylesheets:
            if _is_screen_media(stylesheet.attributes.get("media", "")):
                for selectors, block in _parse_rules(stylesheet.children[0]):
                    if declarations := self._declarations(block, ()):
                        for selector in selectors.split(","):
                            self._add(selector, declarations)

    def _declarations(self, block: str, specificity: tuple) -> list[_Declaration]:
        matches = _DECLARATION.findall(block.lower())
        return [
            _Declaration(bool(important), specificity, next(self._order), name, value)
            for name, value, important in matches
        ]

    def _add(self, selector: str, declarations: list[_Declaration]) -> None:
        compounds = re.findall(r"(>\s*+)?([^\s>]+)", selector)
        if not compounds or not all(
            _COMPOUND.fullmatch(compound) for _, compound in compounds
        ):
            return
        prefixes = [
            condition[0]
            for _, compound in compounds
            for condition in _parse_conditions(compound)
        ]
        specificity = (
            prefixes.count("#"),
            prefixes.count(".") + prefixes.count("["),
            sum(prefix not in "#.[*" for prefix in prefixes),
        )
        step = None
        selector_declarations = [
            declaration._replace(specificity=specificity)
            for declaration in declarations
        ]
        for combinator, compound in reversed(compounds):
            step = Step(
                frozenset(_parse_conditions(compound)),
                bool(combinator),
                step,
                [] if step else selector_declarations,
            )
        self._first_steps.setdefault(min(step.needs), []).append(step)

    def within_body(self) -> frozenset[Step]:
        """Return the selector steps pending after matching the implicit `html` and `body` elements."""
        _, pending = self.of(Element("html"), frozenset())
        return self.of(Element("body"), pending)[1]

    def of(
        self, element: Element, pending: frozenset[Step]
    ) -> tuple[dict[str, str], frozenset[Step]]:
        """Return an element's own style properties (without inheritance) and the steps pending for its children."""
        attributes, style = element.attributes, {}
        if "hidden" in attributes or (
            element.tag == "dialog" and "open" not in attributes
        ):
            style["display"] = "none"
        declarations = (
            self._declarations(attributes["style"], _INLINE_SPECIFICITY)
            if "style" in attributes
            else []
        )
        if self._first_steps:
            conditions = _element_conditions(element)
            candidates = chain(
                pending,
                *map(self._first_steps.get, self._first_steps.keys() & conditions),
            )
            matched_steps = [step for step in candidates if step.needs <= conditions]
            declarations += chain.from_iterable(
                step.declarations for step in matched_steps
            )
            descendant_steps = [step for step in pending if not step.children_only]
            pending = frozenset(
                descendant_steps + [step.then for step in matched_steps if step.then]
            )
        for declaration in sorted(declarations):
            style[declaration.name] = declaration.value
        return style, pending
