"""A small element tree over Python's standard ``html.parser``.

Used per page inside Spark tasks.  It keeps tags, class lists, children and
text, which is all the page extraction needs.  Unclosed elements are closed by
the first matching end tag of an ancestor; void elements never take children.
Character references are decoded by the parser.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "param", "source", "track", "wbr"})


class Element:
    __slots__ = ("tag", "classes", "parent", "children")

    def __init__(self, tag: str, classes: tuple[str, ...] = (), parent: Element | None = None):
        self.tag = tag
        self.classes = classes
        self.parent = parent
        self.children: list[Element | str] = []

    def elements(self) -> Iterator[Element]:
        """Child elements, in document order."""
        return (c for c in self.children if isinstance(c, Element))

    def descendants(self) -> Iterator[Element]:
        """All descendant elements, in document order."""
        stack = list(reversed(list(self.elements())))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(list(node.elements())))

    def find(self, match: Callable[[Element], bool]) -> Element | None:
        """The first descendant satisfying ``match``."""
        return next((d for d in self.descendants() if match(d)), None)

    def text(self) -> str:
        """All text inside the element."""
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def has_classes(self, *names: str) -> bool:
        return all(n in self.classes for n in names)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document")
        self._open = self.root

    def _add(self, tag: str, attrs) -> Element:
        classes = ()
        for key, value in attrs:
            if key == "class" and value:
                classes = tuple(value.split())
        node = Element(tag, classes, self._open)
        self._open.children.append(node)
        return node

    def handle_starttag(self, tag, attrs):
        node = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            self._open = node

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        node = self._open
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self._open = node.parent

    def handle_data(self, data):
        self._open.children.append(data)


def parse_html(html: str) -> Element:
    """The element tree of an HTML document."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def clean_text(element: Element | None) -> str | None:
    """Text of an element with surrounding white space (no-break spaces
    included) removed; None for a missing element."""
    return None if element is None else element.text().strip()
