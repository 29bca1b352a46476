"""A minimal DOM tree built with the standard library's HTML parser."""

import re
from html.parser import HTMLParser

LINE_BREAK_TAGS = {
    "br",
    "div",
    "p",
    "h1",
    "h4",
    "header",
    "ul",
    "li",
    "table",
    "tr",
    "td",
    "th",
}
VOID_TAGS = {"br", "img", "input", "meta"}


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.content = []

    def __getitem__(self, name):
        return self.attributes.get(name) or ""

    def walk(self):
        for child in self.content:
            if isinstance(child, Node):
                yield child
                yield from child.walk()

    def matches(self, selector):
        """Return whether the node matches a CSS selector of ``tag``, ``.class``, ``[name=value]`` or ``[name*=substring]`` parts."""
        tag, classes, name, operator, value = re.fullmatch(
            r"(\w*)([-.\w]*)(?:\[(\w+)(\*?=)(.*)])?", selector
        ).groups()
        return (
            tag in ("", self.tag)
            and all(
                class_name in self["class"].split()
                for class_name in classes.split(".")[1:]
            )
            and (
                not name
                or (value in self[name] if operator == "*=" else value == self[name])
            )
        )

    def select(self, *selectors):
        """Return the nodes for the first selector that has any matches. Spaces act as descendant combinators."""
        for selector in selectors:
            matched_nodes = [self]
            for part in selector.split():
                matched_nodes = [
                    node
                    for ancestor in matched_nodes
                    for node in ancestor.walk()
                    if node.matches(part)
                ]
            if matched_nodes:
                return matched_nodes
        return []

    def first(self, *selectors):
        return next(iter(self.select(*selectors)), None)

    def next_sibling(self, tag):
        following_siblings = self.parent.content[self.parent.content.index(self) + 1 :]
        return next(
            (
                node
                for node in following_siblings
                if isinstance(node, Node) and node.tag == tag
            ),
            None,
        )

    def flow(self):
        separator = "\n" if self.tag in LINE_BREAK_TAGS else ""
        child_texts = (
            child.flow() if isinstance(child, Node) else re.sub(r"\s", " ", child)
            for child in self.content
        )
        return separator + "".join(child_texts) + separator

    def text(self):
        lines = (re.sub(" +", " ", line).strip() for line in self.flow().split("\n"))
        return "\n".join(filter(None, lines))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Node("", {}, None)]

    def handle_starttag(self, tag, attrs):
        if tag == "tr" and self.open[-1].tag == "table":
            self.handle_starttag("tbody", [])
        node = Node(tag, dict(reversed(attrs)), self.open[-1])
        self.open[-1].content.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].content.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]
