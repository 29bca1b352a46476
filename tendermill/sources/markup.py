"""Parse an HTML page into elements and the text that a browser without styles or scripts would render.

Spark's XPath functions need well-formed XML, which captured pages are not. Tags are tokenized with a single regex
rather than ``html.parser``, which takes three times as long and treats a truncated tag as text.
"""

import re
from collections.abc import Collection, Iterator
from html import unescape

from tendermill.sources.documents import register_pickle_by_value

register_pickle_by_value(__name__)

_TOKEN = re.compile(
    r"""<(?: (/?)((?<=<)(?=[sStT])(?i:(script|style|textarea|title))(?=[\s/>])
                  | [a-zA-Z][^\s/>]*+)                            # a tag's name,
             ((?=>) | (?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*+)>  # its attributes,
             (?(3)(.*?)(?=</(?i:\3)|\Z))                          # and any content that is no markup
           | !--.*?(?:-->|\Z) | [!?/][^>]*>?                      # a comment or declaration
           | [a-zA-Z].*                                           # a tag that is cut off
        )([^<]*+(?:<(?![a-zA-Z/!?])[^<]*+)*+)                     # the text that follows
    """,
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CELL_TAGS = frozenset({"td", "th"})
_TABLE_SECTION_TAGS = frozenset({"thead", "tbody", "tfoot"})
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_LINE_BREAK_TAGS = _BLOCK_TAGS | {"br"}
_CODE_TAGS = frozenset({"script", "style"})
# While a nested block is open, these end tags are deferred until it closes. Other inline end tags are ignored.
_DEFERRED_CLOSE_TAGS = frozenset("a b em font form i small strong u".split())

# A start tag implicitly closes the nearest open element in the first set, unless one in the second set is nearer.
_IMPLIED_END_TAGS = {
    **{tag: ({"p"}, _BLOCK_TAGS - {"p"}) for tag in _BLOCK_TAGS},
    **{tag: (_CELL_TAGS, {"tr", "table"}) for tag in _CELL_TAGS},
    **{tag: (_TABLE_SECTION_TAGS, {"table"}) for tag in _TABLE_SECTION_TAGS},
    "tr": ({"tr"}, {"table", *_TABLE_SECTION_TAGS}),
    "li": ({"li"}, {"ul", "ol", "table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}


def _render_text(fragments: list[str]) -> str:
    return "\n".join(
        [
            " ".join(words)
            for line in "".join(fragments).split("\n")
            if (words := line.split())
        ]
    )


class Element:
    """An HTML element. Its descendants and text are stored as index ranges into two lists shared by the whole page."""

    __slots__ = (
        "tag",
        "attrs",
        "parent",
        "index",
        "_end",
        "_text_start",
        "_text_end",
        "_page",
        "_texts",
    )

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self._page = page = parent._page if parent else []
        self._texts = texts = parent._texts if parent else []
        self.index = len(page)
        self._text_start = len(texts)
        self._end = self._text_end = None
        page.append(self)

    @property
    def text(self) -> str:
        """The rendered text, with empty lines removed and whitespace collapsed within each line."""
        return _render_text(self._texts[self._text_start : self._text_end])

    def leading_text(self, length: int) -> str:
        """Return the first ``length`` characters of ``text``, rendering little more than needed."""
        end = len(self._texts) if self._text_end is None else self._text_end
        fragment_count = length + 1
        while True:
            rendered = _render_text(
                self._texts[
                    self._text_start : min(self._text_start + fragment_count, end)
                ]
            )
            if len(rendered) >= length or self._text_start + fragment_count >= end:
                return rendered[:length]
            fragment_count *= 2

    def below(self, tag: str | None = None) -> list["Element"]:
        """Return the descendants in document order, optionally filtered by tag."""
        descendants = self._page[self.index + 1 : self._end]
        return (
            [element for element in descendants if element.tag == tag]
            if tag
            else descendants
        )

    def later_siblings(self, tag: str) -> Iterator["Element"]:
        """Yield the following siblings with the given tag."""
        position = self._end
        while (
            position
            and position < len(self._page)
            and self._page[position].parent is self.parent
        ):
            if self._page[position].tag == tag:
                yield self._page[position]
            position = self._page[position]._end

    def release(self) -> None:
        """Free the whole page now. Its reference cycles would otherwise keep it alive until garbage collection."""
        self._page.clear()
        self._texts.clear()

    def _nearest(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> "Element | None":
        """Return the nearest open element in ``tags``, or None if there is none or a boundary tag is nearer."""
        element = self
        while element.tag not in tags:
            if element.parent is None or element.tag in boundary_tags:
                return None
            element = element.parent
        return element

    def _close(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> "Element":
        """Close the element found by ``_nearest``, if any, and return the innermost element still open."""
        element = self
        target = self._nearest(tags, boundary_tags)
        if target is None:
            return self
        while element is not target.parent:
            element._end, element._text_end = len(self._page), len(self._texts)
            element = element.parent
        return element


def _parse_attributes(source: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(source))
    return {
        name.lower(): unescape(double_quoted or single_quoted or unquoted)
        for name, double_quoted, single_quoted, unquoted in matches
    }


def parse_html(html: str | None) -> Element:
    """Parse a page and return its root. Unclosed elements extend to the end, and null is parsed as an empty page."""
    root = current = Element("", {}, None)
    page = root._page
    texts = root._texts
    pending_close = set()
    # Prepend an empty declaration so that any leading text also follows a token.
    for is_end, tag, _, attributes, raw_text, text in _TOKEN.findall(
        f"<!>{html or ''}"
    ):
        tag, previous = tag.lower(), current
        if is_end and tag == current.tag:
            current._end, current._text_end = len(page), len(texts)
            current = current.parent
        elif is_end:
            current = current._close(
                (tag,),
                ("table",) if tag in _BLOCK_TAGS and tag != "form" else _BLOCK_TAGS,
            )
            if current is previous and tag in _DEFERRED_CLOSE_TAGS:
                pending_close.add(current._nearest((tag,), ("table",)))
        elif tag:
            implied_end = _IMPLIED_END_TAGS.get(tag)
            if implied_end and current.tag not in implied_end[1]:
                current = current._close(*implied_end)
            if current.tag == "table" and (tag == "tr" or tag in _CELL_TAGS):
                current = Element("tbody", {}, current)
            if tag in _CELL_TAGS and current.tag in _TABLE_SECTION_TAGS:
                current = Element("tr", {}, current)
            current = Element(
                tag, _parse_attributes(attributes) if attributes else {}, current
            )
            if tag in _VOID_TAGS:
                current = current._close((tag,), ())
        while pending_close and current in pending_close:
            current = current._close((current.tag,), ())
        # An unmatched end tag adds no line break, except </p> and </br>, for which browsers create an empty element.
        if tag in _LINE_BREAK_TAGS and (
            not is_end or current is not previous or tag in ("p", "br")
        ):
            texts.append("\n")
        if raw_text and tag not in _CODE_TAGS:
            text = raw_text + text
        if text:
            texts.append((unescape(text) if "&" in text else text).replace("\n", " "))
    return root
