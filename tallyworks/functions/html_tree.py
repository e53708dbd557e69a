"""Browser-style HTML tree construction.

Follows the HTML standard to generate implied end tags, move misplaced table content before the
table (foster parenting) and reconstruct formatting elements that were implicitly closed.
"""

from collections import Counter
from collections.abc import Container
from xml.etree.ElementTree import Element

# Element categories from the HTML standard.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING = set("a b big code em font i nobr s small strike strong tt u".split())
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_SECTIONS = {"tbody", "tfoot", "thead"}
_TABLE_STRUCTURE = _SECTIONS | {"colgroup", "table", "tr"}
_TABLE_PARTS = _SECTIONS | {"caption", "colgroup", "td", "th", "tr"}
_ALLOWED_IN_TABLE_STRUCTURE = _TABLE_PARTS | {
    "#comment",
    "col",
    "form",
    "script",
    "style",
    "template",
}
_FORMATTING_BOUNDARIES = set("applet caption marquee object td template th".split())
_SCOPES = _FORMATTING_BOUNDARIES | {"button", "table"}
_BLOCKS = _HEADINGS | set(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr li main menu nav ol p pre section summary table ul""".split()
)
_SPECIAL = _BLOCKS | _SCOPES
_ITEM_SCOPES = _SPECIAL - {"address", "div", "p"}

# Maps a start tag to (tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, _ITEM_SCOPES),
    "option": ({"option"}, {"select"}),
    "table": ({"table"}, {"caption", "td", "th"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _ITEM_SCOPES)),
}
# Allowed parents of rows and cells; all other table parts are direct children of the table.
_TABLE_PARENTS = {
    "tr": _SECTIONS | {"table"},
    **dict.fromkeys(("td", "th"), _SECTIONS | {"table", "tr"}),
}

_LONG_RUN = 16


class TreeBuilder:
    """Build a tree from a stream of HTML tokens. Open elements are indexed by tag, so lookups are O(1) in depth.

    Reopening every unclosed formatting element in every paragraph is quadratic. In a long run of them,
    those not in ``queried_tags`` are merged into one element per tag, which stays open until it has
    received an end tag for each merged element. Text and all other elements are unaffected.
    """

    def __init__(self, queried_tags: Container[str] | None = None):
        self._named = _FORMATTING if queried_tags is None else queried_tags
        self._stands_for: dict[Element, int] = {}
        self._n_alike = Counter()
        self.root = Element("page")
        self._open = [self.root]
        self._depths: dict[str, dict[Element, int]] = {}
        self._parents: dict[Element, Element] = {}
        # Active formatting elements (no end tag seen yet), with a separate list for each open cell.
        self._unended: list[list[Element]] = [[]]

    def text(self, text: str) -> None:
        """Add decoded text."""
        if not text:
            return
        allowed_in_table = self._open[-1].tag in _TABLE_STRUCTURE and not text.strip(
            " \t\n\f"
        )
        if not allowed_in_table:
            self._reopen_formatting()
        parent, index = self._place(allowed_in_table)
        if index:
            parent[index - 1].tail = (parent[index - 1].tail or "") + text
        else:
            parent.text = (parent.text or "") + text

    def insert(self, element: Element) -> Element:
        """Insert an element without pushing it onto the stack of open elements."""
        parent, index = self._place(element.tag in _ALLOWED_IN_TABLE_STRUCTURE)
        parent.insert(index, element)
        self._parents[element] = parent
        return element

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        """Handle a start tag."""
        if (
            tag in ("html", "head", "body")
            or tag in _TABLE_PARTS
            and "table" not in self._depths
        ):
            return
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag in _TABLE_PARTS:
            self._close_from(self._innermost(_TABLE_PARENTS.get(tag, {"table"})) + 1)
            if tag in _TABLE_PARENTS and self._open[-1].tag == "table":
                self._push(self.insert(Element("tbody")))
            if tag in ("td", "th") and self._open[-1].tag in _SECTIONS:
                self._push(self.insert(Element("tr")))
        elif tag in _BLOCKS:
            self._close({"p"}, _SCOPES)
            if tag in _HEADINGS and self._open[-1].tag in _HEADINGS:
                self._close_from(len(self._open) - 1)
        else:
            if tag == "a":
                self._end_formatting(tag)
            self._reopen_formatting()

        # Template content is not part of the document, so keep it detached from the tree.
        element = (
            Element(tag) if tag == "template" else self.insert(Element(tag, attributes))
        )
        if tag in _FORMATTING:
            self._note_formatting(element)
        if tag not in _VOID and not (
            tag == "form" and self._open[-1].tag in _TABLE_STRUCTURE
        ):
            self._push(element)

    def end(self, tag: str) -> None:
        """Handle an end tag."""
        if tag in _FORMATTING and self._end_formatting(tag):
            return
        if tag == "table" or tag in _TABLE_PARTS:
            boundary_tags = {"table"}
        elif tag == "li":
            boundary_tags = _SCOPES | {"ol", "ul"}
        else:
            boundary_tags = _SCOPES if tag in _SPECIAL else _SPECIAL
        if not self._close(
            _HEADINGS if tag in _HEADINGS else {tag}, boundary_tags
        ) and tag in ("p", "br"):
            self.insert(Element(tag))

    def _place(self, allowed_in_table: bool) -> tuple[Element, int]:
        """Return the insertion point as (parent, index). An open table is always its parent's last child."""
        if allowed_in_table or self._open[-1].tag not in _TABLE_STRUCTURE:
            return self._open[-1], len(self._open[-1])
        parent = self._parents[self._open[self._innermost({"table"})]]
        return parent, len(parent) - 1

    def _note_formatting(self, element: Element) -> None:
        """Register an active formatting element, keeping at most three identical ones as the standard requires."""
        active = self._unended[-1]
        signature = (element.tag, frozenset(element.items()))
        self._n_alike[signature] += 1
        if self._n_alike[signature] > 3:
            duplicates = [
                other
                for other in active
                if other.tag == element.tag and other.attrib == element.attrib
            ]
            if len(duplicates) >= 3:
                active.remove(duplicates[0])
        active.append(element)

    def _reopen_formatting(self) -> None:
        active = self._unended[-1]
        first_closed = len(active)
        while first_closed and not self._depth_of(active[first_closed - 1]):
            first_closed -= 1
        closed, active[first_closed:], merged_by_tag = active[first_closed:], [], {}
        for element in closed:
            if (copy := merged_by_tag.get(element.tag)) is None:
                active.append(copy := self._open_copy(element))
                if len(closed) > _LONG_RUN and element.tag not in self._named:
                    merged_by_tag[element.tag] = copy
            self._stands_for[copy] = self._stands_for.get(
                copy, 0
            ) + self._stands_for.pop(element, 1)

    def _end_formatting(self, tag: str) -> bool:
        """Close the last active ``tag`` element, if any, and reparent its open blocks (adoption agency algorithm)."""
        active = self._unended[-1]
        element = next(
            (element for element in reversed(active) if element.tag == tag), None
        )
        if element is None:
            return False
        if self._stands_for.get(element, 1) > 1:
            self._stands_for[element] -= 1
            if self._innermost(_SPECIAL) < self._depth_of(element):
                self._close_from(self._depth_of(element) + 1)
            return True
        # The standard limits the outer loop to eight iterations, one per block.
        for _ in range(8):
            depth = self._depth_of(element) or len(self._open)
            if self._innermost(_SCOPES) > depth:
                break
            descendants = self._open[depth + 1 :]
            self._close_from(depth)
            block_index = next(
                (
                    index
                    for index, node in enumerate(descendants)
                    if node.tag in _BLOCKS
                ),
                None,
            )
            if block_index is None:
                active.remove(element)
                break
            for ancestor in descendants[:block_index]:
                if ancestor in active:
                    active[active.index(ancestor)] = self._open_copy(ancestor)
            block, copy = descendants[block_index], Element(tag, element.attrib)
            self._parents[block].remove(block)
            copy.text, copy[:], block.text, block[:] = block.text, list(block), None, []
            self._parents.update(dict.fromkeys(copy, copy))
            self._push(self.insert(block))
            for node in (self.insert(copy), *descendants[block_index + 1 :]):
                self._push(node)
            active.remove(element)
            insert_index = sum(
                0 < self._depth_of(other) < self._depth_of(copy) for other in active
            )
            active.insert(insert_index, element := copy)
        return True

    def _open_copy(self, element: Element) -> Element:
        return self._push(self.insert(Element(element.tag, element.attrib)))

    def _push(self, element: Element) -> Element:
        self._depths.setdefault(element.tag, {})[element] = len(self._open)
        self._open.append(element)
        if element.tag in _FORMATTING_BOUNDARIES:
            self._unended.append([])
        return element

    def _close(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close the innermost open element in ``tags`` and its descendants, unless a scope boundary comes first."""
        depth = self._innermost(tags)
        if not depth or self._innermost(boundary_tags) > depth:
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].popitem()
            if not self._depths[element.tag]:
                del self._depths[element.tag]
            if element.tag in _FORMATTING_BOUNDARIES:
                self._unended.pop()

    def _innermost(self, tags: set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (
                next(reversed(self._depths[tag].values()))
                for tag in self._depths.keys() & tags
            ),
            default=0,
        )

    def _depth_of(self, element: Element) -> int:
        return self._depths.get(element.tag, {}).get(element, 0)
