"""Lenient HTML parser that produces an element tree.

Implements the parts of the HTML standard that scraped pages rely on: case-insensitive tags, omitted
and unmatched end tags, unquoted attributes, comments and scripts. This module tokenizes the markup,
and `html_tree` builds the tree.
"""

import html
import re
from collections.abc import Container
from xml.etree.ElementTree import Element

from tallyworks.functions.html_tree import TreeBuilder

SPACE = r"[ \t\n\f\r]"
NAME_END = r"(?=[ \t\n\f\r/>])"
COMMENT = r"<!--(?:-?>|.*?(?:--!?>|(?!.)))|<(?:[!?]|/(?![a-z]))[^>]*+>?"
# Matches up to a tag's closing bracket, ignoring brackets inside quoted values.
ATTRIBUTES = rf"""(?:[^>=]++|={SPACE}*+(?:"[^"]*+"?|'[^']*+'?|[^ \t\n\f\r>]*+))*+"""

_MARKUP = re.compile(
    rf"{COMMENT}|<(/?)([a-z][^ \t\n\f\r/>]*+)({ATTRIBUTES})(>?)", re.I | re.S | re.A
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.A
)
_ATTRIBUTE_ENTITY = re.compile(
    r"&(?:#[0-9]+;?|#x[0-9a-f]+;?|([a-z0-9]++(?:;|(?!=))))", re.I | re.A
)
# Truncate numeric references to eight digits, already outside the Unicode range; thousands would make int() raise.
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Text-only elements. Character references are decoded only in the escapable ones.
_RAW_TEXT = set("iframe noembed noframes script style xmp".split())
_ESCAPABLE_TEXT = {"textarea", "title"}


def parse_html(markup: str, queried_tags: Container[str] | None = None) -> Element:
    """Parse HTML into a tree with a single root element, omitting the html, head and body tags.

    ``queried_tags`` lists the tags the caller will search for (all tags by default); see `TreeBuilder`.
    """
    markup = (
        markup.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    builder, position = TreeBuilder(queried_tags), 0
    while token := _MARKUP.search(markup, position):
        builder.text(decode_entities(markup[position : token.start()]))
        position = token.end()
        is_end_tag, tag, attributes, is_complete = token.groups()
        if not is_complete:
            # Comments are kept as empty elements because they separate text nodes.
            builder.insert(Element("#comment"))
        elif is_end_tag:
            builder.end(tag.lower())
        elif (tag := tag.lower()) in _RAW_TEXT or tag in _ESCAPABLE_TEXT:
            content = re.compile(rf".*?(?=</{tag}{NAME_END}|\Z)", re.I | re.S).match(
                markup, position
            )
            builder.insert(Element(tag)).text = (
                content[0] if tag in _RAW_TEXT else decode_entities(content[0])
            )
            position = content.end()
        else:
            builder.start(tag, _parse_attributes(attributes))
    builder.text(decode_entities(markup[position:]))
    return builder.root


def decode_entities(text: str) -> str:
    """Decode one level of HTML character references."""
    return html.unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    attributes = {}
    for key, *value_groups in _ATTRIBUTE.findall(raw_attributes):
        attributes.setdefault(
            key.lower(),
            _ATTRIBUTE_ENTITY.sub(_decode_attribute_entity, "".join(value_groups)),
        )
    return attributes


def _decode_attribute_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Names must match in full, to preserve query strings like ``&copy=1``."""
    return (
        html.entities.html5.get(entity[1], entity[0])
        if entity[1]
        else decode_entities(entity[0])
    )
