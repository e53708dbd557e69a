"""Element extraction from a column of HTML pages."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.html import (
    ATTRIBUTES,
    COMMENT,
    NAME_END,
    SPACE,
    decode_entities,
    parse_html,
)
from tallyworks.operators.per_row import map_values, with_computed

_TRIM_CHARS = " \t\n\f\r\N{NO-BREAK SPACE}"

# Content allowed before the title within the head; anything else starts the body.
_HEAD_CONTENT_PATTERN = "|".join(
    [
        rf"{SPACE}++",
        COMMENT,
        rf"<(script|style|noscript|noframes|template){NAME_END}{ATTRIBUTES}>.*?</\1{NAME_END}{ATTRIBUTES}>",
        rf"<(?:html|head|meta|link|base|basefont|bgsound){NAME_END}{ATTRIBUTES}>",
        rf"</(?!(?:body|html|br){NAME_END}){ATTRIBUTES}>",
    ]
)
_TITLE_PATTERN = rf"(?is)\A\x{{FEFF}}?(?>{_HEAD_CONTENT_PATTERN})*+<title{NAME_END}{ATTRIBUTES}(>.*?)(?:</title{NAME_END}|\z)"


@dataclass(frozen=True)
class Selection:
    """An ElementTree ``path`` and the fields to extract from each match as lists of strings.

    A field is '@name' for an attribute, 'text()' for the element's own text nodes, untrimmed, or a
    relative path ('.' for the element itself) for the full trimmed text of each matching element.
    """

    path: str
    fields: Mapping[str, str]


def extract_selections(
    pages: DataFrame, html_col: str, **selections: Selection
) -> DataFrame:
    """Replace ``html_col`` with one array column per selection, parsing each page once.

    Each array holds a struct per selected element, in document order, with its ``position`` in the
    page and the selection's fields.
    """

    def parse_page(markup: str) -> dict[str, list[dict]]:
        return dict(
            zip(selections, _select_elements(markup, list(selections.values())))
        )

    ddl = ", ".join(
        f"{name}: array<struct<position: int, {', '.join(f'{key}: array<string>' for key in selection.fields)}>>"
        for name, selection in selections.items()
    )
    return (
        map_values(pages, html_col, parse_page, "_found", f"struct<{ddl}>")
        .select("*", "_found.*")
        .drop("_found")
    )


def register_selection_udtf(
    spark: SparkSession, name: str, selection: Selection
) -> None:
    """Register a selection as a session UDTF: ``SELECT * FROM pages, LATERAL <name>(html)``.

    The UDTF yields one row per selected element, with a 1-based ``row_no`` in document order and the
    selection's fields. A null page yields no rows. Input and output are transferred in Arrow batches.
    """
    fields_ddl = "".join(f", `{key}` array<string>" for key in selection.fields)

    @F.udtf(returnType=f"row_no int{fields_ddl}", useArrow=True)
    class SelectedRows:
        def eval(self, markup: str | None) -> Iterator[tuple]:
            (elements,) = _select_elements(markup, [selection]) if markup else [[]]
            for row_no, element in enumerate(elements, 1):
                yield row_no, *(element[key] for key in selection.fields)

    spark.udtf.register(name, SelectedRows.asDeterministic())


def _select_elements(markup: str, selections: Sequence[Selection]) -> list[list[dict]]:
    """Parse one page and return the position and fields of the elements matching each selection."""
    paths = " ".join(
        path
        for selection in selections
        for path in (selection.path, *selection.fields.values())
    )
    root = parse_html(
        markup,
        None if "*" in paths or ".." in paths else set(re.findall(r"\w+", paths)),
    )
    positions = {element: position for position, element in enumerate(root.iter())}
    return [
        [
            {"position": positions[element]}
            | {
                key: _read_field(element, field)
                for key, field in selection.fields.items()
            }
            for element in sorted(set(root.iterfind(selection.path)), key=positions.get)
        ]
        for selection in selections
    ]


def _read_field(element: Element, field: str) -> list[str]:
    if field.startswith("@"):
        return [element.attrib[field[1:]]] if field[1:] in element.attrib else []
    if field == "text()":
        return [
            text for text in (element.text, *(child.tail for child in element)) if text
        ]
    return [
        "".join(match.itertext()).strip(_TRIM_CHARS)
        for match in element.iterfind(field)
    ]


def extract_title(pages: DataFrame, html_col: str) -> DataFrame:
    """Replace ``html_col`` with the ``title`` from the page's head, or null if there is none.

    A single regex scans the head in the JVM and stops at the body. Only titles containing an
    ampersand are sent to Python for entity decoding.
    """

    @F.arrow_udf("string")
    def unescape(titles: pa.Array) -> pa.Array:
        return pa.array(
            [title and decode_entities(title) for title in titles.to_pylist()],
            pa.string(),
        )

    # The match includes the opening tag's ">" to distinguish an empty title from a missing one.
    matched = with_computed(
        pages, _match=F.regexp_extract(html_col, _TITLE_PATTERN, 2)
    ).drop(html_col)
    title = F.when(F.col("_match") != "", F.expr("substring(_match, 2)"))
    return matched.withColumn(
        "title", F.coalesce(unescape(F.when(title.contains("&"), title)), title)
    ).drop("_match")
