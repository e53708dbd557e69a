"""One extraction job per page type. Malformed pages and pages of another type yield no rows and do not fail the job."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import null_to_empty, parse_json, truncate_text
from tallyworks.operators.extraction import (
    Selection,
    extract_selections,
    extract_title,
    register_selection_udtf,
)
from tallyworks.operators.per_row import with_computed
from tallyworks.parallel import ensure_min_partitions
from tallyworks.registry import job
from tallyworks.sources.files import read_landing_files, with_text
from tallyworks.sources.tables import read_table
from tallyworks.workspace import new_scratch_path

RATE_ROWS = Selection(".//div[@class='rates_main publish']//tr[td]", {"cells": "td"})
HEADLINE_LAYOUTS = {
    "grid": Selection(
        ".//table[@class='newsgrid']//span[@class='headline']", {"text": "."}
    ),
    "list": Selection(
        ".//ul[@class='bulletin tagged']//span[@class='post']//a", {"text": "."}
    ),
}
BOOK_CARDS = Selection(
    ".//div[@class='book_card']", {"lines": "p", "genres": "p[3]//a"}
)
BOOK_INTROS = Selection(".//div[@class='book_intro']", {"texts": "text()"})
NOTICE_LINKS = Selection(".//ul[@class='notice']/li/a", {"text": ".", "href": "@href"})
MENU_LINKS = Selection(".//nav//a", {"text": ".", "href": "@href"})

BOOK_CARD_LINES = 5
BOOK_LABEL_LENGTH = 3
MAX_INTRO_LENGTH = 256

PLAYER_START = "__playinfo__="
PLAYER_END = "</script><script>"
# Partial schema of the player settings JSON, covering only the fields that are read.
PLAYER_SCHEMA = """data struct<accept_description: array<string>, accept_quality: array<string>,
    dash: struct<video: array<struct<baseUrl: string>>, audio: array<struct<baseUrl: string>>>>"""


def _pages(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read a landing folder's pages as ``text``, with ``stem`` holding the file name before its first dot."""
    files = read_landing_files(spark, data_dir, folder)
    stem = F.substring_index("file_name", ".", 1).alias("stem")
    return with_text(ensure_min_partitions(files.select("file_id", stem, "file_bytes")))


def _explode_with_position(
    pages: DataFrame, array_column: Column | str, position_column: str
) -> DataFrame:
    """Explode each page's array into one row per ``item``, with a 1-based position."""
    exploded = pages.select(
        "file_id", "stem", F.posexplode(array_column).alias(position_column, "item")
    )
    return exploded.withColumn(position_column, F.col(position_column) + 1)


@job
def exchange_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each data row of the published exchange-rate tables as an array of cell texts."""
    pages = extract_selections(_pages(spark, data_dir, "rates"), "text", rows=RATE_ROWS)
    return _explode_with_position(pages, "rows", "row_no").select(
        "file_id", "row_no", "item.cells"
    )


@job
def page_selection_rows(
    spark: SparkSession,
    data_dir: str,
    path: str = MENU_LINKS.path,
    fields: Mapping[str, str] = MENU_LINKS.fields,
) -> DataFrame:
    """Return one row per element matching ``path`` in each crawled page. Selects navigation links by default."""
    udtf_name = f"selection_{uuid.uuid4().hex}"
    register_selection_udtf(spark, udtf_name, Selection(path, fields))
    pages = ensure_min_partitions(
        read_table(spark, data_dir, "pages").select("page_id", "html")
    )
    return spark.sql(
        f"SELECT page_id, found.* FROM {{pages}}, LATERAL {udtf_name}(html) AS found",
        pages=pages,
    )


@job
def news_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract news headlines in document order, each tagged with the layout it matched."""
    pages = extract_selections(
        _pages(spark, data_dir, "news"), "text", **HEADLINE_LAYOUTS
    )
    tagged_headlines = [
        F.expr(
            f"transform({layout}, it -> (it.position, '{layout}' AS layout, it.text[0] AS headline))"
        )
        for layout in HEADLINE_LAYOUTS
    ]
    headlines = F.filter(
        F.sort_array(F.concat(*tagged_headlines)), lambda item: item["headline"] != ""
    )
    return _explode_with_position(pages, headlines, "item_no").select(
        "file_id", "item_no", "item.layout", "item.headline"
    )


@job
def book_catalog_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the book table from detail pages: name, author, genre, last update and a truncated introduction."""
    pages = extract_selections(
        _pages(spark, data_dir, "books"), "text", cards=BOOK_CARDS, intros=BOOK_INTROS
    )
    card = F.get("cards", 0)

    def strip_label(line: Column) -> Column:
        return F.substr(line, F.lit(BOOK_LABEL_LENGTH + 1))

    books = pages.filter(F.size(card["lines"]) >= BOOK_CARD_LINES).select(
        "file_id",
        F.col("stem").alias("book_no"),
        card["lines"][0].alias("book_name"),
        strip_label(card["lines"][1]).alias("author"),
        F.get(card["genres"], 0).alias("genre"),
        strip_label(card["lines"][4]).alias("updated"),
        truncate_text(
            null_to_empty(F.get(F.get("intros", 0)["texts"], 0)), MAX_INTRO_LENGTH
        ).alias("info"),
    )
    table_path = f"{target or new_scratch_path(spark, 'catalog')}/books"
    books.write.parquet(table_path, "overwrite")
    return spark.read.schema(books.schema).parquet(table_path)


@job
def book_refetch_addresses(
    spark: SparkSession, data_dir: str, site: str = "https://books.example/html"
) -> DataFrame:
    """Return the URLs of book pages to retry because the fetch failed or returned no complete book record.

    The site stores each book in a directory named after the book number without its last three digits.
    """
    fetched = extract_selections(
        _pages(spark, data_dir, "books"), "text", cards=BOOK_CARDS
    )
    complete = fetched.filter(
        F.size(F.get("cards", 0)["lines"]) >= BOOK_CARD_LINES
    ).select("stem")
    attempted = read_landing_files(spark, data_dir, "books", with_failed=True)
    missing = attempted.select(
        F.substring_index("file_name", ".", 1).alias("book_no")
    ).subtract(complete)
    folder = F.left("book_no", F.length("book_no") - 3)
    url = F.concat_ws(
        "/",
        F.lit(site.rstrip("/")),
        F.url_encode(folder),
        F.url_encode("book_no"),
        F.lit(""),
    )
    return missing.withColumn("url", url).withColumn(
        "path", F.try_parse_url("url", F.lit("PATH"))
    )


@job
def fund_notice_links(
    spark: SparkSession, data_dir: str, stop_phrase: str = "Prospectus"
) -> DataFrame:
    """Extract the links on each fund's search page whose text contains the fund code but not ``stop_phrase``."""
    pages = extract_selections(
        _pages(spark, data_dir, "notices"), "text", links=NOTICE_LINKS
    )
    links = _explode_with_position(pages, "links", "link_no").selectExpr(
        "file_id",
        "link_no",
        "stem AS code",
        "get(item.href, 0) AS href",
        "item.text[0] AS link_text",
    )
    return links.filter(
        F.col("link_text").contains(F.col("code"))
        & ~F.col("link_text").contains(stop_phrase)
    )


@job
def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title of each crawled page, or null if it has none."""
    return extract_title(
        read_table(spark, data_dir, "pages").select("page_id", "html"), "html"
    )


@job
def video_stream_info(
    spark: SparkSession, data_dir: str, n_qualities: int = 4
) -> DataFrame:
    """Extract video and audio URLs for the top quality levels from the player settings embedded in each page."""
    pages = with_text(read_landing_files(spark, data_dir, "videos"))
    settings_json = F.regexp_extract(
        "text", rf"(?s)\A(?>.*?{PLAYER_START})(.*?){PLAYER_END}", 1
    )
    player_settings = with_computed(
        pages, settings=parse_json(settings_json, PLAYER_SCHEMA)
    ).selectExpr(
        "file_id",
        "settings.data.accept_description AS names",
        "settings.data.accept_quality AS codes",
        "settings.data.dash.video AS videos",
        "get(settings.data.dash.audio, 0).baseUrl AS audio_url",
    )
    quality_levels = player_settings.select(
        "*",
        F.posexplode(F.slice("names", 1, n_qualities)).alias(
            "level_no", "quality_name"
        ),
    )
    return quality_levels.filter(
        "level_no < size(codes) AND level_no < size(videos)"
    ).selectExpr(
        "file_id",
        "level_no",
        "quality_name",
        "try_cast(codes[level_no] AS int) AS quality_code",
        "videos[level_no].baseUrl AS video_url",
        "audio_url",
    )
