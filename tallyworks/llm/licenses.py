"""License detection using only built-in Spark functions.

A license is a small part of a document, so whole-document similarity would miss it. Documents and
templates are therefore split into short overlapping windows of word shingles. MinHash LSH on the
windows retrieves candidate templates, which are then verified by exact shingle containment.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.banding import min_bands_required
from tallyworks.llm.hash_filter import HashFilter
from tallyworks.llm.license_templates import TEMPLATES
from tallyworks.workspace import stage

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 3
MAX_BAND_ROWS = 2

# Broadcast the templates if their index has at most this many entries; otherwise use a shuffle join.
MAX_BROADCAST_ENTRIES = 2_000_000

_FACTORS = [f"factor_{row}" for row in range(MAX_BAND_ROWS)]
_SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\xBF\\u2000-\\u206F]+"
_MARKED_SPAN_PATTERN = r"(?s)\[\[(.*?)\]\]"


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | Sequence[tuple[str, str]] = TEMPLATES,
    *,
    min_containment: float = 0.8,
    miss_probability: float = 1e-4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and license: the id, ``license``, ``containment`` and ``first_word`` (0-based).

    ``templates`` is a sequence of pairs or a DataFrame with ``license`` and ``text`` columns. A template
    matches if the text contains at least ``min_containment`` of its three-word shingles and every phrase
    marked ``[[required]]``, ignoring case and punctuation. Unknown versions or variants of a license
    therefore do not match. Each template gets enough bands that a verbatim or edited copy is missed with
    probability at most ``miss_probability``, regardless of the surrounding text. A match is dropped if a
    better one covers all of its shingles, so version 3 of a license is not also reported as version 2.

    Null texts, empty texts and empty input produce no rows. Texts are never truncated. Rows with the
    same id and text are deduplicated, and a null id is treated like any other. Tied matches are all kept.
    Other columns are ignored.
    """
    templates_df = _build_template_table(docs.sparkSession, templates)
    size_counts = dict(templates_df.groupBy("size").count().collect())
    if min(size_counts, default=0) < 1:
        raise ValueError(
            f"there must be a template, and each needs {SHINGLE_WORDS} words or more"
        )
    band_params = {
        size: choose_band_params(size, min_containment, miss_probability)
        for size in size_counts
    }
    params_by_size = F.map_from_arrays(
        F.lit(list(band_params)),
        F.lit([list(params) for params in band_params.values()]),
    )
    templates_df = templates_df.withColumn("setting", params_by_size[F.col("size")])
    bands = _build_bands(list(band_params.values()))
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")
    )
    texts = texts.withColumn("key", F.xxhash64("id", "text"))

    index = _compute_window_band_keys(templates_df, 1, bands).filter(
        "band_rows = setting[0] AND band < setting[1]"
    )
    index = index.select("band_key", "template").distinct()
    probes = _compute_window_band_keys(texts, WINDOW_STRIDE, bands).select(
        "band_key", "key"
    )
    required = F.transform(
        F.regexp_extract_all("text", F.lit(_MARKED_SPAN_PATTERN)), _normalize_text
    ).alias("required")
    template_features = templates_df.select(
        "template", "license", required, _words("text").alias("words")
    )
    template_features = template_features.withColumn(
        "wanted", F.array_distinct(_shingles("words"))
    ).drop("words")
    if (
        sum(count * size * band_params[size][1] for size, count in size_counts.items())
        <= MAX_BROADCAST_ENTRIES
    ):
        index = F.broadcast(index)
        template_features = F.broadcast(template_features)
    else:
        probes = HashFilter(index, F.xxhash64("band_key")).passed(
            probes, F.xxhash64("band_key")
        )
    candidates = stage(
        probes.join(index, "band_key").select("key", "template").distinct()
    )

    templates_by_doc = candidates.groupBy("key").agg(
        F.collect_list("template").alias("templates")
    )
    candidate_docs = (
        HashFilter(candidates, F.col("key"))
        .passed(texts, F.col("key"))
        .join(templates_by_doc, "key")
    )
    return _select_best_matches(
        _verify_candidates(candidate_docs, template_features, min_containment)
    ).withColumnRenamed("id", id_col)


def guaranteed_similarity(n_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between windows of a matching copy and its template.

    Each edit removes at least two shingles, which bounds the number of intact runs and hence the
    length of the longest. The text's windows overlap that run regardless of their alignment.
    """
    min_intact = math.ceil(min_containment * n_shingles - 1e-9)
    longest_run = math.ceil(
        min_intact / ((n_shingles - min_intact) // (SHINGLE_WORDS - 1) + 1)
    )
    overlap = min(
        longest_run,
        WINDOW_SHINGLES - 1,
        math.ceil((longest_run + WINDOW_SHINGLES - WINDOW_STRIDE) / 2),
    )
    return overlap / (WINDOW_SHINGLES + min(n_shingles, WINDOW_SHINGLES) - overlap)


def choose_band_params(
    n_shingles: int, min_containment: float, miss_probability: float
) -> tuple[int, int]:
    """Return the rows per band and number of bands needed to meet ``miss_probability`` for this template size.

    A template shorter than a window is never very similar to one, so it uses single-row bands.
    """
    similarity = guaranteed_similarity(n_shingles, min_containment)
    n_rows = MAX_BAND_ROWS if similarity > 0.5 else 1
    return n_rows, min_bands_required(similarity, n_rows, miss_probability)


def _build_template_table(
    spark: SparkSession, templates: DataFrame | Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the templates as a DataFrame with a ``template`` id and a ``size`` in shingles."""
    if not isinstance(templates, DataFrame):
        rows = F.array(
            *(_struct_literal(license=name, text=text) for name, text in templates)
        )
        templates = spark.range(0, 1, 1, 1).select(
            F.inline(rows.cast("array<struct<license: string, text: string>>"))
        )
    size = F.coalesce(F.size(_words("text")) - SHINGLE_WORDS + 1, F.lit(0))
    return templates.select(
        "license",
        "text",
        F.xxhash64("license", "text").alias("template"),
        size.alias("size"),
    )


def _build_bands(band_params: list[tuple[int, int]]) -> Column:
    """Build all required bands with an odd multiplier per row; shorter bands repeat their last multiplier."""
    rng, bands = random.Random(0), []
    for n_rows, band in sorted(
        {(n_rows, band) for n_rows, n_bands in band_params for band in range(n_bands)}
    ):
        multipliers = [rng.getrandbits(31) | 1 for _ in range(n_rows)]
        factors = {
            name: multipliers[min(row, n_rows - 1)] for row, name in enumerate(_FACTORS)
        }
        bands.append(_struct_literal(band_rows=n_rows, band=band, **factors))
    return F.array(*bands)


def _struct_literal(**fields: int | str) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _compute_window_band_keys(
    texts: DataFrame, stride: int, bands: Column
) -> DataFrame:
    """Return one row per window and band, with its ``band_key``.

    These rows exist only inside the codegen loop that probes the index; they are never stored or shuffled.
    """
    tokenized = texts.withColumn("words", _words("text")).withColumn(
        "last", F.size("words") - SHINGLE_WORDS
    )
    max_start = F.greatest(F.col("last") - WINDOW_SHINGLES + stride, F.lit(0))
    windows = tokenized.withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_start, F.lit(stride)))
    )

    def hash_shingle(position: int) -> Column:
        # A window that extends past the end repeats the last shingle, so its shingle set is unchanged.
        first_word = F.least(F.col("start") + position, F.col("last"))
        hashed = F.xxhash64(
            *(F.get("words", first_word + offset) for offset in range(SHINGLE_WORDS))
        )
        return F.shiftrightunsigned(hashed, 33)

    shingles = {
        f"shingle_{position}": hash_shingle(position)
        for position in range(WINDOW_SHINGLES)
    }
    # Multiplying by an odd number permutes the 31-bit hashes.
    minhashes = [
        F.least(
            *((F.col(name) * F.col(factor)).bitwiseAND(2**31 - 1) for name in shingles)
        )
        for factor in _FACTORS
    ]
    return (
        windows.withColumns(shingles)
        .select("*", F.inline(bands))
        .withColumn("band_key", F.xxhash64(*minhashes))
    )


def _verify_candidates(
    candidate_docs: DataFrame, template_features: DataFrame, min_containment: float
) -> DataFrame:
    """Collect each document's candidate matches that meet ``min_containment`` and have all required phrases."""
    shingled = candidate_docs.withColumn("words", _words("text")).withColumn(
        "shingles", _shingles("words")
    )
    scored = (
        shingled.withColumn("spaced", _normalize_text(F.col("text")))
        .withColumn("template", F.explode("templates"))
        .join(template_features, "template")
        .withColumn("shared", F.array_intersect("shingles", "wanted"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
    )
    match = F.struct(
        F.struct("containment", F.size("shared").alias("n_shared")).alias("rank"),
        (F.array_position("shingles", F.get("shared", 0)) - 1).alias("first_word"),
        "license",
        "shared",
    )
    has_required = F.forall("required", lambda phrase: F.col("spaced").contains(phrase))
    valid_matches = F.collect_set(
        F.when((F.col("containment") >= min_containment) & has_required, match)
    )
    return scored.groupBy("key", "id").agg(valid_matches.alias("matches"))


def _select_best_matches(doc_matches: DataFrame) -> DataFrame:
    def supersedes(other: Column, match: Column) -> Column:
        is_subset = F.size(F.array_except(match.shared, other.shared)) == 0
        return F.when(other.license == match.license, other > match).otherwise(
            (other.rank > match.rank) & is_subset
        )

    best_matches = F.filter(
        "matches",
        lambda match: ~F.exists("matches", lambda other: supersedes(other, match)),
    )
    return doc_matches.select("id", F.inline(best_matches)).select(
        "id", "license", "rank.containment", "first_word"
    )


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(text), _SEPARATORS), "")


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and surround each word with spaces. Versions like 2.1 stay one word, and 2.0 becomes 2."""
    normalized = F.regexp_replace(
        F.regexp_replace(F.lower(text), r"(?<=\d)\.0\b", ""), r"(?<=\d)\.(?=\d)", "x"
    )
    return F.regexp_replace(
        F.concat(F.lit(" "), normalized, F.lit(" ")), _SEPARATORS, " "
    )


def _shingles(words_col: str) -> Column:
    starts = F.slice(
        words_col, 1, F.greatest(F.size(words_col) - SHINGLE_WORDS + 1, F.lit(0))
    )
    return F.transform(
        starts,
        lambda _, i: F.concat_ws(
            " ", *(F.get(words_col, i + n) for n in range(SHINGLE_WORDS))
        ),
    )
