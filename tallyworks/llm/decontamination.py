"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is represented as a set of word shingles with their offsets. It matches
a document if a span of the same length contains enough of that set. A window's shingles are ordered by
ascending corpus frequency; if ``k`` of them may be missing, any match must contain one of the
``k + 1`` rarest (Chaudhuri et al. 2006; Xiao et al. 2008). Only this prefix is joined, so common
phrases generate no candidates. Tasks hold only a Bloom filter of the benchmark. The filter saturates
above roughly 50 million prefix shingles, which hurts performance but does not affect results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    map_text_batches,
    concat_ranges,
    sliced,
    sanitize_text,
)
from tallyworks.llm.hash_filter import may_contain, build_bloom_bitmap, exclude_ids
from tallyworks.llm.words import TokenizedTexts, hash_windows
from tallyworks.workspace import release_staged, stage

SHINGLE_WORDS = 4

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PROBES_SCHEMA = """struct<n_words: long,
    probes: array<struct<shingle: long, position: long, context_start: long, context: array<string>>>>"""


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds that define contamination.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It
    matches when at least a ``min_containment`` fraction of its shingles appear at their expected offsets.
    A value of 1 requires an exact match; lower values tolerate word substitutions.
    """

    window_words: int = 10
    min_containment: float = 1.0

    def __post_init__(self):
        if self.window_words < 1 or not 0 < self.min_containment <= 1:
            raise ValueError(
                "a window needs a word, and the containment must be in (0, 1]"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id and ``n_words``, with sorted, distinct ``hit_words`` and ``item_ids`` arrays.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are ASCII-lowercased runs of ASCII
    alphanumerics and non-ASCII characters. ``hit_words`` holds the zero-based positions of the words
    covered by any window match. Null texts and texts without words produce no words or windows.
    Texts are processed whole regardless of length. Items with a null id contribute to ``hit_words`` but
    not ``item_ids``. Null and duplicate document ids pass through unchanged; other columns are ignored.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    item_windows = stage(_build_item_windows(benchmark, config.window_words))
    windows = stage(item_windows.drop("item_id").dropDuplicates(["window"]))
    widths = [row.width for row in windows.select("width").distinct().collect()] or [
        SHINGLE_WORDS
    ]

    prefixes = stage(
        _select_prefix_shingles(windows, texts, widths, config.min_containment)
    )
    doc_probes = stage(_probed(texts, prefixes, widths, config.window_words))
    occurrences = stage(_find_verified_occurrences(doc_probes, prefixes))
    release_staged(windows, prefixes)

    positions = F.explode(
        F.sequence("start", F.col("start") + F.col("length") - 1)
    ).alias("position")
    hits = (
        occurrences.select("row", positions)
        .groupBy("row")
        .agg(F.collect_set("position").alias("hit_words"))
    )
    matched_items = (
        occurrences.select("row", "window")
        .distinct()
        .join(item_windows.select("window", "item_id"), "window")
    )
    matched_items = matched_items.groupBy("row").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    return (
        doc_probes.join(hits, "row", "left")
        .join(matched_items, "row", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words",
            *(
                F.sort_array(F.coalesce(name, F.array())).alias(name)
                for name in ("hit_words", "item_ids")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving the columns of ``docs``.

    Rows are keyed by a digest of their text, so ids may be null or duplicated.
    """
    keyed_docs = docs.select(
        F.sha2(sanitize_text(text_col), 256).alias("digest"), F.struct("*").alias("row")
    )
    texts = keyed_docs.select("digest", F.col("row")[text_col].alias("text"))
    matches = find_contamination(texts, benchmark, config, id_col="digest")
    contaminated = stage(
        matches.filter(F.size("hit_words") > 0).select("digest").distinct()
    )
    return exclude_ids(keyed_docs, contaminated, "digest").select("row.*")


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and window, with ``words``, ``shingles`` of ``width`` words and the ``window`` text."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        sizes = np.minimum(words.lengths, window_words)
        n_windows = np.where(sizes > 0, words.lengths - sizes + 1, 0)
        starts = concat_ranges(words.bounds[:-1], n_windows)
        sizes = np.repeat(sizes, n_windows)
        widths = np.minimum(sizes, SHINGLE_WORDS)
        word_hashes = words.hashes()
        hashes_by_width = np.stack(
            [hash_windows(word_hashes, width) for width in range(1, SHINGLE_WORDS + 1)]
        )
        n_shingles = sizes - widths + 1
        shingles = hashes_by_width.view(np.int64)[
            np.repeat(widths - 1, n_shingles), concat_ranges(starts, n_shingles)
        ]
        fields = [
            _extract_word_lists(words, starts, sizes),
            widths,
            to_list_array(shingles, lengths_to_offsets(n_shingles)),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["words", "width", "shingles"]),
            lengths_to_offsets(n_windows),
        )

    windows = map_text_batches(
        extract_windows,
        "array<struct<words: array<string>, width: long, shingles: array<long>>>",
        "text",
    )
    return benchmark.select("item_id", F.inline(windows)).withColumn(
        "window", F.array_join("words", " ")
    )


def _select_prefix_shingles(
    windows: DataFrame, texts: DataFrame, widths: list[int], min_containment: float
) -> DataFrame:
    """Select each window's prefix: its rarest shingles in ``texts``, of which any match must contain at least one."""
    min_matches = F.ceil(F.size("shingles") * min_containment - 1e-9)
    window_shingles = windows.select(
        "window",
        "words",
        "width",
        F.size("shingles").alias("n_shingles"),
        min_matches.alias("needed"),
        F.posexplode("shingles").alias("offset", "shingle"),
    )
    bitmap = texts.sparkSession.sparkContext.broadcast(
        build_bloom_bitmap(window_shingles, F.col("shingle"))
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            _, shingles, _ = _filter_shingles(
                _words(batch["text"]), widths, bitmap.value
            )
            yield pa.record_batch(
                list(np.unique(shingles, return_counts=True)), ["shingle", "frequency"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle long, frequency long"
    )
    frequencies = stage(
        partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    ranked = window_shingles.join(frequencies, "shingle", "left").withColumn(
        "rank", F.row_number().over(by_frequency)
    )
    # A match first detected at this rank is missing all rank - 1 preceding shingles.
    return ranked.filter("n_shingles - (rank - 1) >= needed AND frequency > 0").drop(
        "rank", "frequency"
    )


def _probed(
    texts: DataFrame, prefixes: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Return each text's ``n_words`` and its candidate prefix shingles with their context words."""
    bitmap = texts.sparkSession.sparkContext.broadcast(
        build_bloom_bitmap(prefixes, F.col("shingle"))
    )

    def build_probes(texts: pa.Array) -> pa.Array:
        words = _words(texts)
        positions, shingles, shingle_widths = _filter_shingles(
            words, widths, bitmap.value
        )
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        text_starts = words.bounds[text_indices]
        # A shingle shorter than SHINGLE_WORDS spans its whole window, so it needs no context.
        context_sizes = np.where(
            shingle_widths == SHINGLE_WORDS, max(window_words - SHINGLE_WORDS, 0), 0
        )
        starts = np.maximum(positions - context_sizes, text_starts)
        stops = np.minimum(
            positions + shingle_widths + context_sizes, words.bounds[text_indices + 1]
        )
        probes = pa.StructArray.from_arrays(
            [
                shingles,
                positions - text_starts,
                starts - text_starts,
                _extract_word_lists(words, starts, stops - starts),
            ],
            ["shingle", "position", "context_start", "context"],
        )
        probes_per_text = to_list_array(
            probes, np.searchsorted(positions, words.bounds)
        )
        return pa.StructArray.from_arrays(
            [words.lengths, probes_per_text], ["n_words", "probes"]
        )

    doc_probes = texts.select(
        "id", map_text_batches(build_probes, _PROBES_SCHEMA, "text").alias("found")
    )
    return doc_probes.select(
        F.monotonically_increasing_id().alias("row"), "id", "found.*"
    )


def _find_verified_occurrences(doc_probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the document ``row``, ``window``, ``start`` and ``length`` of each verified match."""
    candidates = (
        doc_probes.select("row", "n_words", F.inline("probes"))
        .join(prefixes.withColumn("length", F.size("words")), "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
    )
    is_long_enough = F.col("n_words") >= F.col("length")
    is_in_bounds = F.col("start").between(0, F.col("n_words") - F.col("length"))
    n_contained = F.expr(
        """size(filter(sequence(1, n_shingles),
        at -> slice(words, at, width) = slice(context, greatest(start - context_start, 0) + at, width)))"""
    )
    verified = candidates.filter(
        is_long_enough & is_in_bounds & (n_contained >= F.col("needed"))
    )
    return verified.select("row", "window", "start", "length")


def _filter_shingles(
    words: TokenizedTexts, widths: list[int], bitmap: np.ndarray
) -> np.ndarray:
    """Return the positions, hashes and widths of the shingles that pass the Bloom filter, sorted by position."""
    word_hashes, candidates = words.hashes(), []
    for width in widths:
        positions = words.window_starts(width)
        shingles = hash_windows(word_hashes, width).view(np.int64)[positions]
        hit_indices = may_contain(bitmap, shingles)
        candidates.append(
            [
                positions[hit_indices],
                shingles[hit_indices],
                np.full(len(hit_indices), width),
            ]
        )
    candidates = np.concatenate(candidates, axis=1)
    return candidates.take(np.argsort(candidates[0]), axis=1)


def _words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.split(pc.ascii_lower(texts), _SEPARATORS)


def _extract_word_lists(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    return to_list_array(
        words.tokens.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    )
