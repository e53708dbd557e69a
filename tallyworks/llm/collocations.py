"""Frequent phrase mining over a corpus, using level-wise occurrence relations.

Implements SETM (Houtsma and Swami, "Set-Oriented Mining for Association Rules in Relational Databases",
1995), restricted to adjacent words. Each phrase length takes four steps:

1. Materialize the occurrence relation, sorted by segment and position.
2. Group by phrase and count occurrences across the corpus.
3. Semi-join to keep only the occurrences of frequent phrases.
4. Merge-join the result with itself on segment and next position to generate the next length.

Frequent words are assigned ids and longer phrases are encoded as id sequences, so only single words are
shuffled as text. Only frequent phrases are decoded. The relations are defined in `occurrences`.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import (
    lengths_to_offsets,
    iter_shards,
    to_list_array,
    sanitize_text,
)
from tallyworks.llm.occurrences import (
    SHARD_SCHEMA,
    FrequentGroups,
    Occurrences,
    distinct_pairs,
    stage_relation,
)
from tallyworks.llm.words import TokenizedTexts, is_one_of, utf8_bytes
from tallyworks.operators.lookup import LookupTable, lookup_join
from tallyworks.operators.ordered import running_count, scan
from tallyworks.workspace import release_staged, stage

SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
UNKNOWN_LANGUAGE = "und"

SHARD_BYTES = 8 << 20

_MIN_SCORE_SPLIT_SQL = """inline(array(array_min(transform(sequence(1, n_words - 1), cut -> named_struct(
    'score', (2000000BD * a) div (CAST(counts[cut] AS decimal(20)) + counts[cut - n_words]),
    'cut', cut, 'l', counts[cut], 'r', counts[cut - n_words])))))"""


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    *,
    text_col: str = "text",
    lang_col: str | None = "lang",
) -> DataFrame:
    """Return a staged table of the phrases that occur at least ``min_count`` times in a language.

    Texts are ASCII-lowercased, split into segments on `SEGMENT_DELIMITERS`, then into words on
    `WORD_DELIMITERS`. A phrase is 1 to ``max_words`` adjacent words in a segment; overlapping occurrences
    are all counted. The output columns are ``lang``, ``phrase``, ``count``, ``n_words`` (phrase length)
    and ``n`` (total word count for the language).

    Null texts are treated as empty. The language defaults to `UNKNOWN_LANGUAGE` if it is null or there is
    no ``lang_col``. Texts larger than a shard are processed whole. Duplicate rows are all counted, extra
    columns are ignored, and empty input produces no phrases.
    """
    language = (
        F.make_valid_utf8(F.col(lang_col).cast("string")) if lang_col else F.lit(None)
    )
    language = F.hex(F.coalesce(language, F.lit(UNKNOWN_LANGUAGE)))
    relation = _build_word_relation(
        docs.select(language.alias("lang"), sanitize_text(text_col).alias("text"))
    )
    word_totals = LookupTable(
        relation.select(F.inline("languages"))
        .groupBy("lang")
        .agg(F.sum("n").alias("n")),
        ["lang"],
    )
    levels = [FrequentGroups(relation, min_count)]
    while len(levels) < max_words:
        prev_relation = relation
        relation = levels[-1].next_relation()
        release_staged(prev_relation)
        levels.append(FrequentGroups(relation, min_count, levels[0].id_bytes))

    derived_cols = {"lang": F.unhex("lang").cast("string"), "n_words": F.size(_words())}
    result = stage(word_totals.join(_decode_phrases(*levels)).withColumns(derived_cols))
    release_staged(relation, *(level.table for level in levels))
    return result


def rank_collocations(
    phrases: DataFrame, top: int = 2000, covered_percent: int = 80
) -> DataFrame:
    """Return the ``top`` multi-word phrases per language from `find_frequent_phrases`, by association strength.

    Each split of a phrase with count ``a`` gives two parts with counts ``l`` and ``r``. ``score`` is the
    minimum Dice coefficient 2a / (l + r) over all splits, in millionths rounded down; ties use the first
    split. A phrase is excluded if a longer phrase containing it accounts for at least ``covered_percent``
    of its occurrences. ``rank`` orders by score descending, count descending, then phrase bytes.
    """
    keys = ["lang", "phrase"]
    candidates = phrases.filter("n_words > 1").withColumnRenamed("count", "a")
    superphrase_counts = candidates.select(
        "lang", F.explode(_subphrases()).alias("phrase"), "a"
    )
    superphrase_counts = superphrase_counts.groupBy(*keys).agg(
        F.max("a").alias("longer")
    )
    is_covered = F.expr(f"100BD * longer >= {int(covered_percent)}BD * a")
    uncovered = stage(
        candidates.join(superphrase_counts, keys, "left")
        .filter(~F.coalesce(is_covered, F.lit(False)))
        .drop("longer")
    )

    # A positive `side` selects a prefix of that many words; a negative one selects a suffix.
    sides = uncovered.withColumn(
        "side", F.expr("explode(array_remove(sequence(1 - n_words, n_words - 1), 0))")
    )
    parts = sides.withColumn("part", F.expr("substring_index(phrase, ' ', side)"))
    parts = lookup_join(
        parts, phrases.selectExpr("lang", "phrase AS part", "count"), ["lang", "part"]
    )
    counts_by_side = F.map_from_entries(
        F.collect_list(F.struct("side", "count"))
    ).alias("counts")
    scored = (
        parts.groupBy(*keys, "a", "n", "n_words")
        .agg(counts_by_side)
        .selectExpr(*keys, "a", "n", _MIN_SCORE_SPLIT_SQL)
    )

    ranked = scan(
        scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], rank=running_count()
    )
    result = stage(
        ranked.filter(F.col("rank") <= top).select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score"
        )
    )
    release_staged(uncovered)
    return result


def _words() -> Column:
    return F.split("phrase", " ")


def _subphrases() -> Column:
    """Return an array of a phrase's proper subphrases with at least two words."""
    n_words = F.col("n_words")

    def build_ngrams(length: Column) -> Column:
        starts = F.sequence(F.lit(1), n_words - length + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(_words(), start, length), " ")
        )

    return F.flatten(
        F.transform(
            F.array_remove(F.sequence(F.lit(2), n_words), n_words), build_ngrams
        )
    )


def _build_word_relation(texts: DataFrame) -> DataFrame:
    """Build the unigram occurrence relation, with each shard's per-language word counts in ``languages``."""
    shard_bytes = SHARD_BYTES

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_batches in enumerate(
            iter_shards(batches, "text", shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            gaps, languages, words = zip(*map(_tokenize_with_gaps, shard_batches))
            languages, words = (
                pa.chunked_array(column).combine_chunks()
                for column in (languages, words)
            )
            if len(words):
                slots = np.cumsum(np.concatenate(gaps), dtype=np.int64)
                row = _build_word_occurrences(
                    slots, languages, words.dictionary_encode()
                ).to_row(shard_id)
                n_words = np.bincount(
                    languages.indices.to_numpy(), minlength=len(languages.dictionary)
                )
                word_totals = pa.StructArray.from_arrays(
                    [languages.dictionary, n_words], ["lang", "n"]
                )
                yield row.append_column(
                    "languages",
                    to_list_array(word_totals, lengths_to_offsets([len(word_totals)])),
                )
            pa.default_memory_pool().release_unused()

    return stage_relation(
        texts.mapInArrow(
            build_shards,
            f"{SHARD_SCHEMA}, languages array<struct<lang: string, n: long>>",
        )
    )


def _build_word_occurrences(
    slots: np.ndarray, languages: pa.DictionaryArray, words: pa.DictionaryArray
) -> Occurrences:
    """Build occurrences keyed by the hex-encoded language and the word, separated by a space."""
    key_indices, pairs = distinct_pairs(
        languages.indices.to_numpy(), words.indices.to_numpy()
    )
    keys = pc.binary_join_element_wise(
        languages.dictionary.take(pairs[:, 0]), words.dictionary.take(pairs[:, 1]), " "
    )
    return Occurrences(slots, key_indices, keys.cast(pa.binary()))


def _tokenize_with_gaps(
    texts: pa.RecordBatch,
) -> tuple[np.ndarray, pa.DictionaryArray, pa.Array]:
    """Return each word's slot distance from the previous word, its language and its text."""
    data, offsets = utf8_bytes(pc.ascii_lower(texts["text"]))
    segments = TokenizedTexts.cut(data, offsets, is_one_of(data, SEGMENT_DELIMITERS))
    words = TokenizedTexts.split(segments.tokens, SEGMENT_DELIMITERS + WORD_DELIMITERS)
    segment_indices = words.owners()
    gaps = (np.diff(segment_indices, prepend=-1) > 0).astype(np.uint8) + 1
    return (
        gaps,
        texts["lang"].dictionary_encode().take(segments.owners()[segment_indices]),
        words.tokens,
    )


def _decode_phrases(
    unigrams: FrequentGroups, *ngram_levels: FrequentGroups
) -> DataFrame:
    """Decode the frequent groups of every level into ``lang``, ``phrase`` and ``count``."""
    key_parts = F.split(F.col("key").cast("string"), " ", 2)
    id_bytes = unigrams.id_bytes
    vocab = unigrams.counts().select(
        "id", key_parts[0].alias("lang"), key_parts[1].alias("phrase"), "count"
    )
    if not ngram_levels:
        return vocab.drop("id")
    ngram_counts = reduce(
        DataFrame.union, (level.counts().drop("id") for level in ngram_levels)
    )
    word_ids = ngram_counts.withColumn(
        "start", F.expr(f"explode(sequence(1, length(key), {id_bytes}))")
    )
    word_ids = word_ids.withColumn(
        "id", F.expr(f"bigint(conv(hex(substring(key, start, {id_bytes})), 16, 10))")
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("start", "phrase")))["phrase"]
    grouped_words = lookup_join(word_ids, vocab.drop("count"), ["id"]).groupBy(
        "key", "lang", "count"
    )
    return vocab.drop("id").unionByName(
        grouped_words.agg(F.array_join(ordered_words, " ").alias("phrase")).drop("key")
    )
