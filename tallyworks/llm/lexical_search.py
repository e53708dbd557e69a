"""Batch top-k document retrieval from a `LexicalIndex`.

Queries are broadcast in size-limited batches, and only the postings for their terms are shuffled. Within a
segment, each block's upper bound for a query is summed from the first run of each term. Blocks are scored in
descending order of upper bound, until the bound falls below the task's k-th best score so far for that query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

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
    sanitize_text,
)
from tallyworks.llm.lexical_index import (
    RUN_DTYPE,
    LexicalIndex,
    compute_impacts,
    split_terms,
)
from tallyworks.llm.packing import from_binary_array, run_bounds
from tallyworks.operators.ordered import running_sum, scan
from tallyworks.parallel import repartition_by_group_index
from tallyworks.workspace import release_staged, stage

# Size of each query batch that is collected and broadcast. A batch can exceed it by at most one query.
QUERY_BATCH_BYTES = 16 << 20

_TERM_BYTES = 24


@dataclass(frozen=True)
class WeightedQueries:
    """A query batch in which query ``i`` has the ``terms`` and ``weights`` in ``bounds[i]:bounds[i + 1]``.

    Each term is an index into ``vocabulary``, and its weight is multiplied by its count in the query.
    """

    ids: pa.Array
    vocabulary: pa.Array
    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class Segment:
    """A segment's postings for a given vocabulary, decoded from its index rows. The directory row must come first."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        directory = rows["directory"][0]
        postings = rows[1:]
        self.ids = directory["ids"].values
        self.n_visits = 0
        self._id_ranks = pc.rank(self.ids, tiebreaker="first").to_numpy()
        self._blocks = lengths_to_offsets(directory["sizes"].values.to_numpy())

        runs, term_offsets = from_binary_array(postings["runs"], RUN_DTYPE)
        terms = pc.index_in(postings["term"], vocabulary).to_numpy()
        self._first_run, self._n_runs = np.zeros((2, len(vocabulary)), np.int64)
        self._first_run[terms], self._n_runs[terms] = term_offsets[:-1], np.diff(
            term_offsets
        )

        self._block = runs["block"].astype(np.int64)
        self._size = runs["size"].astype(np.int64)
        self._impact = compute_impacts(
            runs["tf"], directory["normalisers"].values.to_numpy()[self._block]
        )
        self._leads = np.diff(self._block, prepend=-1) != 0
        self._leads[term_offsets[:-1]] = True
        self._start = lengths_to_offsets(self._size)
        doc_offsets, _ = from_binary_array(postings["places"], np.dtype(np.uint8))
        self._documents = np.repeat(self._blocks[self._block], self._size) + doc_offsets

    def best(
        self, terms: np.ndarray, weights: np.ndarray, top_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the document indices and scores of this segment's top-k candidates for a query.

        ``top_scores`` holds the best scores so far in ascending order, and is updated in place.
        """
        k, n_runs = len(top_scores), self._n_runs[terms]
        runs = concat_ranges(self._first_run[terms], n_runs)
        run_scores = np.repeat(weights, n_runs) * self._impact[runs]
        blocks = self._block[runs]
        is_first = self._leads[runs]
        upper_bounds = np.zeros(len(self._blocks) - 1, np.int64)
        np.add.at(upper_bounds, blocks[is_first], run_scores[is_first])

        scores = np.zeros(len(self.ids), np.int64)
        prev_top_scores = top_scores.copy()
        pending, batch_size = np.argsort(-upper_bounds), 1
        # A block that can only tie must still be scored, since it may contain a smaller id.
        while len(pending := pending[upper_bounds[pending] >= max(top_scores[0], 1)]):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            run_mask = block_mask[blocks]
            sizes = self._size[runs[run_mask]]
            np.add.at(
                scores,
                self._documents[concat_ranges(self._start[runs[run_mask]], sizes)],
                np.repeat(run_scores[run_mask], sizes),
            )
            top_scores[:] = np.sort(
                np.append(prev_top_scores, scores[scores > prev_top_scores[0]])
            )[-k:]
            self.n_visits += np.count_nonzero(block_mask)
            pending = pending[batch_size:]
            batch_size = 4 * batch_size

        candidates = np.flatnonzero(scores >= max(top_scores[0], 1))
        candidates = candidates[
            np.lexsort((self._id_ranks[candidates], -scores[candidates]))[:k]
        ]
        return candidates, scores[candidates]


def search(
    index: LexicalIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    id_col: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each query's top ``k`` documents with a positive score: ``query_id``, ``rank``, ``doc_id``, ``score``.

    The score is the sum, over all query terms including repeats, of `term_weight` times the term's impact
    in the document. Ties are broken by ascending document id, nulls last. Null, empty and unmatched queries
    return no rows, and long queries are never truncated. Queries are deduplicated on id and text, and
    different texts with the same id, including a null id, are merged into one query. Other columns
    are ignored.
    """
    if k < 1:
        raise ValueError("a search returns at least one document per query")
    texts = queries.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    ).distinct()
    terms = texts.select(
        "id",
        F.explode(map_text_batches(_tokenize_queries, "array<string>", "text")).alias(
            "term"
        ),
    )
    n_bytes = F.sum(F.octet_length("term") + _TERM_BYTES) + 8 * k
    query_terms = terms.groupBy("id", "term").count().groupBy("id")
    query_terms = stage(
        query_terms.agg(
            F.collect_list(F.struct("term", "count")).alias("terms"),
            n_bytes.alias("n_bytes"),
        )
    )
    results = [
        _search_batch(index, batch, k) for batch in _split_query_batches(query_terms)
    ]
    release_staged(query_terms)
    return reduce(DataFrame.union, results)


def term_weight(doc_freq: int, n_documents: int) -> int:
    """Return the inverse document frequency in thousandths, rounded down. The result is never negative."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))


def _tokenize_queries(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    return to_list_array(terms.tokens, terms.bounds)


def _split_query_batches(query_terms: DataFrame) -> list[DataFrame]:
    n_batches = math.ceil(
        (query_terms.agg(F.sum("n_bytes")).first()[0] or 1) / QUERY_BATCH_BYTES
    )
    if n_batches == 1:
        return [query_terms]
    with_offsets = scan(query_terms, [], ["id"], end=running_sum("n_bytes"))
    return [
        with_offsets.filter(f"(end - n_bytes) div {QUERY_BATCH_BYTES} = {batch_id}")
        for batch_id in range(n_batches)
    ]


def _search_batch(index: LexicalIndex, query_terms: DataFrame, k: int) -> DataFrame:
    terms = query_terms.select(F.explode("terms.term").alias("term"))
    postings = index.table.join(F.broadcast(terms), "term", "left_semi")
    doc_freqs = postings.groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    queries_bc = query_terms.sparkSession.sparkContext.broadcast(
        _build_weighted_queries(query_terms.toArrow(), doc_freqs, index.n_documents)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = queries_bc.value
        top_scores = np.zeros((len(queries.ids), k), np.int64)
        for rows in _iter_segments(batches):
            if len(rows) > 1:
                yield _find_top_k_candidates(
                    Segment(rows, queries.vocabulary), queries, top_scores
                )

    query_id_type = query_terms.schema["id"].dataType
    doc_id_type = index.table.schema["directory"].dataType["ids"].dataType.elementType
    schema = f"query_id {query_id_type.simpleString()}, doc_id {doc_id_type.simpleString()}, score long"
    segment_rows = repartition_by_group_index(
        postings.unionByName(index.table.filter("term IS NULL")), "segment"
    )
    candidates = segment_rows.sortWithinPartitions(
        "segment", F.col("term").isNotNull()
    ).mapInArrow(search_partition, schema)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), F.asc_nulls_last("doc_id")
        )
    )
    result = stage(
        candidates.select("query_id", rank.alias("rank"), "doc_id", "score").filter(
            F.col("rank") <= k
        )
    )
    queries_bc.unpersist()
    return result


def _build_weighted_queries(
    query_terms: pa.Table, doc_freqs: pa.Table, n_documents: int
) -> WeightedQueries:
    """Weight the query terms by IDF, dropping those that have zero weight or occur in no document."""
    vocabulary = doc_freqs["term"].combine_chunks()
    idf = np.array(
        [
            *(
                term_weight(doc_freq, n_documents)
                for doc_freq in doc_freqs["df"].to_pylist()
            ),
            0,
        ],
        np.int64,
    )
    term_lists = query_terms["terms"].combine_chunks()
    terms = (
        pc.index_in(term_lists.flatten().field("term"), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    weights = idf[terms] * term_lists.flatten().field("count").to_numpy()
    nonzero = np.flatnonzero(weights)
    offsets = np.searchsorted(
        nonzero, lengths_to_offsets(term_lists.value_lengths().to_numpy())
    )
    return WeightedQueries(
        query_terms["id"].combine_chunks(),
        vocabulary,
        offsets,
        terms[nonzero],
        weights[nonzero],
    )


def _iter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per segment from batches sorted by segment."""
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_bounds(batch["segment"].to_numpy()))
    )
    return (
        pa.Table.from_batches(list(group))
        for _, group in groupby(slices, lambda rows: rows["segment"][0].as_py())
    )


def _find_top_k_candidates(
    segment: Segment, queries: WeightedQueries, top_scores: np.ndarray
) -> pa.RecordBatch:
    spans = map(slice, queries.bounds[:-1], queries.bounds[1:])
    candidates = [
        segment.best(queries.terms[span], queries.weights[span], top)
        for span, top in zip(spans, top_scores)
    ]
    doc_indices, scores = map(np.concatenate, zip(*candidates))
    query_indices = np.repeat(
        np.arange(len(candidates)), [len(documents) for documents, _ in candidates]
    )
    return pa.record_batch(
        [queries.ids.take(query_indices), segment.ids.take(doc_indices), scores],
        ["query_id", "doc_id", "score"],
    )
