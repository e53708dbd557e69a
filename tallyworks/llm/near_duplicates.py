"""Near-duplicate document clustering using ProbMinHash, LSH banding and exact verification.

1. Deduplicate exact copies, keeping the smallest id.
2. Bucket texts by each signature band. Buckets with the same smallest member (the pivot) form a
   cell, so a text is shuffled once per cell rather than once per band or pair.
3. Verify each cell in tiles of bounded size. A tile compares only texts that share a bucket and
   are not yet connected, and emits at most one link per text.
4. Split oversized cells into chunks, and first verify one tile per chunk, each including the pivot.
   This connects a large group of near duplicates at linear cost.
5. Prune texts with too many unshared shingles to reach the threshold. Also at linear cost, this
   empties cells that are oversized only because of a common passage.
6. Compare only texts still outside the cell's largest class against the other chunks, so no bucket is
   capped and every collision that could merge two classes is verified. These chunks are larger and
   compressed for the shuffle, so shared content such as a page template is sent only once.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.arrow import from_matrix
from tallyworks.llm.banding import min_bands_required
from tallyworks.llm.batches import map_text_batches, sanitize_text
from tallyworks.llm.components import find_connected_components
from tallyworks.llm.hash_filter import HashFilter, exclude_ids
from tallyworks.llm.loners import drop_low_overlap_texts
from tallyworks.llm.probminhash import ExactSimilarity, Shingles, band_keys
from tallyworks.parallel import repartition_by_keys
from tallyworks.workspace import release_staged, stage

_ROUNDING_TOLERANCE = 1e-9
# Above this many candidates per text, prune with a similarity upper bound before the exact comparison.
_FEW_CANDIDATES = 16
_TILE_KEYS = ("pivot", "low_chunk", "high_chunk")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and chunking settings for near-duplicate detection.

    Texts are linked if the probability Jaccard similarity of their ``shingle_words``-word shingles,
    weighted by count, reaches ``threshold``. A pair exactly at the threshold shares no band with
    probability at most ``miss_probability``. Chunks are limited to roughly ``chunk_texts`` texts or
    ``chunk_bytes`` bytes; cross-chunk comparisons use ``packed_texts`` as the text limit.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    rows_per_band: int = 6
    miss_probability: float = 1e-4
    chunk_texts: int = 128
    chunk_bytes: int = 4 << 20
    packed_texts: int = 2_048

    def __post_init__(self):
        if self.n_bands > 64:
            raise ValueError("this needs more than 64 bands; take fewer rows per band")

    @property
    def n_bands(self) -> int:
        """The number of bands required to meet the target recall."""
        return min_bands_required(
            self.threshold, self.rows_per_band, self.miss_probability
        )


def find_near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id and ``class_id``, the smallest id in its connected component.

    Case and the type of whitespace are ignored. A text shorter than a shingle is linked only to
    texts with the same words; null, empty and blank texts form one class. Texts are never truncated.
    Rows that share an id are treated as one document and get the same class. Rows with a null id are
    excluded from matching and get a null class. Other columns are ignored.
    """
    return _assign_classes(docs, config, id_col, text_col)[0]


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per class from `find_near_duplicate_classes`, preserving the columns of ``docs``.

    The row with the smallest id is kept, with ties broken by the text that sorts first. Rows with
    a null id are all kept.
    """
    classes, has_duplicate_ids = _assign_classes(docs, config, id_col, text_col)
    deduped = exclude_ids(
        docs, stage(classes.filter(F.col(id_col) != F.col("class_id"))), id_col
    )
    if not has_duplicate_ids:
        return deduped
    rows = deduped.select(
        F.col(id_col).alias("id"),
        sanitize_text(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    first_per_id = (
        rows.dropna(subset="id").groupBy("id").agg(F.min_by("row", "text").alias("row"))
    )
    return first_per_id.select("row.*").union(deduped.filter(F.col(id_col).isNull()))


def _assign_classes(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> tuple[DataFrame, bool]:
    """Return the class assignments and whether the input has duplicate ids."""
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    sketches = stage(_compute_sketches(texts, config))
    valid_sketches = sketches.dropna(subset="id")
    distinct_sketches = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("id").alias("id"),
            F.min("load").alias("load"),
            F.first("keys").alias("keys"),
        )
    )
    id_mapping = sketches.select("id", "digest").join(
        distinct_sketches.selectExpr("digest", "id AS original"), "digest", "left"
    )
    duplicate_ids = stage(
        valid_sketches.groupBy("id").count().filter("count > 1").select("id")
    )
    has_duplicate_ids = not duplicate_ids.isEmpty()

    roots = _cluster_distinct_texts(
        distinct_sketches, texts.distinct() if has_duplicate_ids else texts, config
    )
    if has_duplicate_ids:
        same_id_links = (
            id_mapping.join(duplicate_ids, "id")
            .filter("id != original")
            .select("id", "original")
            .distinct()
        )
        roots = find_connected_components(roots.union(same_id_links))
    class_id = F.when(F.col("id").isNotNull(), F.coalesce("root", "original"))
    classes = id_mapping.join(roots.toDF("original", "root"), "original", "left")
    return (
        classes.select(F.col("id").alias(id_col), class_id.alias("class_id")),
        has_duplicate_ids,
    )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's ``digest``, band ``keys`` and ``load`` (the fraction of a chunk it occupies)."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, config.shingle_words)
        signatures = shingles.signatures(config.n_bands * config.rows_per_band)
        return from_matrix(band_keys(signatures, config.n_bands))

    return texts.select(
        "id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        _load(config.chunk_texts, config.chunk_bytes).alias("load"),
        map_text_batches(compute_band_keys, "array<long>", "text").alias("keys"),
    )


def _load(chunk_texts: int, chunk_bytes: int) -> Column:
    return F.least(
        F.greatest(F.octet_length("text") / chunk_bytes, F.lit(1 / chunk_texts)),
        F.lit(1.0),
    )


def _cluster_distinct_texts(
    distinct_sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a (``node``, ``root``) row for each distinct text connected to one with a smaller id."""
    members = _assign_cell_members(distinct_sketches)
    oversized_cells = stage(
        members.groupBy("pivot")
        .agg(F.ceil(F.sum("load")).alias("n_chunks"))
        .filter("n_chunks > 1")
    )
    roots = find_connected_components(
        _find_verified_links(_assign_chunks(members, oversized_cells), texts, config)
    )
    if not oversized_cells.isEmpty():
        oversized_cell_members = stage(
            members.join(oversized_cells, "pivot", "left_semi")
        )
        texts = _prefilter_by_id(texts, oversized_cell_members).join(
            oversized_cell_members, "id", "left_semi"
        )
        texts = drop_low_overlap_texts(
            texts, config.shingle_words, config.threshold - 2 * _ROUNDING_TOLERANCE
        )
        loads = texts.groupBy("id").agg(
            F.sum(_load(config.packed_texts, config.chunk_bytes)).alias("load")
        )
        assignments = _plan_cross_chunk_comparisons(
            oversized_cell_members.drop("load").join(loads, "id"), roots
        )
        cross_chunk_links = stage(_find_cross_chunk_links(assignments, texts, config))
        release_staged(oversized_cell_members, texts)
        if not cross_chunk_links.isEmpty():
            roots = find_connected_components(roots.union(cross_chunk_links))
    release_staged(members, oversized_cells)
    return roots


def _assign_cell_members(distinct_sketches: DataFrame) -> DataFrame:
    """Return the members of each cell, with ``bands`` as a bitmask of the bands shared with the pivot."""
    entries = distinct_sketches.select(
        "id", "load", F.posexplode("keys").alias("band", "key")
    )
    buckets = stage(
        entries.groupBy("key")
        .agg(F.min("id").alias("pivot"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    collisions = (
        HashFilter(buckets, F.col("key"))
        .passed(entries, F.col("key"))
        .join(buckets, "key")
    )
    members = stage(
        collisions.groupBy("pivot", "id").agg(
            F.max("load").alias("load"),
            F.expr("bit_or(shiftleft(1L, band))").alias("bands"),
        )
    )
    release_staged(buckets)
    return members


def _assign_chunks(members: DataFrame, oversized_cells: DataFrame) -> DataFrame:
    """Assign each member to one chunk of its cell and replicate the pivot to every chunk."""
    with_chunk_counts = members.join(oversized_cells, "pivot", "left").fillna(
        1, "n_chunks"
    )
    hashed_chunk = F.array(F.pmod(F.xxhash64("id"), "n_chunks"))
    chunks = F.when(
        F.col("id") == F.col("pivot"), _index_sequence(F.col("n_chunks"))
    ).otherwise(hashed_chunk)
    assignments = with_chunk_counts.withColumn("chunk", F.explode(chunks))
    return assignments.withColumns(
        {"other_chunk": F.col("chunk"), "label": F.col("id")}
    )


def _plan_cross_chunk_comparisons(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign each member a ``chunk`` to be compared with the first ``n_partners`` chunks of its cell.

    Members of the cell's largest class are never compared with each other.
    """
    labelled = members.join(roots.toDF("id", "root"), "id", "left")
    labelled = stage(
        labelled.select(
            "pivot", "id", "bands", "load", F.coalesce("root", "id").alias("label")
        )
    )
    class_loads = labelled.groupBy("pivot", "label").agg(F.sum("load").alias("load"))
    multi_class_cells = stage(
        class_loads.groupBy("pivot")
        .agg(
            F.max_by("label", "load").alias("largest"),
            F.ceil(F.sum("load") - F.max("load")).alias("n_outer"),
            F.ceil(F.max("load")).alias("n_inner"),
        )
        .filter("n_outer > 0")
    )
    in_largest_class = F.col("label") == F.col("largest")
    id_hash = F.xxhash64("id")
    chunk = F.when(
        in_largest_class, F.col("n_outer") + F.pmod(id_hash, "n_inner")
    ).otherwise(F.pmod(id_hash, "n_outer"))
    n_partners = F.when(in_largest_class, F.col("n_outer")).otherwise(
        F.col("n_outer") + F.col("n_inner")
    )
    assignments = labelled.join(multi_class_cells, "pivot")
    return assignments.select(
        "pivot",
        chunk.alias("chunk"),
        n_partners.alias("n_partners"),
        "id",
        "label",
        "bands",
    )


def _find_cross_chunk_links(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find links like `_find_verified_links`, but serialize each chunk once before replicating it to many tiles."""
    keys = ["pivot", "chunk", "n_partners"]
    id_type = texts.schema["id"].dataType.simpleString()

    def serialize_chunk(chunk: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        members = chunk.select(["chunk", "label", "bands", "text"]).combine_chunks()
        with pa.ipc.new_stream(
            sink, members.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(members)
        return chunk.select(keys)[:1].append_column(
            "members", pa.array([sink.getvalue().to_pybytes()])
        )

    def find_links(chunks: pa.Table) -> pa.Table:
        tile = pa.concat_tables(
            pa.ipc.open_stream(blob.as_buffer()).read_all()
            for blob in chunks["members"]
        )
        return _link_tile(tile, config, within_chunk=len(chunks) == 1)

    chunks = repartition_by_keys(texts.join(assignments, "id"), *keys).groupBy(*keys)
    serialized = chunks.applyInArrow(
        serialize_chunk, f"pivot {id_type}, chunk long, n_partners long, members binary"
    )
    chunk_pairs = serialized.withColumn(
        "other_chunk", F.explode(_index_sequence(F.col("n_partners")))
    )
    tiles = repartition_by_keys(
        chunk_pairs.select(*_tile_key_columns(), "members"), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(find_links, f"node {id_type}, root {id_type}")


def _tile_key_columns() -> list[Column]:
    columns = (
        F.col("pivot"),
        F.least("chunk", "other_chunk"),
        F.greatest("chunk", "other_chunk"),
    )
    return [column.alias(name) for column, name in zip(columns, _TILE_KEYS)]


def _find_verified_links(
    assignments: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return links between the ``label`` values of similar texts in each (``chunk``, ``other_chunk``) tile."""
    assignments = stage(
        assignments.select(*_tile_key_columns(), "chunk", "id", "label", "bands")
    )
    tiles = _prefilter_by_id(texts, assignments).join(assignments, "id").drop("id")
    id_type = texts.schema["id"].dataType.simpleString()

    def find_links(tile: pa.Table) -> pa.Table:
        return _link_tile(
            tile, config, within_chunk=tile["low_chunk"][0] == tile["high_chunk"][0]
        )

    return (
        repartition_by_keys(tiles, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(find_links, f"node {id_type}, root {id_type}")
    )


def _link_tile(
    tile: pa.Table, config: SimilarityConfig, within_chunk: bool
) -> pa.Table:
    """Merge the labels of similar texts in a tile and link each label to the smallest in its component."""
    tile = tile.sort_by("label")
    similarity = ExactSimilarity(
        Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
    )
    bands = tile["bands"].to_numpy()
    chunks = tile["chunk"].to_numpy()
    labels = tile["label"].combine_chunks().dictionary_encode()
    label_codes = labels.indices.to_numpy()
    roots = np.arange(len(labels.dictionary))

    for i in range(len(tile) - 1):
        remaining = slice(i + 1, None)
        row_roots = roots[label_codes]
        is_candidate = (row_roots[remaining] != row_roots[i]) & (
            bands[remaining] & bands[i] != 0
        )
        candidates = (
            i
            + 1
            + np.flatnonzero(
                is_candidate & (within_chunk | (chunks[remaining] != chunks[i]))
            )
        )
        if len(candidates) > _FEW_CANDIDATES:
            candidates = candidates[
                similarity.at_most(i, candidates)
                >= config.threshold - 2 * _ROUNDING_TOLERANCE
            ]
        if len(candidates):
            matches = candidates[
                similarity.between(i, candidates)
                >= config.threshold - _ROUNDING_TOLERANCE
            ]
            roots_to_merge = row_roots[np.append(matches, i)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    linked = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "node": labels.dictionary.take(linked),
            "root": labels.dictionary.take(roots[linked]),
        }
    )


def _prefilter_by_id(texts: DataFrame, ids_df: DataFrame) -> DataFrame:
    return HashFilter(ids_df, F.xxhash64("id")).passed(texts, F.xxhash64("id"))


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)
