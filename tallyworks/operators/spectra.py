"""Distributed convolution of long spans of blocks using a two-dimensional FFT.

Pairwise block convolution is quadratic in the width of the distributions. However, at each frequency
of the blocks' spectra, the sum over pairs is itself a convolution along the block index:

1. Apply an FFT to each block and split its spectrum into frequency bands.
2. Shuffle by band across all blocks of both spans, and convolve along the block axis with a second FFT.
3. Shuffle by output block across all bands, and apply the inverse FFT.

The number of bands matches the number of output blocks, so each task holds only a few blocks' worth of data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.operators.lookup import lookup_join
from tallyworks.parallel import repartition_by_keys

# The convolution of two digit layers is at most 2^42, leaving ten bits of headroom for FFT rounding error.
_PRODUCT_BITS = 42
# The int64 upper bound, minus a margin for the error of a double-precision estimate.
_MAX_COUNT = 2.0**63 - 2.0**16

_PAIR_EXPR = """named_struct('key', key, 'spans', array(a.span, b.span), 'start', a.start + b.start,
    'extent', a.extent + b.extent - 1, 'n_pairs', a.n_values * b.n_values, 'least', a.lightest * b.lightest) AS pair"""
_SIDES_EXPR = "stack(2, 0, a.span, a.start, a.heaviest, 1, b.span, b.start, b.heaviest) AS (side, span, start, heaviest)"


@dataclass(frozen=True)
class FFTLayers:
    """Encodes the weights of two inputs with ``n_pairs`` value pairs as FFT layers along the last array axis.

    ``least`` is the product of the two minimum weights, and is an integer if they are counts. Counts are
    split into digits small enough to keep the rounding error below 0.5. Other weights are transformed
    directly, alongside an indicator layer of ones that identifies which sums are possible.
    """

    n_pairs: int
    least: int | float

    @property
    def has_counts(self) -> bool:
        """Whether the weights are whole numbers, which come out exactly."""
        return isinstance(self.least, int)

    @property
    def digit_bits(self) -> int:
        """The number of bits per digit, given that at most sqrt(n_pairs) pairs contribute to one sum."""
        return (_PRODUCT_BITS - ((self.n_pairs - 1).bit_length() + 1) // 2) // 2

    def spectrum(
        self,
        indices: np.ndarray,
        weights: np.ndarray,
        max_weight: int | float,
        n_points: int,
    ) -> np.ndarray:
        """Return the FFT, shaped (frequency, layer), of weights up to ``max_weight`` at the given indices."""
        if self.has_counts:
            shifts = np.arange(0, max_weight.bit_length(), self.digit_bits)
            layers = weights[:, None] >> shifts & (1 << self.digit_bits) - 1
        else:
            layers = np.column_stack([weights, np.ones(len(weights))])
        return np.fft.rfft(_to_dense_array(indices, layers, n_points), axis=0)

    def multiplied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Multiply two spectra, using long multiplication without carries for digit layers."""
        if not self.has_counts:
            return left * right
        product = np.zeros(
            (*left.shape[:-1], left.shape[-1] + right.shape[-1] - 1), complex
        )
        for digit in range(left.shape[-1]):
            product[..., digit : digit + right.shape[-1]] += (
                left[..., digit, None] * right
            )
        return product

    def weights(self, spectrum: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Invert a product of spectra and return the indices of its support and their weights."""
        layers = np.fft.irfft(spectrum, axis=0)
        if not self.has_counts:
            indices = np.flatnonzero(layers[:, 1] > 0.5)
            return indices, np.maximum(layers[indices, 0], self.least)
        indices = np.flatnonzero((layers > 0.5).any(axis=1))
        digits = np.rint(layers[indices])
        shifts = self.digit_bits * np.arange(layers.shape[1])
        if (digits @ 2.0**shifts).max(initial=0) >= _MAX_COUNT:
            raise OverflowError("the count of a sum may not fit 64 bits")
        return indices, (digits.astype(np.int64) << shifts).sum(axis=1)


def describe_spans(blocks: DataFrame) -> DataFrame:
    """Aggregate blocks by ``key`` and ``span``. Each block has a ``block`` index and ``entries`` of x and w.

    A span covers ``extent`` blocks from ``start``, of which ``n_blocks`` are non-empty. It has ``n_values``
    values, with weights ranging from ``lightest`` to ``heaviest``.
    """
    return blocks.groupBy("key", "span").agg(
        F.min("block").alias("start"),
        (F.max("block") - F.min("block") + 1).alias("extent"),
        F.count("*").alias("n_blocks"),
        F.sum(F.size("entries")).alias("n_values"),
        F.min(F.array_min("entries.w")).alias("lightest"),
        F.max(F.array_max("entries.w")).alias("heaviest"),
    )


def convolve_spans(
    blocks: Sequence[DataFrame], spans: Sequence[DataFrame], block_bits: int
) -> DataFrame:
    """Convolve the left and right ``spans`` from `describe_spans`, returning ``key``, ``x`` and ``w``.

    Each span pair emits a given sum at most twice, because its output blocks overlap by half.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _transform_block_to_bands(batch[row : row + 1], block_bits)
                for row in range(batch.num_rows)
            )

    def inverse_transform(chunks: pa.Table) -> pa.Table:
        return _inverse_transform_block(chunks, block_bits)

    left_spans, right_spans = (
        side.select("key", F.struct("*").alias(name)) for side, name in zip(spans, "ab")
    )
    span_pairs = left_spans.join(right_spans, "key").selectExpr(
        "key", _PAIR_EXPR, _SIDES_EXPR
    )
    left, right = (
        side.withColumn("side", F.lit(index)) for index, side in enumerate(blocks)
    )
    joined = lookup_join(left.union(right), span_pairs, ["key", "side", "span"])
    joined = joined.selectExpr(
        "pair", "side", "block - start AS place", "heaviest", "entries"
    )

    bands = joined.mapInArrow(
        transform, _build_chunk_schema(joined.select("pair", "side", "place"), "band")
    )
    by_band = repartition_by_keys(bands, "pair", "band").groupBy("pair", "band")
    products = by_band.applyInArrow(
        _convolve_band, _build_chunk_schema(bands.select("pair", "band"), "place")
    )
    by_block = repartition_by_keys(products, "pair", "place").groupBy("pair", "place")
    return by_block.applyInArrow(
        inverse_transform,
        joined.selectExpr("pair.key", "place AS x", "heaviest AS w").schema,
    )


def _transform_block_to_bands(block: pa.RecordBatch, block_bits: int) -> pa.RecordBatch:
    pair = block["pair"][0]
    entries = block["entries"][0].values
    indices = entries.field("x").to_numpy() & (1 << block_bits) - 1
    weights = entries.field("w").to_numpy()
    spectrum = _get_pair_layers(pair).spectrum(
        indices, weights, block["heaviest"][0].as_py(), 2 << block_bits
    )
    bands = np.array_split(spectrum, min(pair["extent"].as_py(), len(spectrum)))
    return _pieces(block.select(["pair", "side", "place"]), "band", bands)


def _convolve_band(band: pa.Table) -> pa.Table:
    pair = band["pair"][0]
    extent = pair["extent"].as_py()

    def fft_along_blocks(side: int) -> np.ndarray:
        rows = band.filter(pc.equal(band["side"], side))
        spectra = _concat_spectra(rows)
        by_block = spectra.reshape(len(rows), -1, spectra.shape[1])
        return np.fft.fft(
            _to_dense_array(
                rows["place"].to_numpy(), by_block, 1 << (extent - 1).bit_length()
            ),
            axis=0,
        )

    convolved = np.fft.ifft(
        _get_pair_layers(pair).multiplied(fft_along_blocks(0), fft_along_blocks(1)),
        axis=0,
    )
    return _pieces(band.select(["pair", "band"]), "place", convolved[:extent])


def _inverse_transform_block(chunks: pa.Table, block_bits: int) -> pa.Table:
    pair = chunks["pair"][0]
    indices, weights = _get_pair_layers(pair).weights(
        _concat_spectra(chunks.sort_by("band"))
    )
    offset = pa.scalar(
        pair["start"].as_py() + chunks["place"][0].as_py() << block_bits, pa.int64()
    )
    key = pc.struct_field(chunks["pair"], "key").take(np.zeros(len(indices), np.int8))
    return pa.table({"key": key, "x": pc.add_checked(indices, offset), "w": weights})


def _get_pair_layers(pair: pa.StructScalar) -> FFTLayers:
    return FFTLayers(pair["n_pairs"].as_py(), pair["least"].as_py())


def _to_dense_array(indices: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    dense = np.zeros((length, *values.shape[1:]), np.result_type(values, float))
    dense[indices] = values
    return dense


def _pieces(
    source: pa.Table | pa.RecordBatch, index_column: str, spectra: Sequence[np.ndarray]
) -> pa.Table | pa.RecordBatch:
    """Build one row per chunk in ``spectra`` from the first row of ``source``, numbered by ``index_column``."""
    rows = source.take(np.zeros(len(spectra), np.int8)).append_column(
        index_column, pa.array(np.arange(len(spectra)))
    )
    rows = rows.append_column(
        "n_layers", pa.array([chunk.shape[1] for chunk in spectra])
    )
    return rows.append_column(
        "spectrum", pa.array([chunk.tobytes() for chunk in spectra])
    )


def _build_chunk_schema(source: DataFrame, index_column: str) -> StructType:
    return StructType(
        [
            *source.schema,
            *StructType.fromDDL(f"{index_column} long, n_layers long, spectrum binary"),
        ]
    )


def _concat_spectra(chunks: pa.Table) -> np.ndarray:
    """Concatenate serialized spectrum chunks into an array shaped (frequency, layer)."""
    return np.frombuffer(b"".join(chunks["spectrum"].to_pylist()), complex).reshape(
        -1, chunks["n_layers"][0].as_py()
    )
