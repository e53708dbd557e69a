"""Binary format of token files, readable with NumPy alone.

A file is a sequence of blocks, each followed by one line feed. All numbers are little-endian.

=========  ======================================================================================
header     `HEADER`; ``sequence`` orders blocks across files, ``checksum`` is the body's CRC-32
doc_ids    ``n_documents`` signed 64-bit ids, ascending; the first ``n_unnamed`` represent nulls
offsets    ``n_documents + 1`` unsigned 32-bit document offsets, in tokens
tokens     ``n_tokens`` token ids of ``bits`` bits each, see `bit_packing`
=========  ======================================================================================
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyworks.llm.bit_packing import pack_bits, packed_size, unpack_bits

MAGIC = b"TWTOKEN1"
HEADER = np.dtype(
    [
        ("magic", "S8"),
        ("sequence", "<i8"),
        ("bits", "<u4"),
        ("n_documents", "<u4"),
        ("n_unnamed", "<u4"),
        ("n_tokens", "<u4"),
        ("checksum", "<u8"),
    ]
)


class Block:
    """A view of the block at byte offset ``position`` in a file buffer, which may be memory-mapped."""

    def __init__(self, buffer: np.ndarray, position: int):
        header = np.frombuffer(buffer, HEADER, 1, position)[0]
        (
            magic,
            self.sequence,
            self.bits,
            n_documents,
            n_null_ids,
            self.n_tokens,
            self._checksum,
        ) = header.item()
        if magic != MAGIC:
            raise ValueError(f"no token block starts at byte {position}")
        self.position = position
        body_start = position + HEADER.itemsize
        index_bytes = 12 * n_documents + 4
        self.end = body_start + index_bytes + packed_size(self.n_tokens, self.bits)
        self._body = buffer[body_start : self.end]
        self._packed = self._body[index_bytes:]
        doc_ids = np.frombuffer(self._body, "<i8", n_documents).copy()
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)
        self.offsets = np.frombuffer(
            self._body, "<u4", n_documents + 1, 8 * n_documents
        ).astype(np.int64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Unpack the token ids in ``[start, stop)`` without reading the rest of the block."""
        return unpack_bits(self._packed, self.bits, start, stop)

    def verify(self) -> None:
        """Raise ValueError if the block body does not match its checksum."""
        if zlib.crc32(self._body) != self._checksum:
            raise ValueError(f"the token block at byte {self.position} is damaged")


def iter_blocks(buffer: np.ndarray) -> Iterator[Block]:
    """Yield each block in a file buffer."""
    position = 0
    while position < len(buffer):
        block = Block(buffer, position)
        yield block
        position = block.end + 1


def serialize_block(
    sequence: int,
    doc_ids: pa.Int64Array,
    offsets: np.ndarray,
    token_ids: np.ndarray,
    bits: int,
) -> bytes:
    """Serialize documents as a block, without the trailing line feed. Null document ids must come first."""
    index = (
        doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes()
        + offsets.astype("<u4").tobytes()
    )
    body = index + pack_bits(token_ids, bits)
    header = (
        MAGIC,
        sequence,
        bits,
        len(doc_ids),
        doc_ids.null_count,
        len(token_ids),
        zlib.crc32(body),
    )
    return np.array(header, HEADER).tobytes() + body
