"""Fixed-width bit packing of unsigned integers, least significant bit first.

A group of eight values occupies exactly ``bit_width`` bytes. Each of the eight slots has the same
shift in every group, so packing and unpacking need only a few vectorized operations per slot.
"""

import numpy as np

_GROUP_SIZE = 8


def bits_needed(vocabulary_size: int) -> int:
    """Return the minimum bit width for ids from 0 to ``vocabulary_size - 1``."""
    return max((vocabulary_size - 1).bit_length(), 1)


def packed_size(count: int, bit_width: int) -> int:
    """Return the size in bytes of ``count`` packed values."""
    return -(-count * bit_width // 8)


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack ``values`` using ``bit_width`` bits each (at most 32)."""
    if (
        not 1 <= bit_width <= 32
        or len(values)
        and not 0 <= int(values.min()) <= int(values.max()) < 1 << bit_width
    ):
        raise ValueError(f"the numbers do not fit {bit_width} bits")
    groups = np.zeros((-(-len(values) // _GROUP_SIZE), bit_width), np.uint8)
    for slot in range(_GROUP_SIZE):
        offset, shift = divmod(slot * bit_width, 8)
        shifted = values[slot::_GROUP_SIZE].astype(np.uint64) << shift
        for byte in range(packed_size(1, shift + bit_width)):
            groups[: len(shifted), offset + byte] |= (shifted >> 8 * byte).astype(
                np.uint8
            )
    return groups.tobytes()[: packed_size(len(values), bit_width)]


def unpack_bits(
    packed: np.ndarray, bit_width: int, start: int, stop: int
) -> np.ndarray:
    """Unpack the values at indices ``start`` to ``stop - 1``, reading only the groups that contain them."""
    first_group, n_skipped = divmod(start, _GROUP_SIZE)
    n_groups = -(-stop // _GROUP_SIZE) - first_group
    group_bytes = packed[first_group * bit_width : (first_group + n_groups) * bit_width]
    padded = np.concatenate([group_bytes, np.zeros(bit_width + 8, np.uint8)])
    values = np.empty((n_groups, _GROUP_SIZE), np.uint32)
    for slot in range(_GROUP_SIZE):
        offset, shift = divmod(slot * bit_width, 8)
        values[:, slot] = (
            np.ndarray(n_groups, "<u8", padded, offset, (bit_width,)) >> shift
        ) & ((1 << bit_width) - 1)
    return values.ravel()[n_skipped : n_skipped + stop - start]
