"""MinHash LSH band count selection for a target recall."""

import math


def min_bands_required(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the minimum band count with a false negative rate of at most ``miss_probability`` at ``similarity``."""
    if not (0 < similarity <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "the similarity must be in (0, 1] and the miss probability in (0, 1)"
        )
    if similarity == 1:
        return 1
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )
