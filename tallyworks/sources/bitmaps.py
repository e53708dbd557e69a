"""Parse black-and-white images stored as text and labelled by file name."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import matches
from tallyworks.sources.files import with_text

IMAGE_SIZE = 32


def parse_bitmaps(files_df: DataFrame) -> DataFrame:
    """Parse files named ``<digit>_...`` containing a 32x32 grid of zeros and ones into ``digit`` and ``pixels``.

    ``pixels`` packs each line into one integer to reduce shuffle size. For invalid files it is
    null, and ``problem`` holds the reason.
    """
    has_valid_shape = matches(
        F.col("text"),
        rf"(?:[01]{{{IMAGE_SIZE}}}\n){{{IMAGE_SIZE - 1}}}[01]{{{IMAGE_SIZE}}}\n?",
    )
    error_reason = (
        F.when(F.col("text").isNull(), "not fetched")
        .when(~F.col("file_name").rlike(r"\A[0-9]_"), "bad name")
        .when(~has_valid_shape, "bad shape")
    )
    validated_df = with_text(files_df).withColumn("problem", error_reason)
    pixels_sql = f"transform(slice(split(text, '\\n'), 1, {IMAGE_SIZE}), line -> bigint(conv(line, 2, 10)))"
    parsed_cols = {
        "digit": F.expr("if(problem IS NULL, int(left(file_name, 1)), NULL)"),
        "pixels": F.expr(f"if(problem IS NULL, {pixels_sql}, NULL)"),
    }
    return validated_df.withColumns(parsed_cols).drop("text")


def unpack_pixels(packed: np.ndarray) -> np.ndarray:
    """Unpack images into binary row vectors, whose squared Euclidean distance equals their Hamming distance."""
    return np.unpackbits(packed.astype(">u4").view(np.uint8), axis=1).astype(np.float32)
