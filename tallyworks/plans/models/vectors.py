"""Nearest-neighbour search and PCA on high-dimensional vectors: digit images and embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import is_finite_vector
from tallyworks.operators.learning.neighbour_descent import run_nn_descent
from tallyworks.operators.learning.neighbours import (
    find_exact_neighbours,
    predict_majority_label,
)
from tallyworks.operators.learning.pca import fit_components
from tallyworks.operators.overall import create_small_dataframe, with_global_aggregates
from tallyworks.parallel import ensure_min_partitions
from tallyworks.registry import job
from tallyworks.sources.bitmaps import parse_bitmaps, unpack_pixels
from tallyworks.sources.files import read_landing_files, report_skipped
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint, new_scratch_path

EMBEDDING_SIZE = 64
# An image is replicated to every cell in its search radius (most of them), so use the largest cells a task can search.
IMAGES_PER_CELL = 65_536


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", EMBEDDING_SIZE)
    )


@job
def digit_knn_classify(
    spark: SparkSession, data_dir: str, k: int = 3, target: str | None = None
) -> DataFrame:
    """Classify each test image by majority vote of its k nearest training images and count misclassifications.

    Uses the Hamming distance between bitmaps. Invalid image files are listed in ``<target>/skipped``.
    """
    raw_files = read_landing_files(
        spark, data_dir, "digits_train", "digits_test", with_failed=True
    )
    bitmaps = checkpoint(parse_bitmaps(ensure_min_partitions(raw_files)))
    report_skipped(
        bitmaps.filter("problem IS NOT NULL"),
        target or new_scratch_path(spark, "digits"),
    )

    def select_valid_images(folder: str) -> DataFrame:
        valid = bitmaps.filter(F.col("problem").isNull() & (F.col("folder") == folder))
        return valid.selectExpr("file_id AS id", "pixels AS vector", "digit AS label")

    test_images = select_valid_images("digits_test")
    neighbours = find_exact_neighbours(
        test_images,
        select_valid_images("digits_train"),
        k,
        unpack_pixels,
        cell_points=IMAGES_PER_CELL,
        binary=True,
    )
    predictions = predict_majority_label(neighbours)
    labelled_predictions = test_images.join(predictions, "id").selectExpr(
        "id AS file_id",
        "label AS digit",
        "predicted",
        "int(sq_distances[0]) AS nearest_distance",
    )
    return with_global_aggregates(
        labelled_predictions, n_errors=F.expr("count_if(predicted != digit)")
    )


@job
def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 3, recall: float = 0.93
) -> DataFrame:
    """Find each embedding's approximate nearest neighbours, with exact distances, avoiding an all-pairs comparison."""
    points = _read_embeddings(spark, data_dir).selectExpr(
        "vec_id AS id", "embedding AS vector"
    )
    neighbours = run_nn_descent(points, k, recall).neighbours
    return neighbours.selectExpr(
        "id AS vec_id", "neighbour_no", "neighbour_id", "sqrt(sq_distance) AS distance"
    )


@job
def pca_project_reconstruct(
    spark: SparkSession, data_dir: str, n_components: int = 3
) -> DataFrame:
    """Project each embedding onto the top principal components and reconstruct it from those scores."""
    embeddings = _read_embeddings(spark, data_dir)
    components = fit_components(embeddings, "embedding", n_components)
    if components is None:
        return create_small_dataframe(
            spark, [], "vec_id long, dim_no int, score double, rebuilt double"
        )
    projected = embeddings.select(
        "vec_id", components.project(F.col("embedding")).alias("scores")
    )
    reconstructed = projected.select(
        "*",
        F.posexplode(components.rebuild(F.col("scores"))).alias("dim_no", "rebuilt"),
    )
    return reconstructed.selectExpr(
        "vec_id", "dim_no", "get(scores, dim_no) AS score", "rebuilt"
    )
