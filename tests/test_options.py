"""Test options that change a job's output."""

from datetime import date

from pyspark.sql import functions as F

from tallyworks.plans.models.clusters import kmeans_custom_distance
from tallyworks.plans.ratings.beliefs import bayes_update
from tallyworks.plans.scheduling.status import runnable_jobs
from tests.support.compare import assert_same_rows

MONDAY = date(2024, 12, 30)
TUESDAY = date(2024, 12, 31)


def test_earlier_parent_failure_blocks_job_when_same_day_only_is_disabled(
    spark, tables
):
    parent_runs = [
        {"job_id": "a", "dt": MONDAY, "status": -1},
        {"job_id": "a", "dt": TUESDAY, "status": 1},
    ]
    tables.write(
        "job_status",
        [
            *parent_runs,
            {"job_id": "b", "dt": TUESDAY, "status": 0, "parent_ids": ["a"]},
        ],
    )
    assert_same_rows(runnable_jobs(spark, tables.path), [(TUESDAY, "b", 1)])
    assert_same_rows(runnable_jobs(spark, tables.path, same_day_only=False), [])


def test_bayes_update_uses_custom_prior_and_likelihood(spark, tables):
    def likelihood(rating, occupation):
        return F.when(occupation == "critic", (6 - rating) / 15).otherwise(rating / 15)

    tables.write("ratings", [{"line_no": 1, "user_id": 7, "item_id": 1, "rating": 1}])
    prior_df = spark.createDataFrame(
        [("critic", 0.25), ("fan", 0.75)], "hypothesis string, p double"
    )
    posterior_df = bayes_update(spark, tables.path, prior_df, likelihood).select(
        "occupation", "posterior"
    )
    assert_same_rows(posterior_df, [("critic", 0.625), ("fan", 0.375)])


def test_kmeans_uses_custom_distance_and_initial_centres(spark, tables):
    def horizontal_distance(point, centre):
        return F.abs(point[0] - centre[0])

    points = [(0.0, 0.0), (0.0, 100.0), (1.0, 0.0), (3.0, 100.0)]
    tables.write(
        "samples",
        [{"sample_id": i, "x1": x1, "x2": x2} for i, (x1, x2) in enumerate(points)],
    )
    clusters_df = kmeans_custom_distance(
        spark, tables.path, horizontal_distance, start=[(0, 0), (4, 0)]
    )
    assert_same_rows(
        clusters_df, [(0, 1 / 3, 100 / 3, 3, 2 / 3), (1, 3.0, 100.0, 1, 0.0)]
    )
