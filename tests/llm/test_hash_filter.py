"""Test that the Bloom filter has no false negatives and few false positives, in both Spark and NumPy."""

from pyspark.sql import functions as F

from tallyworks.llm.hash_filter import HashFilter, may_contain, build_bloom_bitmap


def test_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(400_000).withColumn("words", F.xxhash64("id"))
    hash_filter = HashFilter(df.filter("id < 100000"), F.col("words"))
    passed_ids = set(hash_filter.passed(df, F.col("words")).toArrow()["id"].to_pylist())
    assert passed_ids >= set(range(100_000)) and len(passed_ids) < 101_000
    assert hash_filter.rejected(df, F.col("words")).count() == 400_000 - len(passed_ids)


def test_false_positive_rate_stays_low_with_ten_million_keys(spark):
    bitmap = build_bloom_bitmap(
        spark.range(10_000_000, numPartitions=8), F.xxhash64("id")
    )
    hashes = (
        spark.range(9_900_000, 11_000_000)
        .select(F.xxhash64("id"))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    passed_indices = may_contain(bitmap, hashes)
    assert (
        passed_indices[:100_000].tolist() == list(range(100_000))
        and len(passed_indices) < 100_300
    )
