"""Test parsing of delimited records and embedded JSON. The malformed files are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.pages.extracts import video_stream_info
from tallyworks.plans.warehouse.organisations import external_table_load
from tallyworks.sources.records import Layout, parse_delimited
from tests.support.compare import assert_same_rows


def load(spark, tables, content, **options):
    tables.write_files({"org_units/a": content})
    return external_table_load(
        spark, tables.path, "n long, name string", **options
    ).drop("file_id")


def test_rejects_invalid_utf8_and_loads_negative_numbers(spark, tables):
    actual_df = load(
        spark, tables, b"-5|a\r\n2|\xff\n3|" + "\ufffd".encode(), encoding="utf-8"
    )
    assert_same_rows(
        actual_df,
        [
            (1, "loaded", -5, "a"),
            (2, "rejected", None, None),
            (3, "loaded", 3, "\ufffd"),
        ],
    )


@pytest.mark.parametrize("encoding", ["utf-8", "gb18030"])
def test_parses_multiline_quoted_fields_and_distinguishes_null_from_empty(
    spark, tables, encoding
):
    valid = {
        "1;'a;''b''\r\n注 '": (1, "a;'b'\r\n注 "),
        "'2';''": (2, ""),
        ";": (None, None),
        "4;it's": (4, "it's"),
    }
    malformed = [
        b"5;'a'b",
        b"6;a;x",
        b"x;a",
        b"'';a",
        b"7;'\xff\xff '",
        b"8;'never closed",
    ]
    content = b"\r\n".join(
        [*(record.encode(encoding) for record in valid), *malformed, b"9;last\n"]
    )
    expected = [
        *(("loaded", *row) for row in valid.values()),
        *[("rejected", None, None)] * 6,
        ("loaded", 9, "last"),
    ]
    actual_df = load(
        spark, tables, content, delimiter=";", quote="'", encoding=encoding
    )
    assert_same_rows(
        actual_df, [(record_no, *row) for record_no, row in enumerate(expected, 1)]
    )


def test_large_file_is_parsed_across_multiple_partitions(spark):
    content = "".join(f"{line_no}\n" for line_no in range(1, 80_001)).encode()
    files_df = spark.createDataFrame([(1, content)], "file_id long, file_bytes binary")
    parsed_df = parse_delimited(files_df, Layout.from_schema("n long", ",")).withColumn(
        "task", F.spark_partition_id()
    )
    n_correct, n_partitions = parsed_df.agg(
        F.count_if(F.col("n") == F.col("line_no")), F.count_distinct("task")
    ).first()
    assert n_correct == 80_000 and n_partitions > 2


def test_duplicate_json_key_does_not_drop_rows(spark, tables):
    data = '{"accept_description": ["HD"], "accept_quality": [80], "dash": {"video": [{"baseUrl": "v"}]}}'
    tables.write_files(
        {
            "videos/a": f'__playinfo__={{"ttl": 1, "ttl": 2, "data": {data}}}</script><script>'
        }
    )
    assert_same_rows(
        video_stream_info(spark, tables.path), [(1, 0, "HD", 80, "v", None)]
    )
