"""Test external table loads in all formats. The corrupt files and malformed rows are synthetic."""

import json
import random
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyworks.plans.funds.external import external_parquet_load
from tallyworks.sources import byte_ranges
from tallyworks.sources.byte_ranges import (
    list_files,
    read_chunks,
    align_chunks_to_records,
)
from tallyworks.sources.records import Layout, parse_delimited
from tallyworks.sources.reject_limit import RejectLimit, load_external_table
from tests.support.compare import assert_same_rows


def failed_loads(target):
    return [
        json.loads(line)
        for path in target.glob("failed_loads/*.json")
        for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize(("encoding", "delimiter"), [("utf-8", "||"), ("gb18030", "|")])
def test_byte_range_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, configure, encoding, delimiter
):
    rng = random.Random(4)
    # In GB18030, the second byte of U+5104 is the same as the pipe delimiter.
    tokens = [
        text.encode(encoding)
        for text in (
            "1",
            "億",
            "|",
            delimiter,
            delimiter,
            '"',
            '""',
            "\n",
            "\n",
            "\r\n",
        )
    ]
    contents = [
        b"".join(rng.choices([*tokens, b"\xff "], k=rng.randint(0, 300))) + b"7"
        for _ in range(25)
    ]
    contents += [
        b'"' + b'many ""lines""\n' * 90 + b'"\n1\n',
        b'1\n"never closed\n' + b'2|""\n' * 200,
    ]
    for file_no, content in enumerate(contents):
        (tmp_path / str(file_no)).write_bytes(content)
    layout = Layout.from_schema(
        "a string, b string", delimiter, encoding, header_lines=1, quote='"'
    )

    monkeypatch.setattr(byte_ranges, "CHUNK_BYTES", 12)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    chunks_df = read_chunks(spark, [str(tmp_path)], layout)
    configure({"spark.sql.files.maxPartitionBytes": "128m"})
    assert chunks_df.select("range_start").distinct().count() > 2

    files_df = list_files(spark, [str(tmp_path)]).selectExpr(
        "file_id", "bigint(split_part(file_path, '/', -1)) AS n"
    )
    actual_df = parse_delimited(align_chunks_to_records(chunks_df), layout).join(
        files_df, "file_id"
    )
    expected_df = parse_delimited(
        spark.createDataFrame(enumerate(contents), "file_id long, file_bytes binary"),
        layout,
    )
    assert_same_rows(actual_df.select("n", *expected_df.columns[1:]), expected_df)


@pytest.mark.parametrize("file_format", ["text", "csv", "parquet"])
def test_file_over_reject_limit_is_withheld_and_reported(spark, tmp_path, file_format):
    files = {
        "fine": [("1", "a"), ("x", "b")],
        "broken": [("2", "c"), ("1.5", "d"), (" 3", "e")],
    }
    for name, rows in files.items():
        if file_format == "parquet":
            pq.write_table(pa.table(list(zip(*rows)), ["n", "name"]), tmp_path / name)
        else:
            line_template = '{},"{}"\n' if file_format == "csv" else "{},{}\r\n"
            (tmp_path / name).write_text(
                "".join(line_template.format(*row) for row in rows)
            )
    locations = [str(tmp_path / name) for name in files]
    target = tmp_path / "target"
    layout = Layout.from_schema("n int, name string", ",")
    load_result = load_external_table(
        spark, locations, file_format, layout, RejectLimit(1), str(target)
    )

    expected = [
        (1, "a", "loaded"),
        (2, "c", "withheld"),
        *[(None, None, "rejected")] * 3,
    ]
    assert_same_rows(load_result.rows.select("n", "name", "row_state"), expected)
    assert_same_rows(pq.read_table(target / "table", columns=["n", "name"]), [(1, "a")])
    assert failed_loads(target) == [
        {"file_path": f"file:{locations[1]}", "n_bad_rows": 2}
    ]


def test_reject_limit_per_download_is_one_percent_rounded_down(spark, tables, tmp_path):
    def make_download(day, n_valid, *invalid_rows):
        valid_rows = [{"rpt_date": "0001-01-01", "quote_text": "-0.5"}] * (
            n_valid - 1
        ) + [{}]
        return [
            row | {"fetched_on": date(2024, 1, day), "code": "A"}
            for row in (*valid_rows, *invalid_rows)
        ]

    rows = make_download(1, 198, {"rpt_date": ""}, {"quote_text": "1.23456"})
    rows += make_download(
        2,
        197,
        {"rpt_date": "2023-02-29"},
        {"rpt_date": "2024-02-29", "quote_text": "1\n"},
    )
    tables.write(
        "fund_quotes",
        [row | {"quote_no": quote_no} for quote_no, row in enumerate(rows)],
    )
    result_df = external_parquet_load(spark, tables.path, target=str(tmp_path))
    parsed_values = date(1, 1, 1), Decimal("-0.5000")
    expected = [
        ("loaded", *parsed_values, 197),
        ("withheld", *parsed_values, 196),
        ("rejected", None, None, 4),
    ]
    expected += [(state, None, None, 1) for state in ("loaded", "withheld")]
    assert_same_rows(
        result_df.groupBy("row_state", "rpt_date", "quote").count(), expected
    )
    assert len(pq.read_table(tmp_path / "table")) == 198
    assert failed_loads(tmp_path) == [{"fetched_on": "2024-01-02", "n_bad_rows": 2}]
