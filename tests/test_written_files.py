"""Tests for the files that jobs write in addition to their result, using synthetic sources and messages."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tallyworks.cli import main
from tallyworks.plans.mail.spam import spam_filter_holdout
from tallyworks.plans.models.vectors import digit_knn_classify
from tallyworks.plans.ratings.loads import load_ratings
from tallyworks.plans.ratings.splits import ratings_kfold_split, ratings_per_user_split
from tallyworks.plans.source_code.rewrite import source_sql_rewrite
from tallyworks.plans.source_code.scans import source_pattern_audit
from tallyworks.plans.warehouse import audit
from tallyworks.plans.warehouse.migration import (
    migrate_through_csv,
    table_csv_migration,
)
from tallyworks.plans.warehouse.organisations import (
    external_table_load,
    org_reconciliation,
)
from tallyworks.plans.warehouse.scripts import migration_ddl_script
from tallyworks.plans.warehouse.transfer import table_filtered_copy
from tallyworks.sources.files import read_landing_files
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.compare import assert_same_rows


def lines(output_dir):
    return [
        line
        for part in sorted(output_dir.rglob("part-*"))
        for line in part.read_bytes().decode().split("\n")[:-1]
    ]


def read_json_records(output_dir):
    return [json.loads(line) for line in lines(output_dir)]


def format_rating_lines(ratings):
    sorted_ratings = sorted(
        ratings, key=lambda row: (row["user_id"], row["item_id"], row["line_no"])
    )
    fields = ("user_id", "item_id", "rating", "rated_at")
    return [
        "\t".join("" if row[name] is None else str(row[name]) for name in fields)
        for row in sorted_ratings
    ]


def test_kfold_split_writes_sorted_folds_and_overwrites_on_rerun(
    spark, tables, tmp_path, as_if_large
):
    write_edge_case_tables(tables, seed=1)
    ratings_kfold_split(spark, tables.path, 2, str(tmp_path))
    write_edge_case_tables(tables, seed=2)
    rows = ratings_kfold_split(spark, tables.path, 2, str(tmp_path)).collect()
    for fold in (1, 2):
        assert lines(tmp_path / f"fold{fold}/test") == format_rating_lines(
            row for row in rows if row.test_fold == fold
        )
        assert lines(tmp_path / f"fold{fold}/base") == format_rating_lines(
            row for row in rows if row.test_fold != fold
        )


def test_per_user_split_applies_max_test_rows_in_line_order(spark, tables, tmp_path):
    ratings = [
        {"line_no": 10 * i, "user_id": i % 3, "item_id": 99 - i, "rating": 1}
        for i in range(15)
    ]
    ratings = tables.write("ratings", ratings).rows("ratings")
    ratings_per_user_split(
        spark,
        tables.path,
        first_rank=2,
        last_rank=3,
        max_test_rows=4,
        target=str(tmp_path),
    )
    assert lines(tmp_path / "a/test") == format_rating_lines(ratings[3:7])
    assert lines(tmp_path / "b/base") == format_rating_lines(ratings[:9] + ratings[13:])


def test_rejected_lines_preserve_line_numbers(spark, tables, tmp_path):
    tables.write_files({"rating_text/a.tsv": "1\t2\t3\t0\r\n\n1\t2\t9\t0\ncut"})
    load_result = load_ratings(
        read_landing_files(spark, tables.path, "rating_text"), str(tmp_path)
    )
    assert_same_rows(load_result.rows, [(1, 1, 1, 2, 3, datetime(1970, 1, 1))])
    assert_same_rows(load_result.rejected, [(1, 3, "1\t2\t9\t0"), (1, 4, "cut")])


def test_file_over_reject_limit_is_skipped_and_reported(spark, tables, tmp_path):
    tables.write_files(
        {
            "org_units/fine": "1;é\nx;b".encode("latin-1"),
            "org_units/broken": "2;c\nx\ny",
        }
    )
    external_table_load(
        spark, tables.path, "number int, name string", ";", "latin-1", 1, str(tmp_path)
    )
    assert_same_rows(pq.read_table(tmp_path / "table"), [(1, 1, 1, "é")])
    assert read_json_records(tmp_path / "failed_files") == [
        {"file_id": 2, "n_bad_lines": 2, "file_path": "org_units/broken"}
    ]


def test_reconciliation_writes_issues_as_utf8_in_numeric_order(
    spark, tables, tmp_path, as_if_large
):
    units_text = "".join(
        f"{number}|U{number}|億|{number}||0\n" for number in (10, 9, 100, 1)
    )
    tables.write_files(
        {"org_units/a": units_text.encode("gb18030"), "org_master/a": "1|0"}
    )
    org_reconciliation(spark, tables.path, str(tmp_path))
    assert lines(tmp_path / "issues") == ["U9,億", "U10,億", "U100,億"]


def test_baseline_snapshot_overwrites_previous_snapshot(spark, tables, tmp_path):
    write_edge_case_tables(tables)
    audit.warehouse_baseline_snapshot(spark, tables.path, target=str(tmp_path))
    baseline_df = audit.warehouse_baseline_snapshot(
        spark, tables.path, ["ods"], str(tmp_path)
    )
    assert len(read_json_records(tmp_path / "baseline")) == baseline_df.count()
    function_records = read_json_records(
        tmp_path / "baseline/schema_name=ods/obj_kind=function"
    )
    expected_df = baseline_df.filter("obj_kind = 'function'").select(
        "obj_name", "definition_text"
    )
    assert_same_rows(
        [
            (record["obj_name"], record["definition_text"])
            for record in function_records
        ],
        expected_df,
    )


@pytest.mark.parametrize("job", [audit.table_change_audit, audit.function_change_audit])
def test_changes_are_written_once_per_object_and_day(spark, tables, tmp_path, job):
    changes = job(
        spark,
        write_edge_case_tables(tables).path,
        ["ods"],
        datetime(2024, 12, 2),
        str(tmp_path),
    ).collect()
    assert changes and all(
        row.schema_name == "ods" and row.logged_at >= datetime(2024, 12, 2)
        for row in changes
    )
    written_paths = [record["artefact_path"] for record in read_json_records(tmp_path)]
    assert sorted(written_paths) == sorted({row.artefact_path for row in changes})


def test_migration_script_orders_by_object_kind_and_converts_procedures_to_functions(
    spark, tables, tmp_path
):
    procedure = "PROCEDURE tidy(n IN NUMBER(3)) IS\nm INT;\nBEGIN\n  DBMS_OUTPUT.PUT_LINE('a' || f(n));\n"
    procedure += (
        "  INSERT INTO s.t NOLOGGING VALUES (1);\n  DBMS_STATS.GATHER('t');\nEND tidy;"
    )
    columns = [{"col_name": "a", "col_type": "LONG", "col_rule": "NOT NULL ENABLE"}]
    objects = [
        {
            "obj_id": 1,
            "schema_name": "s",
            "obj_name": "tidy",
            "obj_kind": "function",
            "body": procedure,
        },
        {
            "obj_id": 2,
            "schema_name": "s",
            "obj_name": "t",
            "obj_kind": "table",
            "column_list": columns,
        },
    ]
    migration_ddl_script(
        spark, tables.write("warehouse_objects", objects).path, str(tmp_path)
    )
    assert lines(tmp_path / "ddl") == [
        *[
            "DROP TABLE IF EXISTS s.t CASCADE;",
            "CREATE TABLE s.t (",
            "a TEXT NOT NULL",
            ");",
        ],
        *[
            "CREATE OR REPLACE FUNCTION s.tidy(n IN NUMBER(3)) RETURNS void AS $$",
            "DECLARE",
            "m INT;",
            "BEGIN",
        ],
        *[
            "  RAISE NOTICE '%', 'a' || f(n);",
            "  INSERT INTO s.t VALUES (1);",
            "  /* DBMS_STATS.GATHER('t'); */",
        ],
        *["END;", "$$ LANGUAGE plpgsql;"],
    ]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = ['"', '""', "\\", '\\"', "a,b", " x ", "\r", "a\r\nb", "\n"]
    texts += ["#c", "007", "null", "\t", "\0", "a\0", "𝒜", None]
    ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    source_dfs = {
        "wide": spark.createDataFrame(
            [(text, ts, text) for text in texts], "a string, at timestamp_ntz, b string"
        ),
        "narrow": spark.createDataFrame(zip(texts), "a string"),
    }
    for name, loaded_df in migrate_through_csv(
        spark, source_dfs, str(tmp_path)
    ).items():
        assert_same_rows(loaded_df, source_dfs[name])


def test_skipped_and_empty_tables_are_not_written(spark, tables, tmp_path):
    write_edge_case_tables(tables).write("viewers", [])
    table_csv_migration(
        spark, tables.path, skip=["fund_quotes"], target=str(tmp_path / "migration")
    )
    assert [path.name for path in (tmp_path / "migration/tables").iterdir()] == [
        "warehouse_log"
    ]
    first_df, rerun_df = (
        table_filtered_copy(spark, tables.path, target=str(tmp_path / "copy"))
        for _ in range(2)
    )
    assert_same_rows(first_df, rerun_df)
    assert sorted(path.name for path in (tmp_path / "copy").iterdir()) == [
        "customer",
        "lineitem",
        "orders",
    ]


def test_source_folder_is_audited_and_rewritten_in_original_encoding(spark, tmp_path):
    (tmp_path / "in/deep").mkdir(parents=True)
    (tmp_path / "in/deep/a.pc").write_bytes(
        "/* 注 */ EXEC SQL DELETE t@far;".encode("gbk")
    )
    (tmp_path / "in/bad.pc").write_bytes(b"\x81")
    findings_df = source_pattern_audit(
        spark, "", str(tmp_path / "in"), str(tmp_path / "audit")
    )
    assert_same_rows(
        findings_df.select("file_path", "snippet"), [("deep/a.pc", "t@far")]
    )
    source_sql_rewrite(spark, "", str(tmp_path / "in"), str(tmp_path / "out"))
    assert (tmp_path / "out/files/deep/a.pc").read_text(
        "gbk"
    ) == "/* 注 */ EXEC SQL DELETE FROM t@far;"
    for target in ("audit", "out"):
        assert read_json_records(tmp_path / target / "skipped") == [
            {"file_path": "bad.pc", "problem": "not gbk"}
        ]


def test_invalid_bitmaps_are_reported(spark, tables, tmp_path):
    image = ("0" * 32 + "\n") * 32
    training_files = {"digits_train/1_a": image, "digits_train/x_a": image}
    tables.write_files(
        training_files | {"digits_test/2_a": image[1:], "digits_test/3_a": None}
    )
    assert digit_knn_classify(spark, tables.path, target=str(tmp_path)).count() == 0
    problems = {
        record["file_path"][-3:]: record["problem"]
        for record in read_json_records(tmp_path / "skipped")
    }
    assert problems == {"x_a": "bad name", "2_a": "bad shape", "3_a": "not fetched"}


def test_spam_filter_reads_corpus_from_files(spark, tmp_path):
    for label, message in (
        ("ham", "minutes of the meeting"),
        ("spam", "cheap watches"),
    ):
        (tmp_path / label).mkdir()
        for number in range(20):
            (tmp_path / label / f"{number}.txt").write_text(message)
    predictions_df = (
        spam_filter_holdout(spark, "", corpus=str(tmp_path))
        .select("folder", "predicted", "error_rate")
        .distinct()
    )
    assert_same_rows(predictions_df, [("ham", "ham", 0.0), ("spam", "spam", 0.0)])


def test_cli_passes_typed_options(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyworks.cli.open_session", lambda: spark)
    quotes = [
        {
            "quote_no": day,
            "code": "F",
            "rpt_date": f"2020-01-0{day}",
            "quote_text": str(day),
        }
        for day in (1, 5)
    ]
    tables.write("fund_quotes", quotes)
    options = [
        "--today",
        "2020-01-06",
        "--horizons",
        "1",
        "--output",
        f"{tmp_path}/out",
    ]
    main(["fund_rebased_series", tables.path, *options])
    assert_same_rows(
        pq.read_table(tmp_path / "out").select(["net_value", "rebased"]),
        [(4.0, 1.0), (5.0, 1.25)],
    )
