"""Test the full text of the migration scripts generated for the target database."""

from tallyworks.plans.warehouse.dialect import (
    stored_procedure_migration,
    table_constraint_migration,
)
from tallyworks.plans.warehouse.scripts import migration_ddl_script


def script(folder):
    return "".join(path.read_text() for path in sorted(folder.glob("part-*")))


def test_migration_script_is_idempotent_and_flags_partitions(spark, tables, tmp_path):
    table = {
        "obj_kind": "table",
        "column_list": [{"col_name": "a", "col_type": "LONG"}],
    }
    objects = [
        {
            "obj_kind": "function",
            "obj_name": "f",
            "body": " create function s.f() AS 'create function';",
        },
        {
            "obj_kind": "function",
            "obj_name": "p",
            "body": "PROCEDURE p IS\nBEGIN\n  NULL;\nEND p;\n",
        },
        table | {"obj_name": "whole", "partition_kind": "r"},
        table | {"obj_name": "part", "parent_id": 2},
    ]
    tables.write(
        "warehouse_objects",
        [entry | {"obj_id": n, "schema_name": "s"} for n, entry in enumerate(objects)],
    )
    migration_ddl_script(spark, tables.path, str(tmp_path))
    assert " ".join(script(tmp_path / "ddl").split()) == (
        "-- REVIEW: partitioned at the source; the catalog lacks the bounds, so this is a plain table "
        "DROP TABLE IF EXISTS s.whole CASCADE; CREATE TABLE s.whole ( a TEXT ); "
        "-- REVIEW: a partition of object 2 at the source; the catalog lacks its bounds, so it is not attached "
        "DROP TABLE IF EXISTS s.part CASCADE; CREATE TABLE s.part ( a TEXT ); "
        "CREATE OR REPLACE FUNCTION s.f() AS 'create function'; "
        "CREATE OR REPLACE FUNCTION s.p() RETURNS void AS $$ DECLARE BEGIN NULL; END; $$ LANGUAGE plpgsql;"
    )


def test_functions_are_partitioned_by_schema_and_sorted_by_name(
    spark, tables, tmp_path
):
    sources = [
        ("S", "B", "procedure b is x"),
        ("S", "A", "procedure a as y"),
        ("T", "C", "procedure c (n := 1) is"),
    ]
    columns = ("schema_name", "proc_name", "line_text")
    tables.write(
        "procedure_lines",
        [dict(zip(columns, row), row_no=n, line_no=1) for n, row in enumerate(sources)],
    )
    stored_procedure_migration(spark, tables.path, str(tmp_path))
    template = (
        "CREATE OR REPLACE FUNCTION S.{}()\nRETURNS VOID \nAS $function$\nDECLARE\n{}\n"
    )
    template += "$function$ LANGUAGE plpgsql;\n"
    assert script(tmp_path / "functions/schema_name=S") == template.format(
        "A", "y"
    ) + template.format("B", "x")
    assert script(tmp_path / "untranslated") == '{"schema_name":"T","proc_name":"C"}\n'


def test_deferred_constraints_are_sorted_by_table_with_unique_keys_first(
    spark, tables, tmp_path
):
    foreign_key = "FOREIGN KEY (x) REFERENCES t (y)"
    unique_key = "UNIQUE (x)"
    objects = [
        {"obj_id": n, "schema_name": "s", "obj_name": name, "obj_kind": "table"}
        for n, name in enumerate("ba")
    ]
    constraints = [
        (0, unique_key),
        (1, foreign_key),
        (1, f"{unique_key} USING INDEX"),
        (1, "PRIMARY KEY (x)"),
    ]
    rows = [
        {"constraint_id": n, "obj_id": obj_id, "constraint_text": text}
        for n, (obj_id, text) in enumerate(constraints)
    ]
    tables.write("warehouse_objects", objects).write("table_constraints", rows)
    table_constraint_migration(spark, tables.path, str(tmp_path))
    assert script(tmp_path / "constraints/schema_name=S") == (
        f"ALTER TABLE S.A ADD {unique_key};\nALTER TABLE S.A ADD {foreign_key};\nALTER TABLE S.B ADD {unique_key};\n"
    )
