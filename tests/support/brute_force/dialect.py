"""Reference implementations of SQL dialect translation for stored procedures and table constraints."""

import re

import regex

from tests.support.brute_force.statistics import group_by

SPACE, WORD = r" \t-\r", r"\p{L}\p{N}_"


def _translate_line(line, name):
    word_boundary = (
        rf"(?![{WORD}])" if regex.match(f"[{WORD}]", name[-1]) else rf"(?=[{WORD}])"
    )
    line = regex.sub(
        rf"(?i)[{SPACE}]*(?<![{WORD}])end[{SPACE}]+{re.escape(name)}{word_boundary}",
        "end",
        line,
    )
    indent, code = re.fullmatch(rf"(?s)([{SPACE}]*)(.*)", line).groups()
    code = regex.sub(
        rf"(?i)^DBMS_OUTPUT\.PUT_LINE[{SPACE}]*\(([{WORD}{SPACE}|']*)\)",
        r"RAISE NOTICE '%',\1",
        code,
    )
    code = regex.sub(
        rf"(?i)^(INSERT[{SPACE}]+INTO[{SPACE}]+[{WORD}-]*\.[{WORD}-]*)[{SPACE}]+NOLOGGING",
        r"\1",
        code,
    )
    return indent + re.sub("(?ai)^DBMS_STATS", "--DBMS_STATS", code)


def stored_procedure_migration(tables):
    for schema, schema_rows in group_by(
        tables.rows("procedure_lines"), "schema_name"
    ).items():
        for name, rows in group_by(schema_rows, "proc_name").items():
            lines = {
                row["line_no"]: row["line_text"] or ""
                for row in sorted(rows, key=lambda row: -row["row_no"])
            }
            text = "".join(
                f"{line}\n"
                for _, line in sorted(lines.items())
                if line.encode().strip()
            )
            header_pattern = rf'(?ai)\s*procedure\s+"?{re.escape(name)}"?(?:\s*(\([A-Za-z0-9_,\s]*\)))?\s+(?:is|as)\s'
            if header := re.match(header_pattern, text):
                signature = f"CREATE OR REPLACE FUNCTION {schema}.{name}{header[1] or '()'}\nRETURNS VOID \n"
                body = "\n".join(
                    _translate_line(line, name)
                    for line in text[header.end() :].split("\n")
                )
                yield schema, name, f"{signature}AS $function$\nDECLARE\n{body}$function$ LANGUAGE plpgsql;"
            else:
                yield schema, name, None


def table_constraint_migration(tables):
    names = {
        entry["obj_id"]: f"{entry['schema_name']}.{entry['obj_name']}".encode()
        .upper()
        .decode()
        for entry in tables.rows("warehouse_objects")
        if entry["obj_kind"] == "table"
    }
    columns = r"\([\w\s,-]+\)"
    prefix = r"(?:CONSTRAINT \w+ )?"
    key_pattern = re.compile(
        rf"{prefix}(?P<primary>PRIMARY KEY {columns})|{prefix}(?P<unique>UNIQUE {columns})"
        rf"|(?P<foreign>{prefix}FOREIGN KEY {columns}\s+REFERENCES \S+ {columns}(?: ON DELETE (?:CASCADE|SET NULL))?)",
        re.ASCII,
    )
    for row in tables.rows("table_constraints"):
        if row["constraint_text"] is not None and row["obj_id"] in names:
            text = row["constraint_text"].replace('"', "").encode().strip().decode()
            kind = match.lastgroup if (match := key_pattern.match(text)) else "other"
            clause = match[kind] if match else re.sub(r"(?a)\)\s+ENABLE", ")", text)
            statement = (
                f"ALTER TABLE {names[row['obj_id']]} ADD {clause};"
                if kind in ("unique", "foreign")
                else None
            )
            yield row["constraint_id"], row["obj_id"], kind, clause, statement
