"""Small input tables covering edge cases: nulls, NaN, ties, duplicates, large IDs and malformed files.

All names, addresses, messages and corrupt text are synthetic test data.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

from tallyworks.sources.tables import REPORT_FIGURES, SCHEMAS
from tests.support.tables import Tables

INVALID_FLOATS = (None, math.nan, math.inf, -math.inf)
NBSP = "\N{NO-BREAK SPACE}"
COPIED_SCHEMAS = {
    "customer": "c_custkey long, c_mktsegment string",
    "supplier": "s_suppkey long",
    "orders": "o_orderkey long, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey long",
}


def write_empty_tables(tables: Tables) -> Tables:
    for name, schema in (SCHEMAS | COPIED_SCHEMAS).items():
        tables.write(name, [], schema)
    return tables


def write_edge_case_tables(
    tables: Tables, seed: int = 0, max_rows: int | None = None
) -> Tables:
    """Write seeded edge-case tables. Set ``max_rows`` to exercise single-value and empty cases."""
    generator = _EdgeCaseGenerator(seed)
    for name, schema in (SCHEMAS | COPIED_SCHEMAS).items():
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        if name == "raw_files":
            tables.write_files(dict(rows[:max_rows]))
        else:
            tables.write(name, rows[:max_rows], schema)
    return tables


class _EdgeCaseGenerator(random.Random):
    def one_of(self, *options):
        return self.choice(options)

    def mostly(self, default, *edge_cases, share=0.08):
        return self.choice(edge_cases) if self.random() < share else default

    def some_of(self, *options, most=4):
        return self.mostly(self.choices(options, k=self.randint(0, most)), None)

    def jumble(self, *parts, most=12):
        return "".join(self.choices(parts, k=self.randint(0, most)))

    def ids(self, count):
        """Return unique, non-contiguous IDs, including negative values and values wider than 53 bits."""
        return [
            number + self.mostly(0, 2**60, -(2**40))
            for number in self.sample(range(count * 4), count)
        ]

    def figure(self, low, high, digits=1, share=0.08):
        return self.mostly(
            round(self.uniform(low, high), digits), *INVALID_FLOATS, -0.0, share=share
        )

    def ratings(self):
        for line_no in self.ids(500):
            yield {
                "line_no": line_no,
                "user_id": self.one_of(1, self.randrange(30), self.randrange(30)),
                "item_id": self.one_of(self.randrange(4), self.randrange(9), 2**40),
                "rating": self.mostly(self.randint(1, 5), None, 0, 6, -1),
                "rated_at": self.one_of(None, 0, 1719791999, 1719792000, 1730000000),
            }

    def viewers(self):
        for user_id in range(1, 27):
            yield {
                "user_id": user_id,
                "age": self.mostly(self.randint(15, 40), None, 0, -3, 237, share=0.2),
                "gender": self.one_of("M", "F", "F", "f", None),
                "occupation": self.one_of(
                    "baker", "clerk", "clerk ", "", None, f"trade {user_id}"
                ),
                "zip_code": self.one_of(
                    "00123", " 123 ", "", None, 'a,"b"', '""', "\\"
                ),
            }

    def samples(self):
        for sample_id in self.ids(180):
            x0 = round(self.random(), 2)
            x1 = round(self.gauss(self.one_of(-1, 1), 0.5), 2)
            row = {
                "x0": self.mostly(x0, 1.2, 3.0, share=0.02),
                "x1": x1,
                "x2": round(self.gauss(self.one_of(-1, 1), 0.5), 4),
                "x3": round(x1 / 2 + self.random(), 1),
                "x4": float(self.randrange(10_000, 40_000)),
                "x5": float(self.randrange(3)),
                "y": round(2 * x0 + abs(x1) + self.random(), 1),
                "y_curve": round(8 * abs(x0 - 0.4) + self.random(), 1),
            }
            labels = {
                "outcome": self.mostly(
                    1 if x1 + self.gauss(0, 1) > 0 else -1, None, 0, -(2**31)
                ),
                "category": self.mostly(self.randint(1, 3), None),
            }
            row = {
                name: self.mostly(value, *INVALID_FLOATS, share=0.02)
                for name, value in row.items()
            } | labels
            for copy_index in range(self.mostly(1, 2, 5)):
                yield row | {"sample_id": sample_id + copy_index * 10_001}

    def _download(self):
        fetched_on = self.one_of(
            date(2024, 6, 30),
            date(2024, 11, 29),
            date(2024, 12, 30),
            date(2024, 12, 31),
        )
        old_day = self.one_of(
            date(2022, 1, 1), date(2022, 12, 31), date(2023, 12, 31)
        ) + timedelta(self.randint(-1, 2))
        code = self.mostly(self.one_of("007", "7", "A b/ü"), *map(str, range(10, 16)))
        return (
            fetched_on,
            code,
            self.mostly(
                fetched_on - timedelta(self.randint(-2, 100)), old_day, share=0.25
            ),
        )

    def fund_quotes(self):
        for quote_no in self.ids(250):
            fetched_on, code, day = self._download()
            yield {
                "quote_no": quote_no,
                "fetched_on": fetched_on,
                "code": code,
                "value_type": self.one_of(
                    "revenue", "revenue", "revenue", "net_value", "Revenue", None
                ),
                "rpt_date": self.mostly(
                    str(day),
                    None,
                    "",
                    "2024-02-30",
                    "2024-6-1",
                    f"{day}\n",
                    "0000-01-01",
                ),
                "quote_text": self.mostly(
                    f"{self.uniform(-1, 3):.4f}",
                    None,
                    "--",
                    "1.",
                    " 1",
                    "1e2",
                    "NaN",
                    "0",
                    "-10000",
                    share=0.15,
                ),
            }

    def stock_bars(self):
        for bar_no in self.ids(300):
            fetched_on, code, day = self._download()
            prices = {
                f"{name}_price": self.figure(5, 9)
                for name in ("open", "close", "high", "low")
            }
            yield prices | {
                "bar_no": bar_no,
                "fetched_on": fetched_on,
                "code": code,
                "tran_date": self.mostly(day, None),
                "volume": self.figure(-100, 1000, 0),
                "amplitude": self.figure(0, 3),
                "change_rate": self.figure(-2, 2),
                "turnover_rate": self.figure(0, 1),
            }

    def company_reports(self):
        for row_no in self.ids(200):
            kind = self.one_of(*REPORT_FIGURES, "holders", "holders", "other")
            metrics = {
                name: self.figure(-5, 5)
                for name in REPORT_FIGURES.get(kind, ["shares", "share_pct"])
            }
            yield {
                "row_no": row_no,
                "fetched_on": date(2024, 5, self.randint(1, 3)),
                "report_kind": kind,
                "code": self.one_of("007", "7", "", None),
                "stat_date": self.one_of(date(2024, 3, 31), date(1, 1, 1), None),
                "short_name": self.one_of("O'Mill", "青山", None),
                "industry": self.one_of("tea", None),
                kind: self.mostly(
                    metrics | {"holder": self.one_of("A Trust", "B Fund", None)}, None
                ),
            }

    def host_metrics(self):
        # These local times do not exist in time zones where DST starts that night.
        start = datetime(2024, 3, 10, 1, 56)
        for host, n_samples in (
            ("a", 150),
            ("B", 40),
            ("é", 40),
            ("\N{GRINNING FACE}", 20),
            ("Ａ", 20),
            ("once", 1),
        ):
            for quarter_seconds in self.sample(range(2400), n_samples):
                ctime = start + timedelta(seconds=quarter_seconds / 4)
                row = {
                    "hostname": host,
                    "ctime": ctime,
                    "stored_at": ctime + timedelta(seconds=self.mostly(1, 600, 900)),
                    "cluster_name": self.mostly("north", "south"),
                    "is_master": self.mostly(host == "B", True),
                    "mem_used": self.mostly(self.randrange(2**40), None),
                    "cpu_sys": self.figure(0, 5),
                    "cpu_user": self.figure(0, 4),
                }
                yield from [row] * self.mostly(1, 2, 3)

    def job_status(self):
        for _ in range(160):
            job_no = self.randrange(40)
            parents = [f"J{job_no - offset}" for offset in (1, 1, 2, 3)]
            yield {
                "job_id": f"J{job_no}",
                "dt": date(2024, 12, self.randint(28, 30)),
                "job_type": self.one_of(0, 0, 0, 1, None),
                "cmd": self.one_of("run", None),
                "parameter_str": self.one_of(
                    "<AC_DATE> S",
                    "S",
                    "<AC_DATE> <AC_DATE> S",
                    f"<AC_DATE>{job_no}",
                    None,
                ),
                "status": self.mostly(self.one_of(0, 0, 1), None, -1, 7, share=0.12),
                "parent_ids": self.some_of(
                    *parents,
                    None,
                    "unknown",
                    self.mostly("J0", f"J{job_no}", "J39"),
                    most=2,
                ),
                "set_tables": self.some_of(
                    "core_a_f", "core_a_i", "core_a_f", "missing", None, most=2
                ),
            }

    def warehouse_objects(self):
        types = [
            "NUMBER(*,2)",
            "number(*)",
            "LONG",
            "LONG\n",
            "VARCHAR2(9 \tCHAR)",
            "CHAR(2 CHAR)",
            "FLOAT(53)",
            None,
        ]
        types += ["FLOAT(054)", f"FLOAT({'9' * 30})"]
        ids = self.ids(120)
        for obj_id in ids:
            columns = [
                {
                    "col_name": self.one_of("a", "b", None),
                    "col_type": column_type,
                    "col_default": self.one_of("''", "0", None),
                    "col_rule": self.one_of("NOT NULL ENABLE", "NOT NULL", None),
                }
                for column_type in types
            ]
            kind = self.one_of(
                "table", "table", "table", "table", "function", "view", "sequence"
            )
            base_name = self.one_of(
                "core_a", "core_a", "core_b", "Core_a", "core", "_", "x_y_z", "core_a_i"
            )
            suffix = self.one_of(
                "_f", "_f", "_f", "_i", "_f_ext", "_i_ext", "_i2_ext", "xf"
            )
            yield {
                "obj_id": obj_id,
                "schema_name": self.mostly("ods", "mart", "ODS", "public", share=0.25),
                "obj_name": ("fn_" if kind == "function" else "") + base_name + suffix,
                "obj_kind": kind,
                "parent_id": self.mostly(None, ids[0], ids[1], obj_id, -1, share=0.2),
                "partition_kind": self.one_of(None, None, "r", "l", "h", "R", ""),
                "num_rows": self.one_of(0, 5, 5, None),
                "size_bytes": self.one_of(2**40, 1, None),
                "column_list": self.some_of(*columns, None),
                "body": self.one_of("SELECT 1", "BEGIN\r\nEND;", "", None),
                "max_value": self.one_of(
                    None,
                    Decimal(-1),
                    Decimal(10**18 - 1),
                    Decimal(10**18),
                    Decimal(10**28 - 1),
                ),
                "data_dates": self.some_of(
                    date(2024, 12, 28), date(2024, 12, 29), None
                ),
            }

    def procedure_lines(self):
        headers = [
            "procedure {} is",
            ' PROCEDURE "{}"(a in int,',
            "procedure {} (a int := 1) as",
            None,
            "  ",
        ]
        lines = [
            *(
                " b out text) AS begin\r",
                "is",
                None,
                " \t",
                "x := 1;  END  {};",
                "pretend {}; end {}_2; end {}é",
            ),
            *(
                "\tdbms_output.put_line ('行' || a);",
                "DBMS_OUTPUT.PUT_LINE('a, b');",
                " x; DBMS_STATS.go;",
                "  end",
            ),
            *(
                "  insert into s.t-1  nologging x",
                "\r dbms_stats.go; -- $1 \\ %s",
                "{};",
            ),
        ]
        row_numbers = iter(range(2**40, 2**41))
        for schema, name in product(
            ["S", "T$"], [f"P${number}" for number in range(20)] + ["Q$", "过程"]
        ):
            for line_no in [*range(1, self.randint(2, 12)), 1, 3]:
                text = self.choice(
                    headers if line_no == 1 else lines[:2] if line_no == 2 else lines
                )
                row = {"schema_name": schema, "proc_name": name, "line_no": line_no}
                yield row | {
                    "row_no": next(row_numbers),
                    "line_text": text and text.replace("{}", name.lower()),
                }

    def table_constraints(self):
        texts = [
            *(
                None,
                "",
                ' CONSTRAINT "PK" PRIMARY KEY ("A",\n "B")\n USING INDEX ENABLE',
                "primary key (a) ENABLE",
            ),
            *(
                '\tUNIQUE ("A") ENABLE\n',
                "CHECK (a > 0)\n ENABLE",
                "UNIQUE (名)",
                "CONSTRAINT F FOREIGN KEY (A",
            ),
            'CONSTRAINT "F" FOREIGN KEY ("A")\n REFERENCES "S"."T" ("B") ON DELETE SET NULL ENABLE',
        ]
        for constraint_id in range(300):
            yield {
                "constraint_id": constraint_id,
                "obj_id": self.randrange(200),
                "constraint_text": self.choice(texts),
            }

    def source_tree(self):
        files = {
            "_app/main.c": b'#include "../inc/a.h"\r\n#include "missing.h"\nint main() { }',
            "_app/load.pc": b'#include "./../inc/b.h"\n',
            "inc/a.h": b'#include "b.h"\n',
            "inc/b.h": b'#include "a.h"\n#include "rows.h"\n',
            "inc/rows.h": b"typedef struct { int a; } row;",
            **{
                "empty.c": b"",
                "unread.c": None,
                "damaged.h": b"\x81",
                "notes.txt": b"text",
            },
        }
        for file_id, (path, content) in enumerate(files.items()):
            yield {
                "file_id": file_id,
                "file_path": path,
                "is_sql_header": "rows" in path,
                "file_bytes": content,
            }

    def warehouse_log(self):
        for log_no in self.ids(200):
            statement_parts = [
                self.one_of(
                    "", "", " \r\n", '/** a, \\ "b"\r\n**/ ', "/* c */", "-- d\r"
                ),
                self.one_of(
                    "CREATE FUNCTION ",
                    "create\tor  replace\nfunction ",
                    "DROP FUNCTION ",
                ),
                self.one_of(
                    "f",
                    "ods.f",
                    "ODS.f",
                    "mart.g",
                    "a.b.c",
                    "ods.",
                    ".f",
                    "scratch.f",
                    "ods.é",
                ),
                self.one_of(
                    "(x int)", " \n(", ";", "() /** e **/ CREATE FUNCTION risk.h("
                ),
            ]
            yield {
                "log_no": log_no,
                "logged_at": self.mostly(
                    datetime(2024, 12, 1)
                    + timedelta(self.randint(-1, 3), 0, self.one_of(0, 0, 1, 999_999)),
                    None,
                ),
                "user_name": self.one_of("etl", "", " x ", "#y", None),
                "class_name": self.mostly("pg_class", "pg_proc", None),
                "sub_type": self.mostly("TABLE", "table", None),
                "action_name": self.one_of("CREATE", "ALTER", "DROP"),
                "schema_name": self.one_of("ods", "mart", "public", "Mart", None),
                "obj_name": self.one_of("core_a_f", "core_b_f", "gone", "100%s", None),
                "statement_text": self.mostly("".join(statement_parts), None, ""),
            }

    def mail_messages(self):
        words = [
            "Tea ",
            "tea,",
            "OFFER ",
            "no ",
            "x_1 ",
            "ÉTÉ ",
            "ΟΔΟΣ ",
            "茶叶蛋",
            "𝒜𝒜 ",
            "½²³ ",
            "İll ",
            NBSP,
            "\n",
        ]
        recipients = [
            {"display_name": "Ada", "box": "ada@mail.example"},
            {"display_name": None, "box": None},
            None,
        ]
        for msg_id in self.ids(70):
            month = self.one_of(
                datetime(2024, 1, 1),
                datetime(2023, 10, 1),
                datetime(2024, self.randint(9, 11), 1),
            )
            row = {
                "msg_id": msg_id,
                "received_at": self.mostly(
                    month + timedelta(microseconds=self.randint(-1, 1)), None
                ),
                "folder": self.mostly(self.one_of("ham", "spam"), "Spam", None),
                "sender_name": self.one_of(" Bo ", f"\tBo{NBSP}", None),
                "sender_box": self.one_of(" <bo@mail.example>", None),
                "receivers": self.some_of(*recipients),
                "copy_to": self.some_of(
                    "Cy&nbsp;&lt;cy@mail.example&gt;",
                    "a&gt",
                    "b&nbsp",
                    "&lt;",
                    "",
                    None,
                ),
                "title": self.one_of("Hello", None),
                "body": self.mostly(self.jumble(*words, f"only{msg_id} "), None),
                "attachments": self.some_of(f"a{NBSP}b.pdf", "", None),
            }
            yield from [row] * self.mostly(1, 3)

    def embeddings(self):
        for vec_id in self.ids(70):
            vector = [self.gauss(5, 1 + dim / 16) for dim in range(64)]
            invalid_vectors = [
                None,
                [],
                vector[1:],
                [*vector, 0.0],
                *([*vector[1:], x] for x in INVALID_FLOATS),
            ]
            yield {
                "vec_id": vec_id,
                "embedding": self.mostly(
                    self.mostly(vector, [5.0] * 64), *invalid_vectors
                ),
            }

    def pages(self):
        ignored_title = "<title>no</title>"
        prefixes = [
            "",
            "<!DOCTYPE html>\n<HTML><head>",
            f"<!-- {ignored_title} -->",
            f"<script>'{ignored_title}'</script>",
        ]
        titles = [
            "<title> a &amp;amp; b\n</title>",
            "<TITLE lang=en><b>é</b></TITLE>",
            "<title></title>",
            "",
        ]
        for page_id in self.ids(30):
            page = (
                self.choice(prefixes)
                + self.choice(titles)
                + "<body><svg><title>drawing</title></svg>"
            )
            yield {"page_id": page_id, "html": self.mostly(page, None, "")}

    def customer(self):
        return [
            {"c_custkey": key, "c_mktsegment": name}
            for key, name in enumerate(["HOUSEHOLD", "household", None])
        ]

    def supplier(self):
        return []

    def orders(self):
        return [{"o_orderkey": 1, "o_orderdate": datetime(2024, 3, 10, 2, 30)}]

    def lineitem(self):
        return [{"l_orderkey": 1}] * 2

    def raw_files(self):
        for index in range(6):
            yield f"viewer_text/{index}.txt", self._delimited(
                "|", "1", "20", "M", "baker", "007"
            )
            yield f"rating_text/{index}.tsv", self._delimited(
                "\t", "1", "9" * 18, "5", "1710037800"
            )
            name = self.one_of("A.b_2.csv", "A.csv_2", "A")
            yield f"prices/{index}/{name}", self._delimited(
                ",", "2015-12-31", "1.5", "-2", "3", "4", "500", "6.25"
            )
            numbers = ["1.5", "-2E+3", "+7"][index % 3 :]
            yield f"matrix/{index}.txt", self._delimited(
                self.one_of(" \t", "\t"), *numbers
            )
            # In GB18030, this character's second byte is the same as the "|" delimiter.
            org_unit = ("12", "U1", "億", "1", "", "007")
            yield f"org_units/{index}.dat", self._delimited(
                "|", *org_unit, encoding="gb18030"
            )
            yield f"org_master/{index}.dat", self._delimited(
                "|", "1", "007", encoding="gb18030"
            )
            yield f"videos/{index}.html", self._video_page()
            yield f"videos/{index}b.html", self._video_page()
            for folder in ("rates", "news", "books", "notices"):
                yield f"{folder}/{index}/F1.old.html", self._page()
        for index in range(24):
            yield f"source/{index}/main.{self.one_of('pc', 'pc', 'pc', 'c', 'h', 'PC')}", self._source()
            for folder in ("digits_train", "digits_test"):
                yield f"{folder}/{self.mostly(self.randrange(3), 10, 'x')}_{index}.txt", self._bitmap()
        yield from _WATCH_LISTS.items()

    def _delimited(self, delimiter, *fields, encoding="utf-8"):
        edge_cases = [
            "",
            " 1",
            "1\r",
            "0",
            "٣",
            "9" * 19,
            "2013-01-01",
            "2016-01-01",
            "2014-02-29",
            ".5",
            "nan",
            delimiter,
        ]
        content = b""
        for _ in range(self.randrange(40)):
            line = delimiter.join(
                self.mostly(field, *edge_cases) for field in fields
            ).encode(encoding)
            content += self.mostly(
                line, b"", b" ", b"\r", line + b"\xff", share=0.15
            ) + self.one_of(b"\n", b"\r\n")
        return self.mostly(content[: self.one_of(None, -1)], None, b"")

    def _bitmap(self):
        lines = [
            "".join(self.choices("01", [500, 1], k=32))
            for _ in range(self.mostly(32, 31, 33))
        ]
        lines[0] = self.mostly("1" * 32, "1" * 31, "2" * 32)
        return self.mostly(
            self.one_of("\n", "\r\n").join(lines)
            + self.mostly(self.one_of("", "\r\n"), "\n\n"),
            None,
        )

    def _source(self):
        text = self.jumble(
            *[
                "/*",
                "*/",
                "/*/",
                "/* 注 */",
                "// c",
                "\n",
                "\r\n",
                " \n\t\n",
                ";",
                ";",
                " ",
                "{",
                "}",
                "x = '';",
            ],
            *["#if 0\n", "#if A\n", "#ifdef B\n", "#else\n", "#endif\n"],
            *["#include <sqlca.h>", "#include  <oci.h> \n\n"],
            *[
                "EXEC SQL ",
                "EXEC SQL ",
                "exec  sql ",
                "EXEC SQL DELETE ",
                "EXEC SQL delete from ",
                "fromage",
            ],
            *[
                "EXEC SQL INCLUDE SQLCA",
                " from dual",
                "FROMDUAL",
                "into:a",
                " :b",
                "(: c,:d:e)",
                " t@link)",
                "é@x;",
            ],
            most=80,
        )
        return self.mostly(text.encode("gbk"), None, b"", b"\x81")

    def _video_page(self):
        streams = [{"baseUrl": 'https://cdn.example/é"'}, {"id": 1}, None]
        data = {
            "accept_description": self.some_of("High", "低", None, most=6),
            "accept_quality": self.some_of(80, 16, None, most=6),
            "dash": self.mostly(
                {
                    "video": self.some_of(*streams, most=6),
                    "audio": self.some_of(*streams),
                },
                None,
            ),
        }
        payload = json.dumps({"data": self.mostly(data, None)})
        malformed = [
            payload[:-1],
            payload + ";",
            f"{payload},{payload}",
            f"{payload}]",
            f"[{payload}]",
            "",
        ]
        return f"<script>__playinfo__={self.mostly(payload, *malformed, share=0.3)}</script><script>__playinfo__="

    def _page(self):
        def render(template):
            options = [
                "By:é",
                f" <b>F1</b>&nbsp;&lt;{NBSP}",
                "",
                "F1 Prospectus",
                "a<!-- b -->c\r\nd",
                "𝒜" * 257,
            ]
            return "".join(
                template.format(self.choice(options)) for _ in range(self.randint(4, 6))
            )

        parts = [
            f"<DIV class='rates_main publish'><table><tr><th>h{render('<tr><td>{0}<TD>{0}</td>')}</table></div>",
            f"<div class=rates_main><table>{render('<tr><td>{}')}</table></div>",
            f"<table title='a>b' class=newsgrid><tr><td>{render('<span class=headline>{}</span>')}</table>",
            f"<ul class='bulletin tagged'>{render('<li><span class=post><i><a>{}</a></i></span>')}</ul>",
            f"<div class=book_card>{render('<p>{0}<a href=x>{0}</a>')}</div>",
            f"<div class=book_card>{render('<p>{}</p>')}</div>",
            f"<div class=book_intro>{render('{}<br>')}</div>",
            f"<ul class=notice>{render('<li><a href=?a&amp;b>{0}</a><a>{0}</a><b><a>{0}</a></b>')}</ul>",
        ]
        self.shuffle(parts)
        return self.mostly(
            f"<!-- {parts[0]} --><script>{parts[1]}</script>{''.join(parts[1:])}",
            None,
            b"<p>\xff",
        )


_WATCH_LISTS = {
    "catalog/stocks.yaml": """
stocks:
  - {code: 007, desc: 青山, share: 100}
  - {code: A b/ü, share: many}
  - {code: 10}
  - {code: '11'}
  - {code: 007}
  - {code: unknown}
  - {desc: no code}
  - just text
""",
    "catalog/funds.yaml": """
settings: {storage: db}
north:
  catalog: steady
  products: [{code: 007, share: 30, url: 'https://north.example/#/1'}, {code: 12, share: 029, agent: yes}]
south: {catalog: steady, products: [{code: A b/ü, share: 1.5, value_type: revenue}, {code: 13, share: -40}]}
west: {products: [{code: 7}, {code: 14}, {code: unknown}]}
east: {catalog: closed, products: none}
""",
    "catalog/draft.yaml": "stocks: [{code: '7",
    "catalog/list.yaml": "- code: 7",
    "catalog/legacy.yaml": b"stocks: [{code: 7, desc: \xff}]",
    "catalog/empty.yaml": "",
    "catalog/failed.yaml": None,
}
