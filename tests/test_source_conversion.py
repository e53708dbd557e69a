"""Tests for converting C sources with embedded SQL, using synthetic source files."""

import pytest
from pyspark.sql import functions as F

from tallyworks.plans.source_code.conversion import convert_sources
from tallyworks.plans.source_code.declarations import BEGIN_DECLARE as BEGIN
from tallyworks.plans.source_code.declarations import END_DECLARE as END
from tallyworks.plans.source_code.pieces import split_into_segments, concat_segments
from tallyworks.plans.source_code.tree import read_sources, filter_decoded
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.compare import assert_same_rows

UNCHANGED = None

# Maps each file path to (source, expected output). Whitespace is normalized before comparison.
CASES = {
    "nested.c": (
        "#if 1\na;\n#if 0\nb;\n#ifdef X\nc;\n#endif\n#else\nd;\n#endif\n#else\ne;\n#endif\nf;",
        "a; d; f;",
    ),
    "undefined.c": (
        "#ifdef X\n#if NOWHERE\na;\n#else\nb;\n#endif\n#endif",
        "#ifdef X b; #endif",
    ),
    "defined.c": (
        "#include <limits.h>\n#if IN_TREE\na;\n#endif\n#if INT_MAX\nb;\n#endif",
        UNCHANGED,
    ),
    "uncertain.c": (
        "#if 0\na;\n#elif B\nb;\n#endif\n/*\n#if 0\n#endif */\n#if 0\nnever closed;",
        UNCHANGED,
    ),
    "locals.pc": (
        "int f(long id, char name[], int other) { int a, b = 1; char c[2] = {0}; int unused;\n"
        "EXEC SQL SELECT '}:unused' INTO :b, :c FROM DUAL // why\nWHERE x = :id AND y = :name; return b; }",
        f"int f(long id_in, char *name_in, int other) {{ {BEGIN} long id = id_in; char *name = name_in; "
        f"int a, b = 1; char c[2] = {{0}}; {END} int unused; "
        "EXEC SQL SELECT '}:unused' INTO :b, :c WHERE x = :id AND y = :name; return b; }",
    ),
    "scopes.pc": (
        "static long total; int f() { int n; } int g() { int n; exec sql fetch c into:n, :total; }",
        f"{BEGIN} static long total; {END} int f() {{ int n; }} "
        f"int g() {{ {BEGIN} int n; {END} EXEC SQL fetch c into :n, :total; }}",
    ),
    "declared.pc": (
        f"int f() {{ {BEGIN} int n; {END} EXEC SQL FETCH c INTO :n; }}",
        UNCHANGED,
    ),
    "spelling.pc": (
        "#define SHORT 1\n#define LONG a, \\\n b\nEXEC SQL CALL f(: a, ' : b');",
        "#define SHORT 1 EXEC SQL DEFINE LONG a, \\ b; EXEC SQL CALL f(:a, ' : b');",
    ),
    "types.pc": (
        "typedef struct { int a; } row; int plain; struct pair { int b; };",
        f"{BEGIN} typedef struct {{ int a; }} row; {END} int plain; {BEGIN} struct pair {{ int b; }}; {END}",
    ),
    "prototypes.c": (
        "int known(void); int a() { b(1); known(); /* c() */ } char *b(int n) { b(n); } "
        "int known() { } int c() { a(); }",
        "int known(void); /*ESQL*/char *b(int n); int a() { b(1); known(); /* c() */ } char *b(int n) { b(n); } "
        "int known() { } int c() { a(); }",
    ),
    "old_style.c": ("int f(a, b)\nchar *b;\nint a;\n{ }", "int f(int a, char *b) { }"),
    "platform.c": (
        "#include <stdio.h>\n#include <oci.h>\nstruct stat s; char c = ''; char *e = strerror(1);",
        "#include <stdio.h> #include <string.h> #include <sys/stat.h> struct stat s; char c = 0 /*ESQL*/; "
        "char *e = strerror(1);",
    ),
    "inc/rows.h": (
        "#define IN_TREE 1\ntypedef struct { int a; } row;",
        f"#define IN_TREE 1 #ifndef __INCLUDE_IN_C__ {BEGIN} #endif typedef struct {{ int a; }} row; "
        f"#ifndef __INCLUDE_IN_C__ {END} #endif",
    ),
    "inc/all.h": (
        '#include "./rows.h"\nstruct other { int a; };',
        '#ifndef __INCLUDE_IN_C__ EXEC SQL INCLUDE "rows.h"; #else #include "rows.h" #endif struct other { int a; };',
    ),
    "src/sql.h": ("EXEC SQL INCLUDE sqlca;", UNCHANGED),
    "src/user.pc": (
        '#include <sqlca.h>\n#include "../inc/rows.h"\n#include "rows.h"\n#include "sql.h"',
        'EXEC SQL INCLUDE sqlca; EXEC SQL INCLUDE "../inc/rows.h"; #include "rows.h" EXEC SQL INCLUDE "sql.h";',
    ),
    "user.c": (
        '#include "inc/rows.h"',
        '#define __INCLUDE_IN_C__ TRUE #include "inc/rows.h"',
    ),
    "outer.h": (
        '#include "inc/all.h"',
        '#ifndef __INCLUDE_IN_C__ EXEC SQL INCLUDE "inc/all.h"; #else #include "inc/all.h" #endif',
    ),
    "indirect.c": (
        '#include "outer.h"',
        '#define __INCLUDE_IN_C__ TRUE #include "outer.h"',
    ),
    "indirect.pc": ('#include "outer.h"', 'EXEC SQL INCLUDE "outer.h";'),
    "empty.pc": ("", UNCHANGED),
}


@pytest.fixture(scope="module")
def converted(spark):
    rows = [
        (file_id, path, source)
        for file_id, (path, (source, _)) in enumerate(CASES.items())
    ]
    sources_df = spark.createDataFrame(
        rows, "file_id long, file_path string, text string"
    )
    converted_df = convert_sources(
        sources_df, F.col("file_path") == "inc/rows.h", ["NOWHERE"]
    )
    return {row.file_path: row for row in converted_df.collect()}


@pytest.mark.parametrize("path", CASES)
def test_conversion(converted, path):
    source, expected = CASES[path]
    assert " ".join(converted[path].text.split()) == " ".join(
        (expected or source).split()
    )


def test_conversion_reports_metrics(converted):
    assert converted["nested.c"].n_conditionals == 2
    assert converted["defined.c"].n_unresolved == 2
    assert converted["locals.pc"].n_declared == 4
    assert converted["prototypes.c"].n_prototypes == 1
    assert converted["src/user.pc"].n_includes == 2


def test_split_and_concat_segments_round_trip(spark, tables, sample_tables):
    for dataset in (write_edge_case_tables(tables), sample_tables):
        sources_df = filter_decoded(
            read_sources(spark, dataset.path, None, ["pc", "c", "h"])
        )
        assert_same_rows(concat_segments(split_into_segments(sources_df)), sources_df)
