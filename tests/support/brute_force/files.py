"""Sequential reference implementations of jobs that process text files, source code and HTML pages."""

import html
import json
import re
from collections import Counter
from datetime import date, datetime, timedelta
from html.parser import HTMLParser
from urllib.parse import quote_plus

import numpy as np

DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "", re.A)
            else None
        )
    except ValueError:
        return None


def _iter_lines(file, encoding="utf-8", errors="replace"):
    for line_no, line in enumerate(re.split(rb"\r?\n", file["file_bytes"]), 1):
        try:
            if line:
                yield line_no, line.decode(encoding, errors)
        except UnicodeDecodeError:
            yield line_no, ""


def _iter_records(tables, folder, pattern, **decode_options):
    for file in tables.files(folder):
        for line_no, line in _iter_lines(file, **decode_options):
            match = re.fullmatch(pattern, line, re.A)
            yield file, line_no, match.groups() if match else None


def viewer_profile_summary(tables):
    records = [
        fields
        for _, _, fields in _iter_records(
            tables, "viewer_text", r"\d{1,18}\|\d{1,3}" + r"\|([^|]*)" * 3
        )
    ]
    valid = list(filter(None, records))
    return [
        (
            len(valid),
            *(len({fields[i] for fields in valid}) for i in range(3)),
            len(records) - len(valid),
        )
    ]


def rating_file_load(tables):
    for file, line_no, fields in _iter_records(
        tables, "rating_text", r"(\d{1,18})\t(\d{1,18})\t([1-5])\t(\d{1,10})"
    ):
        if fields:
            yield file["file_id"], line_no, *map(int, fields[:3]), datetime(
                1970, 1, 1
            ) + timedelta(0, int(fields[3]))


def price_history_load(tables):
    for file, line_no, fields in _iter_records(
        tables, "prices", "([^,]*)" + f",({DECIMAL})" * 6
    ):
        day = fields and parse_iso_date(fields[0])
        if line_no > 1 and day and 2013 <= day.year <= 2015:
            yield file["file_id"], line_no, re.split(r"_|\.csv", file["file_name"])[
                0
            ], day, *map(float, fields[1:])


def matrix_file_load(tables):
    for file in tables.files("matrix"):
        lines = [
            (line_no, fields)
            for line_no, line in _iter_lines(file)
            if (fields := re.findall(r"[^ \t]+", line))
        ]
        for line_no, fields in lines:
            is_numeric = all(
                re.fullmatch(r"[-+]?\d+(\.\d+)?([eE][-+]?\d+)?", field, re.A)
                for field in fields
            )
            if is_numeric and len(fields) == len(lines[0][1]):
                yield file["file_id"], line_no, [
                    float(field) for field in fields[:-1]
                ], float(fields[-1])


def _parse_org_units(tables):
    return list(
        _iter_records(
            tables,
            "org_units",
            r"(\d{1,18})" + r"\|([^|]*)" * 5,
            encoding="gb18030",
            errors="strict",
        )
    )


def external_table_load(tables):
    reject_counts = Counter(
        file["file_id"] for file, _, fields in _parse_org_units(tables) if not fields
    )
    for file, line_no, fields in _parse_org_units(tables):
        status = "withheld" if reject_counts[file["file_id"]] > 10 else "loaded"
        yield file["file_id"], line_no, *(
            (status, int(fields[0]), *fields[1:])
            if fields
            else ("rejected", *[None] * 6)
        )


def org_reconciliation(tables):
    master_records = _iter_records(
        tables, "org_master", r"([^|]*)\|([^|]*)", encoding="gb18030", errors="strict"
    )
    master_keys = {fields for _, _, fields in master_records}
    for file, line_no, fields in _parse_org_units(tables):
        if fields and (fields[3], fields[5]) not in master_keys:
            yield file["file_id"], line_no, int(fields[0]), fields[1], fields[2]


def digit_knn_classify(tables):
    def read_images(folder):
        for file in tables.files(folder):
            bitmap_match = re.fullmatch(
                rb"([01]{32}\r?\n){31}[01]{32}(\r?\n)?", file["file_bytes"]
            )
            if bitmap_match and re.match("[0-9]_", file["file_name"]):
                pixels = np.frombuffer(b"".join(file["file_bytes"].split()), "u1")
                yield file["file_id"], int(file["file_name"][0]), pixels

    train_set = list(read_images("digits_train"))
    rows = []
    for file_id, digit, pixels in read_images("digits_test") if train_set else []:
        nearest = sorted(
            (int((pixels != other).sum()), other_id, label)
            for other_id, label, other in train_set
        )[:3]
        rows.append(
            (
                file_id,
                digit,
                Counter(label for _, _, label in nearest).most_common(1)[0][0],
                nearest[0][0],
            )
        )
    n_errors = sum(digit != predicted for _, digit, predicted, _ in rows)
    return [(*row, n_errors) for row in rows]


def read_sources(tables, *extensions):
    for file in tables.files("source"):
        try:
            if file["file_name"].endswith(extensions):
                yield file, file["file_bytes"].decode("gbk").replace("\r\n", "\n")
        except UnicodeDecodeError:
            continue


def _strip_comments(text):
    return re.sub(r"(?s)/\*.*?\*/", "", re.sub(r"//.*\n", "", text))


def source_strip_comments(tables):
    for file, text in read_sources(tables, ".pc", ".c", ".h"):
        stripped = re.sub(r"(?a)\n\s*\n", "\n", _strip_comments(text))
        yield file["file_id"], file["file_path"], stripped, len(text) - len(stripped)


def source_host_variables(tables):
    for file, text in read_sources(tables, ".pc"):
        statements = re.findall(r"(?a)EXEC\s+SQL\s+[^;]+;", _strip_comments(text))
        name_counts = Counter(
            name
            for sql in statements
            for name in re.findall(r"(?a)[\s=(,]:\s*([A-Za-z_]\w*)", sql)
        )
        yield from (
            (file["file_id"], name, count) for name, count in name_counts.items()
        )


def source_pattern_audit(tables):
    def search_statements(text, pattern):
        matches = (
            re.search(pattern, statement, re.A)
            for statement in re.findall(r"(?as)EXEC\s+SQL.+?;", text)
        )
        return [match[1] for match in matches if match]

    for file, text in read_sources(tables, ".pc", ".c"):
        findings = {
            "nested_if": [
                block
                for block in re.findall(r"(?as)#if\s+\w.*?#endif", text)
                if block.count("#if") > 1
            ],
            "nested_comment": [
                match[0]
                for match in re.finditer(r"(?s)/\*(.*?)\*/", text)
                if match[1].find("/*") > 0
            ],
            "sql_line_comment": search_statements(text, r"(//[^\n]*)\n"),
            "remote_table": search_statements(
                re.sub(r"(?s)/\*.*?\*/", "", text), r"(\w+@\w+)[;\s)]"
            ),
        }
        for rule, snippets in findings.items():
            yield from (
                (file["file_id"], rule, i, file["file_path"], snippet)
                for i, snippet in enumerate(snippets, 1)
            )


def source_sql_rewrite(tables):
    change_counts = []

    def replace(pattern, replacement, text, count=0):
        text, n_changes = re.subn(pattern, replacement, text, count=count, flags=re.A)
        change_counts.append(n_changes)
        return text

    def rewrite_statement(match):
        return replace(
            "(into|INTO):",
            r"\1 :",
            replace(r"\s*(from\s*dual|FROM\s*DUAL)", " ", match[0]),
        )

    for file, text in read_sources(tables, ".pc"):
        change_counts.clear()
        text = replace(
            r"exec\s+sql", "EXEC SQL", replace(r"=\s*''", "= 0 /*ESQL*/", text)
        )
        text = re.sub(r"(?a)EXEC\s+SQL[^;]+;", rewrite_statement, text)
        text = replace(
            r"EXEC\s+SQL\s+(delete|DELETE)\s+(?!from\b|FROM\b)(?=\w)",
            "EXEC SQL DELETE FROM ",
            text,
        )
        text = replace(
            r"EXEC\s+SQL\s+INCLUDE\s+SQLCA", "EXEC SQL INCLUDE sqlca", text, 1
        )
        text = replace(r"#include\s+<sqlca\.h>", "EXEC SQL INCLUDE sqlca;", text, 1)
        text = replace(r"#include\s+<oci\.h>\s*\n", "", text, 1)
        yield file["file_id"], file["file_path"], text, sum(change_counts)


class _Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.parent = parent
        self.content = []

    def is_a(self, tag, css_class=None):
        return self.tag == tag and css_class in (None, self.attributes.get("class"))

    def inside(self, tag, css_class):
        parent = self.parent
        return parent and (
            parent if parent.is_a(tag, css_class) else parent.inside(tag, css_class)
        )

    def children(self, tag):
        return [
            node for node in self.content if isinstance(node, _Node) and node.tag == tag
        ]

    def walk(self):
        yield self
        for node in self.content:
            yield from node.walk() if isinstance(node, _Node) else ()

    def raw_text(self):
        return "".join(
            node if isinstance(node, str) else node.raw_text() for node in self.content
        )

    def text(self):
        return self.raw_text().strip(" \t\n\f\r\xa0")


class _PageParser(HTMLParser):
    """Parse HTML into a node tree. Only table cells, rows, list items and paragraphs may omit their end tags."""

    ENDED_BY = {
        "td": {"td", "th"},
        "th": {"td", "th"},
        "tr": {"td", "th", "tr"},
        "li": {"li"},
        "p": {"p"},
    }

    def __init__(self, markup):
        super().__init__()
        self.root = self.current = _Node("", [], None)
        self.feed(markup.replace("\r\n", "\n"))
        self.close()

    def handle_starttag(self, tag, attrs):
        while self.current.tag in self.ENDED_BY.get(tag, ()):
            self.current = self.current.parent
        self.current.content.append(_Node(tag, attrs, self.current))
        if tag not in ("br", "meta", "img"):
            self.current = self.current.content[-1]

    def handle_endtag(self, tag):
        closed_node = (
            self.current if self.current.tag == tag else self.current.inside(tag, None)
        )
        self.current = closed_node.parent if closed_node else self.current

    def handle_data(self, data):
        self.current.content.append(data)


def _pages(tables, folder):
    for file in tables.files(folder):
        nodes = list(
            _PageParser(file["file_bytes"].decode("utf-8", "replace")).root.walk()
        )
        yield file["file_id"], file["file_name"].split(".")[0], nodes


def exchange_rate_rows(tables):
    for file_id, _, nodes in _pages(tables, "rates"):
        rows = [
            node.children("td")
            for node in nodes
            if node.is_a("tr") and node.inside("div", "rates_main publish")
        ]
        yield from (
            (file_id, i, [cell.text() for cell in row])
            for i, row in enumerate(filter(None, rows), 1)
        )


def news_headlines(tables):
    def detect_layout(node):
        if node.is_a("span", "headline") and node.inside("table", "newsgrid"):
            return "grid"
        post = node.is_a("a") and node.inside("span", "post")
        return "list" if post and post.inside("ul", "bulletin tagged") else None

    for file_id, _, nodes in _pages(tables, "news"):
        headlines = [node for node in nodes if detect_layout(node) and node.text()]
        yield from (
            (file_id, i, detect_layout(node), node.text())
            for i, node in enumerate(headlines, 1)
        )


def fund_notice_links(tables):
    for file_id, code, nodes in _pages(tables, "notices"):
        links = [
            a
            for a in nodes
            if a.is_a("a")
            and a.parent.is_a("li")
            and a.parent.parent.is_a("ul", "notice")
        ]
        for link_no, link in enumerate(links, 1):
            if code in link.text() and "Prospectus" not in link.text():
                yield file_id, link_no, code, link.attributes.get("href"), link.text()


def book_catalog_load(tables):
    for file_id, book_no, nodes in _pages(tables, "books"):
        fields = next(
            (node.children("p") for node in nodes if node.is_a("div", "book_card")), []
        )
        intro = next(
            (node.content for node in nodes if node.is_a("div", "book_intro")), []
        )
        if len(fields) >= 5:
            genre = next(
                (node.text() for node in fields[2].walk() if node.is_a("a")), None
            )
            description = next((part for part in intro if isinstance(part, str)), "")
            description = description[:255] if len(description) > 256 else description
            yield file_id, book_no, fields[0].text(), fields[1].text()[
                3:
            ], genre, fields[4].text()[3:], description


def book_refetch_addresses(tables):
    attempted = {
        file["file_name"].split(".")[0]
        for file in tables.rows("raw_files")
        if file["folder"] == "books"
    }
    for book_no in attempted - {book[1] for book in book_catalog_load(tables)}:
        path = f"/html/{quote_plus(book_no[:-3])}/{quote_plus(book_no)}/"
        yield book_no, f"https://books.example{path}", path


def page_titles(tables):
    for page in tables.rows("pages"):
        head = re.sub(
            r"(?is)<!--.*?-->|<script.*?</script>|<body.*", "", page["html"] or ""
        )
        title = re.search(r"(?is)<title[^>]*>(.*?)</title>", head)
        yield page["page_id"], html.unescape(title[1]) if title else None


def page_selection_rows(tables):
    for page in tables.rows("pages"):
        menus = (
            node
            for node in _PageParser(page["html"] or "").root.walk()
            if node.is_a("nav")
        )
        links = dict.fromkeys(
            node for menu in menus for node in menu.walk() if node.is_a("a")
        )
        for row_no, link in enumerate(links, 1):
            yield page["page_id"], row_no, [link.text()], (
                [link.attributes["href"]] if "href" in link.attributes else []
            )


def video_stream_info(tables):
    for file in tables.files("videos"):
        after_marker = (
            file["file_bytes"].decode("utf-8", "replace").partition("__playinfo__=")[2]
        )
        embedded_json, terminator, _ = after_marker.partition("</script><script>")
        try:
            payload = json.loads(embedded_json if terminator else "")
        except ValueError:
            continue
        data = (payload.get("data") if isinstance(payload, dict) else None) or {}
        dash = data.get("dash") or {}
        stream_lists = (
            data.get("accept_description") or [],
            data.get("accept_quality") or [],
            dash.get("video") or [],
        )
        audio = (dash.get("audio") or [None])[0] or {}
        for level, name, code, video in zip(range(4), *stream_lists):
            yield file["file_id"], level, name, code, (video or {}).get(
                "baseUrl"
            ), audio.get("baseUrl")
