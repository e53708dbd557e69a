"""Credential detection and redaction using a trigram index.

The index is partitioned by document, as in code search engines. Each batch of texts has its own
postings, so posting lists do not grow with the corpus, frequent trigrams do not become hot keys,
and candidates are verified locally. No shuffle is needed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.batches import map_text_batches
from tallyworks.llm.trigrams import TrigramIndex, build_trigram_query

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that reports the leftmost, non-overlapping matches of ``pattern`` under ``re.ASCII``.

    A match whose capture ``group`` is shorter than ``min_length`` is discarded, and its span is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# A complete key matches through its END line, regardless of content. A truncated key matches its headers and base64
# lines, where newlines and slashes may be JSON-escaped. A BEGIN line followed by neither is ignored as a mere mention.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_BODY = rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL}"
_LINE_END = r"(?:[\r\n]|\\+[rn])"
_GAP = rf"(?:[ \t]|{_LINE_END})*+"
_BASE64 = r"(?:[A-Za-z0-9+/=]|\\+/)"
_TRUNCATED_KEY_BODY = (
    rf"(?:{_GAP}(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+)*+(?:{_GAP}{_BASE64}{{24,}}+)++"
    rf"""(?:{_LINE_END}++{_BASE64}++(?={_LINE_END}|["']|\Z))?"""
)

# The base rules plus the published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_api_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s:/@]*+:[^\s/@]{4,}+@"),
)


class SecretScanner:
    """Scans batches of texts with compiled rules, using trigram queries as a prefilter."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = [
            (
                rule,
                re.compile(rule.pattern, re.ASCII),
                build_trigram_query(rule.pattern),
            )
            for rule in rules
        ]
        self._trigrams = set().union(*(query.trigrams() for _, _, query in self._rules))

    def scan(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the (kind, start, end) spans of each text, sorted by start offset and then rule order."""
        index = TrigramIndex(texts, self._trigrams)
        strings = texts.to_pylist()
        findings = [[] for _ in strings]
        for rule, pattern, query in self._rules:
            for row in index.search(query):
                matches = pattern.finditer(strings[row])
                findings[row] += [
                    (rule.kind, *m.span())
                    for m in matches
                    if len(m[rule.group] or "") >= rule.min_length
                ]
        return [sorted(spans, key=lambda span: span[1]) for spans in findings]


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Add a column of (kind, start, end) secret spans, sorted by start offset and then rule order.

    A rule runs only on texts that match its trigram query, or on all texts if it requires no trigrams.
    Offsets are in code points and end-exclusive. Null and empty texts have no spans. Texts are never
    truncated and duplicate rows are preserved. An existing ``output_col`` is overwritten.
    """
    scanner = SecretScanner(rules)
    return docs.withColumn(
        output_col,
        map_text_batches(
            lambda texts: pa.array(scanner.scan(texts), _SPANS_ARROW_TYPE),
            _SPANS_SCHEMA,
            text_col,
        ),
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    marker: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Replace each secret in ``text_col`` with ``marker``, merging overlapping spans.

    All rows and columns are preserved. Texts without secrets, including null and empty texts, are unchanged.
    """
    scanner = SecretScanner(rules)

    def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, scanner.scan(texts))
        return pa.array(
            [
                redact(text.as_py(), spans) if spans else None
                for text, spans in text_spans
            ],
            pa.string(),
        )

    return docs.withColumn(
        text_col,
        F.coalesce(map_text_batches(redact_batch, "string", text_col), F.col(text_col)),
    )
