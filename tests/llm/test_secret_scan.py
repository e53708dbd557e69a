"""Tests that the trigram index has no false negatives and redaction removes all secrets.

All credentials in this module are synthetic test data.
"""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.queries import secret_report
from tallyworks.llm.secret_scan import RULES, find_secrets, redact_secrets
from tallyworks.llm.trigrams import FULL_SCAN, TrigramIndex, build_trigram_query
from tests.support.compare import assert_same_rows

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}

TEXTS = st.lists(st.sampled_from(["abc", "bA", "CAB", *"abcé "]), max_size=6).map(
    "".join
)
PATTERNS = st.recursive(
    st.sampled_from(
        [
            "abc",
            "bA",
            "a",
            "é",
            "[ab]",
            "[^a]",
            "[a-c]",
            ".",
            r"\b",
            r"\w",
            "(?=a)",
            "(?i:cab)",
        ]
    ),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=3).map("".join),
        st.tuples(children, children).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(
            children, st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{4}"])
        ).map(lambda p: "({}){}".format(*p)),
    ),
    max_leaves=6,
)


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    return TrigramIndex(pa.array(texts), query.trigrams()).search(query).tolist()


@settings(max_examples=500, deadline=None)
@given(PATTERNS, st.lists(TEXTS, min_size=1))
def test_candidates_include_all_matching_texts(pattern, texts):
    matching = {
        row for row, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching <= set(candidates(pattern, texts))


def test_index_prunes_texts_without_required_trigrams():
    texts = ["an API_KEY", "ap", "ikey", "monkey api", "my Passwd", "apikey"]
    assert candidates(RULES[0].pattern, texts) == [0, 4, 5]


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == FULL_SCAN
    ] == ["hex"]


def test_detects_additional_credential_types(frame):
    cases = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTm90IGEga2V5\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "0-X" * 5,
        "google_api_key": "AIza" + "X" * 35,
        "stripe_key": "sk_live_" + "X" * 24,
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "bearer": "Authorization: Bearer " + "X" * 20,
        "url_password": "://nobody:nothing@",
    }
    rows = (
        find_secrets(frame(*(f"é {secret} ." for secret in cases.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.secrets for row in rows] == [
        [(kind, 2, 2 + len(secret))] for kind, secret in cases.items()
    ]


def test_redaction_merges_overlaps_and_preserves_other_text(frame):
    docs = frame(
        None, "", "clean token", f'é token = "{"ab12" * 10}" and AKIA{"X" * 16}!'
    )
    redacted = redact_secrets(docs)
    assert_same_rows(
        redacted,
        [(0, None), (1, ""), (2, "clean token"), (3, 'é [REDACTED]" and [REDACTED]!')],
    )
    assert find_secrets(redacted).filter("size(secrets) > 0").isEmpty()


def test_fully_redacts_private_keys_and_long_passwords(frame):
    begin, end = (f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END"))
    body = ["Tm90/GEga2V5+XYZ" * 4] * 3 + ["Tm90=="]
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00", ""]
    keys = [
        line_end.join([begin, *header_lines, *body, *footer_lines]).replace("/", slash)
        for line_end, slash in (("\n", "/"), ("\r\n", "/"), ("\\n", "\\/"))
        for header_lines in ([], headers)
        for footer_lines in ([], [end])
    ]
    cases = {f'key "{key}"\nand prose': 'key "[REDACTED]"\nand prose' for key in keys}
    cases[f"ftp://{'u' * 100}:{'p' * 5000}@host"] = "ftp[REDACTED]host"
    prose = f"Such a file starts with {begin} and must be kept\nwell hidden. "
    cases |= {
        prose: prose,
        prose * 20_000: prose * 20_000,
        prose + keys[1]: f"{prose}[REDACTED]",
    }
    assert_same_rows(redact_secrets(frame(*cases)), enumerate(cases.values()))
