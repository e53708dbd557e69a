"""Tests that PII detection matches the reference regexes and scores matches by context.

All addresses and numbers in this module are synthetic test data.
"""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm.personal_data import (
    BASE_RECOGNIZERS,
    RECOGNIZERS,
    find_personal_data,
)
from tallyworks.llm.queries import personal_data_report


def digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(numbers):
    return (
        sum(
            (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[n] if i % 2 else n
            for i, n in enumerate(numbers[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(digits(value)) <= 19 and is_luhn_valid(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


@settings(max_examples=1_500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.-+( é19", "@b.c", "0000", "4111 1111", "1.2.", "255", "+1 "]
        )
    ).map("".join)
)
def test_linear_time_patterns_match_reference_patterns(text):
    applicable = [
        recognizer
        for recognizer in BASE_RECOGNIZERS
        if re.search(recognizer.needs, text)
    ]
    assert [
        span[:3] for recognizer in applicable for span in recognizer.spans(text)
    ] == reference_spans(text)


def test_validates_checksums_and_scores_by_context(frame):
    cases = {
        "pay to DE89 3704 0044 0532 0130 00 NOW": [("iban", 7, 34, 0.85)],
        "pay to DE88 3704 0044 0532 0130 00": [],
        "amex 378282246310005": [("short_card", 5, 20, 0.65)],
        "amex 378282246310006": [],
        "just 378282246310005": [],
        "SSN 123-45-6789": [("ssn", 4, 15, 0.75)],
        "SSN 666-45-6789": [],
        "call (202) 555-0143": [("local_phone", 5, 19, 0.65)],
        "call +1 (202) 555-0143": [("phone", 5, 22, 0.95)],
        "at 12:30:45 from 2001:db8::8a2e:7334": [("ipv6", 17, 36, 0.5)],
        "version 1.2.3.4": [("ip", 8, 15, 0.25)],
        "server 1.2.3.4": [("ip", 7, 14, 0.95)],
    }
    rows = find_personal_data(frame(*cases)).collect()
    assert {
        row.text: [tuple(span) for span in row.personal_data] for row in rows
    } == cases


@pytest.mark.parametrize("run", ["a", "7", "1 ", "a."])
def test_scans_repetitive_input_in_linear_time(run):
    text = f"{run * 300_000} @ ,1.2.3.4"
    start_time = time.process_time()
    assert [
        span[0] for recognizer in RECOGNIZERS for span in recognizer.spans(text)
    ] == ["ip"]
    assert time.process_time() - start_time < 20
