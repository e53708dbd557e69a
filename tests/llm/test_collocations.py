"""Test that level-wise mining finds the same phrases and counts as brute-force enumeration."""

import random
import re
from collections import Counter
from tallyworks.llm.collocations import rank_collocations
from tallyworks.llm.queries import top_collocations
from tests.support.compare import assert_same_rows

PHRASE_SCHEMA = "lang string, phrase string, count long, n long, n_words int"


def brute_force(texts, min_count, max_words):
    counts, word_totals = Counter(), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            word_totals[lang] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + size]), size)
                    for i in range(len(words) - size + 1)
                )
    return [
        (lang, phrase, n, word_totals[lang], size)
        for (lang, phrase, size), n in counts.items()
        if n >= min_count
    ]


def random_text(rng, n_words):
    terms = [
        "The",
        "the",
        "of",
        "é",
        "É",
        "new york",
        "a a",
        "\U0001f600",
        "￮",
        "x\x00y",
        "as well as that",
    ]
    words = (
        rng.choice(terms) if rng.random() < 0.7 else f"w{rng.randrange(400)}"
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + ["\t ", ". ", ",", "\r\n", "\x0b"])
        for word in words
    )


def test_ranking_handles_ties_subsumed_phrases_and_int64_overflow(spark):
    scale = 10**16
    counts = {
        "a": 900,
        "b": 900,
        "c": 900,
        "a b": 100,
        "b c": 100,
        "a b c": 80,
        "b a": 101,
        "b a c": 80,
        "a c": 101,
    }
    rows = [
        ("en", phrase, count * scale, 7, len(phrase.split()))
        for phrase, count in counts.items()
    ]
    ranked = rank_collocations(spark.createDataFrame(rows, PHRASE_SCHEMA), top=3)
    expected = [
        ("a b c", 80, 900, 100, 160_000),
        ("b a c", 80, 900, 101, 159_840),
        ("a c", 101, 900, 900, 112_222),
    ]
    assert_same_rows(
        ranked,
        [
            ("en", rank, phrase, count * scale, left * scale, right * scale, 7, score)
            for rank, (phrase, count, left, right, score) in enumerate(expected, 1)
        ],
    )
