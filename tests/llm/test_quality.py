"""Tests for exact text statistics and likelihood-ratio quality classification of held-out text."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.quality import fit_log_ratios, score_quality
from tallyworks.llm.queries import quality_report
from tests.support.compare import assert_same_rows


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    window_counts = Counter(windows)
    repeated = {
        i + offset
        for i, window in enumerate(windows)
        if window_counts[window] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def ngrams(text):
    data, words = text.encode(), text.split()
    return [
        *words,
        *zip(words, words[1:]),
        *(data[i : i + 4] for i in range(len(data) - 3)),
    ]


def test_score_is_mean_log_ratio_of_target_and_raw_distributions(frame):
    texts = ["good plain words", "more plain words é", "buy now !!! buy now", "hi", ""]
    docs = frame(*texts)
    raw, target = (
        Counter(gram for text in corpus for gram in ngrams(text))
        for corpus in (texts, texts[:2])
    )
    scale = target.total() / raw.total()
    scores = [
        [np.log((target[gram] + 1) / (raw[gram] * scale + 1)) for gram in ngrams(text)]
        or [0]
        for text in texts
    ]
    scored = score_quality(docs, fit_log_ratios(docs, docs.filter("doc_id < 2")))
    assert_same_rows(
        scored.select("doc_id", "quality.score"),
        [(n, float(np.mean(s))) for n, s in enumerate(scores)],
    )


@pytest.mark.parametrize("max_trusted", [1_000_000, 100])
def test_predictions_match_held_out_labels(spark, sample_tables, max_trusted):
    data_dir = sample_tables.folder.with_name("sf0.01")
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    trusted = labels.filter("quality = 1 AND doc_id % 2 = 0")
    log_ratios = fit_log_ratios(
        docs, trusted, stratum_col="lang", max_trusted=max_trusted
    )
    scored = score_quality(docs, log_ratios, output_col="verdict").join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    rates_df = (
        scored.filter("NOT verdict.base_failed")
        .groupBy("quality")
        .agg(F.avg(F.col("verdict.kept").cast("int")))
    )
    pass_rates = dict(rates_df.collect())
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


def test_logs_languages_without_trusted_text(spark, caplog):
    rows = [(1, "some words", "en"), (2, "andere Worte", "de"), (3, "unknown", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fit_log_ratios(docs, docs.filter("lang = 'en'"), stratum_col="lang", bucket_bits=8)
    assert "no trusted text" in caplog.text and caplog.text.rstrip().endswith(
        ": None, de"
    )
