"""Brute-force reference implementations of itemset mining, decision trees, naive Bayes and distribution functions."""

import math
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from statistics import NormalDist, fmean, pstdev

import numpy as np
import regex


def all_finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def deduplicate_bars(tables, *required_columns):
    latest_first = sorted(tables.rows("stock_bars"), key=lambda bar: -bar["bar_no"])
    earliest_by_key = {
        (bar["code"], bar["tran_date"]): bar for bar in latest_first if bar["tran_date"]
    }
    return [
        bar
        for bar in earliest_by_key.values()
        if all_finite(*(bar[name] for name in required_columns))
    ]


def _get_valid_ratings(tables):
    return [row for row in tables.rows("ratings") if row["rating"] in (1, 2, 3, 4, 5)]


def _build_baskets(ratings):
    return [
        frozenset(row["item_id"] for row in rows)
        for rows in group_by(ratings, "user_id").values()
    ]


def _mine_frequent_itemsets(baskets, min_count, prefix=()):
    counts = Counter(
        item for basket in baskets for item in basket if not prefix or item > prefix[-1]
    )
    for item, count in counts.items():
        if count >= min_count:
            yield (*prefix, item), count
            yield from _mine_frequent_itemsets(
                [basket for basket in baskets if item in basket],
                min_count,
                (*prefix, item),
            )


def frequent_itemsets(tables):
    baskets = _build_baskets(tables.rows("ratings"))
    return [
        (list(items), len(items), n, n / len(baskets))
        for items, n in _mine_frequent_itemsets(baskets, len(baskets) / 2)
    ]


def association_rules(tables):
    itemsets = frequent_itemsets(tables)
    counts = {tuple(items): n for items, _, n, _ in itemsets}
    for items, size, n, support in itemsets:
        for antecedent in (
            subset
            for length in range(1, size)
            for subset in combinations(items, length)
        ):
            if 10 * n >= 7 * counts[antecedent]:
                yield list(antecedent), [
                    item for item in items if item not in antecedent
                ], support, n / counts[antecedent]


def frequent_patterns_by_count(tables):
    baskets = set(
        _build_baskets(row for row in tables.rows("ratings") if row["rating"] in (4, 5))
    )
    return [
        (list(items), n)
        for items, n in _mine_frequent_itemsets(baskets, max(len(baskets) / 20, 3))
    ]


def beta_posterior(tables):
    @cache
    def compute_posterior_grid(a, b):
        # For integer parameters, P(Beta(a, b) <= x) is the probability of at least a successes in a + b - 1 trials.
        n, x = a + b - 1, np.arange(1, 100)[:, None] / 100
        k = np.arange(n + 1)
        log_coeffs = np.array(
            [
                -math.lgamma(successes + 1) - math.lgamma(n - successes + 1)
                for successes in k
            ]
        )
        log_mass = log_coeffs + k * np.log(x) + (n - k) * np.log(1 - x)
        mass = np.exp(log_mass - log_mass.max(axis=1, keepdims=True))
        cdf = [0.0, *(mass[:, a:].sum(axis=1) / mass.sum(axis=1)).tolist(), 1.0]
        weights = [point ** (a - 1) * (100 - point) ** (b - 1) for point in range(101)]
        total = sum(weights)
        return [
            (point, a, b, weights[point] / total, cdf[point]) for point in range(101)
        ]

    for item, rows in group_by(_get_valid_ratings(tables), "item_id").items():
        likes = sum(row["rating"] >= 4 for row in rows)
        yield from (
            (item, *point)
            for point in compute_posterior_grid(1 + likes, 1 + len(rows) - likes)
        )


def user_like_intervals(tables):
    @cache
    def compute_credible_interval(likes, dislikes):
        # With x = sin(t)^2 the density becomes smooth, so the midpoint rule can integrate it.
        edges = np.arcsin(np.sqrt(np.arange(101) / 100))
        t = edges[:-1, None] + np.diff(edges)[:, None] * (np.arange(400) + 0.5) / 400
        log_density = 2 * likes * np.log(np.sin(t)) + 2 * dislikes * np.log(np.cos(t))
        cum_mass = np.cumsum(
            np.exp(log_density - log_density.max()).sum(axis=1) * np.diff(edges)
        )
        return [
            (int(np.searchsorted(cum_mass, quantile * cum_mass[-1])) + 1) / 100
            for quantile in (0.05, 0.95)
        ]

    for user, rows in group_by(_get_valid_ratings(tables), "user_id").items():
        likes = sum(row["rating"] >= 4 for row in rows)
        dislikes = len(rows) - likes
        yield user, likes + 0.5, dislikes + 0.5, (likes + 0.5) / (
            len(rows) + 1
        ), *compute_credible_interval(likes, dislikes)


def gaussian_scores(tables):
    for code, bars in group_by(deduplicate_bars(tables, "change_rate"), "code").items():
        rates = [bar["change_rate"] for bar in bars]
        model = NormalDist(fmean(rates), pstdev(rates))
        for bar, rate in zip(bars, rates):
            scores = (
                (model.pdf(rate), model.cdf(rate), model.inv_cdf(0.05))
                if model.stdev
                else (None,) * 3
            )
            yield code, bar["tran_date"], *scores


ATTRIBUTES = ("gender", "occupation", "decade")


def _join_ratings_with_viewers(tables):
    viewers = {
        row["user_id"]: row | {"decade": row["age"] and row["age"] // 10}
        for row in tables.rows("viewers")
    }
    ratings = sorted(_get_valid_ratings(tables), key=lambda row: row["line_no"])
    return [
        row | viewers[row["user_id"]] for row in ratings if row["user_id"] in viewers
    ]


def _entropy(rows):
    return -sum(
        n / len(rows) * math.log2(n / len(rows))
        for n in Counter(row["rating"] for row in rows).values()
    )


def _compute_information_gains(rows, features):
    base_entropy = _entropy(rows)
    gains = {
        name: base_entropy
        - sum(
            len(subset) / len(rows) * _entropy(subset)
            for subset in group_by(rows, name).values()
        )
        for name in features
    }
    max_gain = max(gains.values(), default=0)
    return gains, (
        next(name for name in features if gains[name] >= max_gain - 1e-12)
        if max_gain > 1e-12
        else None
    )


def information_gain(tables):
    rows = _join_ratings_with_viewers(tables)
    gains, best_feature = _compute_information_gains(rows, ATTRIBUTES if rows else [])
    base_entropy = _entropy(rows)
    return [
        (
            name,
            len(group_by(rows, name)),
            base_entropy,
            base_entropy - gain,
            gain,
            name == best_feature,
        )
        for name, gain in gains.items()
    ]


def id3_tree(tables):
    def build_subtree(path, rows, features):
        _, best_feature = _compute_information_gains(rows, features)
        children = [
            build_subtree(
                [*path, best_feature if value is None else f"{best_feature}={value}"],
                subset,
                [name for name in features if name != best_feature],
            )
            for value, subset in (
                group_by(rows, best_feature) if best_feature else {}
            ).items()
        ]
        majority_class = Counter(row["rating"] for row in rows).most_common(1)[0][0]
        n_leaves = sum(child[0][4] for child in children) or 1
        height = max((child[0][5] + 1 for child in children), default=0)
        return [
            (path, best_feature, len(rows), majority_class, n_leaves, height),
            *(node for child in children for node in child),
        ]

    rows = _join_ratings_with_viewers(tables)
    return build_subtree([], rows, ATTRIBUTES) if rows else []


def tokenize_messages(tables):
    messages = {row["msg_id"]: row for row in tables.rows("mail_messages")}
    for msg_id, row in messages.items():
        tokens = regex.findall(r"[\p{L}\p{N}_]+", row["body"] or "")
        yield msg_id, row["folder"], Counter(
            token.lower() for token in tokens if len(token) > 2
        )


def _fit_naive_bayes(messages):
    class_counts = Counter(folder for _, folder, _ in messages)
    doc_freqs = {
        label: Counter(
            word for _, folder, words in messages if folder == label for word in words
        )
        for label in ("ham", "spam")
    }
    totals = {label: freqs.total() for label, freqs in doc_freqs.items()}
    return (
        class_counts,
        doc_freqs,
        lambda label, word: math.log(
            (1 + doc_freqs[label][word]) / (2 + totals[label])
        ),
    )


def spam_word_model(tables):
    class_counts, doc_freqs, log_p = _fit_naive_bayes(
        [
            message
            for message in tokenize_messages(tables)
            if message[1] in ("ham", "spam")
        ]
    )
    for word in doc_freqs["ham"] + doc_freqs["spam"]:
        log_probs = log_p("ham", word), log_p("spam", word)
        yield word, doc_freqs["ham"][word], doc_freqs["spam"][
            word
        ], *log_probs, class_counts["spam"] / class_counts.total()


def spam_filter_holdout(tables):
    labelled = [
        message
        for message in tokenize_messages(tables)
        if message[1] in ("ham", "spam")
    ]
    class_counts, doc_freqs, log_p = _fit_naive_bayes(
        [message for message in labelled if message[0] % 5]
    )
    rows = []
    for msg_id, folder, words in labelled:
        if msg_id % 5 == 0 and len(class_counts) == 2:
            ham_score, spam_score = (
                math.log(class_counts[c] / class_counts.total())
                + sum(log_p(c, word) for word in words)
                for c in doc_freqs
            )
            rows.append(
                (
                    msg_id,
                    folder,
                    ham_score,
                    spam_score,
                    "spam" if spam_score > ham_score else "ham",
                )
            )
    n_misclassified = sum(row[1] != row[4] for row in rows)
    return [(*row, n_misclassified / len(rows)) for row in rows]


def stored_model_scoring(tables):
    messages = list(tokenize_messages(tables))
    class_counts = Counter(folder for _, folder, _ in messages)
    ham_freqs, spam_freqs = (
        Counter(w for _, folder, tokens in messages if folder == label for w in tokens)
        for label in ("ham", "spam")
    )
    scale = (2 + ham_freqs.total()) / (2 + spam_freqs.total())
    for msg_id, folder, words in messages:
        if (
            folder not in ("ham", "spam")
            and class_counts["ham"]
            and class_counts["spam"]
        ):
            ratios = [
                (1 + spam_freqs[word]) / (1 + ham_freqs[word]) * scale
                for word in words
                if word in ham_freqs or word in spam_freqs
            ]
            log_odds = math.fsum(
                map(math.log, [*ratios, class_counts["spam"] / class_counts["ham"]])
            )
            yield msg_id, len(ratios), log_odds, (1 + math.tanh(log_odds / 2)) / 2, (
                "spam" if log_odds > 1e-9 else "ham"
            )
