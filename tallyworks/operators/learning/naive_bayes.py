"""Naive Bayes on word-presence features, for vocabularies that may not fit on one machine."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.lookup import LookupTable

# Add a pseudocount of 1 to each word count and 2 to each class total. This is deliberately not Laplace
# smoothing, which adds the vocabulary size to the total, so the weights differ from MLlib's.
_WORD_PRIOR = 1
_CLASS_PRIOR = 2


@dataclass(frozen=True)
class WordModel:
    """A fitted naive Bayes model.

    ``counts`` has one row per word with ``n_<class>`` columns. ``class_sizes`` holds the number of training
    documents per class.
    """

    counts: LookupTable
    class_sizes: dict[str, int]

    @classmethod
    def of(cls, counts: DataFrame, class_sizes: dict[str, int]) -> "WordModel":
        """Build a model from word counts, computing the total for each class."""
        return cls(
            LookupTable(
                counts,
                ["word"],
                **{label: F.sum(f"n_{label}") for label in class_sizes},
            ),
            class_sizes,
        )

    def prior(self, label: str) -> float:
        """Return the fraction of training documents that belong to the class."""
        return self.class_sizes[label] / max(sum(self.class_sizes.values()), 1)

    def weights(self) -> DataFrame:
        """Return the word counts with a ``log_p_<class>`` column for each class."""
        return self.counts.table.withColumns(
            {f"log_p_{label}": self._log_p(label) for label in self.class_sizes}
        )

    def classify(self, documents: DataFrame, known_only: bool = False) -> DataFrame:
        """Classify ``documents``, replacing ``words`` with ``<class>_score`` columns and the ``predicted`` class.

        The other columns must uniquely identify a document. Ties go to the first class. The result is empty
        if any class had no training documents. With ``known_only``, out-of-vocabulary words are ignored
        rather than smoothed, and ``n_known`` counts the in-vocabulary words.
        """
        id_cols = [name for name in documents.columns if name != "words"]
        words = self.counts.join(
            documents.select(*id_cols, F.explode_outer("words").alias("word")), "left"
        )
        scores = [
            self._score(label).alias(f"{label}_score") for label in self.class_sizes
        ]
        if known_only:
            is_known = F.coalesce(
                *(f"n_{label}" for label in self.class_sizes)
            ).isNotNull()
            words = words.withColumn("word", F.when(is_known, F.col("word")))
            scores.append(F.count("word").alias("n_known"))
        ranking = [
            F.struct(
                F.col(f"{label}_score").alias("score"),
                F.lit(-index).alias("place"),
                F.lit(label).alias("label"),
            )
            for index, label in enumerate(self.class_sizes)
        ]
        predictions = (
            words.groupBy(*id_cols)
            .agg(*scores)
            .withColumn("predicted", F.greatest(*ranking)["label"])
        )
        return predictions if all(self.class_sizes.values()) else predictions.limit(0)

    def _score(self, label: str) -> Column:
        log_likelihood = F.sum(
            F.when(F.col("word").isNull(), 0.0).otherwise(self._log_p(label))
        )
        return log_likelihood + F.ln(F.lit(self.prior(label)))

    def _log_p(self, label: str) -> Column:
        smoothed_count = F.coalesce(f"n_{label}", F.lit(0)) + _WORD_PRIOR
        return F.ln(smoothed_count / ((self.counts.totals[label] or 0) + _CLASS_PRIOR))


def train_word_model(
    documents: DataFrame, label_col: str, classes: Sequence[str]
) -> WordModel:
    """Fit a model by counting words per class. ``documents`` must have a deduplicated ``words`` array column."""
    count_exprs = [
        F.count_if(F.col(label_col) == name).alias(f"n_{name}") for name in classes
    ]
    counts = (
        documents.select(label_col, F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    return WordModel.of(counts, dict(zip(classes, documents.agg(*count_exprs).first())))
