"""Bag-of-words features and a naive Bayes spam filter for mail."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.numbers import error_rate
from tallyworks.functions.probability import probability_from_odds
from tallyworks.functions.text import words
from tallyworks.operators.learning.model_store import load_word_model, save_word_model
from tallyworks.operators.learning.naive_bayes import train_word_model
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.ordered import running_count, scan
from tallyworks.operators.overall import with_global_aggregates
from tallyworks.parallel import ensure_min_partitions
from tallyworks.registry import job
from tallyworks.sources.files import read_folder_files, with_text
from tallyworks.sources.tables import read_table
from tallyworks.workspace import checkpoint, new_scratch_path

# Ham is listed first so that ties resolve to ham: letting spam through is better than losing legitimate mail.
CLASSES = ("ham", "spam")
HOLD_OUT_EVERY = 5

_TIE_TOLERANCE = 1e-9


def _read_messages(spark: SparkSession, data_dir: str, corpus: str | None) -> DataFrame:
    """Read a ``corpus`` of ``<label>/<name>`` files if given, otherwise the mailbox, which may contain duplicates."""
    if corpus:
        return with_text(read_folder_files(spark, corpus)).selectExpr(
            "file_id AS msg_id", "folder", "text AS body"
        )
    return read_table(spark, data_dir, "mail_messages").select(
        "msg_id", "folder", "body"
    )


def _tokenize_messages(messages: DataFrame) -> DataFrame:
    """Replace each body with its distinct ``words``, then deduplicate, keeping bodies out of that shuffle."""
    documents = (
        ensure_min_partitions(messages)
        .withColumn("words", F.array_distinct(words(F.col("body"))))
        .drop("body")
    )
    return checkpoint(documents.dropDuplicates(["msg_id"]))


def _tokenize_labelled_messages(messages: DataFrame) -> DataFrame:
    return _tokenize_messages(messages.filter(F.col("folder").isin(*CLASSES)))


def fit_spam_filter(
    messages: DataFrame, id_column: str, label_column: str, text_column: str, store: str
) -> None:
    """Train on rows labelled 'ham' or 'spam', deduplicated by id, and save the model to ``store``."""
    documents = _tokenize_labelled_messages(
        messages.select(id_column, label_column, text_column).toDF(
            "msg_id", "folder", "body"
        )
    )
    save_word_model(train_word_model(documents, "folder", CLASSES), store)


def score_mail(
    messages: DataFrame, id_column: str, text_column: str, store: str
) -> DataFrame:
    """Score messages, deduplicated by id, using only the model in ``store``. Out-of-vocabulary words are ignored."""
    model = load_word_model(messages.sparkSession, store)
    scored = model.classify(
        _tokenize_messages(
            messages.select(id_column, text_column).toDF("msg_id", "body")
        ),
        known_only=True,
    )
    log_odds = F.col("spam_score") - F.col("ham_score")
    return scored.select(
        F.col("msg_id").alias(id_column),
        "n_known",
        log_odds.alias("log_odds"),
        probability_from_odds(F.exp(log_odds)).alias("p_spam"),
        F.when(log_odds > _TIE_TOLERANCE, "spam").otherwise("ham").alias("predicted"),
    )


@job
def spam_word_model(
    spark: SparkSession, data_dir: str, corpus: str | None = None
) -> DataFrame:
    """Train naive Bayes on all labelled mail and return each word's ham and spam weights with the spam prior."""
    model = train_word_model(
        _tokenize_labelled_messages(_read_messages(spark, data_dir, corpus)),
        "folder",
        CLASSES,
    )
    return model.weights().withColumn("spam_prior", F.lit(model.prior("spam")))


@job
def spam_filter_holdout(
    spark: SparkSession, data_dir: str, corpus: str | None = None
) -> DataFrame:
    """Train the spam filter on 80% of the labelled mail, classify the held-out 20%, and report the error rate."""
    documents = _tokenize_labelled_messages(_read_messages(spark, data_dir, corpus))
    is_held_out = F.col("msg_id") % HOLD_OUT_EVERY == 0
    model = train_word_model(documents.filter(~is_held_out), "folder", CLASSES)
    return with_global_aggregates(
        model.classify(documents.filter(is_held_out)),
        error_rate=error_rate("predicted", "folder"),
    )


@job
def stored_model_scoring(
    spark: SparkSession, data_dir: str, store: str | None = None, refit: bool = True
) -> DataFrame:
    """Fit and save a spam filter on the labelled mail, then use it to classify the unlabelled mail.

    If ``refit`` is false, reuse the model saved in ``store`` by an earlier run.
    """
    messages = _read_messages(spark, data_dir, None)
    store = store or new_scratch_path(spark, "spam-filter")
    if refit:
        fit_spam_filter(messages, "msg_id", "folder", "body", store)
    unlabelled = messages.filter(
        F.col("folder").isNull() | ~F.col("folder").isin(*CLASSES)
    )
    return score_mail(unlabelled, "msg_id", "body", store)


@job
def mail_word_vectors(
    spark: SparkSession, data_dir: str, corpus: str | None = None
) -> DataFrame:
    """Encode each message as a sparse bag-of-words vector over the vocabulary of the whole mailbox."""
    documents = ensure_min_partitions(_read_messages(spark, data_dir, corpus)).select(
        "msg_id", words(F.col("body")).alias("words")
    )
    tokens = documents.dropDuplicates(["msg_id"]).select(
        "msg_id", F.explode("words").alias("word")
    )
    counts = checkpoint(
        tokens.groupBy("msg_id", "word").agg(F.count("*").alias("n_times"))
    )
    indexed_words = scan(
        counts.select("word").distinct(), [], ["word"], number=running_count()
    )
    vocabulary = LookupTable(
        indexed_words.selectExpr("word", "number - 1 AS word_index"), ["word"]
    )
    vocabulary_size = F.lit(vocabulary.n_rows).cast("long").alias("vocabulary_size")
    return vocabulary.join(counts).select(
        "msg_id", "word", "n_times", "word_index", vocabulary_size
    )
