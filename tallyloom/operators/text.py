"""Tokenization, term-frequency features and classification for text columns."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    count,
    count_if,
    inline_outer,
    sort_array,
    unwrap_udt,
)

from tallyloom.functions.text import (
    is_content_word,
    tokenize_lowercase,
    remove_stop_words,
)
from tallyloom.operators.classification import Classifier, fit_classifier

NUM_HASH_FEATURES = 262_144
TERMS_TYPE = "array<struct<slot: int, term_count: int>>"


def with_words(df: DataFrame, text_col: str) -> DataFrame:
    """Tokenize text into ``words`` and ``meaningful_words``, which excludes English stop words.

    Text is lowercased and split on each whitespace character, dropping trailing empty tokens.
    Explode either array with an outer generator such as ``explode_outer``: otherwise Spark
    tokenizes each document again just to filter out empty arrays.
    """
    tokenized = df.withColumn("words", tokenize_lowercase(col(text_col)))
    return tokenized.withColumn("meaningful_words", remove_stop_words("words"))


def with_hashed_terms(
    df: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> DataFrame:
    """Hash ``meaningful_words`` to ``terms``: each feature index (``slot``) and ``term_count``."""
    hashing_tf = HashingTF(
        inputCol="meaningful_words", outputCol="terms", numFeatures=num_features
    )
    sparse_vector = unwrap_udt(col("terms"))
    terms = arrays_zip(sparse_vector["indices"], sparse_vector["values"]).cast(
        TERMS_TYPE
    )
    return hashing_tf.transform(df).withColumn("terms", terms)


def explode_terms(df: DataFrame, key: str) -> DataFrame:
    """Explode ``terms`` into one row per ``key`` and term."""
    return df.select(key, inline_outer("terms")).filter(col("slot").isNotNull())


def count_word_usage(df: DataFrame, text_col: str, group_col: str) -> DataFrame:
    """Count ``occurrences`` and document frequency (``text_count``) per group and content word."""
    # In a sorted array, a word's first occurrence is the one that differs from its predecessor,
    # so documents can be counted without shuffling their ids.
    sorted_words = with_words(df, text_col).select(
        group_col, sort_array("words").alias("word")
    )
    previous = array_prepend("word", "").alias("previous")
    return (
        sorted_words.select(group_col, inline_outer(arrays_zip("word", previous)))
        .filter(is_content_word("word"))
        .groupBy(group_col, "word")
        .agg(
            count("*").alias("occurrences"),
            count_if(col("word") != col("previous")).alias("text_count"),
        )
    )


def fit_text_classifier(
    train_df: DataFrame, key: str, label_col: str, max_iterations: int = 100
) -> Classifier:
    """Fit unregularized multinomial logistic regression on ``terms`` from ``with_hashed_terms``.

    Features absent from the training data would keep a weight of 0. Dropping them gives the same
    model, with far fewer weights to send to and from the executors in every iteration.
    """
    repeated_slots_sql = (
        "flatten(transform(terms, t -> array_repeat(string(t.slot), t.term_count)))"
    )
    # A constant feature has no effect, but keeps the vocabulary non-empty if no document has words.
    slots_sql = f"array_append({repeated_slots_sql}, 'constant')"
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {slots_sql} AS _slots FROM __THIS__"),
        CountVectorizer(
            inputCol="_slots", outputCol="_features", vocabSize=NUM_HASH_FEATURES + 1
        ),
    ]
    estimator = LogisticRegression(family="multinomial", maxIter=max_iterations)
    return fit_classifier(
        train_df.select(key, label_col, "terms"),
        key,
        label_col,
        feature_stages,
        estimator,
    )
