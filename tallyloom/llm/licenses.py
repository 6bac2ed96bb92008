"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams labels each paragraph with a
licence family or ``unknown``. It is trained on augmented notices, hard negatives and paragraphs
sampled from the corpus. Its temperature and the ``unknown`` logit shift are calibrated on held-out
examples. A prediction is confirmed if the paragraph also contains most of the n-grams of one of
that family's templates.

Inference is a sparse matrix product, implemented as a join with the model's few hundred n-grams. A
paragraph with no matching n-grams would be scored by the intercepts alone, which predict
``unknown``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    exists,
    exp,
    explode,
    explode_outer,
    expr,
    from_json,
    inline,
    isnotnull,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from tallyloom.functions.text import to_lowercase, stop_words
from tallyloom.llm.license_texts import NOTICE_PREFIXES, HARD_NEGATIVES, TEMPLATES
from tallyloom.llm.tables import discard, store
from tallyloom.operators.skew import lookup_join
from tallyloom.workspace import repartition_small_input

UNKNOWN = "unknown"
FAMILIES = (UNKNOWN, *TEMPLATES)
# Split on a newline only after a sentence or before a blank line, to keep wrapped text together.
PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*\n))\s*"
WORD_BREAK_PATTERN = r"[^\p{L}\p{N}]+"
# The fraction of a template's n-grams that a paragraph must contain to confirm its family.
MIN_TEMPLATE_SIMILARITY = 0.75
WORD_DROPOUT_ODDS = 15
HOLDOUT_ODDS = 4
TEMPERATURES = (0.3, 0.4, 0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0)
UNKNOWN_LOGIT_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseClassifier:
    """Calibrated ``weights`` by n-gram and ``intercepts``, both in the order of ``FAMILIES``."""

    weights: dict[str, list[float]]
    intercepts: list[float]

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return the paragraphs predicted to be licence notices.

        The columns are ``doc_id``, ``paragraph`` (zero-based), ``family``, ``probability``,
        ``similarity`` to the family's best-matching template, and ``confirmed``, which is true if
        the similarity meets the threshold.
        """
        spark = docs.sparkSession
        weights_df = _table(
            spark, "gram string, weights array<double>", list(self.weights.items())
        )
        known_words = {word for ngram in self.weights for word in ngram.split()}
        logits = [
            F.sum(col("weights")[k]) + intercept
            for k, intercept in enumerate(self.intercepts)
        ]
        argmax_position = array_position("logits", array_max("logits")).cast("int")
        predictions = (
            _split_paragraphs(repartition_small_input(docs.select("doc_id", "text")))
            .select("doc_id", "paragraph", _words("text").alias("words"))
            .select("*", posexplode_outer("words").alias("place", "word"))
            .filter(col("word").isin(known_words))
            .withColumn("pair", expr("word || ' ' || get(words, place + 1)"))
            .withColumn("gram", explode(array("word", "pair")))
            .join(broadcast(weights_df.select("gram")), "gram", "left_semi")
            .select("doc_id", "paragraph", "gram")
            .distinct()
            .join(broadcast(weights_df), "gram")
            .groupBy("doc_id", "paragraph")
            .agg(array(logits).alias("logits"), collect_list("gram").alias("grams"))
            .withColumn("family", element_at(lit(list(FAMILIES)), argmax_position))
            .filter(col("family") != UNKNOWN)
        )
        similarity = _max_template_similarity("templates", "grams")
        return predictions.join(
            broadcast(_group_templates_by_family(spark)), "family"
        ).select(
            "doc_id",
            "paragraph",
            "family",
            exp(array_max("logits") - _log_sum_exp(col("logits"))).alias("probability"),
            similarity.alias("similarity"),
            (similarity >= MIN_TEMPLATE_SIMILARITY).alias("confirmed"),
        )

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``has_license``, ``license``, ``probability`` and ``notices`` per row.

        The licence is the family of the most probable confirmed notice; ties go to the earliest
        paragraph. If there is none, as for a null or empty text, it is ``unknown`` with a null
        probability. Texts are not truncated. Rows with the same id are treated as one document,
        and rows with a null id are ``unknown``. Other columns are ignored, and empty input returns
        no rows.
        """
        notice = struct("paragraph", "family", "probability", "similarity")
        detected_licenses = store(
            self.classify(docs.dropna(subset="doc_id"))
            .filter("confirmed")
            .groupBy("doc_id")
            .agg(
                max_by("family", struct("probability", -col("paragraph"))).alias(
                    "license"
                ),
                F.max("probability").alias("probability"),
                sort_array(collect_list(notice)).alias("notices"),
            )
        )
        scanned = lookup_join(
            docs.select("doc_id"), detected_licenses.rows, "doc_id", "left"
        )
        return scanned.select(
            "doc_id",
            isnotnull("license").alias("has_license"),
            coalesce("license", lit(UNKNOWN)).alias("license"),
            "probability",
            coalesce("notices", array()).alias("notices"),
        )


def train_license_classifier(
    docs: DataFrame, background_paragraphs: int = 2_000, variants: int = 40
) -> LicenseClassifier:
    """Train on ``variants`` of each template and up to ``background_paragraphs`` from ``docs``.

    Background paragraphs that match no template are labelled ``unknown``. They are also prepended
    to some variants, so that common corpus words are not associated with any licence family.
    """
    spark = docs.sparkSession
    seed_examples = _build_seed_examples(spark)
    vocabulary = sorted(
        row[0] for row in seed_examples.select(explode("grams")).distinct().collect()
    )
    background = store(
        _sample_background_paragraphs(docs, seed_examples, background_paragraphs)
    )
    labeled_texts = _augment_seed_examples(
        seed_examples, background.rows, background.count, variants
    ).union(background.rows.selectExpr("0 AS label", "text"))
    features = _extract_ngrams("text").alias("grams"), xxhash64("text").alias("lot")
    examples = store(labeled_texts.select("label", *features))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    vectorized = vectorizer.transform(
        examples.rows.coalesce(1).sortWithinPartitions("lot", "label")
    )
    is_holdout = pmod("lot", lit(HOLDOUT_ODDS)) == 0

    model = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40, tol=1e-4
    ).fit(vectorized.filter(~is_holdout))
    temperature, shift = _fit_calibration(
        model.transform(vectorized.filter(is_holdout))
    )
    discard(background, examples)

    weights = (model.coefficientMatrix.toArray().T / temperature).tolist()
    unknown_intercept, *family_intercepts = (
        model.interceptVector.toArray() / temperature
    ).tolist()
    return LicenseClassifier(
        dict(zip(vocabulary, weights, strict=True)),
        [unknown_intercept + shift, *family_intercepts],
    )


def _table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Build a small DataFrame whose rows are embedded in the query plan as a literal."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    parsed = from_json(lit(rows_json), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = posexplode_outer(split("text", PARAGRAPH_BREAK_PATTERN))
    return docs.select("doc_id", paragraphs.alias("paragraph", "text"))


def _words(text: Column | str) -> Column:
    return split(to_lowercase(text), WORD_BREAK_PATTERN)


def _extract_ngrams(text: Column | str) -> Column:
    """Return a text's distinct unigrams and bigrams, excluding those with only stop words."""
    words = array_remove(_words(text), "")
    bigrams = zip_with(
        words, F.slice(words, 2, size(words)), lambda a, b: concat_ws(" ", a, b)
    )
    stop_word_array = split(lit(" ".join(stop_words())), " ")
    return F.filter(
        array_union(words, bigrams),
        lambda ngram: exists(
            split(ngram, " "), lambda word: ~array_contains(stop_word_array, word)
        ),
    )


def _build_seed_examples(spark: SparkSession) -> DataFrame:
    texts_by_family = {UNKNOWN: HARD_NEGATIVES} | TEMPLATES
    rows = [
        (label, family, text)
        for label, family in enumerate(FAMILIES)
        for text in texts_by_family[family]
    ]
    seed_examples = _table(spark, "label int, family string, text string", rows)
    return seed_examples.withColumn("grams", _extract_ngrams("text"))


def _group_templates_by_family(spark: SparkSession) -> DataFrame:
    templates = _build_seed_examples(spark).filter("label > 0")
    return templates.groupBy("family").agg(collect_list("grams").alias("templates"))


def _max_template_similarity(templates_col: str, ngrams_col: str) -> Column:
    def compute_containment(template: Column) -> Column:
        return size(array_intersect(template, ngrams_col)) / size(template)

    return array_max(transform(templates_col, compute_containment))


def _log_sum_exp(logits: Column) -> Column:
    """Compute the log of the softmax denominator."""
    max_logit = array_max(logits)
    return max_logit + log(
        aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - max_logit))
    )


def _sample_background_paragraphs(
    docs: DataFrame, seed_examples: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` paragraphs by hash, drop template matches and index the rest."""
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    candidates = (
        _split_paragraphs(docs.filter(uniform_hash * docs.count() <= sample_size))
        .select("text")
        .dropna()
        .distinct()
    )
    sample = store(candidates.orderBy(uniform_hash).limit(sample_size)).rows
    templates = seed_examples.filter("label > 0").select(
        col("text").alias("template"), size("grams").alias("size"), explode("grams")
    )
    notices = (
        sample.select("text", explode_outer(_extract_ngrams("text")))
        .join(broadcast(templates), "col")
        .groupBy("text", "template", "size")
        .count()
        .filter(col("count") >= MIN_TEMPLATE_SIMILARITY * col("size"))
    )
    background = (
        sample.join(notices, "text", "left_anti")
        .repartition(1)
        .sortWithinPartitions(uniform_hash)
    )
    return background.withColumn("number", monotonically_increasing_id())


def _augment_seed_examples(
    seed_examples: DataFrame, background: DataFrame, n_paragraphs: int, n_variants: int
) -> DataFrame:
    """Generate variants with prefixes and word dropout, adding background text to about half."""

    def hash_to_index(salt: Column | str, n_choices: int) -> Column:
        return pmod(xxhash64("text", "variant", lit(salt)), lit(n_choices))

    retained_words = F.filter(
        _words("text"),
        lambda _, position: hash_to_index(position, WORD_DROPOUT_ODDS) > 0,
    )
    prefix = lit(list(NOTICE_PREFIXES))[hash_to_index("lead-in", len(NOTICE_PREFIXES))]
    return (
        seed_examples.withColumn("variant", explode(sequence(lit(1), lit(n_variants))))
        .withColumn("number", hash_to_index("prose", 2 * n_paragraphs + 1))
        .join(
            broadcast(background.withColumnRenamed("text", "prose")), "number", "left"
        )
        .select("label", concat_ws(" ", "prose", prefix, retained_words).alias("text"))
    )


def _fit_calibration(holdout_predictions: DataFrame) -> tuple[float, float]:
    """Grid-search the temperature and ``unknown`` logit shift that minimize log loss."""
    logits = transform(
        "raw",
        lambda x, k: x / col("temperature") + when(k == 0, col("shift")).otherwise(0),
    )
    best_params = (
        holdout_predictions.select(
            "label", vector_to_array(col("rawPrediction")).alias("raw")
        )
        .withColumn("temperature", explode(lit(list(TEMPERATURES))))
        .withColumn("shift", explode(lit(list(UNKNOWN_LOGIT_SHIFTS))))
        .withColumn("logits", logits)
        .groupBy("temperature", "shift")
        .agg(
            avg(_log_sum_exp(col("logits")) - col("logits")[col("label")]).alias("loss")
        )
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    return best_params["temperature"], best_params["shift"]
