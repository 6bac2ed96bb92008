"""Test feature hashing against a reference hash, and the review classifier's held-out accuracy."""

import re
from collections import Counter

import pytest

from tallyloom.functions.text import stop_words
from tallyloom.jobs.reviews import classify_reviews
from tallyloom.operators.text import fit_text_classifier, with_hashed_terms, with_words
from tallyloom.plans import reviews as plans
from tests.support import export_csv, assert_rows, read_table_rows, get_split_bucket

UINT32_MASK = 2**32 - 1


def murmur3(data, seed=42):
    """Compute the 32-bit x86 variant of MurmurHash3."""

    def rotate_left(value, bits):
        return (value << bits | value >> 32 - bits) & UINT32_MASK

    state = seed
    for start in range(0, len(data), 4):
        chunk = data[start : start + 4]
        word = int.from_bytes(chunk, "little") * 0xCC9E2D51 & UINT32_MASK
        state ^= rotate_left(word, 15) * 0x1B873593 & UINT32_MASK
        if len(chunk) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & UINT32_MASK
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & UINT32_MASK
    return state


def meaningful_words(text):
    tokens = re.split(r"[ \t\n\v\f\r]", text.strip(" ").lower())
    while tokens and not tokens[-1]:
        tokens.pop()
    return [token for token in tokens if token not in stop_words()]


def read_text_reviews(data_dir):
    """Return a mapping of review ID to (text, stars) for reviews that have text."""
    reviews = {}
    for review_id, text, rating in map(
        dict.values, read_table_rows(data_dir, "rated_reviews")
    ):
        if (text or "").strip(" "):
            rating_match = re.fullmatch(r" *([0-9])(\.[0-9]+)? *", rating or "")
            reviews[review_id] = text, rating_match and int(rating_match[1])
    return reviews


def assert_beats_baseline(predictions, reviews):
    train_counts = Counter(
        stars
        for id_, (_, stars) in reviews.items()
        if stars and get_split_bucket(id_) < 7
    )
    assert train_counts.total() >= 1000 and set(predictions["prediction"]) <= set(
        train_counts
    )
    labeled_pdf = predictions.dropna(subset="label")
    accuracy = (labeled_pdf["prediction"] == labeled_pdf["label"]).mean()
    assert (
        accuracy
        >= (labeled_pdf["label"] == train_counts.most_common(1)[0][0]).mean() + 0.1
    )
    return accuracy


def test_tokenizer_drops_only_trailing_empty_tokens(spark):
    texts_df = spark.createDataFrame(["  Hi  THE dog ", "\t", "the,"], "string")
    assert_rows(
        with_words(texts_df, "value").drop("value"),
        [
            (["", "", "hi", "", "the", "dog"], ["", "", "hi", "", "dog"]),
            ([], []),
            (["the,"], ["the,"]),
        ],
    )


def test_lowercasing_ignores_jvm_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        df = with_words(
            spark.createDataFrame(["I LIKE IT", "IT IS ÉPIC"], "string"), "value"
        )
        assert_rows(df.select("meaningful_words"), [(["like"],), (["épic"],)])
    finally:
        locale_class.setDefault(original_locale)


def test_feature_indices_match_reference_murmur3(spark, awkward_tables):
    expected = Counter(
        (review_id, murmur3(token.encode()) % 262_144)
        for review_id, (text, _) in read_text_reviews(awkward_tables).items()
        for token in meaningful_words(text)
    )
    actual_df = plans.review_hashed_terms(spark, awkward_tables)
    assert_rows(actual_df, [(*key, count) for key, count in expected.items()])


def test_classifier_reads_csv_and_beats_majority_class_baseline(
    spark, tables, tmp_path
):
    path = export_csv(
        tables, "rated_reviews", tmp_path, review_text="Review Text", rating="Rating"
    )
    outputs = classify_reviews(
        spark, path, str(tmp_path / "out"), input_format="multiline_csv"
    )
    reviews = read_text_reviews(tables)
    held_out = [
        (review_id, stars, meaningful_words(text))
        for review_id, (text, stars) in reviews.items()
        if stars is not None and get_split_bucket(review_id) >= 7
    ]
    assert_rows(outputs["predictions"].drop("prediction"), held_out)
    accuracy = assert_beats_baseline(outputs["predictions"].toPandas(), reviews)
    assert outputs["scores"].first().accuracy == pytest.approx(accuracy)


def test_reported_accuracy_matches_predictions(spark, small_tables):
    actual_pdf = plans.review_rating_classifier_job(spark, small_tables).toPandas()
    assert set(actual_pdf["accuracy"]) == {
        (actual_pdf["label"] == actual_pdf["prediction"]).mean()
    }


def test_stream_scores_all_reviews_outside_training_set(spark, tables):
    reviews = read_text_reviews(tables)
    actual_df = plans.stream_review_scoring(spark, tables)
    expected = [
        (id_, stars)
        for id_, (_, stars) in reviews.items()
        if stars is None or get_split_bucket(id_) >= 7
    ]
    assert_rows(actual_df.drop("prediction"), expected)
    assert_beats_baseline(actual_df.toPandas(), reviews)


def test_predicts_majority_class_for_stop_word_only_texts(spark):
    df = spark.createDataFrame(
        [("the", 1), ("a", 2), ("it", 2)], "text string, label int"
    )
    terms_df = with_hashed_terms(with_words(df, "text"))
    predictions_df = fit_text_classifier(terms_df, "text", "label").predict(
        terms_df, "guess"
    )
    assert_rows(predictions_df.select("guess"), [("2",)] * 3)
