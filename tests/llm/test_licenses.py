"""Test the license classifier on wording not seen during training."""

import re

import pytest

from tallyloom.llm.licenses import train_license_classifier
from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan

# Synthetic license notices and hard negatives that only resemble notices.
HELD_OUT = {
    "Gadgetry is distributed under the MIT license, see the file COPYING.": "MIT",
    "// SPDX-License-Identifier: MIT": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 (the License); see below.": "Apache",
    "You may use our fonts under the GNU General Public License, version 2 or later.": "GPL",
    "This library comes under the GNU LESSER GENERAL PUBLIC LICENSE.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "Use of this source code is governed by a BSD-style license.": "BSD",
    "These files fall under the Mozilla Public License 2.0.": "MPL",
    "Tiny helpers, offered under the ISC license.": "ISC",
    "Photo by Ada Example, CC BY 4.0.": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "See https://creativecommons.org/licenses/by-nc/4.0/ for the terms.": "CC-BY-NC",
    "Slides: CC BY-ND 4.0.": "CC-BY-ND",
    "These tables were released into the public domain by their maker.": "public-domain",
    "(c) 2021 Example Ltd. All Rights Reserved.": "proprietary",
    "She studied at MIT and then lost her driving license.": "unknown",
    "Wir fahren mit dem Zug.": "unknown",
    "Released under the Frobnicator License.": "unknown",
    "The general public has rights, and seats can be reserved.": "unknown",
    "SPDX-License-Identifier: Zlib": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(n, [*generate_words(n, 20), "mit" * (n % 2), "."]) for n in range(200)]
    rows += [
        (200 + n, f"Text {n}. Released under the MIT License.") for n in range(100)
    ]
    return train_license_classifier(
        with_conflicting_columns(documents(spark, [*rows, (None, None)]))
    )


def test_predicts_license_family_for_held_out_texts(spark, classifier):
    results = (
        classifier.scan(documents(spark, enumerate(HELD_OUT)))
        .orderBy("doc_id")
        .collect()
    )
    assert {
        text: row.license for text, row in zip(HELD_OUT, results, strict=True)
    } == HELD_OUT
    probabilities = [row.probability for row in results if row.has_license]
    assert max(probabilities) <= 1 and sum(probabilities) > 0.8 * len(probabilities)


def test_out_of_vocabulary_paragraph_defaults_to_unknown(classifier):
    assert classifier.intercepts[0] > max(classifier.intercepts[1:])


def test_prediction_requires_template_match(spark, classifier):
    docs = documents(
        spark, [(1, "Apache Software Foundation (ASF) contributor, Apache 2.")]
    )
    predictions_df = classifier.classify(docs)
    assert_rows(predictions_df.select("family", "confirmed"), [("Apache", False)])
    assert_rows(classifier.scan(docs), [(1, False, "unknown", None, [])])
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(predictions_df))


def test_handles_edge_case_rows(spark, classifier):
    notice = "Licensed under the ISC License."
    filler = " ".join(generate_words(1, 100_000))
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice, None, None),
        (3, notice, None, None),
    ]
    rows += [
        (4, f"{filler}.\n{notice}\r\n\r\n{filler} MIT License"),
        (5, f"{notice}\n{notice}"),
    ]
    result_df = classifier.scan(with_conflicting_columns(documents(spark, rows)))
    expected = [(1, [], []), (2, [], []), (None, [], []), *[(3, [0], ["ISC"])] * 2]
    expected += [(4, [1, 2], ["ISC", "MIT"]), (5, [0, 1], ["ISC", "ISC"])]
    assert_rows(
        result_df.select("doc_id", "notices.paragraph", "notices.family"), expected
    )
