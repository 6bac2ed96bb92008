"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re

from tallyloom.sources.memory import from_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na ni mi ro shi".split(),
    "or": "or un dal vek str grim hof berg wald ich".split(),
    "él": "é lu sé quo ira va ñe ço pli zé".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "path",
    "score",
    "count",
    "key",
    "_slice",
    "cut",
    "offset",
    "Epoch",
    "a.b",
)


def generate_words(seed, count, lang="ka"):
    """Return a deterministic list of synthetic words for the given seed and language."""
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def replace_words(words, *positions):
    """Return a copy of `words` with placeholder tokens at the given positions."""
    return [
        f"x{sum(positions)}y{i}" if i in positions else word
        for i, word in enumerate(words)
    ]


def documents(spark, rows):
    """Create a documents DataFrame from (id, text or word list[, lang[, source]]) tuples."""
    records = []
    for doc_id, text, *metadata in rows:
        text = " ".join(text) if isinstance(text, list) else text
        lang, source = [*metadata, *["ka", "src0"][len(metadata) :]]
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return from_rows(spark, records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    """Add string columns whose names collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def tokenize(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_components(ids, edges):
    """Map each vertex ID to the smallest ID in its connected component."""
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in components.items()}
