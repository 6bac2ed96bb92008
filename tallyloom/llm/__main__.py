"""``python -m tallyloom.llm query NAME ...`` runs one of the corpus queries."""

from tallyloom.cli import build_parser, main
from tallyloom.llm import queries

QUERIES = (
    queries.document_languages,
    queries.document_duplicates,
    queries.documents_without_repeats,
    queries.embedding_duplicates,
    queries.document_licenses,
    queries.document_likelihoods,
    queries.source_mixture,
    queries.packed_documents,
    queries.archived_pages,
)

if __name__ == "__main__":
    main(parser=build_parser(jobs=(), queries=QUERIES))
