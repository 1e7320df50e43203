import pytest

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture
def documents(table):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or from plain texts, which use their index as the ID."""

    def build_documents(entries, lang="en", source="web"):
        pairs = [
            entry if isinstance(entry, tuple) else (index, entry)
            for index, entry in enumerate(entries)
        ]
        return table(
            DOCUMENT_SCHEMA,
            [
                (doc_id, text, lang, source, None if text is None else len(text))
                for doc_id, text in pairs
            ],
        )

    return build_documents
