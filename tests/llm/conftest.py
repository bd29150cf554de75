import pytest

TEXT_ROWS = [
    (1, None),
    (2, ""),
    (3, "   \t\n "),
    (4, "one"),
    (5, "\U0001f600 Émile's \x00 odd\x1fones " * 3),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from texts or (doc_id, text) rows; the extra
    columns carry names that operators use for their own results."""

    def build(rows):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        return spark.createDataFrame(
            [(i, t, "en", None, 7) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_words long",
        )

    return build
