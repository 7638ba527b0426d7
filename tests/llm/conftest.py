import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Build a documents table from (doc_id, text) pairs; an extra column bears a clashing name."""

    def build(rows, lang="en"):
        full = [(i, text, lang, "s", len(text or ""), "x") for i, text in rows]
        schema = "doc_id long, text string, lang string, source string, n_chars long, kept string"
        return spark.createDataFrame(full, schema)

    return build
