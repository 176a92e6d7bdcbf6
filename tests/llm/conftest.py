"""Small tables of invented documents for the corpus operators."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from ``(doc_id, text[, lang[, source]])`` rows."""
    def make(rows):
        full = [(*row, *(None, None)[len(row) - 2:]) if len(row) < 4 else row for row in rows]
        return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in full], SCHEMA)
    return make
