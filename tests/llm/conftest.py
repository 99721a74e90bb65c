import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark):
    """Builds the table of documents from pairs of id and text."""
    return lambda *rows: spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCUMENTS)
