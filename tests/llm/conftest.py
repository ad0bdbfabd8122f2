import pytest

COLUMNS = "doc_id long, text string, lang string, source string, found string, lines int, language int, ids string"


@pytest.fixture
def docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang) rows, with columns whose names the operators use too."""

    def make(rows):
        return spark.createDataFrame([(*(list(row) + [None])[:3], None, "x", 1, None, None) for row in rows], COLUMNS)

    return make
