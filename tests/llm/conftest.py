import pytest


@pytest.fixture()
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns that operators must put up with."""
    def make(rows):
        rows = [(i, t, "en", "s", len(t or ""), "x") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, "
                                           "n_chars bigint, rule string")
    return make
