import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls, an empty text, repeats, a long text, and columns with names that operators use too."""
    rows = [
        (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en"),
        (2, "The quick brown fox jumps over the lazy dog near the river bank today", None),
        (3, None, "en"),
        (4, "", "fr"),
        (5, "word " * 30_000, "en"),
        (6, " \n\t ", None),
        (7, "Énorme  café\n\nit's <|endoftext|> 12345 日本", "fr"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "doc_id as ids", "lang as score", "1 as fingerprint", "'x' as word")
