import pytest

#: Made-up rows with nulls, an empty text, repeats, a long text and a column that clashes with
#: the operators' own names.
ROWS = [
    (1, None, "a"), (2, "", "a"), (3, "one", "b"), (4, " \t\n", None),
    (5, "The quick brown fox jumps over the lazy dog near the old river bank today.", "b"),
    (6, "The quick brown fox jumps over the lazy dog near the old river bank today.", "b"),
    (6, "The quick brown fox jumps over the lazy dog near the old river bank today.", "b"),
    (7, "Größe ÀÉ 😀 naïve — 中文 \\1 <s> token = abcdef " * 3, "c"),
    (8, "word " * 200_000, "c"), (9, "x" * 300_000, "c"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ROWS, "doc_id BIGINT, text STRING, score STRING").repartition(3)
