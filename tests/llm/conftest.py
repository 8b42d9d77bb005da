import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long, id string, keep int, pos int, word string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null and empty texts, a null id, a repeated row, a repeated id, a long text, and columns named like inner ones."""
    passage = "Shared passages stand in many documents and are long enough to be counted once for each."
    texts = [(1, None), (2, ""), (None, "No id here, but some words all the same."), (3, "Twice the same row."),
             (3, "Twice the same row."), (3, "The same id with another text, which has more words in it."),
             (4, "é É \n\n \t\x0b" + "long word " * 30_000), (5, "x" * 200_000), (6, "\n" * 500)]
    texts += [(10 + i, f"Line {i} is its own.\n  {passage.upper() if i % 2 else passage}\nEnd.") for i in range(8)]
    rows = [(i, t, None if i == 2 else f"s{(i or 0) % 2}", None, "a", 1, 2, "b") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
