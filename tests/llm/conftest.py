import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Small documents made up for the tests: nulls, empty and long texts, copies, and a column
    whose name an operator also uses."""
    base = "The quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [(1, base, "a"), (2, base, "a"), (3, base.upper() + " again", None), (4, None, "b"), (5, "", "b"),
            (6, "  \n\t ", "c"), (7, "one", "c"), (8, "word " * 30_000, "c"), (9, base + " but otherwise new", "a"),
            (10, "Ünïcode tëxt — with 漢字 and <|endoftext|> 'quotes'. It's done!", "é")]
    rows += [(100 + i, f"document number {i} speaks of topic {i % 7} at some length {i * i}", "a") for i in range(60)]
    return spark.createDataFrame([(*r, 0.5, "x") for r in rows],
                                 "doc_id long, text string, source string, score double, size string")


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
