import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, word string"


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (id, text) or (id, text, source), with columns that operators use inside."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", 1, 7, "x") for r in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(3)
    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    """Made-up texts: null, empty, blank, very long, periodic, repeated rows and ties."""
    passage = " ".join(f"w{i * 7919 % 1000}" for i in range(150))
    rows = [(1, None), (2, ""), (3, "  \n\t"), (4, "one"), (5, "one"), (6, "a" * 60_000),
            (7, passage), (8, passage + " end"), (9, "start " + passage), (9, "start " + passage),
            (10, "ab cd " * 500), (11, "Grüße aus Köln 😀 " * 3), (12, passage, None),
            (13, passage.replace("w7 ", "x7 "), "b"), (-14, "\0 zero \0 bytes")]
    return documents(rows)
