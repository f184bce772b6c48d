import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, kept string, shard string"


@pytest.fixture(scope="session")
def docs(spark):
    """A table of made-up documents, with columns whose names clash with those of results."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "web", 0, "x", "x", "x") for i, t in rows], SCHEMA)


@pytest.fixture(scope="session")
def prose():
    """Made-up words that follow no pattern, the same for each seed."""
    import random

    def words(seed: int, n: int) -> list[str]:
        own = random.Random(seed)
        return ["".join(own.choices("abcdefghij", k=own.randint(2, 7))) for _ in range(n)]

    return words


# Made-up odd rows: NULL, empty, blank, one word, repeated rows and a NULL id.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "word"), (5, "same text"), (5, "same text"), (None, "no id")]


@pytest.fixture(scope="session")
def odd():
    return ODD
