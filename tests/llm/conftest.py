import random

import pytest

COLUMNS = "doc_id bigint, text string, lang string, words bigint, score double, spans string, _key string, _ID string"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up texts: unique prose, exact and near copies, a shared passage, and odd ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéfgilmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    lines = lambda words: "\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12))
    first, passage = prose(300), prose(70)
    result: dict[int, str | None] = {k: lines(prose(rng.randint(20, 200))) for k in range(20, 50)}
    result |= {1: lines(first), 2: lines(first), 3: lines(first[:150] + ["changed"] + first[151:])}
    result |= {k: lines(prose(40) + passage + prose(30)) for k in (4, 5, 6)}
    result |= {7: None, 8: "", 9: " \n\t ", 10: "One", 11: "one", 12: "Two words", 13: "x" * 50_000, 14: lines(prose(6000))}
    result |= {15: "ÉCOLE école\r\n1 2 3 <|endoftext|> I'm 漢字 \x1c b", 16: "same same same same same same", 17: "\n\n"}
    return result


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table with extra columns, some named like those the operators add."""
    rows = [(k, t, None, 5, 0.5, "own", "own", "own") for k, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Repeated rows, repeated ids with other texts, and rows without an id."""
    text = " ".join(f"word{k}" for k in range(80))
    rows = [(1, text), (1, text), (1, "other text here"), (None, text), (None, None), (2, text)]
    return spark.createDataFrame([(k, t, "en", None, None, None, None, None) for k, t in rows], COLUMNS)
