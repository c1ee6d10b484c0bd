import random

import pytest

VOCABULARY = [f"w{i}" for i in range(60)]


@pytest.fixture(scope="session")
def rows():
    """Texts made up for the tests: copies, near copies, shared passages, nulls, repeated rows."""
    rng = random.Random(3)
    words = lambda n: [rng.choice(VOCABULARY) for _ in range(n)]
    passages = [words(45) for _ in range(4)]
    texts = [None, "", "   \n\t ", "One", "é 漢字 \U0001f600 " * 30, "same same " * 400]
    for _ in range(60):
        text = words(rng.randint(5, 80))
        if rng.random() < 0.5:
            text += rng.choice(passages)[rng.randint(0, 8) :]
        for _ in range(rng.randint(0, 6)):
            text.insert(rng.randrange(len(text)), rng.choice(["\n", "CC-BY", "All rights  reserved.", "$$", "<|endoftext|>"]))
        texts.append(" ".join(text))
    texts += rng.sample(texts, 12)
    found = list(enumerate(texts, start=-3))
    return found + [found[9]] + [(None, texts[10]), (None, texts[11])]


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows as a table with other columns, whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in rows], "doc_id long, text string, shard int, _text string, rest string").repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")
