import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, mix string, cut string, `group` string"


def invented_texts(seed: int) -> list[str | None]:
    """Made-up texts for the tests: random words, near copies, shared passages, repetitions and odd rows."""
    rnd = random.Random(seed)
    words = [f"{rnd.choice('abcdeé')}{i}" for i in range(300)]
    passages = [" ".join(rnd.choices(words, k=rnd.randint(8, 60))) for _ in range(5)]
    texts: list[str | None] = []
    for _ in range(40):
        base = rnd.choices(words, k=rnd.choice([2, 4, 12, 40, 120, 600]))
        for _ in range(rnd.randint(1, 5)):
            copy = list(base)
            for _ in range(rnd.randint(0, len(copy) // 40 + 1)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy) + rnd.choice(["", "\n", f"\n{rnd.choice(passages)}", f" {passages[0]}\n{passages[0]}"]))
    return [*texts, None, "", " \n\t", "Word", "word", "a B c", "la la la la la la", "x" * 5000, "é" * 300, "é" * 300]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(invented_texts(3), start=-5))


@pytest.fixture(scope="session")
def documents(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], f"s{i % 4}", 1, "r", "m", "c", "g") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
