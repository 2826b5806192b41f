import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def documents_of(spark):
    """Makes a documents table from (doc_id, text) pairs, spread over several partitions."""

    def make(rows, partitions=3):
        rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(rows, SCHEMA).repartition(partitions)

    return make


@pytest.fixture
def invented_texts():
    """Made-up texts with shared passages, edited copies, exact copies and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "naïve", "日本"]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(20, 120))
        if rng.random() < 0.4:
            at = rng.randint(0, len(words))
            words[at:at] = passage
        texts.append(words)
    for _ in range(60):
        words = list(rng.choice(texts[:60]))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(words)
    odd = [None, "", " \n\t ", "one", "One two", "one two", "a b c d e", "x " * 3000, "x " * 2500]
    return [" ".join(t) for t in texts] + odd
