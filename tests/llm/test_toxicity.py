import random

import numpy as np
import pytest

from feedlens.llm import toxicity
from feedlens.llm.texts import word_hashes
from feedlens.llm.toxicity import BUCKETS, ConvolutionalClassifier, Scorer, Vocabulary, rows_of, score_toxicity, train_toxicity_classifier, words_of


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: toxic ones hold a word that starts with one of a few stems."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        words = [rng.choice(["the", "of", "der", "und"]) if rng.random() < 0.3 else f"w{rng.randrange(5000)}" for _ in range(rng.randint(5, 200))]
        toxic = i % 6 == 0
        if toxic:
            words.insert(rng.randint(0, len(words)), rng.choice(["zzqx", "yyvk"]) + rng.choice(["", "er", "ing"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame(labels, "doc_id bigint, toxic int")


def test_accuracy_on_held_out_documents(labelled):
    documents, labels = labelled
    model = train_toxicity_classifier(documents, labels.where("doc_id % 5 != 0"))
    rows = score_toxicity(documents, model).join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert all(0 <= r.toxicity <= 1 for r in rows)
    assert sum((r.toxicity >= 0.5) == (r.toxic == 1) for r in rows) >= 0.95 * len(rows)


def test_odd_texts_and_missing_labels(labelled, documents_of):
    documents, labels = labelled
    odd = documents_of([(1, None), (2, ""), (None, "a"), (4, "the " * 50_000)])
    model = train_toxicity_classifier(documents, labels)
    assert all(r.toxicity < 0.5 for r in score_toxicity(odd, model).collect())
    untrained = train_toxicity_classifier(documents, labels.where("toxic = 0"))
    assert all(r.toxicity < 0.5 for r in score_toxicity(documents, untrained).collect())


def test_short_texts_are_padded():
    assert len(Vocabulary().numbers(words_of(b""))) == 3 and len(Vocabulary().numbers(words_of(b"one two"))) == 4


def test_table_rows_of_words_and_their_beginnings():
    """The last word is no valid UTF-8; it is made up for the test."""
    parts = [["a>"], ["ab>"], ["abc>", "abc"], ["longest>", "lon", "long", "longe", "longes", "longest"], ["été>", "été"], ["\ufffdbc>", "\ufffdbc"]]
    found = rows_of([b"a", b"ab", b"abc", b"longest", "été".encode(), b"\xffbc"]).to_pylist()
    assert found == [(word_hashes(p) % np.uint64(BUCKETS)).tolist() for p in parts]
    assert rows_of([]).to_pylist() == []


def test_new_words_of_many_texts_are_hashed_together(monkeypatch):
    """Made-up texts, null and empty ones among them, score the same alone, together and after words were forgotten."""
    model = ConvolutionalClassifier()
    model.embeddings[:] = np.random.default_rng(3).normal(size=model.embeddings.shape)
    texts = [None, b"", b"!", *(b"the w%d of x%d" % (i, i % 7) for i in range(200))]
    alone = [Scorer(model).scores([t])[0] for t in texts]
    forgetful = Scorer(model, most_words=30)
    np.testing.assert_allclose([forgetful.scores([t])[0] for t in texts], alone, rtol=1e-6)
    calls = []
    monkeypatch.setattr(toxicity, "word_hashes", lambda words: calls.append(len(words)) or word_hashes(words))
    np.testing.assert_allclose(Scorer(model).scores(texts), alone, rtol=1e-6)
    assert len(calls) < 10 and len(Scorer(model).scores([])) == 0


def judged(spark, marks, count, texts):
    """Which ``texts`` are toxic to a classifier trained on made-up documents; each holds one of its label's ``marks``."""
    rng = random.Random(4)
    rows = []
    for i in range(count):
        words = [f"w{rng.randrange(300)}" for _ in range(12)] + [marks[i % 2][i // 2 % len(marks[i % 2])]]
        rows.append((i, " ".join(rng.sample(words, len(words))), i % 2))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    asked = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scored = score_toxicity(asked, train_toxicity_classifier(table.drop("toxic"), table.drop("text"))).collect()
    return [r.toxicity >= 0.5 for r in sorted(scored, key=lambda r: r.doc_id)]


def test_words_with_the_same_beginning_are_told_apart(spark):
    clean, toxic = ["worth", "path", "idiom", "плохо", "天气"], ["worthless", "pathetic", "idiot", "плохиш", "天杀"]
    found = judged(spark, (clean, toxic), 600, [f"w1 w2 {w} w3" for w in clean + toxic])
    assert found == [False] * len(clean) + [True] * len(toxic)


def test_insults_that_are_rare_in_a_large_sample_are_learnt(spark):
    toxic = [f"{a}{b}zz" for a in "abcdefghijklm" for b in "nopqrstuvwxy"]  # each in about 10 of 3,000 texts
    found = judged(spark, (["w0"], toxic), 3000, [f"w1 w2 {w} w3" for w in ["w4", *toxic]])
    assert not found[0] and sum(found[1:]) >= 0.95 * len(toxic)
