"""The texts and labels here are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicledger.llm.queries import toxic_documents
from civicledger.llm.toxicity import Training, fit_toxicity, hashed, learn, score_toxicity, weights_of
from civicledger.sources.tables import read_table


def test_updates_equal_the_published_formulas():
    """FTRL-proximal one coordinate at a time, with plain numbers."""
    how, chance = Training(alpha=0.5, beta=1.0, l1=0.4, l2=0.2), random.Random(3)
    examples = [(sorted(chance.sample(range(6), 3)), chance.randrange(2)) for _ in range(60)]
    z, n = [0.0] * 6, [0.0] * 6

    def weight(i):
        if abs(z[i]) <= how.l1:
            return 0.0
        return -(z[i] - (1 if z[i] > 0 else -1) * how.l1) / ((how.beta + n[i] ** 0.5) / how.alpha + how.l2)

    for found, label in examples:
        w = {i: weight(i) for i in found}
        g = 1 / (1 + np.exp(-sum(w.values()))) - label
        for i in found:
            sigma = ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / how.alpha
            z[i] += g - sigma * w[i]
            n[i] += g * g
    got_z, got_n = np.zeros(6), np.zeros(6)
    learn(((np.array(f), y) for f, y in examples), got_z, got_n, how)
    assert np.allclose(got_z, z) and np.allclose(got_n, n)
    assert np.allclose(weights_of(got_z, got_n, how), [weight(i) for i in range(6)])


def test_features_are_words_pairs_and_skip_pairs():
    def count(text):
        return len(hashed(text)) - 1

    assert [count(t) for t in (None, "", "12 !", "one", "one, TWO", "one two three")] == [0, 0, 0, 1, 3, 6]
    assert set(hashed("One two")) <= set(hashed("one TWO three"))


@pytest.fixture(scope="module")
def scored(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return toxic_documents(spark, sf_dir).join(labels, "doc_id", "left").toPandas()


def test_held_out_accuracy(scored):
    test = scored[scored.held_out & scored.toxic.notna()]
    caught = test[test.predicted == 1]
    assert (caught.toxic == 1).mean() > 0.95
    assert len(caught) > 0.65 * (test.toxic == 1).sum()
    assert scored.score.between(0, 1).all() and ((scored.score >= 0.7) == (scored.predicted == 1)).all()


def same_model(a, b):
    return dict(zip(a.features, a.weights)) == pytest.approx(dict(zip(b.features, b.weights)))


def test_shards_learn_as_one_and_reruns_agree(spark):
    chance = random.Random(1)
    words = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(10)]
    rows = []
    for doc_id in range(600):
        toxic = int(chance.random() < 0.3)
        rows.append((doc_id, " ".join(chance.choices(words, k=30) + ["vile"] * toxic), toxic, "clashing"))
    rows += [(600, None, 0, None), (601, "", None, None), (601, "", None, None), (602, "vile " + "long " * 50_000, 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, shard string")
    labels = docs.select("doc_id", F.col("toxic"))
    for how in (Training(l1=2.0), Training(l1=2.0, shard=160)):
        model = fit_toxicity(docs, labels, how)
        assert same_model(model, fit_toxicity(docs, labels, how))
        scores = {r.doc_id: r.toxicity for r in score_toxicity(docs, model).collect()}
        assert all((scores[r[0]] > 0.7) == bool(r[2]) for r in rows)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "text"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert [r.toxicity for r in score_toxicity(docs, model).collect()] == [0.5, 0.5]
    assert score_toxicity(docs.limit(0), model).count() == 0
