"""Quality and toxicity scores.  All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sessionmart.llm import quality, samples, toxicity

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def insulting(rng, n):
    """Texts, half of them with one made-up insult."""
    texts, toxic = [], []
    for i in range(n):
        w = words(rng, rng.randint(5, 60))
        if i % 2:
            w[rng.randrange(len(w))] = rng.choice(["zyxxer", "qworble", "jixnak"])
        texts.append(" ".join(w))
        toxic.append(i % 2)
    return texts, np.array(toxic)


def test_toxicity_on_unseen_texts_and_misspellings():
    rng = random.Random(1)
    model = toxicity.train(*insulting(rng, 1200))
    texts, toxic = insulting(rng, 400)
    assert ((model.scores(texts) >= 0.5) == toxic).mean() > 0.97
    assert model.scores(["ba de zyxxerr go", "fi qqworble", "le mi no"]).round().tolist() == [1, 1, 0]


def test_one_insult_counts_in_a_long_text():
    rng = random.Random(2)
    model = toxicity.train(*insulting(rng, 1200))
    assert model.scores([" ".join(words(rng, 5000)) + " zyxxer"])[0] > 0.5


def test_models_without_both_labels_or_any_rows():
    assert toxicity.train([], np.array([])).scores(["", "a b"]).tolist() == [0.5, 0.5]
    assert toxicity.train(["", "?!"], np.array([0, 1])).scores(["", "a"]).tolist() == [0.5, 0.5]
    assert (toxicity.train(["a", "b"], np.array([1, 1])).scores(["", "a"]) > 0.5).all()
    none = quality.grow_trees(np.zeros((0, len(quality.STATISTICS))), np.array([]))
    assert none.scores(quality.text_statistics(["", "a"])).tolist() == [0.5, 0.5]


def test_labels_of_other_documents_take_no_place_in_the_sample(spark):
    texts, toxic = insulting(random.Random(4), 40)
    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "doc_id long, text string")
    labels = spark.range(20_000).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic")
    rows = samples.labelled_sample(documents, labels, "doc_id", "toxic", 30, ["text"])
    assert len({r[0] for r in rows}) == len(rows) == 30
    assert all(r[1] == toxic[texts.index(r[0])] for r in rows)


def test_no_labelled_text_is_an_error(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, "c " * 20)], "doc_id long, text string")
    labels = spark.createDataFrame([(2, 1), (3, 0)], "doc_id long, toxic int")
    with pytest.raises(ValueError, match="to learn from"):
        toxicity.fit_toxicity(documents, labels, longest=20)
    assert toxicity.fit_toxicity(documents.limit(0), labels).scores(["a"]).tolist() == [0.5]


def test_statistics_of_a_small_text():
    row = dict(zip(quality.STATISTICS, quality.text_statistics(["", "Aa aa aa\nx1 #\nx1 #"])[1].tolist()))
    assert row["log_words"] == np.float32(np.log1p(7)) and row["longest_word"] == 2
    assert abs(row["distinct_words"] - 4 / 7) < 1e-6 and abs(row["repeated_next"] - 1 / 7) < 1e-6
    assert abs(row["distinct_lines"] - 2 / 3) < 1e-6 and abs(row["one_char_words"] - 2 / 7) < 1e-6
    assert not quality.text_statistics([""]).any()


def test_trees_learn_a_rule_and_walk_as_they_grew():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = quality.grow_trees(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97

    def walk(row):
        total = model.base
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose([walk(r) for r in x[:50]], model.scores(x[:50]))
