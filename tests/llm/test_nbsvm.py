"""The quality classifier: its n-grams, its solver and what it learns from made-up texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cohortkit.llm import nbsvm

LABELS = "doc_id long, quality int, text string"


def held_out(i):
    return zlib.crc32(str(i).encode()) % 3 == 1


@pytest.fixture(scope="module")
def marked(make_prose):
    """Made-up texts: running words are good, the same words with noise or said over and over are bad."""
    draw, rows = random.Random(5), []
    for i in range(400):
        words = make_prose(i, draw.randint(5, 60))
        if i % 4 == 1:
            words = [w + draw.choice(("##", "%%")) for w in words]
        elif i % 4 == 3:
            words = [w for w in words for _ in range(9)]
        rows.append((i, " ".join(words), 1 - i % 2))
    return rows


def test_indicators_do_not_depend_on_neighbours(texts):
    values = [t for t in texts.values()]
    cells, bounds = nbsvm.indicators(pa.array(values))
    for i, text in enumerate(values):
        alone, _ = nbsvm.indicators(pa.array([text], pa.string()))
        assert np.array_equal(cells[bounds[i] : bounds[i + 1]], alone)
        assert len(set(alone)) == len(alone)
    one, other = (set(nbsvm.indicators(pa.array([" ".join([word] * 9)]))[0]) for word in ("ab", "xy"))
    assert len(one & other) == len(nbsvm.RUNS)


def test_descent_finds_the_least_hinge_loss():
    draw = np.random.default_rng(3)
    values = draw.normal(size=(60, 3))
    signs = np.where(values @ [1, -2, 0.5] + draw.normal(size=60) > 0, 1, -1)
    weights = nbsvm.dual_coordinate_descent([(np.arange(3), v) for v in values], signs, 3, passes=300)

    def loss(w):
        return w @ w / 2 + np.maximum(1 - signs * (values @ w), 0).sum()

    assert all(loss(weights) <= loss(weights + step) + 1e-6 for step in draw.normal(scale=0.05, size=(500, 3)))


def test_held_out_texts_are_told_apart(spark, marked):
    documents = spark.createDataFrame([(i, t, 3, "x") for i, t, _ in marked] + [(900, None, None, None), (901, "", 0, "x")], "doc_id long, text string, label int, score string")
    # Labels of held-out rows are wrong on purpose: nothing may be learned from them.
    labels = spark.createDataFrame([(i, 1 - q if held_out(i) else q, "x") for i, _, q in marked] + [(902, 1, None), (903, None, None)], LABELS)
    found = {r.doc_id: r for r in nbsvm.quality_scores(documents, labels).collect()}
    assert len(found) == len(marked) + 2 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert all(r.held_out == held_out(i) for i, r in found.items())
    assert found[900].score == found[901].score
    right = [found[i].predicted == q for i, _, q in marked if held_out(i)]
    assert np.mean(right) > 0.95


@pytest.mark.parametrize("quality, score", [([], 0.5), ([None], 0.5), ([1, None, 1], 1.0), ([0, 0, None], 0.0)])
def test_one_label_gives_one_score(spark, documents, no_documents, quality, score):
    ids = [i for i in (3, 4, 5, 6, 7, 8, 9) if not held_out(i)]
    labels = spark.createDataFrame([(i, q, None) for i, q in zip(ids, quality)], LABELS)
    assert {r.score for r in nbsvm.quality_scores(documents, labels).collect()} == {score}
    assert nbsvm.quality_scores(no_documents, labels).count() == 0


def test_few_labels_are_enough_to_learn_from(spark, documents):
    labels = spark.createDataFrame([(i, i % 2, None) for i in (3, 4, 5, 6, 7, 8, 9, 10, 12, 13)], LABELS)
    assert nbsvm.quality_scores(documents, labels).where("score between 0 and 1").count() == documents.count()
