"""A text classifier: a support vector machine over n-grams that are weighted as naive Bayes would weight them.

A text is described by which n-grams it has, however often: runs of bytes, words and pairs of words. Each
n-gram is scaled by its log-count ratio, that is how much more of one class's n-grams it makes up than of
the other's. A linear model with hinge loss is then fitted to the scaled vectors by dual coordinate descent.

The ratios are counted over all labelled texts. The linear model learns from a bounded sample of them:
about `SAMPLE` texts of each class, chosen by a hash of their id. A fifth of the sample is kept apart to
find out how probable a class is at a given distance from the boundary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.language import held_out
from cohortkit.llm.scratch import few
from cohortkit.llm.words import find_words, mix, run_hashes, slices, text_bytes, word_hashes

#: N-grams are counted in two to the power of this many cells.
CELL_BITS = 18
CELLS = 1 << CELL_BITS
#: So many times the same word in a row make an n-gram, whatever the word.
RUNS = (2, 3, 4, 6, 8)
#: Labelled texts of each class that the linear model learns from, on average.
SAMPLE = 5000
#: Passes over the sample, and the cost of a text on the wrong side of the boundary.
PASSES, COST = 10, 1.0
#: Bytes of text whose n-grams are found at a time.
BYTES = 1 << 20


class Model(NamedTuple):
    """A text's margin is the sum of `weights` over its cells, divided by the root of the sum of `squares`, plus `bias`.

    The probability of class 1 is the logistic function of `slope` times the margin plus `shift`.
    """

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    shift: float


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of each text's n-grams; those of text i are `cells[bounds[i]:bounds[i + 1]]`.

    A word said `RUNS` times in a row makes an n-gram that is the same for all words.
    """
    raw, offsets = text_bytes(texts)
    codes = raw.astype(np.uint64)
    codes = codes[:-2] << np.uint64(16) | codes[1:-1] << np.uint64(8) | codes[2:] if len(codes) > 2 else codes[:0]
    words = find_words(texts)
    own = word_hashes(words) if len(words.starts) else np.empty(0, np.uint64)
    grams = [(codes, 3, offsets, None), (own, 1, words.bounds, None), (run_hashes(own, 2), 2, words.bounds, None)]
    repeats = np.concatenate([[0], np.cumsum(own[1:] == own[:-1])])
    for length in RUNS:
        n = max(len(own) - length + 1, 0)
        grams.append((np.full(n, length, np.uint64), length, words.bounds, repeats[length - 1 :][:n] - repeats[:n] == length - 1))
    keys = []
    for kind, (codes, length, bounds, chosen) in enumerate(grams):
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        first = text[: len(codes)]
        inside = first == text[length - 1 :][: len(codes)]
        if chosen is not None:
            inside &= chosen
        cells = mix(codes[inside] ^ np.uint64(kind << 60)) >> np.uint64(64 - CELL_BITS)
        keys.append(first[inside] << CELL_BITS | cells.astype(np.int64))
    found = np.sort(np.concatenate(keys))
    found = found[np.diff(found, prepend=-1) != 0]
    return found & (CELLS - 1), np.searchsorted(found, np.arange(len(texts) + 1) << CELL_BITS)


def _class_counts(labelled: DataFrame) -> np.ndarray:
    """For both classes and each cell, in how many labelled texts it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(2 * CELLS, np.int64)
        for batch in batches:
            for part in slices(batch, "text", BYTES):
                cells, bounds = indicators(part.column("text"))
                label = np.repeat(part.column("label").to_numpy(), np.diff(bounds))
                found += np.bincount(label * CELLS + cells, minlength=2 * CELLS)
        cell = np.flatnonzero(found)
        yield pa.record_batch({"cell": cell, "n": found[cell]})

    sums = labelled.select("text", "label").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(2 * CELLS)
    counts[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    return counts.reshape(2, CELLS)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """For each cell, the log of its share of class 1's n-grams over its share of class 0's, with one more of each. Unseen cells have 0."""
    more = counts + 1
    ratios = np.log(more / more.sum(axis=1, keepdims=True))
    return np.where(counts.any(axis=0), ratios[1] - ratios[0], 0)


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cells: int, passes: int = PASSES, cost: float = COST) -> np.ndarray:
    """The weights of a linear model with hinge loss, from rows of (cells, values) and a sign for each.

    Each step solves the dual problem for one row exactly while the others stay as they are.
    """
    weights, shares = np.zeros(cells), np.zeros(len(rows))
    sizes = np.array([max(v @ v, 1e-12) for _, v in rows])
    draw = np.random.default_rng(0)
    for _ in range(passes):
        for i in draw.permutation(len(rows)):
            cell, value = rows[i]
            share = min(max(shares[i] - (signs[i] * (weights[cell] @ value) - 1) / sizes[i], 0), cost)
            weights[cell] += (share - shares[i]) * signs[i] * value
            shares[i] = share
    return weights


def _logistic(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray, steps: int = 30) -> tuple[float, float]:
    """The slope and shift of the logistic curve that fits the labels best, by Newton's method with a little damping."""
    x, best = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ best, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 1e-3 * best
        best = best + np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope).clip(-2, 2)
    return float(max(best[0], 1e-3)), float(best[1])


def fit(cells: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, shares: np.ndarray) -> Model:
    """Fit the linear model to texts' cells. `shares` has how often each class occurs, of which the texts may be a skewed sample."""
    rows = []
    for own in cells:
        size = max(np.linalg.norm(ratios[own]), 1e-9)
        rows.append((np.append(own, CELLS), np.append(ratios[own] / size, 1.0)))  # the last cell is the bias
    apart = np.arange(len(rows)) % 5 == 4
    learnt = np.flatnonzero(~apart)
    weights = dual_coordinate_descent([rows[i] for i in learnt], 2 * labels[learnt] - 1, CELLS + 1)
    margins = np.array([weights[cell] @ value for cell, value in rows])
    if len(set(labels[apart])) < 2:
        apart[:] = True
    sizes = np.bincount(labels[apart], minlength=2)
    slope, shift = _logistic(margins[apart], labels[apart], (shares / sizes)[labels[apart]] * apart.sum())
    return Model((weights[:-1] * ratios).astype(np.float32), (ratios**2).astype(np.float32), float(weights[-1]), slope, shift)


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model | float:
    """Learn from the columns doc_id, text and label, which is 0 or 1. Rows without a label are left out; null texts are empty.

    Where all labels are equal, the result is that label, and 0.5 where there is none.
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).select("doc_id", "text", F.col("label").cast("int").alias("label"))
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return float(next(iter(sizes), 0.5))
    ratios = log_count_ratios(_class_counts(labelled))
    shares = np.array([sizes[0], sizes[1]]) / sum(sizes.values())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    most = F.when(F.col("label") == 1, F.lit(int((1 << 40) * min(sample / sizes[1], 1)))).otherwise(int((1 << 40) * min(sample / sizes[0], 1)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BYTES):
                cells, bounds = indicators(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(cells.astype(np.int32)))
                yield pa.record_batch({"place": part.column("place"), "label": part.column("label"), "cells": lists})

    def learn(group: pa.Table) -> pa.Table:
        group = group.sort_by([("place", "ascending"), ("label", "ascending")])
        cells = [row.values.to_numpy() for chunk in group.column("cells").chunks for row in chunk]
        model = fit(cells, group.column("label").to_numpy().astype(int), ratios, shares)
        return pa.table({name: [np.atleast_1d(value).astype(float)] for name, value in model._asdict().items()})

    picked = labelled.select("text", "label", place.alias("place")).where(F.col("place") < most)
    described = picked.mapInArrow(describe, "place long, label int, cells array<int>")
    fields = ", ".join(f"{name} array<double>" for name in Model._fields)
    found = described.groupBy().applyInArrow(learn, fields).first()
    if found is None:  # a handful of labels, and the hash picked none
        return train(labelled, 2 * sample)
    return Model(*[np.array(x, np.float32) for x in found[:2]], *[x[0] for x in found[2:]])


def probability(model: Model | float, text: str | Column) -> Column:
    """How probable class 1 is for each text, from 0 to 1. Null and empty texts have no n-grams and get what the model gives for none."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not isinstance(model, Model):
            return pa.array(np.full(len(texts), float(model)))
        out = [np.empty(0)]
        for part in slices(pa.record_batch({"text": texts}), "text", BYTES):
            cells, bounds = indicators(part.column("text"))
            sums, sizes = (np.diff(np.concatenate([[0.0], np.cumsum(x[cells], dtype=float)])[bounds]) for x in (model.weights, model.squares))
            margins = sums / np.sqrt(np.maximum(sizes, 1e-18)) + model.bias
            out.append(1 / (1 + np.exp(-np.clip(model.slope * margins + model.shift, -500, 500))))
        return pa.array(np.concatenate(out))

    return score(text)


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document, how probable it is that `quality` would mark it 1, learned from two thirds of the labelled documents."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out("doc_id", 3, 1)).select("doc_id", F.col("quality").alias("label"))
    model = train(documents.select("doc_id", "text").join(few(known), "doc_id"))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out("doc_id", 3, 1).alias("held_out"), probability(model, "text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
