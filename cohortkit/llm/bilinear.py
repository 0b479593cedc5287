"""Language-model scores from a log-bilinear neural model over word classes.

The model predicts a word from the two before it. Frequent words are classes of their own; other words
are classed by how they end, which tells much about their language and kind. Each class has a vector
for when it is read and one for when it is predicted. The vectors read are scaled by position, added
up and multiplied with those predicted. Noise-contrastive estimation trains the model: it learns to
tell the classes that follow a context from classes drawn at random, without summing over all classes.
Scores are normalised: the probabilities of all classes add up to one, and within a class words share
its probability by their smoothed counts.

All that is gathered from the corpus covers the whole training part: word counts, and how often each
class follows each pair of classes. There are at most `CLASSES` cubed of the latter, however large the
corpus, and the training tasks share them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.language import held_out
from cohortkit.llm.words import Words, find_words, mix, slices, word_hashes
from cohortkit.runtime import work_dir

CLASSES = 256
#: Classes of words that are not frequent, by their last two bytes. The other classes are one frequent word each.
ENDINGS = 64
#: Words whose counts every task gets. The others' counts are joined.
KNOWN = 1 << 16
#: Length of a vector.
WIDTH = 24
#: Tasks that share the training, and how often their results are averaged.
TRAINERS, ROUNDS = 8, 4
BATCH, NOISE, RATE = 1024, 64, 0.1
#: Least number of batches in a pass over a small collection.
STEPS = 100
#: Stands for the end of a text, which is a token, and for what comes before its first word.
END = np.uint64(1)




class Weights(NamedTuple):
    read: np.ndarray
    predicted: np.ndarray
    scale: np.ndarray  # one row for each of the two positions
    bias: np.ndarray


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with an end after each text, the class of each by its ending, and where texts begin."""
    words: Words = find_words(texts, lower=True)
    bounds = words.bounds + np.arange(len(words.bounds))
    place = np.ones(bounds[-1], bool)
    place[bounds[1:] - 1] = False
    hashes = np.full(bounds[-1], END)
    hashes[place] = word_hashes(words)
    last = words.data[words.ends - 1].astype(np.uint64) << np.uint64(8) | words.data[np.maximum(words.ends - 2, words.starts)]
    endings = np.zeros(bounds[-1], np.int64)
    endings[place] = CLASSES - ENDINGS + (mix(last) % np.uint64(ENDINGS)).astype(np.int64)
    return hashes, endings, bounds


def look_up(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is in the sorted ones, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


def classed(hashes: np.ndarray, endings: np.ndarray, known: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class of each token, and its place among the known words, if it is there."""
    place, found = look_up(known, hashes)
    own = classes[place] if len(classes) else endings
    return np.where(found & (own >= 0), own, endings), place, found


def contexts(kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The classes of the two tokens before each one, as one number; the end stands before each text."""
    one, two = np.roll(kinds, 1), np.roll(kinds, 2)
    first = bounds[:-1]
    one[first] = two[first] = 0
    second = first[np.diff(bounds) > 1] + 1
    two[second] = 0
    return two * CLASSES + one


def _word_counts(texts: DataFrame) -> DataFrame:
    """`(word, ending, n)` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(part.column("text")) for part in slices(batch, "text")]
            if found:
                hashes, endings = np.concatenate([h for h, _, _ in found]), np.concatenate([e for _, e, _ in found])
                words, first, times = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"word": words.view(np.int64), "ending": endings[first], "n": times})

    return texts.mapInArrow(count, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def _class_counts(texts: DataFrame, known: np.ndarray, classes: np.ndarray) -> DataFrame:
    """`(triple, n)`: how often a class follows a pair of classes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for part in slices(batch, "text"):
                hashes, endings, bounds = tokens(part.column("text"))
                kinds, _, _ = classed(hashes, endings, known, classes)
                found.append((contexts(kinds, bounds) * CLASSES + kinds).astype(np.int32))
            if found:
                triples, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch({"triple": triples, "n": times})

    return texts.mapInArrow(count, "triple int, n long").groupBy("triple").agg(F.sum("n").alias("n"))


def summed_rows(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One row for each class: the sum of the values that belong to it."""
    out = np.zeros((CLASSES, *values.shape[1:]), np.float32)
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    out[ordered[first]] = np.add.reduceat(values[order], first)
    return out


def train_pass(weights: Weights, triples: np.ndarray, times: np.ndarray, noise: np.ndarray, seed: int, rate: float) -> Weights:
    """One pass of noise-contrastive estimation over triples, drawn as often as they occur. Steps shrink with past gradients."""
    weights, past = [w.copy() for w in weights], [np.full_like(w, 1e-6) for w in weights]
    read, predicted, scale, bias = weights
    draw = np.random.default_rng(seed)
    log_noise = np.log(NOISE * noise).astype(np.float32)
    picked = draw.choice(len(triples), size=max(STEPS * BATCH, len(triples)), p=times / times.sum())
    for start in range(0, len(picked), BATCH):
        triple = triples[picked[start : start + BATCH]]
        two, one, word = triple // CLASSES**2, triple // CLASSES % CLASSES, triple % CLASSES
        context = read[two] * scale[0] + read[one] * scale[1]
        other = draw.choice(CLASSES, size=NOISE, p=noise)
        # How wrong it is to take the word for noise, and the noise for words.
        word_error = 1 / (1 + np.exp(np.clip(log_noise[word] - (context * predicted[word]).sum(1) - bias[word], -30, 30))) - 1
        noise_error = 1 / (1 + np.exp(np.clip(log_noise[other] - context @ predicted[other].T - bias[other], -30, 30)))
        to_context = word_error[:, None] * predicted[word] + noise_error @ predicted[other]
        gradients = [
            summed_rows(two, to_context * scale[0]) + summed_rows(one, to_context * scale[1]),
            summed_rows(word, word_error[:, None] * context) + summed_rows(other, noise_error.T @ context),
            np.stack([(to_context * read[k]).sum(0) for k in (two, one)]),
            summed_rows(word, word_error) + summed_rows(other, noise_error.sum(0)),
        ]
        for value, sums, gradient in zip(weights, past, gradients):
            sums += (gradient / len(triple)) ** 2
            value -= np.float32(rate) * gradient / len(triple) / np.sqrt(sums)
    return Weights(*weights)


def _train_round(counts: DataFrame, noise: np.ndarray, weights: Weights, number: int) -> Weights:
    """Tasks train on their shares of the triples from the same weights; the results are averaged."""
    shapes, cuts = [w.shape for w in weights], np.cumsum([w.size for w in weights])[:-1]

    def work(share: pa.Table) -> pa.Table:
        share = share.sort_by("triple")
        triples, times = share.column("triple").to_numpy().astype(np.int64), share.column("n").to_numpy()
        done = train_pass(weights, triples, times, noise, number, RATE / (1 + number))
        return pa.table({"weights": pa.array([np.concatenate([w.ravel() for w in done])], pa.list_(pa.float32())), "n": [float(times.sum())]})

    shares = counts.groupBy(F.pmod(F.xxhash64("triple"), F.lit(TRAINERS)).alias("share"))
    found = shares.applyInArrow(work, "weights array<float>, n double").toArrow()
    mean = np.average(np.array(found.column("weights").to_pylist()), axis=0, weights=found.column("n").to_numpy())
    return Weights(*(part.reshape(shape).astype(np.float32) for part, shape in zip(np.split(mean, cuts), shapes)))


def train(counts: DataFrame, noise: np.ndarray) -> Weights:
    """Learn from `(triple, n)`, with classes drawn from `noise` to tell apart."""
    draw = np.random.default_rng(0)
    read, predicted = (draw.normal(0, 0.1, (CLASSES, WIDTH)).astype(np.float32) for _ in range(2))
    weights = Weights(read, predicted, np.ones((2, WIDTH), np.float32), np.log(noise).astype(np.float32))
    for number in range(ROUNDS if counts.limit(1).count() else 0):
        weights = _train_round(counts, noise, weights, number)
    return weights


def log_probabilities(weights: Weights, two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """log10 probabilities of all classes, one row for each context; a row's probabilities add up to one."""
    scores = (weights.read[two] * weights.scale[0] + weights.read[one] * weights.scale[1]) @ weights.predicted.T + weights.bias
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(documents: DataFrame, training: str = "training") -> DataFrame:
    """Score each text by a model of those for which the column `training` is true.

    Returns doc_id, `n_tokens` (words and one end), `n_known` (tokens met in training), `train_tokens`,
    `base_score` (log10 probability under smoothed word counts alone) and `score` (under the model). A
    null text is empty and has the end only. Document ids are unique. Training texts may be none at all:
    then all tokens are new.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text", F.col(training).alias("training"))
    spark, root = documents.sparkSession, work_dir(documents.sparkSession, "bilinear")
    texts = documents.where("training").select("text")

    _word_counts(texts).write.parquet(f"{root}/words")
    words = spark.read.parquet(f"{root}/words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = words.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    hashes, counts = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    own = np.full(len(hashes), -1)
    frequent = np.flatnonzero(hashes != END)[: CLASSES - ENDINGS - 1]
    own[frequent] = np.arange(1, len(frequent) + 1)
    own[hashes == END] = 0
    order = np.argsort(hashes)
    known, counts, classes = hashes[order], counts[order], own[order]

    singles = pa.array(known[classes >= 0].view(np.int64)).to_pylist()
    rest = words.where(~F.col("word").isin(singles)) if singles else words
    shared = rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    mass = np.full(CLASSES, 0.5)  # a class without words still has room for one that is new
    mass[shared.column("ending").to_numpy()] = shared.column("n").to_numpy() + 0.5 * (shared.column("words").to_numpy() + 1)

    _class_counts(texts, known, classes).write.parquet(f"{root}/classes")
    triples = spark.read.parquet(f"{root}/classes")
    single = triples.groupBy(F.pmod("triple", F.lit(CLASSES)).alias("word")).agg(F.sum("n").alias("n")).toArrow()
    noise = np.ones(CLASSES)
    noise[single.column("word").to_numpy()] += single.column("n").to_numpy()
    noise /= noise.sum()
    weights = train(triples, noise)
    shape = "doc_id long, n_tokens long, known long, counted double, model double, rare array<long>, times array<long>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.arange(CLASSES**2)
        logs = np.concatenate([log_probabilities(weights, part // CLASSES, part % CLASSES) for part in np.array_split(pairs, 64)])
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, endings, bounds = tokens(part.column("text"))
                kinds, place, found = classed(hashes, endings, known, classes)
                single = found & (classes[place] >= 0) if len(classes) else kinds == 0
                counted = np.where(found, np.log10((counts[place] if len(counts) else 0) + 0.5), 0.0)
                model = logs[contexts(kinds, bounds), kinds] + np.where(single, 0, counted - np.log10(mass[kinds]))
                rare = ~found
                text = np.repeat(np.arange(part.num_rows), np.diff(bounds))[rare]
                order = np.lexsort((hashes[rare], text))
                text, word = text[order], hashes[rare][order]
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (word[1:] != word[:-1])])) if len(text) else np.empty(0, np.int64)
                ends = np.searchsorted(text[new], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id"),
                        "n_tokens": np.diff(bounds),
                        "known": np.add.reduceat(found, bounds[:-1], dtype=np.int64),
                        "counted": np.add.reduceat(counted, bounds[:-1]),
                        "model": np.add.reduceat(model, bounds[:-1]),
                        "rare": pa.ListArray.from_arrays(ends, word[new].view(np.int64)),
                        "times": pa.ListArray.from_arrays(ends, np.diff(np.append(new, len(text)))),
                    }
                )

    documents.select("doc_id", "text").mapInArrow(score, shape).write.parquet(f"{root}/scored")
    scored = spark.read.parquet(f"{root}/scored")
    rare = scored.select("doc_id", F.inline(F.arrays_zip(F.col("rare").alias("word"), F.col("times").alias("times"))))
    met = rare.join(words.select("word", "n"), "word", "left")
    more = met.groupBy("doc_id").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_counted"),
    )
    both = scored.drop("rare", "times").join(more, "doc_id", "left").na.fill(0, ["more_known", "more_counted"])
    return both.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.col("more_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counted") + F.col("more_counted") - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("model") + F.col("more_counted")).alias("score"),
    )


def text_scores(documents: DataFrame) -> DataFrame:
    """Per document, its log10 probability under the model and under word counts, learned from four fifths of the documents."""
    split = documents.select("doc_id", "text", held_out("doc_id", 5, 1).alias("held_out"))
    scored = score_texts(split.withColumn("training", ~F.col("held_out")))
    return scored.select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
