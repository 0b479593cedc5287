"""Benchmark decontamination: find test items in training documents, also when they were edited.

Runs of a few words that a test item and a document share are seeds. Every passage with a seed of an
item is looked at, however common the seed is, since many copies of a leak make their seeds common. If
it has enough of the item's words, a Smith-Waterman alignment scores how much of the item it holds.

A bitmap of all seeds picks the passages while the documents are scanned once, so only those are
shuffled. The benchmark itself may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.sieve import may_contain, sieve_of
from cohortkit.llm.words import SCAN_BYTES, SPACE, find_words, run_hashes, slices, word_hashes
from cohortkit.runtime import work_dir

#: An item of 15 words or more with every fifth word replaced still has runs of three.
SEED_WORDS = 3
#: Points for a word that matches, differs, or is missing on one side.
MATCH, DIFFER, GAP = 2, -1, -1
#: Least share of an item's points. An item with every fifth word replaced has 0.7.
ALIKE = 0.7

#: Words end at ASCII punctuation too, so that it makes no difference.
BREAKS = SPACE.copy()
BREAKS[[i for i in range(128) if not chr(i).isalnum()]] = True


def _seeds(items: DataFrame) -> DataFrame:
    """`(item_id, n_words, seed)` for every run of words of every item."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), lower=True, breaks=BREAKS)
                hashes = word_hashes(words)
                for item, start, end in zip(part.column("item_id"), words.bounds[:-1], words.bounds[1:]):
                    seeds = np.unique(run_hashes(hashes[start:end], SEED_WORDS)).view(np.int64)
                    yield pa.record_batch({"item_id": pa.array([item.as_py()] * len(seeds), pa.string()), "n_words": np.full(len(seeds), end - start), "seed": seeds})

    return items.select("item_id", "text").mapInArrow(find, "item_id string, n_words long, seed long")


def passages_in(batch: pa.RecordBatch, sieve: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """The parts of some documents around runs of words that `sieve` lets through.

    Runs that are no further apart than `longest` words are in one passage, which has as many words again
    on both sides.
    """
    for part in slices(batch, "text", SCAN_BYTES):
        words = find_words(part.column("text"), lower=True, breaks=BREAKS)
        runs = run_hashes(word_hashes(words), SEED_WORDS)
        hits = np.flatnonzero(may_contain(sieve, runs))
        text = np.searchsorted(words.bounds, hits, "right") - 1
        inside = hits + SEED_WORDS <= words.bounds[text + 1]
        hits, text = hits[inside], text[inside]
        if not len(hits):
            continue
        cuts = np.flatnonzero((np.diff(hits) > longest) | (np.diff(text) > 0)) + 1
        first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(hits)]])
        begin = np.maximum(hits[first] - longest, words.bounds[text[first]])
        end = np.minimum(hits[last - 1] + SEED_WORDS + longest, words.bounds[text[first] + 1])
        ids = part.column("doc_id").take(pa.array(text[first])).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": ids,
                "start": begin - words.bounds[text[first]],
                "passage": pa.array([words.data[words.starts[a] : words.ends[b - 1]].tobytes().decode() for a, b in zip(begin, end)], pa.string()),
                "seeds": pa.array([np.unique(runs[hits[a:b]]).view(np.int64) for a, b in zip(first, last)], pa.list_(pa.int64())),
            }
        )


def _passages(documents: DataFrame, seeds: DataFrame) -> DataFrame:
    """The parts of documents around runs of words that may be seeds, with as many words on both sides as the longest item has."""
    sieve = sieve_of(seeds, "seed")
    longest = seeds.agg(F.max("n_words")).first()[0] or 0

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from passages_in(batch, sieve.value, longest)

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, start long, passage string, seeds array<long>")


def align(passage: list[str], item: list[str], alike: float = 0.0) -> tuple[float, int]:
    """The best local alignment of an item's words in a passage: its share of the item's points, and where it ends.

    A passage that has too few of the words to reach `alike` gets no points.
    """
    codes: dict[str, int] = {}
    a, b = (np.array([codes.setdefault(w, len(codes)) for w in words], np.int64) for words in (passage, item))
    if np.isin(b, a).sum() < alike * len(b):
        return 0.0, 0
    row, best, ends = np.zeros(len(a) + 1, np.int64), 0, 0
    slope = -GAP * np.arange(len(a) + 1)
    for word in b:
        step = np.zeros(len(a) + 1, np.int64)
        step[1:] = np.maximum(row[:-1] + np.where(a == word, MATCH, DIFFER), 0)
        step = np.maximum(step, row + GAP)
        row = np.maximum.accumulate(step + slope) - slope  # words of the passage that the item lacks
        if row.max() > best:
            best, ends = int(row.max()), int(row.argmax())
    return best / (MATCH * max(1, len(b))), ends


def alignment(passage: str | Column, item: str | Column, alike: float = 0.0) -> Column:
    """A struct of `score` and `end` for each pair of texts, as `align` gives them."""

    @F.arrow_udf("struct<score double, end long>")
    def scores(passages: pa.Array, items: pa.Array) -> pa.Array:
        def words(texts: pa.Array) -> Iterator[list[str]]:
            for text in texts:
                found = find_words(pa.array([text.as_py()], pa.string()), lower=True, breaks=BREAKS)
                yield found.data[:-1].tobytes().decode().split(" ")

        found = [align(p, i, alike) for p, i in zip(words(passages), words(items))]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array([n for _, n in found], pa.int64())], ["score", "end"])

    return scores(passage, item)


def find_leaks(documents: DataFrame, items: DataFrame, alike: float = ALIKE) -> DataFrame:
    """One row per document and test item it holds: `doc_id`, `item_id`, `score` (up to 1), and `end_word`, the document's word after it.

    `documents` has doc_id and text, `items` has item_id and text; other columns are ignored. Rows with
    a null id or text hold nothing, and items under three words are not looked for. An item that occurs
    several times in a document, or in the items, gives one row with the best score.
    """
    items = items.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    spark, root = documents.sparkSession, work_dir(documents.sparkSession, "leaks")
    _seeds(items).write.parquet(f"{root}/seeds")
    seeds = spark.read.parquet(f"{root}/seeds")
    _passages(documents, seeds).write.parquet(f"{root}/passages")
    passages = spark.read.parquet(f"{root}/passages")

    found = passages.select("doc_id", "start", F.explode("seeds").alias("seed"))
    pairs = found.join(seeds, "seed").select("doc_id", "start", "item_id").distinct()
    texts = items.withColumnRenamed("text", "item").distinct()
    scored = pairs.join(passages.drop("seeds"), ["doc_id", "start"]).join(texts, "item_id").withColumn("found", alignment("passage", "item", alike))
    best = F.max(F.struct("found.score", (F.col("start") + F.col("found.end")).alias("end_word"))).alias("best")
    held = scored.where(F.col("found.score") >= alike).groupBy("doc_id", "item_id").agg(best)
    return held.select("doc_id", "item_id", "best.score", "best.end_word")
