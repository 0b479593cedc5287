"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights of its byte n-grams. Each language has a few centroids,
found by clustering, because texts of one language differ by kind and length. The language of the
centroid with the largest cosine wins; a text too far from all of them is rejected.

Inverse document frequencies are counted over all labelled texts. The clustering sees a bounded
sample of them: about `SAMPLE` texts of each language, chosen by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import SCAN_BYTES, mix, slices, text_bytes

#: N-grams of up to three bytes are counted in so many cells.
CELLS = 4096
#: Labelled texts of each language that the clustering learns from, on average.
SAMPLE = 1000
CENTROIDS = 4
STEPS = 10
#: Texts turned into vectors at a time.
ROWS = 512
#: A text is rejected if its cosine is below this share of the lowest one that the sample's longer texts have.
REJECT_SHARE = 0.25
UNKNOWN = "und"


class Model(NamedTuple):
    """`centroids` has one unit row for each entry of `languages`, which names a language several times."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least_cosine: float


def _cells() -> np.ndarray:
    """For each byte, white space where it is no letter: digits and punctuation tell no language."""
    table = np.arange(256, dtype=np.uint32)
    letters = np.zeros(256, bool)
    letters[ord("a") : ord("z") + 1] = letters[0x80:] = True
    table[~letters] = 0x20
    return table


LETTER = _cells()


def counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, how often each cell's n-grams occur in it, in lower case."""
    raw, offsets = text_bytes(pc.utf8_lower(texts))
    one = LETTER[raw]
    two, three = one.copy(), one.copy()
    two[1:] |= one[:-1] << 8
    three[1:] = two[:-1] << 8 | one[1:]
    cells = [(mix(x.astype(np.uint64) + np.uint64(n << 32)) >> np.uint64(52)).astype(np.int16) for n, x in enumerate((one, two, three))]
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield sum(np.bincount(x[start + skip : end], minlength=CELLS) for skip, x in enumerate(cells))


def vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """One unit row for each text; a text without n-grams has zeros."""
    rows = np.array(list(counts(texts)), np.float32).reshape(len(texts), CELLS)
    rows = np.log1p(rows) * idf
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(CELLS, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text", SCAN_BYTES):
                for row in counts(part.column("text")):
                    found += row > 0
                texts += part.num_rows
        yield pa.record_batch({"cell": np.arange(-1, CELLS), "n": np.concatenate([[texts], found])})

    sums = labelled.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(CELLS + 1)
    n[sums.cell.to_numpy() + 1] = sums.n
    return (np.log((1 + n[0]) / (1 + n[1:])) + 0.1).astype(np.float32)


def cluster(rows: np.ndarray, number: int, steps: int = STEPS) -> np.ndarray:
    """Unit centroids of unit rows by cosine, starting from rows far from one another."""
    centres = rows[:1]
    while len(centres) < min(number, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(steps):
        nearest = np.argmax(rows @ centres.T, axis=1)
        sums = np.array([rows[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centres


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from the columns doc_id, text and lang. Rows without a text or lang are left out; None if no row is left."""
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    idf = _document_frequencies(labelled)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, sample / n)])[F.col("lang")]

    def centroids(group: pa.Table) -> pa.Table:
        rows = vectors(group.column("text").combine_chunks(), idf)
        centres = cluster(rows, CENTROIDS)
        usual = np.quantile((rows @ centres.T).max(axis=1), 0.05)
        n = len(centres)
        return pa.table({"lang": [group.column("lang")[0].as_py()] * n, "centre": list(centres), "usual": [float(usual)] * n})

    picked = labelled.where((chance < share) | (share >= 1))
    found = picked.groupBy("lang").applyInArrow(centroids, "lang string, centre array<float>, usual double").orderBy("lang").toArrow()
    if not found.num_rows:
        return train(labelled, 2 * sample)
    centres = np.array(found.column("centre").to_pylist(), np.float32)
    return Model(idf, found.column("lang").to_pylist(), centres, REJECT_SHARE * min(found.column("usual").to_pylist()))


def identify(model: Model | None, text: str | Column) -> Column:
    """A struct of `lang`, `score` (the cosine, 0 to 1) and `rejected` for each text.

    Texts that are null or have no letter get the language `und`, the score 0, and are rejected; so
    does every text if there was nothing to learn from. Other rejected texts keep the nearest language.
    """

    @F.arrow_udf("struct<lang string, score double, rejected boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        texts = pc.fill_null(texts, "")
        names, scores = [], []
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        batch = pa.record_batch({"text": texts})
        for part in slices(batch, "text") if model else ():
            for start in range(0, part.num_rows, ROWS):
                cosines = vectors(part.column("text").slice(start, ROWS), model.idf) @ model.centroids.T
                names += [model.languages[k] for k in np.argmax(cosines, axis=1)]
                scores.append(np.clip(cosines.max(axis=1), 0, 1))
        known = letters if model else np.zeros(len(texts), bool)
        score = np.where(known, np.concatenate(scores), 0.0) if scores else np.zeros(len(texts))
        lang = [name if seen else UNKNOWN for name, seen in zip(names or [UNKNOWN] * len(texts), known)]
        limit = model.least_cosine if model else 0
        return pa.StructArray.from_arrays(
            [pa.array(lang, pa.string()), pa.array(score.astype(float)), pa.array(~known | (score < limit))], ["lang", "score", "rejected"]
        )

    return nearest(text)


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """True for the part of all documents that training leaves out, chosen by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part, F.lit(False))


def language_predictions(documents: DataFrame) -> DataFrame:
    """Per document, the language its text is in, learned from three quarters of the labelled documents."""
    split = documents.select("doc_id", "text", "lang", held_out("doc_id", 4, 2).alias("held_out"))
    model = train(split.where(~F.col("held_out")))
    found = split.select("doc_id", "held_out", identify(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.rejected").alias("rejected"))
