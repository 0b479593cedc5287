"""Substring dedup: remove words covered by a run of words that also starts earlier in the collection.

A window is a fixed number of consecutive words. To find equal windows, each must meet its equals in
one place. The place is given by the window's minimiser, the least hash among its short word runs:
neighbouring windows mostly have the same one, so they travel as one packed string of words instead
of one string each, compressed with others for the same bucket. In a bucket, sorting the windows by hash brings equal ones together, and their
words are compared before they count as equal.

Two things keep buckets even. Word runs that are frequent as minimisers are taken only where a window
has no other, so phrases that many documents share do not gather their surroundings in one bucket.
And of equal packed strings in one task only the first travels: the others start later, so all of
their windows are repeats. Only first occurrences are sent back, which a hot passage has few of.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.scratch import Scratch
from cohortkit.llm.words import Words, find_words, gather, mix, run_hashes, slices, word_hashes

WINDOW = 20
#: Words in the runs whose least hash is the minimiser.
RUN = 3
#: A minimiser is frequent if it has more than one in so many of all packed strings. There are at most as many.
SHARES = 10_000
#: Packed strings that one bucket gets on average.
BUCKET = 50_000


def windows(words: Words, hashes: np.ndarray, frequent: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: the minimiser, the first window and the number of windows of each run."""
    runs = run_hashes(hashes, RUN)
    if len(frequent):
        place = np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)
        runs = runs >> np.uint64(1) | (frequent[place] == runs).astype(np.uint64) << np.uint64(63)
    else:
        runs = runs >> np.uint64(1)
    span = size - RUN + 1
    if len(runs) < span:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    least, done = runs, 1
    while done < span:
        step = min(done, span - done)
        least, done = np.minimum(least[: len(least) - step], least[step:]), done + step
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    whole = text[: len(least)] == text[size - 1 : size - 1 + len(least)]
    new = np.ones(len(least) + 1, bool)
    new[1:-1] = (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    inside = whole[starts[:-1]]
    return least[starts[:-1]][inside], starts[:-1][inside], np.diff(starts)[inside]


def first_equal(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each slice of `data`, the index of the first slice with the same bytes. Slices may overlap.

    Hashes bring candidates together. Neighbouring slices that equal neighbouring ones are compared in
    one step; if bytes should ever differ under one hash, all slices are compared as they are.
    """
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    first = first[group]
    again = np.flatnonzero(first != np.arange(len(first)))
    if not len(again):
        return first
    shift = starts[again] - starts[first[again]]
    new = np.ones(len(again), bool)
    new[1:] = (np.diff(again) != 1) | (np.diff(shift) != 0) | (starts[again[1:]] > ends[again[:-1]] + 1)
    begin = np.flatnonzero(new)
    last = again[np.append(begin[1:], len(again)) - 1]
    raw, begin = data.tobytes(), again[begin]
    a, b, c, d = starts[begin].tolist(), ends[last].tolist(), starts[first[begin]].tolist(), ends[first[last]].tolist()
    if all(raw[i:j] == raw[k:m] for i, j, k, m in zip(a, b, c, d)):
        return first
    seen: dict[bytes, int] = {}
    return np.array([seen.setdefault(raw[i:j], n) for n, (i, j) in enumerate(zip(starts.tolist(), ends.tolist()))])


def squeeze(rows: pa.RecordBatch) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(rows)
    return out.getvalue().to_pybytes()


def unsqueeze(packed: bytes) -> pa.Table:
    return pa.ipc.open_stream(packed).read_all()


def _packed(documents: DataFrame, frequent: np.ndarray, buckets: int, size: int) -> DataFrame:
    """`(bucket, packed)`: runs of windows with one minimiser, compressed: the document, the first window and the words of each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.take(pc.array_sort_indices(part.column("doc_id")))
                words = find_words(part.column("text"))
                hashes = word_hashes(words)
                keys, first, number = windows(words, hashes, frequent, size)
                if not len(keys):
                    continue
                last = first + number + size - 2
                begin, end = words.starts[first], words.ends[last]
                sums = np.concatenate([[0], np.cumsum(hashes)]).astype(np.uint64)  # equal strings have equal sums
                found = first_equal(words.data, begin, end, mix(sums[last + 1] - sums[first]) ^ mix(number) ^ hashes[first]) if len(keys) else first
                kept = found == np.arange(len(found))
                keys, first, begin, end = keys[kept], first[kept], begin[kept], end[kept]
                text = np.searchsorted(words.bounds, first, "right") - 1
                place = (mix(keys) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(place, kind="stable")
                cuts = np.flatnonzero(np.diff(place[order], prepend=-1, append=buckets))
                ids = part.column("doc_id").take(pa.array(text))
                runs = pa.record_batch({"doc_id": ids, "start": first - words.bounds[text]}).take(pa.array(order))
                strings = gather(words.data, begin[order], end[order])
                runs = runs.append_column("words", strings)
                yield pa.record_batch({"bucket": place[order][cuts[:-1]], "packed": pa.array([squeeze(runs.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return documents.mapInArrow(pack, "bucket long, packed binary")


def _frequent(documents: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """The word runs that more than one in `SHARES` packed strings would have as their minimiser, and the number of strings."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                hashes = word_hashes(words)
                keys, first, number = windows(words, hashes, np.empty(0, np.uint64), size)
                found, times = np.unique(keys, return_counts=True)
                often = times > len(keys) / SHARES / 2
                yield pa.record_batch({"key": np.append(found[often].view(np.int64), -1), "n": np.append(times[often], len(keys))})

    counts = documents.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    total = counts.where("key = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    found = counts.where((F.col("key") != -1) & (F.col("n") * SHARES > total)).toArrow()
    return np.sort(found.column("key").to_numpy().view(np.uint64)), total


def _first_windows(packed: DataFrame, size: int) -> DataFrame:
    """Runs of windows that do not start earlier: `(doc_id, start, number)`."""
    buckets = packed.repartition("bucket").sortWithinPartitions("bucket")

    def fresh(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        words = find_words(table.column("words").combine_chunks())
        counts = np.diff(words.bounds) - size + 1
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(words.bounds[:-1], counts) + inside
        hashes = run_hashes(word_hashes(words), size)[at]
        first = first_equal(words.data, words.starts[at], words.ends[at + size - 1], hashes) == np.arange(len(at))
        row = np.repeat(np.arange(len(counts)), counts)
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (row[1:] != row[:-1]) | (first[1:] != first[:-1])
        edges = np.flatnonzero(new)
        begin, number = edges[:-1][first[edges[:-1]]], np.diff(edges)[first[edges[:-1]]]
        ids, starts = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
        return pa.record_batch({"doc_id": ids[row[begin]], "start": starts[row[begin]] + inside[begin], "number": number})

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((bucket, packed.as_py()) for batch in batches for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("packed")))
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            yield fresh(pa.concat_tables(unsqueeze(packed) for _, packed in bucket))

    return buckets.mapInArrow(sort, "doc_id long, start long, number long")


def kept_words(text: str | Column, first: str | Column, size: int) -> Column:
    """A struct for each text: `n_words`, `n_removed` and `kept`, the kept words joined by one space.

    `first` lists the (start, number) runs of windows that stay; words of all other windows go.
    """

    @F.arrow_udf("struct<n_words long, n_removed long, kept string>")
    def keep(texts: pa.Array, runs: pa.Array) -> pa.Array:
        batch, out = pa.record_batch({"text": texts, "runs": runs}), []
        for part in slices(batch, "text"):
            words = find_words(part.column("text"))
            for i, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                n = int(end - begin)
                repeats = np.ones(max(0, n - size + 1), bool)
                for run in part.column("runs")[i].as_py() or ():
                    repeats[run["start"] : run["start"] + run["number"]] = False
                change = np.zeros(n + 1, np.int64)
                change[: len(repeats)] += repeats
                change[size : size + len(repeats)] -= repeats[: n + 1 - size]
                gone = np.cumsum(change[:n]) > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
                spans = zip(edges[::2] + begin, edges[1::2] + begin)
                kept = b" ".join(words.data[words.starts[a] : words.ends[b - 1]].tobytes() for a, b in spans)
                out.append((n, int(gone.sum()), kept.decode()))
        columns = list(zip(*out)) or [[], [], []]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["n_words", "n_removed", "kept"])

    return keep(text, first)


def drop_repeated_words(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: `doc_id`, `n_words`, `n_removed` and `kept`, its text without repeated windows.

    A window is removed if the same words also start earlier, in a document with a smaller id or in the
    same one. Windows are judged on the input, not on what is left of it. A null text has no words.
    Document ids are unique and not null.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    scratch = Scratch(documents.sparkSession, "windows")
    frequent, strings = _frequent(documents, size)
    packed = _packed(documents, frequent, 1 + strings // BUCKET, size)
    first = scratch.store(_first_windows(packed, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "number")).alias("runs")), "first")
    found = documents.join(first, "doc_id", "left").withColumn("found", kept_words("text", "runs", size))
    return found.select("doc_id", "found.n_words", "found.n_removed", "found.kept")


def kept_digests(documents: DataFrame) -> DataFrame:
    """Per document, its number of words, how many repeat earlier windows, and a digest of the rest."""
    return drop_repeated_words(documents).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
