"""Documents linked by the Jaccard similarity of their word n-gram sets, found by PartEnum signatures.

Two sets that are alike enough differ in at most k elements, where k follows from their sizes. Cut
the domain of all n-grams into more than k / 2 parts: in one part at least they differ in at most one
element. Cut each part again, and enumerate the subsets of these pieces that leave one out: on one
subset the two sets agree. A hash of what a set has in such a subset is its signature. So sets that
are alike always share a signature, and others hardly ever do.

Sets are grouped in bands of size, and each set is signed for its own band and the next, because a
set can be alike to one that is somewhat larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from math import exp, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.clusters import link_groups
from cohortkit.llm.scratch import Scratch, few
from cohortkit.llm.words import SCAN_BYTES, find_words, mix, run_hashes, slices, word_hashes

WORDS = 4
#: Sets are linked if 100 times their intersection is at least this many times their union.
PERCENT = 85
#: Documents of one hub that one task compares with its pivots, and texts that it compares with one pivot.
COMPARED = 5000
#: Pairs of bitmaps that a task compares at a time, not counting those of the document that reaches this number.
PAIRS = 1 << 17
#: Numbers of 64 bits that are taken out of bitmaps at a time, which bounds a task's memory.
WORDS_AT_ONCE = 1 << 20


def ngram_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each document with words: its id and the sorted hashes of its distinct word n-grams.

    A text shorter than an n-gram has one element, the whole sequence.
    """
    found = find_words(batch.column("text"), lower=True)
    hashes = word_hashes(found)
    runs = run_hashes(hashes, words)
    for doc_id, start, end in zip(batch.column("doc_id").to_pylist(), found.bounds[:-1], found.bounds[1:]):
        if end - start >= words:
            yield doc_id, np.unique(runs[start : end - words + 1])
        elif end > start:
            yield doc_id, mix(run_hashes(hashes[start:end], int(end - start)) + np.uint64(end - start))


@lru_cache(maxsize=1 << 16)
def band(size: int, percent: int) -> int:
    """The number of the band that a set size lies in: no set of a band is alike to one two bands up."""
    number, last = 0, 0
    while last < size:
        number, last = number + 1, (last + 1) * 100 // percent
    return number


@lru_cache(maxsize=1 << 16)
def parts(number: int, percent: int) -> tuple[int, int, int]:
    """For a band: its largest size, the parts of the domain and the pieces of each part.

    Two alike sets differ in one element at most in some of the parts. These are to outnumber the parts in
    which a set is likely to have an empty piece. Small sets get fewer parts, so that their pieces fill.
    """
    last = 0
    for _ in range(number):
        last = (last + 1) * 100 // percent
    crowded = most_differing(last, last, percent) // 2  # parts in which two alike sets may differ in more elements
    if crowded < 2:
        return last, crowded + 1, 4
    if crowded < 6:
        return last, crowded + 2, 3
    for cuts in range(crowded + 4, 2 * crowded):
        hollow = 2 * cuts * exp(-last / (2 * cuts))
        if hollow + 4 * sqrt(hollow) <= cuts - crowded:
            return last, cuts, 2
    return last, crowded + 4, 2


def most_differing(size: int, last: int, percent: int) -> int:
    """The most elements in which a set of this size differs from an alike one that has `last` elements at most."""
    return (size + min(last, size * 100 // percent)) * (100 - percent) // (100 + percent)


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set. Equal sets are found without them, so a set that must be equal to be alike has none."""
    own, out = band(len(grams), percent), []
    for number in (own, own + 1):
        last, cuts, pieces = parts(number, percent)
        if not most_differing(last, last, percent):
            continue
        spread = mix(grams ^ np.uint64(number))
        piece = (spread >> np.uint64(32)) % np.uint64(cuts * pieces)
        sums = np.zeros(cuts * pieces, np.uint64)
        np.add.at(sums, piece, mix(spread))
        sizes = np.bincount(piece.astype(np.int64), minlength=cuts * pieces).reshape(cuts, pieces)
        sums = sums.reshape(cuts, pieces)
        left = sums.sum(axis=1, keepdims=True) - sums
        filled = sizes.sum(axis=1, keepdims=True) > sizes
        # A subset in which a set has nothing says little, and unrelated sets share it. It is needed only if all the
        # parts in which this set surely differs in one element at most from an alike one may have such subsets.
        if (~filled).any(axis=1).sum() >= cuts - most_differing(len(grams), last, percent) // 2:
            filled[:] = True
        place = np.arange(cuts * pieces, dtype=np.uint64).reshape(cuts, pieces) + np.uint64(number << 32)
        out.append(mix(left + mix(place))[filled])
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def parity(grams: np.ndarray) -> bytes:
    """A bitmap of the set, in which every element flips one bit; it has at least as many bits as the set has elements.

    Two sets that differ in d elements have bitmaps that differ in d bits at most.
    """
    bits = max(64, 1 << (len(grams) - 1).bit_length())
    place = mix(grams ^ np.uint64(2)) & np.uint64(bits - 1)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=bits) & 1).tobytes()


class Marked(NamedTuple):
    """Documents of some groups, the leaders of each group before its others; `ends` cuts `data`, 64 bits each, into their bitmaps."""

    group: np.ndarray
    leads: np.ndarray
    id: np.ndarray
    component: np.ndarray
    size: np.ndarray
    data: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, group: np.ndarray) -> Marked:
        leads, ids, component, size = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("leads", "id", "component", "n_shingles"))
        bitmaps = batch.column("parity").to_pylist()
        return cls(group, leads, ids, component, size, np.frombuffer(b"".join(bitmaps), np.uint64), np.cumsum([0, *map(len, bitmaps)]) // 8)

    def differing_bits(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many bits the bitmaps of the documents a[i] and b[i] differ.

        The larger one is folded: its two halves, taken together, are the bitmap of half the size.
        """
        length, out = np.diff(self.ends), np.empty(len(a), np.int64)
        kinds = length[a] << 32 | length[b]
        for kind in np.unique(kinds).tolist():
            sizes = kind >> 32, kind & 0xFFFFFFFF
            places = np.flatnonzero(kinds == kind)
            step = max(1, WORDS_AT_ONCE // max(sizes))
            for start in range(0, len(places), step):
                own = places[start : start + step]
                one, two = (self.data[self.ends[x[own], None] + np.arange(n)] for x, n in zip((a, b), sizes))
                while one.shape[1] != two.shape[1]:
                    one, two = (one, two) if one.shape[1] > two.shape[1] else (two, one)
                    one = one[:, : one.shape[1] // 2] ^ one[:, one.shape[1] // 2 :]
                out[own] = np.bitwise_count(one ^ two).sum(axis=1)
        return out

    def near(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each leader and other of its group in another component whose bitmaps don't rule out that they are alike."""
        first = np.searchsorted(self.group, self.group)
        leaders = np.concatenate([[0], np.cumsum(self.leads)])
        others = np.flatnonzero(~self.leads)
        count = leaders[others] - leaders[first[others]]  # leaders stand first in their group
        cuts = np.searchsorted(np.cumsum(count), np.arange(0, count.sum() + PAIRS, PAIRS), "right")
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start, end in zip(cuts, [*cuts[1:], len(others)]):
            own, n = others[start:end], count[start:end]
            two = np.repeat(own, n)
            one = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(len(two))
            apart = self.component[one] != self.component[two]
            one, two = one[apart], two[apart]
            near = self.differing_bits(one, two) * (100 + percent) <= (self.size[one] + self.size[two]) * (100 - percent)
            a.append(self.id[one[near]])
            b.append(self.id[two[near]])
        return np.concatenate(a), np.concatenate(b)


def _signed(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document with words: the size of its set, two sums that equal sets share, its bitmap and its signatures."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SCAN_BYTES):
                rows = [(i, len(g), mix(g).sum(), mix(g ^ np.uint64(1)).sum(), parity(g), signatures(g, percent)) for i, g in ngram_sets(part, words)]
                if rows:
                    ids, sizes, ones, twos, bitmaps, signed = zip(*rows)
                    ends = np.concatenate([[0], np.cumsum(list(map(len, signed)))]).astype(np.int32)
                    yield pa.record_batch(
                        {
                            "doc_id": pa.array(ids, pa.int64()),
                            "n_shingles": pa.array(sizes, pa.int64()),
                            "one": np.array(ones, np.uint64).view(np.int64),
                            "two": np.array(twos, np.uint64).view(np.int64),
                            "parity": pa.array(bitmaps, pa.binary()),
                            "signatures": pa.ListArray.from_arrays(ends, np.concatenate(signed).view(np.int64)),
                        }
                    )

    schema = "doc_id long, n_shingles long, one long, two long, parity binary, signatures array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def first_of_equal_keys(keyed: DataFrame, scratch: Scratch) -> DataFrame:
    """`(a, b)` for rows (key, id): each id b with the smallest id a of the same key.

    Rows are sorted by key and id over all partitions, so even one key that a third of the rows have
    is spread over many tasks. Such a key is the first one of every partition in which it goes on, and
    its smallest id stands in the partition in which it begins.
    """
    ordered = keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, opening = None, None, None
        for batch in batches:
            keys, ids = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            if not len(keys):
                continue
            new = np.concatenate([[key is None or keys[0] != key], keys[1:] != keys[:-1]])
            opening = keys[0] if opening is None else opening
            leader = np.where(new, ids, 0 if first is None else first)[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))]
            key, first = keys[-1], leader[-1]
            begun = keys == opening  # may have begun in an earlier partition, with a smaller id
            pairs = np.unique(np.stack([leader, ids])[:, ~begun & (leader != ids)], axis=1)
            own = np.unique(ids[begun])
            yield pa.record_batch(
                {
                    "key": pa.concat_arrays([pa.nulls(pairs.shape[1], pa.int64()), pa.array(np.full(len(own), opening), pa.int64())]),
                    "a": np.concatenate([pairs[0], np.full(len(own), leader[0])]),
                    "b": np.concatenate([pairs[1], own]),
                }
            )
        if opening is not None:  # the last key may go on in the next partition
            yield pa.record_batch({"key": pa.array([key], pa.int64()), "a": pa.array([first], pa.int64()), "b": pa.array([first], pa.int64())})

    found = scratch.store(ordered.mapInArrow(pair, "key long, a long, b long"), "pairs")
    cut = found.where("key is not null")
    firsts = cut.groupBy("key").agg(F.min("a").alias("first"))  # at most two for each partition
    across = cut.join(F.broadcast(firsts), "key").select(F.col("first").alias("a"), "b").where("a != b")
    return found.where("key is null").select("a", "b").unionByName(across).distinct()


def _shares(rows: DataFrame, key: str) -> DataFrame:
    """Per key, over how many tasks its rows are spread."""
    return rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / COMPARED).cast("int").alias("shares"))


def _in_shares(rows: DataFrame, leaders: DataFrame, key: str, payload: list[str]) -> DataFrame:
    """The rows of each key and share after the leaders of that key, which go to all of its shares.

    The number of partitions is given, since a few megabytes of rows can be much to compare and would else be
    put into one task.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("leads", F.lit(False))
        .unionByName(leaders.withColumn("leads", F.lit(True)))
        .select(key, "share", "leads", "id", *payload)
        .repartition(partitions, key, "share")
        .sortWithinPartitions(key, "share", F.desc("leads"))
    )


def _candidates(pivots: DataFrame, others: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of a pivot and another document of its hub whose bitmaps don't rule out that they are alike."""
    shares = _shares(others, "hub")
    rows = others.join(shares, "hub").withColumn("share", F.pmod(F.xxhash64("id"), "shares").cast("int"))
    leaders = pivots.join(shares, "hub").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    met = _in_shares(rows.join(marks, "id"), leaders.join(marks, "id"), "hub", ["component", "n_shingles", "parity"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = None  # of the group with which the last batch ended
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if leaders is None else [leaders, batch]).combine_chunks().to_batches()[0]
            hub, share = rows.column("hub").to_numpy(), rows.column("share").to_numpy()
            group = np.cumsum(np.concatenate([[0], (hub[1:] != hub[:-1]) | (share[1:] != share[:-1])]))
            marked = Marked.of(rows, group)
            leaders = rows.filter(pa.array((group == group[-1]) & marked.leads))
            a, b = marked.near(percent)
            yield pa.record_batch({"a": a, "b": b})

    return met.mapInArrow(compare, "a long, b long").distinct()


def _alike(pairs: DataFrame, documents: DataFrame, words: int, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """Those of the pairs (a, b) whose sets are alike. The text of b travels once for each pair, that of a once for each share."""
    rows = pairs.join(_shares(pairs, "a"), "a").withColumn("share", F.pmod(F.xxhash64("b"), "shares").cast("int"))
    rows = scratch.store(rows.select("a", "share", F.col("b").alias("id")), f"{name}-pairs")
    leaders = rows.select("a", "share").distinct().withColumn("id", F.col("a"))
    wanted = scratch.store(rows.withColumn("leads", F.lit(False)).unionByName(leaders.withColumn("leads", F.lit(True))), f"{name}-texts")
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(few(wanted), "id")
    met = _in_shares(texts.where("not leads").drop("leads"), texts.where("leads").drop("leads"), "a", ["text"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            for part in slices(batch, "text", SCAN_BYTES):
                found = []
                sets = dict(ngram_sets(part.select(["text"]).append_column("doc_id", pa.array(range(part.num_rows))), words))
                for row, (a, leads, b) in enumerate(zip(*(part.column(i).to_pylist() for i in (0, 2, 3)))):
                    if leads:
                        own = sets[row]
                        continue
                    both = len(np.intersect1d(own, sets[row], assume_unique=True))
                    if 100 * both >= percent * (len(own) + len(sets[row]) - both):
                        found.append((a, b))
                yield pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return met.mapInArrow(compare, "a long, b long")


def linked_documents(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: `n_shingles`, the size of its set, and `component_id`, the smallest id it is linked to over any chain.

    Null and empty texts have no n-grams and no links. Documents with equal sets are linked through the
    first of them, which alone is compared with others, and documents that share signatures are compared as `link_groups` says. Document ids
    are unique and not null.
    """
    scratch = Scratch(documents.sparkSession, "jaccard")
    signed = scratch.store(_signed(documents, words, percent), "signed")
    sizes = scratch.store(signed.drop("signatures"), "sizes")
    key = ["n_shingles", "one", "two"]
    equal = sizes.groupBy(key).agg(F.min("doc_id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = scratch.store(sizes.join(equal, key).where("a != doc_id").select("a", F.col("doc_id").alias("b")), "equal")
    distinct = signed.join(few(links.select(F.col("b").alias("doc_id"))), "doc_id", "left_anti")
    near = scratch.store(first_of_equal_keys(distinct.select(F.explode("signatures").alias("key"), F.col("doc_id").alias("id")), scratch), "near")
    scratch.drop("signed")

    members = near.select(F.col("a").alias("hub"), F.col("b").alias("id")).unionByName(near.select(F.col("a").alias("hub"), F.col("a").alias("id")))
    members = scratch.store(members.distinct(), "members")
    marks, rounds = sizes.select(F.col("doc_id").alias("id"), "n_shingles", "parity"), count()

    def alike(pivots: DataFrame, others: DataFrame) -> DataFrame:
        name = f"round-{next(rounds)}"
        pairs = scratch.store(_candidates(pivots, others, marks, percent), f"{name}-candidates")
        return _alike(pairs, documents, words, percent, scratch, name)

    components = link_groups(members, links, alike, scratch)

    result = documents.select(F.col("doc_id").cast("long").alias("doc_id")).join(sizes.select("doc_id", "n_shingles"), "doc_id", "left")
    return result.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").cast("long").alias("component_id")
    )
