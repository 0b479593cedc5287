"""Which tokens of one tokenizer stand for the same text as which tokens of another.

Both tokenizers cut the same bytes into tokens. Where a token of each ends at the same byte, the text
is cut into groups; inside a group every token overlaps one of the other tokenizer. Groups are found by
pointer jumping: every token points to the token that reaches farthest to the right among itself and
those it overlaps. Each step doubles the pointers' reach for all tokens at once, until all of a group
point to its last token, whose number is the group's label.

How often two tokens overlap in all texts says which token of the first vocabulary best stands for one
of the second. `pair_counts` counts that over the whole collection.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortkit.llm.bpe import SPLIT_PATTERN, encode_text
from cohortkit.llm.scratch import Scratch
from cohortkit.llm.words import slices

#: Long texts are encoded in pieces of about so many characters.
PIECE_CHARS = 1 << 16
#: No token of either kind reaches from a visible character over a space that follows it.
SAFE_CUT = re.compile(r"(?<=[!-~])(?= [!-~])")
#: Bytes of text that one task aligns at a time. A longer text is aligned on its own.
ALIGNED_BYTES = 1 << 20
#: Pairs that a task counts before it passes the sums on.
COUNTED = 1 << 22
#: The most frequent pairs, at most so many, are looked up inside the tasks; the others by a join.
FREQUENT = 1 << 20


class Strings:
    """Byte strings by number, which are joined without a Python object for each."""

    def __init__(self, strings: Iterable[bytes]):
        self.strings = pa.array(strings, pa.large_binary())
        self.sizes = pc.binary_length(self.strings).to_numpy()

    def joined(self, numbers: np.ndarray) -> memoryview:
        data = self.strings.take(pa.array(numbers)).buffers()[2] if len(numbers) else b""
        return memoryview(data)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer from its JSON file. Names of special tokens in a text are ordinary text.

    The vocabulary is used as ranks, which encode several times as fast and give the same ids. That needs
    merges in the order of their tokens' ids.
    """

    def __init__(self, content: bytes):
        model, byte = json.loads(content)["model"], byte_alphabet()
        ids = model["vocab"]
        merged = [ids["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("the merges of this tokenizer are not in the order of its ids")
        ranks = {bytes(byte[c] for c in token): i for token, i in ids.items() if set(token) <= byte.keys() and not (token.startswith("<|") and token.endswith("|>"))}
        self.encoder = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        tokens = {i: token for token, i in ranks.items()}
        self.tokens = Strings(tokens.get(i, b"") for i in range(max(ids.values()) + 1))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.concatenate(encode_text(self.encoder, text)) for text in texts]


class PieceTokenizer:
    """A SentencePiece model. It puts a space before each text itself, so texts come without their first one."""

    def __init__(self, content: bytes):
        self.model = SentencePieceProcessor(model_proto=content)
        names = [(i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size())]
        self.tokens = Strings(bytes([int(name[1:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode() for i, name in names)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces, sizes = [], []
        for text in texts:
            cuts = [0]
            while len(text) - cuts[-1] > PIECE_CHARS and (cut := SAFE_CUT.search(text, cuts[-1] + PIECE_CHARS)):
                cuts.append(cut.start())
            pieces += [text[a + 1 : b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
            sizes.append(len(cuts))
        found = iter(self.model.encode(pieces, num_threads=1))
        return [np.concatenate([np.array(next(found), np.int64) for _ in range(n)]) for n in sizes]


class TokenizerPair:
    """Two vocabulary files, sent to every task once. Their size does not depend on the data."""

    def __init__(self, spark: SparkSession, byte_level_file: str, piece_file: str):
        contents = []
        for path in (byte_level_file, piece_file):
            with open(path, "rb") as file:
                contents.append(file.read())
        self.files: Broadcast[list[bytes]] = spark.sparkContext.broadcast(contents)

    def load(self) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
        return _loaded(*self.files.value)


@lru_cache(maxsize=1)
def _loaded(byte_level: bytes, piece: bytes) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(byte_level), PieceTokenizer(piece)


def encode_both(pair: tuple[ByteLevelTokenizer, PieceTokenizer], texts: pa.Array) -> list[list[np.ndarray]]:
    """For each tokenizer, the ids of each text with a space before it.

    A text has no ids if it is null or empty, or if the tokens of either do not join to its bytes.
    """
    spaced = [f" {text}" if text else "" for text in texts.to_pylist()]
    rows = [i for i, text in enumerate(spaced) if text]
    sides, whole = [], set(rows)
    for tokenizer in pair:
        side = [np.empty(0, np.int64)] * len(spaced)
        for i, ids in zip(rows, tokenizer.encode([spaced[i] for i in rows])):
            side[i] = ids.astype(np.int64)
        ids = np.concatenate([*side, np.empty(0, np.int64)])
        joined, sizes = tokenizer.tokens.joined(ids), np.concatenate([[0], np.cumsum(tokenizer.tokens.sizes[ids])])
        ends = sizes[np.cumsum([0, *map(len, side)])].tolist()
        whole &= {i for i in rows if bytes(joined[ends[i] : ends[i + 1]]) == spaced[i].encode()}
        sides.append(side)
    return [[ids if i in whole else ids[:0] for i, ids in enumerate(side)] for side in sides]


class Overlaps(NamedTuple):
    """Two ways to cut the same bytes: for each byte the number of the token it is in, and each token's last byte."""

    a_at: np.ndarray
    b_at: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray

    @classmethod
    def of(cls, a_sizes: np.ndarray, b_sizes: np.ndarray) -> Overlaps:
        return cls(*(np.repeat(np.arange(len(s)), s) for s in (a_sizes, b_sizes)), *(np.cumsum(s) - 1 for s in (a_sizes, b_sizes)))

    def last_of_group(self) -> tuple[np.ndarray, np.ndarray]:
        """For each token of both kinds, the number of the last token of its group, which is one of the first kind."""
        n = len(self.a_ends)
        a_last = self.b_at[self.a_ends]
        reach = np.concatenate([np.where(self.b_ends[a_last] > self.a_ends, n + a_last, np.arange(n)), self.a_at[self.b_ends]])
        while True:
            farther = reach[reach]
            if np.array_equal(farther, reach):
                return reach[:n], reach[n:]
            reach = farther

    def links(self) -> np.ndarray:
        """One byte of each pair of tokens that overlap: two ranges share exactly one stretch between cuts."""
        cut = np.zeros(len(self.a_at), bool)
        cut[self.a_ends] = cut[self.b_ends] = True
        return np.flatnonzero(cut)


class Aligned(NamedTuple):
    """Several texts: all their ids by both tokenizers, how many of each every group has, and the same for every text.

    Texts follow one another. Each ends where both kinds of tokens end, so no group holds parts of two texts.
    """

    doc_ids: pa.Array
    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    overlaps: Overlaps


def _align(pair: tuple[ByteLevelTokenizer, PieceTokenizer], batches: Iterator[pa.RecordBatch]) -> Iterator[Aligned]:
    for batch in batches:
        for part in slices(batch, "text", ALIGNED_BYTES):
            sides = encode_both(pair, part.column("text"))
            a, b = (np.concatenate([*side, np.empty(0, np.int64)]) for side in sides)
            n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in sides)
            overlaps = Overlaps.of(pair[0].tokens.sizes[a], pair[1].tokens.sizes[b])
            a_last, b_last = overlaps.last_of_group()
            last = a_last == np.arange(len(a))
            group = np.concatenate([[0], np.cumsum(last)])  # of each token of the first kind
            group_a = np.diff(np.flatnonzero(last), prepend=-1)
            group_b = np.bincount(group[b_last], minlength=len(group_a))
            n_groups = np.diff(group[np.cumsum(n_a)], prepend=0)
            yield Aligned(part.column("doc_id"), a, b, group_a, group_b, n_a, n_b, n_groups, overlaps)


def _lists(values: np.ndarray, sizes: list[int] | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def aligned_tokens(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Per document: `doc_id`, the ids `a` and `b` of both tokenizers, and how many of each every group has, `group_a` and `group_b`.

    A space is put before each text. Texts that are null or empty, or that a tokenizer does not give back
    byte by byte, have empty arrays.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _align(pair.load(), batches):
            lists = ((x.a, x.n_a), (x.b, x.n_b), (x.group_a, x.n_groups), (x.group_b, x.n_groups))
            yield pa.record_batch([x.doc_ids, *(_lists(v.astype(np.int32), n) for v, n in lists)], ["doc_id", "a", "b", "group_a", "group_b"])

    schema = "doc_id long, a array<int>, b array<int>, group_a array<int>, group_b array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def _group_digests(x: Aligned, numbers: Strings) -> list[str]:
    """Digests of each text's groups, written as `a1,a2|b1;a3|b2`.

    `numbers` has every id followed by a comma, then all of them by `|`, then by `;`.
    """
    n, a, b = len(numbers.sizes) // 3, x.a.copy(), x.b.copy()
    a_ends, b_ends = np.cumsum(x.group_a), np.cumsum(x.group_b)
    a[a_ends - 1] += n
    b[b_ends - 1] += 2 * n
    written = np.empty(len(a) + len(b), np.int64)
    written[np.arange(len(a)) + np.repeat(b_ends - x.group_b, x.group_a)] = a
    written[np.arange(len(b)) + np.repeat(a_ends, x.group_b)] = b
    data, sizes = numbers.joined(written), np.concatenate([[0], np.cumsum(numbers.sizes[written])])
    ends = sizes[np.cumsum(np.concatenate([[0], x.n_a + x.n_b]))].tolist()
    return [sha256(data[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(ends, ends[1:])]


def _linked(documents: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Per document: sizes, the digest of its groups, and its distinct pairs with how often each is linked.

    A pair is one number: the id of the first kind times the size of the second vocabulary, plus the id of the second.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = (t.tokens.sizes for t in pair.load())
        numbers = Strings(b"%d%c" % (i, mark) for mark in b",|;" for i in range(max(len(first), len(second))))
        for x in _align(pair.load(), batches):
            at = x.overlaps.links()
            linked = x.a[x.overlaps.a_at[at]] * len(second) + x.b[x.overlaps.b_at[at]]
            sizes = np.concatenate([[0], np.cumsum(first[x.a])])[np.cumsum(np.concatenate([[0], x.n_a]))]
            ends = np.searchsorted(at, sizes)
            found = [np.unique(linked[start:end], return_counts=True) for start, end in zip(ends, ends[1:])]
            pairs, counts = (np.concatenate([np.empty(0, np.int64), *side]) for side in zip(*found))
            n = [len(own) for own, _ in found]
            columns = {"doc_id": x.doc_ids, "n_a": x.n_a, "n_b": x.n_b, "n_groups": x.n_groups, "n_links": np.diff(ends)}
            yield pa.record_batch(columns | {"groups_sha256": _group_digests(x, numbers), "pairs": _lists(pairs, n), "counts": _lists(counts, n)})

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, counts array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(link, schema)


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate(pairs), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    np.add.at(sums, place, np.concatenate(counts))
    return keys, sums


def pair_counts(linked: DataFrame, second_size: int) -> DataFrame:
    """`(pair, n, best)`: how often each pair is linked in all texts, and whether none with the same second id is linked more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, waiting = [], [], 0
        for batch in batches:
            pairs.append(batch.column("pairs").flatten().to_numpy())
            counts.append(batch.column("counts").flatten().to_numpy())
            waiting += len(pairs[-1])
            if waiting > COUNTED:
                keys, sums = _summed(pairs, counts)
                if 2 * len(keys) > COUNTED:  # summing saves little: pass them on
                    yield pa.record_batch({"pair": keys, "n": sums})
                    keys, sums = keys[:0], sums[:0]
                pairs, counts, waiting = [keys], [sums], len(keys)
        if pairs:
            keys, sums = _summed(pairs, counts)
            yield pa.record_batch({"pair": keys, "n": sums})

    sums = linked.select("pairs", "counts").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    second = F.pmod("pair", F.lit(second_size))
    most = sums.groupBy(second.alias("second")).agg(F.max("n").alias("most"))  # no more rows than the vocabulary has
    return sums.join(F.broadcast(most), second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, limit: int) -> int:
    """The least power of two that at most `limit` pairs reach."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = {r.power: r["count"] for r in counts.groupBy(power.alias("power")).count().collect()}
    total, least = 0, max(sizes, default=0) + 1
    while least and total + sizes.get(least - 1, 0) <= limit:
        least, total = least - 1, total + sizes.get(least - 1, 0)
    return 1 << least


def link_sums(linked: DataFrame, counts: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Replace each document's pairs by `n_best`, its links by best pairs, and `count_sum`, the counts of its links' pairs.

    Most links are by a few frequent pairs, which every task looks up in a table of bounded size. All other
    pairs are rare, so a join on them has no hot key.
    """
    spark, least = linked.sparkSession, _frequent(counts, frequent)
    table = counts.where(F.col("n") >= least).toArrow().sort_by("pair")
    known = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums, best = known.value
        for batch in batches:
            pairs, count = (batch.column(c).flatten().to_numpy() for c in ("pairs", "counts"))
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("pairs")).to_numpy())])
            place = np.searchsorted(keys, pairs)
            place[place == len(keys)] = 0
            found = keys[place] == pairs if len(keys) else np.zeros(len(pairs), bool)
            n, good = (np.where(found, x[place] if len(keys) else 0, 0) for x in (sums, best))
            columns = {c: batch.column(c) for c in batch.schema.names if c not in ("pairs", "counts")}
            for name, values in (("n_best", count * good), ("count_sum", count * n)):
                columns[name] = np.diff(np.concatenate([[0], np.cumsum(values)])[ends])
            left = np.diff(np.concatenate([[0], np.cumsum(~found)])[ends])
            yield pa.record_batch(columns | {"pairs": _lists(pairs[~found], left), "counts": _lists(count[~found], left)})

    kept = ", ".join(f"{name} {kind}" for name, kind in linked.dtypes if name not in ("pairs", "counts"))
    looked = linked.mapInArrow(look_up, f"{kept}, n_best long, count_sum long, pairs array<long>, counts array<long>")
    looked = Scratch(spark, "link-sums").store(looked, "frequent")
    rare = looked.select("doc_id", F.explode(F.arrays_zip("pairs", "counts")).alias("x")).select("doc_id", "x.pairs", "x.counts")
    rare = rare.join(counts.where(F.col("n") < least), F.col("pairs") == F.col("pair")).groupBy("doc_id")
    rare = rare.agg(F.sum(F.when(F.col("best"), F.col("counts")).otherwise(0)).alias("more_best"), F.sum(F.col("counts") * F.col("n")).alias("more_sum"))
    added = [(F.col(c) + F.coalesce(m, F.lit(0))).alias(c) for c, m in (("n_best", "more_best"), ("count_sum", "more_sum"))]
    return looked.join(rare, "doc_id", "left").select(*[c for c in linked.columns if c not in ("pairs", "counts")], *added)


def alignment_digests(documents: DataFrame, byte_level_file: str, piece_file: str, frequent: int = FREQUENT) -> DataFrame:
    """Per document: numbers of tokens, groups and links, how well its links agree with the collection's, and a digest of its groups.

    `n_best` counts the links by pairs that no other pair with the same second id exceeds in all texts, and
    `count_sum` adds up the counts of all links' pairs. Texts without tokens, as `aligned_tokens` says, have
    zeros and an empty digest. Document ids are unique.
    """
    pair, scratch = TokenizerPair(documents.sparkSession, byte_level_file, piece_file), Scratch(documents.sparkSession, "align")
    linked = scratch.store(_linked(documents, pair), "linked")
    counts = scratch.store(pair_counts(linked, len(pair.load()[1].tokens.sizes)), "counts")
    return link_sums(linked, counts, frequent).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
