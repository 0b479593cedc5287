"""Byte-level BPE encoding and decoding with a local rank file.

The rank file is read once where the job starts and broadcast: its size is that of a vocabulary,
whatever the size of the data. Each text is encoded whole; long texts are cut at places where no
token can span the cut, so the ids are those of the uncut text.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: How a text is split before byte pairs are merged: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters after which a long text is cut at the next safe place.
PIECE_CHARS = 1 << 16
#: A match never goes on from a visible character into a space.
SAFE_CUT = re.compile(r"(?<=\S)(?= )")
#: White space runs that are too long for the split pattern's matcher. The last character before a word belongs to the word.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}(?=[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|\Z)")


class Tokenizer:
    """A rank file and split pattern that tasks turn into an encoder, once in each worker process."""

    def __init__(self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN):
        with open(rank_file, "rb") as lines:
            self.ranks: Broadcast[bytes] = spark.sparkContext.broadcast(lines.read())
        self.pattern = pattern

    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self.ranks.value, self.pattern)


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a text into pieces of about `size` characters whose tokens are those of the whole text."""
    cuts = [0]
    while len(text) - cuts[-1] > size and (cut := SAFE_CUT.search(text, cuts[-1] + size)):
        cuts.append(cut.start())
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[np.ndarray]:
    """The ids of a whole text, in parts. A very long white space run is one match, so it is merged without the matcher."""
    found, done = [], 0
    for blank in LONG_BLANK.finditer(text):
        found += [encoder.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[done : blank.start()])]
        found.append(np.array(encoder._encode_single_piece(blank[0]), np.uint32))
        done = blank.end()
    return found + [encoder.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[done:])]


def encode(tokenizer: Tokenizer, text: str | Column) -> Column:
    """The token ids of each text, as array<int>; null and empty texts have none.

    Strings that look like special tokens are encoded as ordinary text.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder, found, ends = tokenizer.encoding(), [np.empty(0, np.uint32)], [0]
        for text in texts:
            own = encode_text(encoder, text.as_py() or "")
            found += own
            ends.append(ends[-1] + sum(map(len, own)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))

    return ids(text)


def decode(tokenizer: Tokenizer, ids: str | Column) -> Column:
    """The bytes that token ids stand for; null stands for none. They need not be valid UTF-8."""

    @F.arrow_udf("binary")
    def data(ids: pa.Array) -> pa.Array:
        decoder = tokenizer.encoding()
        return pa.array([decoder.decode_bytes(x.values.to_numpy().tolist()) if x.is_valid else b"" for x in ids], pa.binary())

    return data(ids)


def with_tokens(documents: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Add `token_ids` and `decoded`, the bytes that those ids stand for; columns so named are replaced."""
    encoded = documents.withColumn("token_ids", encode(tokenizer, text))
    return encoded.withColumn("decoded", decode(tokenizer, "token_ids"))


def token_digests(documents: DataFrame, rank_file: str) -> DataFrame:
    """Per document: its number of tokens, and SHA-256 digests of its ids and of the decoded bytes.

    Two runs, or two tokenizers, agree on a document exactly if these agree.
    """
    tokens = with_tokens(documents.select("doc_id", "text"), Tokenizer(documents.sparkSession, rank_file))
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
