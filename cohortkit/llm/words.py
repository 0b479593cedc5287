"""Words of many texts at once, as numpy arrays over one byte buffer.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. These are ASCII, so words can be found in UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time inside a task. A longer text is a slice of its own.
SLICE_BYTES = 4 << 20
#: The same where texts are handled one by one, so that more slices cost no more. Arrays with numbers for each word or
#: byte take many times the size of the text, and a worker keeps what it once took.
SCAN_BYTES = 1 << 20
#: Words hashed at a time, which bounds the temporary arrays.
HASH_WORDS = 1 << 15

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODE = mix(np.arange(1, 257)) | np.uint64(1)


class Words(NamedTuple):
    """`data` holds each word followed by one space, text after text.

    Word j is `data[starts[j]:ends[j]]`; the words of text i are `bounds[i]` to `bounds[i + 1]`.
    So consecutive words, joined by one space, are one slice of `data`.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each piece holds at most `limit` bytes of `column`, or one row."""
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = np.concatenate([[0], np.cumsum(size, dtype=np.int64)]), 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(total, total[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each text begins; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def find_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """The words of every text, with A-Z in lower case if asked. `breaks` has True for the bytes between words."""
    raw, offsets = text_bytes(texts)
    if lower:
        raw = LOWER[raw]
    inside = ~breaks[raw]
    edge = np.ones(len(raw) + 1, bool)  # a word ends where its text ends
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    begins = np.flatnonzero(edge[:-1] & inside)
    stops = np.flatnonzero(edge[1:] & inside) + 1
    bounds = np.searchsorted(begins, offsets)
    ends = np.cumsum(stops - begins + 1) - 1
    data = np.full(len(begins) + int(inside.sum()), 0x20, np.uint8)
    letters = np.ones(len(data), bool)
    letters[ends] = False
    data[letters] = raw[inside]
    return Words(data, ends - (stops - begins), ends, bounds)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, equal wherever the word is met."""
    out = np.empty(len(words.starts), np.uint64)
    for first in range(0, len(out), HASH_WORDS):
        starts, ends = words.starts[first : first + HASH_WORDS], words.ends[first : first + HASH_WORDS]
        size = ends - starts + 1
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        codes = BYTE_CODE[words.data[starts[0] : ends[-1] + 1]] * (mix(np.arange(1, size.max() + 1)) | np.uint64(1))[place]
        out[first : first + HASH_WORDS] = np.add.reduceat(codes, starts - starts[0])
    return mix(out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every `length` consecutive words: entry i is for words i to i + length - 1."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    factor, done, out, have = np.uint64(0x9E3779B97F4A7C15), 1, hashes, None
    covered, power = 0, factor
    with np.errstate(over="ignore"):
        while True:
            if length & done:  # append this power of two to what is covered so far
                part = out[covered:]
                have = part if have is None else have[: len(part)] * power + part
                covered += done
            if covered == length:
                return mix(have[: len(hashes) - length + 1])
            out, done, power = out[: len(out) - done] * power + out[done:], done * 2, power * power


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The slices `data[starts[i]:ends[i]]`, which may overlap, as an Arrow binary array."""
    size = ends - starts
    offsets = np.concatenate([[0], np.cumsum(size)])
    picked = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(picked)])
