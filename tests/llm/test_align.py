"""Alignment of two tokenizers against a version that compares all tokens of a text with one another."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortkit.llm import align

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
ODD = {
    100: "a▁b has the sign that stands for a space",
    101: "<s> tokens </s> <|endoftext|> <unk> <0x0A>",
    102: "  two spaces  \n\n\t tabs\r\n and ends  ",
    103: "a\x00b ﻿ x́ Ǆ ﬁ ½",
    104: " ",
    105: "don't  we'll 12345 ...!!! $%&",
}


@pytest.fixture(scope="module")
def ranges():
    """For a text, the tokens of both kinds as (id, start, end), found by decoding one token after the other."""
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    pieces, alphabet = SentencePieceProcessor(model_file=FILES[1]), align.byte_alphabet()

    def places(ids, data):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(data(i))))
            at += len(data(i))
        return out, b"".join(data(i) for i in ids)

    def piece(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    def both(text):
        a, a_bytes = places(byte_level.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(alphabet[c] for c in byte_level.id_to_token(i)))
        b, b_bytes = places(pieces.encode(text), piece)
        return (a, b) if text and a_bytes == b_bytes == f" {text}".encode() else ([], [])

    return both


def expected(texts, ranges):
    links, out = {}, {}
    for i, text in texts.items():
        a, b = ranges(text or "")
        links[i] = [(x, y) for x, s, e in a for y, t, u in b if s < u and t < e]
        cuts = sorted({e for _, _, e in a} & {u for _, _, u in b})
        groups = ";".join("|".join(",".join(str(x) for x, s, e in side if low <= s and e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts))
        out[i] = [len(a), len(b), len(cuts), len(links[i]), sha256(groups.encode()).hexdigest() if groups else ""]
    counts = Counter(pair for own in links.values() for pair in own)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    for i, own in links.items():
        out[i][4:4] = [sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own)]
    return {i: tuple(row) for i, row in out.items()}


@pytest.mark.parametrize("frequent", [0, 20, align.FREQUENT])
def test_alignment_matches_all_pairs(spark, texts, ranges, frequent):
    known = {i: t for i, t in texts.items() if len(t or "") < 5000} | ODD
    documents = spark.createDataFrame([(i, t, "x") for i, t in known.items()], "doc_id long, text string, pairs string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in align.alignment_digests(documents, *FILES, frequent).collect()}
    assert found == expected(known, ranges)
    assert found[7] == found[8] == found[100] == (0, 0, 0, 0, 0, 0, "")


def test_long_texts_are_aligned_whole(spark, texts, ranges, monkeypatch):
    both = align.TokenizerPair(spark, *FILES).load()
    monkeypatch.setattr(align, "PIECE_CHARS", 40)
    for text in [texts[3], texts[15][:3000], "x" * 3000, " y" * 100 + " ", *ODD.values()]:
        a, b = align.encode_both(both, pa.array([text]))
        known = ranges(text)
        assert (a[0].tolist(), b[0].tolist()) == tuple([i for i, _, _ in side] for side in known)


def test_pointers_reach_the_last_token_over_long_chains():
    a, b = np.full(20_000, 2), np.array([1, *[2] * 19_999, 1])  # no common end before the last
    a_last, b_last = align.Overlaps.of(a, b).last_of_group()
    assert (a_last == len(a) - 1).all() and (b_last == len(a) - 1).all()


def test_aligned_tokens_hold_the_ids_of_both(spark, texts, ranges):
    pair = align.TokenizerPair(spark, *FILES)
    documents = spark.createDataFrame([(i, texts[i]) for i in (3, 7, 14)], "doc_id long, text string")
    for r in align.aligned_tokens(documents, pair).collect():
        assert (r.a, r.b) == tuple([i for i, _, _ in side] for side in ranges(texts[r.doc_id] or ""))
        assert (sum(r.group_a), sum(r.group_b)) == (len(r.a), len(r.b)) and len(r.group_a) == len(r.group_b)


def test_both_libraries_split_all_characters_alike(spark):
    """The encoder used here sorts every character into the same class as the tokenizer that the file is made for."""
    encoder, known = align.TokenizerPair(spark, *FILES).load()[0], Tokenizer.from_file(FILES[0])
    texts = [f" a{c}b 1{c}2 .{c}; {c} x{c}{c}y" for c in map(chr, range(0x30000)) if not "\ud800" <= c <= "\udfff"]
    found = known.encode_batch(texts, add_special_tokens=False)
    assert all(ids.tolist() == other.ids for ids, other in zip(encoder.encode(texts), found))


def test_no_documents_give_no_rows(spark):
    assert align.alignment_digests(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
