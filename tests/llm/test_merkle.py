"""The Merkle manifest against a version that builds every tree in a list."""

import zlib
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohortkit.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int, size string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(digests):
    """The root, and for every leaf its siblings on the way up as (left, right)."""
    ways, at = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for way, i in zip(ways, at):
            way.append((digests[i - 1], "") if i % 2 else ("", digests[i + 1] if i + 1 < len(digests) else ""))
        digests, at = [h(*digests[i : i + 2]) for i in range(0, len(digests), 2)], [i // 2 for i in at]
    return digests[0], ways


def expected(rows):
    """Per doc_id: leaf, subroot, root, proof_sha256, folded_root and verified."""
    groups = defaultdict(list)
    for i, source, lang, n, text, *_ in sorted(rows, key=lambda r: r[0]):
        leaf = row_digest(i, source, lang, n, text)
        changed = row_digest(i, source, lang, None if n is None else n + 1, text) if zlib.crc32(str(i).encode()) % 7 == 0 else leaf
        groups[lang].append((i, leaf, changed))
    ordered = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: climb([leaf for _, leaf, _ in groups[lang]]) for lang in ordered}
    root, upper = climb([trees[lang][0] for lang in ordered])
    out = {}
    for lang, top in zip(ordered, upper):
        for (i, leaf, changed), way in zip(groups[lang], trees[lang][1]):
            folded = changed
            for left, right in way + top:
                folded = h(left, folded, right)
            out[i] = (leaf, trees[lang][0], root, h(*[x for step in way + top for x in step]), folded, folded == root)
    return out


def rows(n):
    langs = ["en", "en", "en", "de", None, "é", "z" * 40]
    odd = [(10_000, None, "only", None, None, None, None), (10_001, "s", "en", 2**63 - 1, "", 1, "x"), (10_002, "s:1", "", 0, "é\n\x00東", 1, "x")]
    return [(i, f"s{i % 3}", langs[i % len(langs)], i, f"text {i // 2}", 7, "mine") for i in range(n)] + odd


@pytest.mark.parametrize("n", [0, 1, 150])
def test_digests_match_lists(spark, n):
    documents = spark.createDataFrame(rows(n), SCHEMA).repartition(3)
    found = {r[0]: tuple(r)[1:] for r in merkle.proof_digests(documents).collect()}
    assert found == expected(rows(n))


@pytest.mark.parametrize("levels", [1, 3])
def test_trees_of_many_blocks_match_lists(spark, levels):
    leaves = spark.createDataFrame(rows(150), SCHEMA).withColumn("leaf", merkle.row_digest(["doc_id", "source", "lang", "n_chars", "text"]))
    proved = merkle.prove(leaves, "lang", ["doc_id"], levels=levels)
    assert proved.columns == [*leaves.columns, "subroot", "root", "proof"]
    checked = proved.select("doc_id", "leaf", "subroot", "root", merkle.fold("leaf", "proof").alias("folded")).collect()
    known = expected(rows(150))
    assert len(checked) == len(known)
    assert all((r.leaf, r.subroot, r.root) == known[r.doc_id][:3] and r.folded == r.root for r in checked)


def test_groups_of_one_row_and_repeated_rows(spark):
    single = spark.createDataFrame([(i, None, f"l{i}", None, "t", None, None) for i in range(5)], SCHEMA)
    assert {r[0]: tuple(r)[1:] for r in merkle.proof_digests(single).collect()} == expected([tuple(r) for r in single.collect()])
    twice = single.union(single)
    leaves = twice.withColumn("leaf", merkle.row_digest(["doc_id"]))
    assert merkle.prove(leaves, "lang", ["doc_id"]).where(merkle.fold("leaf", "proof") == F.col("root")).count() == 10


def test_empty_tables_have_no_proofs(spark):
    found = merkle.proof_digests(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and "verified" in found.columns
