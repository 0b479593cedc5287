"""Dedup operators against brute-force versions, and decontamination with edited items."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortkit.llm import decontaminate, jaccard, lines, substrings
from cohortkit.llm.scratch import Scratch
from cohortkit.llm.sieve import BITS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def linked(texts, n=4, percent=85):
    """Set sizes and components, comparing every pair."""
    sets = {}
    for i, text in texts.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + n]) for k in range(max(1, len(own) - n + 1))} if own else set()
    component = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (len(sets[i]), component[i]) for i in texts}


def without_repeats(texts, size=20):
    """Kept words after removing every window that starts earlier too."""
    seen, out = set(), {}
    for i in sorted(texts):
        own = words(texts[i])
        gone = set()
        for start in range(len(own) - size + 1):
            window = tuple(own[start : start + size])
            if window in seen:
                gone |= set(range(start, start + size))
            seen.add(window)
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def test_linked_documents_match_all_pairs(documents, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_documents(documents).collect()}
    assert found == linked(texts)


def test_bitmaps_never_rule_out_alike_sets(monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRS", 7)
    monkeypatch.setattr(jaccard, "WORDS_AT_ONCE", 40)
    draw = np.random.default_rng(1)
    sets, groups, leads = [], [], []
    for group in range(30):
        base = draw.integers(0, 1 << 62, draw.integers(1, 700)).astype(np.uint64)
        for k in range(9):
            kept = base[draw.random(len(base)) > k / 60]
            sets.append(np.unique(np.append(kept, draw.integers(0, 1 << 62, k).astype(np.uint64))))
            groups.append(group)
            leads.append(k % 9 < group % 4)
    rows = [(i, i, len(g), lead, jaccard.parity(g)) for i, (g, lead) in enumerate(zip(sets, leads))]
    batch = pa.record_batch([pa.array(x) for x in zip(*rows)], ["id", "component", "n_shingles", "leads", "parity"])
    found = set(zip(*(x.tolist() for x in jaccard.Marked.of(batch, np.array(groups)).near(85))))
    possible = {(a, b) for a in range(len(sets)) for b in range(len(sets)) if groups[a] == groups[b] and leads[a] and not leads[b]}
    alike = {(a, b) for a, b in possible if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b]))}
    assert alike <= found <= possible and len(found) < len(possible)


def test_alike_sets_share_a_signature():
    draw = np.random.default_rng(2)
    for percent in (50, 80, 85):
        for size in [*range(1, 60), 90, 200, 450, 700, 1500]:
            for _ in range(20):
                union = np.unique(draw.integers(0, 1 << 62, size).astype(np.uint64))
                alone = draw.permutation(size)[: size * (100 - percent) // 100]
                cut = draw.integers(0, len(alone) + 1)
                one, two = np.delete(union, alone[:cut]), np.delete(union, alone[cut:])
                if len(alone):
                    assert np.intersect1d(jaccard.signatures(one, percent), jaccard.signatures(two, percent)).size, (percent, size)


@pytest.mark.parametrize("size", [8, 50, 300, 600, 1500])
def test_unrelated_sets_hardly_ever_share_a_signature(size):
    draw = np.random.default_rng(3)
    signed = [np.unique(jaccard.signatures(np.unique(draw.integers(0, 1 << 62, size).astype(np.uint64)), 80)) for _ in range(100)]
    _, sets = np.unique(np.concatenate(signed), return_counts=True)
    assert (sets * (sets - 1) // 2).sum() < 0.01 * 100 * 99 / 2


def test_chains_of_near_copies_are_one_component(spark):
    base = [f"w{i}" for i in range(200)]
    chain = {i: " ".join([*(f"new{k}" for k in range(6 * i)), *base[6 * i :]]) for i in range(12)}
    frame = spark.createDataFrame(list(chain.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.linked_documents(frame).collect()}
    assert found == linked(chain)
    assert {c for _, c in found.values()} == {0}


def test_all_ids_of_a_key_meet_in_its_smallest_when_it_spans_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        keyed = spark.range(1000).select((F.col("id") % 2).alias("key"), "id")
        pairs = {tuple(r) for r in jaccard.first_of_equal_keys(keyed, Scratch(spark, "keys")).collect()}
    finally:
        spark.conf.set(name, before)
    assert pairs == {(i % 2, i) for i in range(2, 1000)}


def test_repeated_windows_match_brute_force(documents, texts):
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.drop_repeated_words(documents).collect()}
    assert found == without_repeats(texts)


def test_line_dedup_keeps_the_first_of_alike_lines(documents, texts):
    rows = {r.doc_id: r for r in lines.drop_repeated_lines(documents).collect()}
    assert set(rows) == set(texts)
    assert rows[3].text == texts[3] and rows[3].n_removed == 0
    assert rows[5].text == "" and rows[6].text == ""
    assert rows[17].text.split("\n")[0] == "short"
    assert rows[7].text is None and rows[10].text == "one two" and rows[11].text == ""
    assert rows[3].component == "c"


def test_lines_with_an_edited_word_are_found_and_others_stay(spark, make_prose):
    """Made-up lines of 8 to 60 words, each with a copy that has one other word."""
    own = [make_prose(seed, 8 + seed % 53) for seed in range(200)]
    edited = [[*line[: k % len(line)], "changed", *line[k % len(line) + 1 :]] for k, line in enumerate(own)]
    rows = [(1, "\n".join(map(" ".join, own))), (2, "\n".join(map(" ".join, edited)))]
    found = {r.doc_id: r.n_removed for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == 0 and found[2] >= 180


def test_short_lines_repeat_only_to_the_letter(spark):
    rows = [
        (1, "Subscribe to our newsletter\nChapter 1\n---\n12\n今日は天気がいいですね"),
        (2, "Chapter 2\n Subscribe to our newsletter \n---\n12\n今日は天気がいいですね\nchapter 1\nChapter 1\r"),
    ]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "Chapter 2\n---\n12\nchapter 1"}


def test_lines_are_compared_without_case_digits_and_punctuation(spark):
    rows = [(1, "Page 12 of the yearly report, in full"), (2, "page 7 of the Yearly report in full!\nanother line with words of its own")]
    found = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "another line with words of its own"}


def test_sketches_hold_the_majority_of_votes_in_every_block(spark, make_prose):
    """Made-up lines of 5 to 400 words, against votes counted one by one."""
    rows = [(i, " ".join(make_prose(i, 5 + i * i % 396))) for i in range(40)]
    own = lines._lines(spark.createDataFrame(rows, "doc_id long, text string"))
    votes = own.select("doc_id", F.explode(F.split("plain", " ")).alias("w")).select("doc_id", F.xxhash64("w").alias("h"), F.least(F.length("w"), F.lit(8)).alias("n"))
    counts = {}
    for doc_id, h, n in votes.collect():
        for bit in range(h % 5 * 12, h % 5 * 12 + 12):
            counts[doc_id, bit] = counts.get((doc_id, bit), 0) + (n if h >> bit & 1 else -n)
    expected = {i: sum(1 << bit for bit in range(60) if counts.get((i, bit), 0) > 0) for i, _ in rows}
    assert {r.doc_id: r.sketch for r in lines._sketches(own).collect()} == expected


def test_lines_are_made_plain_once(spark):
    """The pattern that makes a line plain is most of the work, so no step of the plan may repeat it."""
    own = lines._lines(spark.createDataFrame([(1, "a line of five words")], "doc_id long, text string"))
    assert own._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_word_marks_are_one_character_for_each_word(spark):
    texts = ["one two three", "one 東京 three", "x"]
    marks = [r.m for r in spark.createDataFrame([(t,) for t in texts], "t string").select(lines.word_marks(F.col("t")).alias("m")).collect()]
    assert [len(m) for m in marks] == [3, 3, 1]
    assert marks[0][0] == marks[1][0] and marks[0][1] != marks[1][1] and marks[0][2] == marks[1][2]


def test_edited_test_items_are_found_and_clean_documents_are_not(spark, documents, texts):
    item = texts[3].split(" ")[10:50]
    every_eighth = [w if k % 8 else "other" for k, w in enumerate(item)]
    rows = [(100, "before " + ", ".join(every_eighth).upper() + " after"), (101, " ".join(item[:12])), (102, "nothing of it at all, but words"), (None, "x"), (103, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item)), ("b", "too short"), (None, "null id is no item at all"), ("c", None)], "item_id string, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()] == [(100, "a")]
    # Document 12 holds three quarters of the item; the edit of document 4 lies just after it.
    assert {r.doc_id: r.score == 1 for r in decontaminate.find_leaks(documents, items).collect()} == {3: True, 4: True, 5: True, 6: True, 12: False}


def test_many_copies_of_one_edit_do_not_hide_each_other(spark, make_prose):
    """A made-up item that one document holds as it is, and many with every sixth word replaced."""
    item = [f"{word}{k}" for k, word in enumerate(make_prose(5, 50))]
    edited = " ".join(w if k % 6 != 5 else "other" for k, w in enumerate(item))
    docs = spark.createDataFrame([(0, " ".join(item)), *((i, edited) for i in range(1, 41))], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    assert {r.doc_id for r in decontaminate.find_leaks(docs, items).collect()} == set(range(41))


def test_a_scan_for_test_items_takes_little_memory_however_many_texts_arrive_at_once(make_prose):
    text = " ".join(make_prose(5, 400))
    batch = pa.record_batch({"doc_id": pa.array(range(6000)), "text": pa.array([text] * 6000)})
    nothing = np.zeros(BITS // 8, np.uint8)
    tracemalloc.start()
    try:
        assert not list(decontaminate.passages_in(batch, nothing, 50))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40e6


def test_items_with_every_fifth_word_replaced_are_found(spark, make_prose):
    """Made-up items; the short one has no four words in a row left."""
    items = {"long": [f"{w}{k}" for k, w in enumerate(make_prose(6, 50))], "short": [f"{w}{k}" for k, w in enumerate(make_prose(7, 15))]}
    edited = {1: [w if k % 5 != 4 else "other" for k, w in enumerate(items["long"])], 2: [w if k % 4 != 3 else "other" for k, w in enumerate(items["short"])]}
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in edited.items()], "doc_id long, text string")
    known = spark.createDataFrame([(i, " ".join(own)) for i, own in items.items()], "item_id string, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, known).collect()} == {(1, "long"), (2, "short")}


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([], "item_id string, text string")
    assert jaccard.linked_documents(no_documents).count() == 0
    assert substrings.drop_repeated_words(no_documents).count() == 0
    assert lines.drop_repeated_lines(no_documents).count() == 0
    assert decontaminate.find_leaks(no_documents, items).count() == 0
