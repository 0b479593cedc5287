"""Fuzzy line dedup: of all lines that are alike, keep the first.

Lines of five words or more are compared without case, digits and punctuation, shorter ones as they are. Equal ones are found by a hash, others by
SimHash. Each word of a line votes on the bits of one of the five blocks of the line's sketch, which one
its hash decides. An edited word so changes two blocks at most, and the other three still agree. Lines
are joined on every three blocks, and an edit distance of words decides. Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.clusters import link_groups
from cohortkit.llm.quality import BLANKS, let
from cohortkit.llm.scratch import FEW_ROWS, Scratch, few

#: Shorter lines repeat only if they are equal to the letter: one changed word makes another heading or list item of them.
LEAST_WORDS = 5
#: Least share of the longer line's words that stay when one line is edited into the other.
ALIKE = 0.8
#: A sketch has so many blocks of so many bits, of which so many must agree.
BLOCKS, BLOCK_BITS, AGREE = 5, 12, 3
#: Most bits in which the sketches of alike lines differ.
BITS_APART = 12
#: A word has as many votes as letters, up to this number, since an edit of a short word changes little.
MOST_VOTES = 8
#: Blocks that agree say something only if they hold this share of a line's votes.
LEAST_HELD = 0.4
#: Votes are counted in lanes of so many bits, three to a long: enough for lines of half a million words.
LANE = BLOCKS * BLOCK_BITS // 3
ONES = 1 | 1 << LANE | 1 << 2 * LANE
CHOICES = list(combinations(range(BLOCKS), AGREE))


def plain_line(line: Column) -> Column:
    """A line as it is compared: lower-case words of letters, with one space between them."""
    return F.btrim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}]+", " "))


def word_marks(plain: Column) -> Column:
    """A string with one character for each word, so that Spark's edit distance counts words.

    Different words have the same character once in 50,000 times. All characters are of the basic plane, below the surrogates.
    """
    codes = F.transform(F.split(plain, " "), lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(50_000)) + 256), 4, "0"))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def _lines(documents: DataFrame) -> DataFrame:
    """`(doc_id, place, plain, key)` for every line with a letter. Short lines have no `plain`; their key is that of the line as it is."""
    # Lines are made plain before they become rows: a filter on the rows would do that work a second time.
    both = F.transform(F.split("text", "\n"), lambda line: F.struct(plain_line(line).alias("plain"), F.xxhash64(F.lit("short"), F.btrim(line, F.lit(BLANKS))).alias("exact")))
    plain = documents.select("doc_id", F.posexplode(both).alias("place", "line")).select("doc_id", "place", "line.*").where("plain != ''")
    long = F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) >= LEAST_WORDS - 1
    return plain.select("doc_id", "place", F.when(long, F.col("plain")).alias("plain"), F.when(long, F.xxhash64("plain")).otherwise(F.col("exact")).alias("key"))


def _majorities(number: int) -> Column:
    """The bits of a sketch that are counted in the lanes of `v<number>`: those with more than half of the votes of their block.

    All three lanes are compared at once. Votes for a bit and half of all votes are subtracted in lanes whose highest bit
    is set, and it stays set if the votes for the bit are more.
    """
    top = ONES << (LANE - 1)
    halves = [F.shiftright(f"n{(number + LANE * k) // BLOCK_BITS}", 1) for k in range(3)]
    half = reduce(Column.__add__, (F.shiftleft(n, LANE * k) for k, n in enumerate(halves)))
    return F.shiftrightunsigned((F.col(f"v{number}") + F.lit(top - ONES) - half).bitwiseAND(F.lit(top)), LANE - 1 - number)


def _sketches(lines: DataFrame) -> DataFrame:
    """`(doc_id, place, key, sketch, telling)`.

    A bit of the sketch is set if most votes of its block's words are for it. `telling` has a bit for each choice of
    blocks that holds enough of the line. Short lines have no words here, so nothing in `telling`.
    """
    words = lines.select("doc_id", "place", "key", F.explode(F.split(F.coalesce("plain", F.lit("")), " ")).alias("word"))
    words = words.select("doc_id", "place", "key", F.xxhash64("word").alias("h"), F.least(F.length("word"), F.lit(MOST_VOTES)).cast("long").alias("n"))
    words = words.withColumn("block", F.coalesce(F.pmod("h", F.lit(BLOCKS)).cast("int"), F.lit(0)))  # never null, which makes the sums cheaper
    words = words.withColumn("h", F.col("h").bitwiseAND(F.expr(f"shiftleft({(1 << BLOCK_BITS) - 1}L, {BLOCK_BITS} * block)")))
    votes = [F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(ONES)) * F.col("n")).alias(f"v{k}") for k in range(LANE)]
    sizes = [F.sum(F.when(F.col("block") == k, F.col("n")).otherwise(F.lit(0).cast("long"))).alias(f"n{k}") for k in range(BLOCKS)]
    counted = words.groupBy("doc_id", "place", "key").agg(*votes, *sizes)

    everything = reduce(Column.__add__, (F.col(f"n{k}") for k in range(BLOCKS)))
    held = [reduce(Column.__add__, (F.col(f"n{k}") for k in some)) for some in CHOICES]
    telling = [F.when((everything > 0) & (n >= LEAST_HELD * everything), F.lit(1 << number).cast("long")).otherwise(F.lit(0).cast("long")) for number, n in enumerate(held)]
    sketch = reduce(Column.bitwiseOR, map(_majorities, range(LANE)))
    return counted.select("doc_id", "place", "key", sketch.alias("sketch"), reduce(Column.bitwiseOR, telling).alias("telling"))


def _hubs(firsts: DataFrame, scratch: Scratch) -> DataFrame:
    """`(hub, id, sketch)`: lines that share enough blocks, each with the first of them."""

    def agreed(number: int, some: tuple[int, ...]) -> DataFrame:
        mask = sum(((1 << BLOCK_BITS) - 1) << BLOCK_BITS * k for k in some)
        telling = firsts.where(F.shiftrightunsigned("telling", number).bitwiseAND(F.lit(1)) == 1)
        return telling.select(F.col("key").alias("id"), "sketch", F.xxhash64(F.lit(number), F.col("sketch").bitwiseAND(F.lit(mask))).alias("block"))

    # One pass over the lines for each choice of blocks, so that a task groups the blocks of one choice in memory and not of all.
    blocks = reduce(DataFrame.unionByName, (agreed(number, some) for number, some in enumerate(CHOICES)))
    shared = blocks.groupBy("block").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last").select("block", "hub")
    return blocks.join(few(scratch.store(shared, "shared")), "block").select("hub", "id", "sketch").distinct()


def repeated_lines(documents: DataFrame, scratch: Scratch) -> DataFrame:
    """`(doc_id, place)`: the numbers, from 0, of the lines that an earlier line is alike to, over any chain.

    Lines are ordered by document id and place.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    lines = scratch.store(_sketches(_lines(documents)), "lines")
    firsts = scratch.store(lines.groupBy("key").agg(F.min("sketch").alias("sketch"), F.min("telling").alias("telling"), F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n")), "firsts")
    members = scratch.store(_hubs(firsts, scratch), "members")
    wanted = firsts.join(members.select(F.col("id").alias("key")).distinct(), "key", "left_semi").select("first.doc_id", "first.place", "key")
    own = F.get(F.split("text", "\n"), F.col("place"))
    texts = scratch.store(documents.join(few(scratch.store(wanted, "wanted")), "doc_id").select("key", word_marks(plain_line(own)).alias("marks")), "texts")

    def alike(pivots: DataFrame, others: DataFrame) -> DataFrame:
        a, b = pivots.toDF("hub", "a", "a_sketch", "a_component"), others.toDF("hub", "b", "b_sketch", "b_component")
        apart = F.bit_count(F.col("a_sketch").bitwiseXOR(F.col("b_sketch")))
        near = a.join(b, "hub").where((F.col("a_component") != F.col("b_component")) & (apart <= BITS_APART)).select("a", "b").distinct()
        near = near.join(texts.toDF("a", "a_marks"), "a").join(texts.toDF("b", "b_marks"), "b")
        most = f"cast(floor({1 - ALIKE:.6f} * greatest(length(a_marks), length(b_marks))) as int)"
        return near.where(F.expr(f"levenshtein(a_marks, b_marks, {most}) >= 0")).select("a", "b")

    none = members.select(F.col("hub").alias("a"), F.col("id").alias("b")).limit(0)
    groups = scratch.store(link_groups(members, none, alike, scratch).toDF("key", "component"), "groups")
    heads = firsts.join(few(groups), "key", "left").where("n > 1 or component is not null").select("key", F.coalesce("component", "key").alias("component"), "first")
    earliest = heads.groupBy("component").agg(F.min("first").alias("earliest"))
    repeated = scratch.store(heads.join(earliest, "component").select("key", "earliest"), "heads")
    return lines.join(few(repeated), "key").where(F.struct("doc_id", "place") != F.col("earliest")).select("doc_id", "place")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with their texts, but of all lines that are alike only the first of the collection.

    All columns and rows stay. `n_removed` is added, or replaced, with the number of lines removed from each text. A
    null text stays null, and documents without an id are left as they are. Lines under five words go only if
    they are equal but for white space around them, and lines without a letter stay.
    """
    scratch = Scratch(documents.sparkSession, "lines")
    repeated = scratch.store(repeated_lines(documents, scratch), "repeated")
    places = repeated.groupBy("doc_id").agg(F.collect_list("place").alias("_places"))
    places = F.broadcast(places) if repeated.count() <= FEW_ROWS else places
    joined = documents.drop("n_removed").join(places, "doc_id", "left")
    kept = let(F.split("text", "\n"), lambda own: F.transform(F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "_places"), lambda i: F.get(own, i)))
    text = F.when(F.col("_places").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.withColumns({"text": text, "n_removed": F.coalesce(F.size("_places"), F.lit(0))}).drop("_places")


def line_dedup(documents: DataFrame) -> DataFrame:
    """Per document, its text without repeated lines and the number of lines removed."""
    return drop_repeated_lines(documents.select("doc_id", "text"))
