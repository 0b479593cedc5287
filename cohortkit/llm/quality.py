"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text. Measures and rules are plain column expressions, so a
filter over billions of documents is a scan without shuffle or user functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Consecutive words that make up a repeat when they occur twice in a text.
REPEAT_WORDS = 5

#: Texts with more bytes a character are not in Latin letters, and so in no language of the stop words.
LATIN_BYTES = 1.5
#: The languages of the stop words, which are frequent function words of English, German, French and Spanish.
LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = """
    a an and are as at be by for from had has have he in is it not of on or that the their they this to was which with
    als auch auf das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von war wird zu
    au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
    al con como de del el en es esta la las lo los más no para por que se su un una y
""".split()


class Rule(NamedTuple):
    """A text passes if `measure` lies between `least` and `most`, both included; None sets no bound. A text without the measure passes."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Bounds that running prose keeps and symbol noise, shouting, word tables and word lists break.
RULES = (
    Rule("mean_word_chars", 2, 20),
    Rule("symbol_ratio", most=0.1),
    Rule("exclaimed_ratio", most=0.3),
    Rule("stop_word_ratio", least=0.06),
    Rule("dup_line_ratio", most=0.5),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, also where `body` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """The words of a text: runs of characters other than `BLANKS`. Null has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{BLANKS}]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of `REPEAT_WORDS` words found twice or more, the first time included.

    Runs are compared by 64-bit hashes. They are sorted only in texts that repeat one, so the time
    grows with n log n even for long texts made of repeats.
    """
    k = REPEAT_WORDS

    def runs(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - k)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(k)]))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(s, lambda x, n: (x.h == F.get(s, n + 1).h) | ((n > 0) & (x.h == F.get(s, F.greatest(n - 1, F.lit(0))).h))))
        places = F.sort_array(F.transform(again, lambda x: x.i))
        start = F.struct(F.lit(-k).alias("last"), F.lit(0).alias("n"))
        step = lambda done, i: F.struct(i.alias("last"), (done.n + F.least(F.lit(k), i - done.last)).alias("n"))
        return F.aggregate(places, start, step, lambda done: done.n)

    count = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(runs(h), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r))))
    return F.when(F.size(words) <= k, 0).otherwise(F.coalesce(count, F.lit(0)))


def with_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts and ratios that rules bound; columns of the same names are replaced.

    Null and empty texts have zero counts; a ratio of no words or lines is 0. `stop_word_ratio` is null where
    there is no list for the text's language: the column `lang`, if there is one, names another, or the text is
    not in Latin letters.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    counted = documents.withColumns({"_words": split_words(F.col(text)), "_lines": lines}).withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
            "n_exclaimed": F.size(F.filter("_words", lambda w: w.endswith("!"))).cast("long"),
            "n_stop_words": F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
        }
    )
    ratio = lambda part, of: F.coalesce(F.try_divide(F.col(part), F.col(of)), F.lit(0.0))
    listed = F.octet_length(whole) <= LATIN_BYTES * F.length(whole)
    if "lang" in documents.columns:
        language = F.lower(F.substring_index(F.col("lang").cast("string"), "-", 1))
        listed &= F.coalesce(language.isin(*LANGUAGES), F.lit(True))
    ratios = {
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "exclaimed_ratio": ratio("n_exclaimed", "n_words"),
        "stop_word_ratio": F.when(listed, ratio("n_stop_words", "n_words")),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
    }
    return counted.withColumns(ratios).drop("_words", "_lines")


def passes(rules: Sequence[Rule]) -> Column:
    """True where every rule of the table holds."""
    bounds = [F.col(r.measure) >= r.least for r in rules if r.least is not None] + [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    return reduce(Column.__and__, [F.coalesce(bound, F.lit(True)) for bound in bounds], F.lit(True))


def quality_verdicts(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document, its counts and whether it is kept.

    A text with fewer than ten words, or with over a fifth of its words in repeated runs, fails
    whatever the table says.
    """
    measured = with_measures(documents.select("doc_id", "text", *[c for c in documents.columns if c == "lang"]))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(rules)).alias("kept"),
        "symbol_ratio", "exclaimed_ratio", "stop_word_ratio", "dup_line_ratio", "mean_word_chars",
    )
