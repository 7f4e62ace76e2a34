"""Spelling variants: frequent words and the words one edit away from them.

Two words that differ by one inserted, deleted or replaced character share an
untouched half: of the two disjoint chunks of the shorter word, one stands in
the longer word too, at the same place or one further. So the shorter word is
filed under its two chunks, the longer one under its pieces at those places,
and only words that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextbasket.llm.graph import stored

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """The distinct words of all texts and how often they occur: ``(word, n)``.

    A word is a run of letters up to U+00FF with A-Z in lower case. Null and
    empty texts have none; columns other than ``text`` are ignored.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"({LETTERS})"), F.lit(1))).alias("run"))
    return runs.where(F.length("run") >= least_chars).groupBy("run").agg(F.count("*").alias("n")) \
        .groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _filed(words: DataFrame, pieces: list[Column]) -> DataFrame:
    return words.select("word", "n", F.explode(F.array(*pieces)).alias("_key")).select("word", "n", "_key.*")


def _piece(side: int, length: Column, text: Column) -> Column:
    """A key that only equal pieces on one side of words of equal (shorter) length share."""
    return F.struct(F.lit(side).alias("side"), length.alias("length"), text.alias("piece"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words (word, n)`` one edit apart, as ``(word, n, near, near_n)`` in both directions."""
    size = F.length("word")
    half = lambda n: F.floor(n / 2).cast("int")
    head = lambda n: F.substring(F.col("word"), F.lit(1), half(n))
    short = _filed(words, [_piece(0, size, head(size)), _piece(1, size, F.substring(F.col("word"), half(size) + 1, size))])
    # A longer word is one character longer or none, which moves its second half by as much.
    long = _filed(words, [_piece(0, size - d, head(size - d)) for d in (0, 1)]
                  + [_piece(1, size - d, F.substring(F.col("word"), half(size - d) + 1 + d, size)) for d in (0, 1)])
    long = long.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "side", "length", "piece")
    same = F.length("word") == F.length("near")
    pairs = short.join(long, ["side", "length", "piece"]).where(~same | (F.col("word") < F.col("near"))) \
        .where(F.levenshtein("word", "near", 1) == 1)
    # Some pairs meet on both sides, as aaaaa and aaaaaa do.
    pairs = stored(pairs.select("word", "n", "near", "near_n").distinct(), "near")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``(word, form)`` to the last form: ``(word, root)``. Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        jumped = stored(roots.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        roots = jumped.select("word", "root")
        if not jumped.where("_moved").limit(1).count():
            return roots


def spelling_variants(docs: DataFrame, least_chars: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Group the words of all texts with their more frequent spellings.

    Reads ``text``. Returns ``(word, form, root, n, n_near, form_n)`` for every
    word of ``least_chars`` characters or more that occurs ``least_count``
    times or more. ``n_near`` counts the words one edit away. The most frequent
    of them (of equals, the first in code-point order) is the word's form if it
    occurs at least ``ratio`` times as often, else the form is null. ``root``
    is the end of the chain of forms, the word itself if it has none.
    """
    words = stored(word_counts(docs, least_chars, least_count), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near"))).alias("best"))
    counted = words.join(best, "word", "left")
    chosen = -F.col("best.minus") >= ratio * F.col("n")
    formed = stored(counted.select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.minus")).alias("form_n")), "forms")
    return formed.join(_last_forms(formed.where("form IS NOT NULL")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
