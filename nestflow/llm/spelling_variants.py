"""Spelling variants: rare words that differ by one character from a much more frequent one.

A word's letters are a binary vector with a place for the first, second, ... occurrence of each letter.
Inserting or deleting a character changes one place, replacing it two.  The letters are dealt into
parts; two words at distance two are equal in all but two parts, and at distance one in all but one.  So
a word signs with each choice of remaining parts, near words meet on an equal signature, and the words
themselves decide.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestflow.session import cut_lineage

#: Parts that the letters are dealt into.  More parts give more signatures, shared by fewer strangers.
PARTS = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_occurrences(docs: DataFrame, least: int = 5) -> DataFrame:
    """``doc_id, word`` for each run of at least ``least`` letters; A-Z are lower-cased, a null text has none.

    Letters are a-z and the characters from U+00C0 to U+00FF.
    """
    lowered = F.translate("text", UPPER, LOWER)
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def signatures(word: Column) -> Column:
    """``role, mark`` of each signature: 0 for words of equal length, 1 and 2 for a shorter and a longer one.

    A changed character leaves the half of the word before or after it as it is, so a signature also holds one half.
    """

    def dealt(part: int) -> Column:
        letters = F.filter(F.split(word, ""), lambda letter: F.ascii(letter) % PARTS == part)
        return F.array_join(F.array_sort(letters), "").alias(f"p{part}")

    def sign(w: Column) -> Column:
        marks = []
        for role, changed, size in ((0, 2, w["size"]), (1, 1, w["size"]), (2, 1, w["size"] - 1)):
            half = F.floor(size / 2).cast("int")
            rest = half + (2 if role == 2 else 1)
            for side, kept in enumerate((F.substring(w["word"], F.lit(1), half), F.substring(w["word"], rest, w["size"]))):
                for left_out in combinations(range(PARTS), changed):
                    parts = [w[f"p{i}"] for i in range(PARTS) if i not in left_out]
                    mark = F.xxhash64(F.lit(f"{side}{left_out}"), size, kept, *parts)
                    marks.append(F.struct(F.lit(role).alias("role"), mark.alias("mark")))
        return F.array(*marks)

    # As the element of a list, the dealt letters are computed once for all signatures.
    return F.flatten(F.transform(F.array(F.struct(word.alias("word"), F.char_length(word).alias("size"), *map(dealt, range(PARTS)))), sign))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for all pairs of distinct ``word`` that differ by one inserted, deleted or replaced character."""
    signed = cut_lineage(words.select("word", F.explode(signatures(F.col("word"))).alias("s")).select("word", "s.*"))
    other = signed.where("role <> 1").select("mark", F.col("word").alias("near"), F.col("role").alias("near_role"))
    meets = F.expr("(role = 0 and near_role = 0 and word < near) or (role = 1 and near_role = 2)")
    pairs = signed.where("role <> 2").join(other, "mark").where(meets & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``word, form`` ends.  Each round doubles the steps followed."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def group_variants(occurrences: DataFrame, least: int = 5, times: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent ``word`` with the form it is a variant of: ``word, form, root, n, n_near, form_n``.

    ``occurrences`` has a row per ``word`` in the text.  Words of ``least`` characters that occur ``times``
    times count.  ``form`` is the most frequent near word (ties: the smallest), if it is at least ``ratio``
    times as frequent; ``root`` is where forms lead in the end.  Null words are ignored.
    """
    words = cut_lineage(
        occurrences.where(F.char_length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)
    )
    counted = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    nearest = counted.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= ratio * F.col("n")
    found = cut_lineage(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n"),
    ))
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
