"""Groups of spelling variants: words one edit apart, and the form each belongs to.

A word gets a mark at its end and is turned round at every place, so that
``hat`` becomes ``hat|``, ``at|h``, ``t|ha`` and ``|hat``.  Words that differ
in one letter share a rotation up to its last letter, the edited one (``at|h``
and ``at|c``), and a word that lacks the letter is that beginning itself
(``at|``).  Sorted rotations therefore bring all words one edit apart
together.  Such a group holds at most one word for each letter and one without
it, whatever the size of the vocabulary, and one pass over it tells every
member how many others there are and which is the most frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved_table

LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Marks a word's end in its rotations; no letter run holds it.
END = "|"


def letter_runs(docs: DataFrame, min_length: int = 5, text_column: str = "text") -> DataFrame:
    """``docs`` once for every maximal run of at least ``min_length`` letters,
    ``run``, with A-Z in lower case."""
    found = F.regexp_extract_all(text_column, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    ascii_ = F.octet_length("run") == F.length("run")
    lowered = F.when(ascii_, F.lower("run")).otherwise(F.translate("run", UPPER, LOWER))
    return docs.select("*", F.explode(found).alias("run")).withColumn("run", lowered)


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)`` of the words that are long and frequent enough."""
    # One condition on the counts: a separate one on the words would move
    # before the count, where every occurrence would be measured.
    least = F.when(F.length("word") >= min_length, F.lit(min_count))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _rotations(words: DataFrame) -> DataFrame:
    """Every rotation as ``shared``, the letters it may share with a neighbour.

    Whole rotations (``edited`` false) stand for the word as the shorter side
    of a missing letter, rotations without their last letter for that letter
    edited.  Dropping any letter of a run such as ``ss`` gives the same shorter
    word; only the run's ``first`` letter counts that neighbour.
    """
    at, word = F.col("at"), F.col("word")
    before, after = F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word))
    letter, previous = F.substring(word, at + 1, F.lit(1)), F.substring(word, at, F.lit(1))
    turned = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word"))))
    whole = F.struct(F.concat(letter, after, F.lit(END), before).alias("shared"), F.lit(False).alias("edited"),
                     F.lit(False).alias("first"))
    cut = F.struct(F.concat(after, F.lit(END), before).alias("shared"), F.lit(True).alias("edited"),
                   ((at == 0) | (letter != previous)).alias("first"))
    both = F.when(at < F.length("word"), F.array(whole, cut)).otherwise(F.array(whole))
    return turned.select("word", "n", F.inline(both))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)``: how many of ``words`` are one inserted,
    deleted or replaced letter away, and the most frequent of them (of equals,
    the first in code-point order).  Words without a neighbour are left out."""
    group = Window.partitionBy("shared")
    ordered = group.orderBy(F.desc("n"), "word")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct((-F.col("n")).alias("less"), F.col("word").alias("near"))
    # Most rotations are shared with no other word; they go before the closer look.
    shared = _rotations(words).withColumn("members", F.count("*").over(group)).where("members > 1")
    seen = shared.select(
        "word", "edited", "first", "members", F.row_number().over(ordered).alias("rank"),
        F.nth_value(place, 1).over(whole).alias("top"), F.nth_value(place, 2).over(whole).alias("next"),
        F.count_if("edited").over(whole).alias("n_edited"), F.count_if("first").over(whole).alias("n_first"))
    shorter = F.col("members") - F.col("n_edited")
    near = F.when(F.col("edited"), F.col("n_edited") - 1 + F.when(F.col("first"), shorter).otherwise(0)).otherwise(F.col("n_first"))
    best = F.min(F.when(F.col("rank") == 1, F.col("next")).otherwise(F.col("top")))
    found = seen.groupBy("word").agg(F.sum(near).alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` of the words that have a ``form``: the end of the chain of forms.

    Every turn follows all chains twice as far; forms grow in frequency, so
    no chain comes back on itself.
    """
    steps = saved_table(forms.where("form is not null").select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        on = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = saved_table(steps.join(on, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "variant-roots")
        steps = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """The spelling variants among the rows of ``words.word``.

    Words are the distinct values of at least ``min_length`` letters that occur
    ``min_count`` times or more, ``n`` times in all.  ``form`` is the most
    frequent word one edit away if it is ``dominance`` times as frequent, and
    ``form_n`` its count; ``root`` is where following forms ends.  NULL and
    short words are left out; an empty table gives no rows; words must not
    hold ``|``.
    """
    known = saved_table(vocabulary(words, min_length, min_count), "variant-words")
    found = known.join(neighbours(known), "word", "left")
    close = F.col("near_n") >= dominance * F.col("n")
    forms = saved_table(found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                     F.when(close, F.col("near")).alias("form"), F.when(close, F.col("near_n")).alias("form_n")),
                        "variant-forms")
    return forms.join(roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def without_letter(word: Column, at: Column) -> Column:
    """``word`` without its letter number ``at``, from 0."""
    return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
