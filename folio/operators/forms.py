"""Forms of one word, by endings that the vocabulary itself shows to belong together.

If many stems take both of two endings, far more than chance would give, the endings
mark forms of one word.  No list of endings and no language is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.text import lower_text
from folio.operators.search import rank_within, top_books_per_word

# Letters of the shortest stem and the longest ending.
STEM = 4
ENDING = 3
# Endings that are looked at: those that follow most stems.
ENDINGS = 200
# How far two endings must exceed their chance meetings, in roots of their common stems,
# and the part of the rarer one's stems that they must share.
STRENGTH = 5
SHARE = 0.2


def _cuts(vocabulary: DataFrame) -> DataFrame:
    """``(word, stem, ending)`` for every way to cut a word; words of letters only."""
    words = vocabulary.select("word").distinct().where(F.col("word").rlike(rf"^\p{{L}}{{{STEM},}}\z"))
    sizes = F.sequence(F.lit(0), F.least(F.lit(ENDING), F.length("word") - STEM))
    return words.select("word", F.explode(sizes).alias("n")).select(
        "word", F.expr("left(word, length(word) - n)").alias("stem"), F.expr("right(word, n)").alias("ending")
    )


def _pairs(cuts: DataFrame) -> DataFrame:
    """Every two words of a stem; a stem has at most ``ENDINGS`` of them."""
    other = cuts.select("stem", F.col("word").alias("form"), F.col("ending").alias("form_ending"))
    return cuts.join(other, "stem").where("ending <> form_ending")


def learn_endings(vocabulary: DataFrame) -> DataFrame:
    """``(ending, form_ending, stems, strength)`` of endings that mark forms of one word.

    ``vocabulary`` has a column ``word``.  Each pair appears in both directions.
    """
    cuts = _cuts(vocabulary)
    used = cuts.groupBy("ending").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "ending").limit(ENDINGS)
    stems = cuts.agg(F.count_distinct("stem")).scalar()
    shared = _pairs(cuts.join(used, "ending", "left_semi")).groupBy("ending", "form_ending").agg(F.count(F.lit(1)).alias("stems"))
    other = used.select(F.col("ending").alias("form_ending"), F.col("n").alias("m"))
    strength = (F.col("stems") - F.col("n") * F.col("m") / stems) / F.sqrt("stems")
    judged = shared.join(used, "ending").join(other, "form_ending").withColumn("strength", F.round(strength, 6))
    strong = (F.col("strength") >= STRENGTH) & (F.col("stems") >= SHARE * F.least("n", "m"))
    return judged.where(strong).select("ending", "form_ending", "stems", "strength")


def word_forms(vocabulary: DataFrame, endings: DataFrame, k: int = 10) -> DataFrame:
    """For each word its ``k`` most likely other forms: ``(word, rank, form, strength)``.

    Forms share a stem and take endings that ``learn_endings`` found to belong together.
    """
    cuts = _cuts(vocabulary)
    known = cuts.join(endings.select("ending").distinct(), "ending", "left_semi")
    found = _pairs(known).join(endings, ["ending", "form_ending"]).groupBy("word", "form").agg(F.max("strength").alias("strength"))
    return rank_within(found, "word", [F.desc("strength"), F.asc("form")], k).select("word", "rank", "form", "strength")


def search_word_forms(index: DataFrame, word: str, forms: DataFrame, k: int = 10) -> DataFrame:
    """The word search for ``word`` and all its forms: ``(word, rank, book_id, count)``."""
    asked = lower_text(F.lit(word))
    own = index.sparkSession.range(1).select(asked.alias("word"))
    return top_books_per_word(index, own.unionByName(forms.where(F.col("word") == asked).select(F.col("form").alias("word"))), k)
