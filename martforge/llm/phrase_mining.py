"""Phrases whose words stand together more often than their parts would by chance.

Frequent phrases are mined set by set, as relations. An occurrence relation has a row
for each place (piece of text and position in it) where a frequent phrase begins. To
get phrases of one more word, it is joined with itself by piece and adjacent position,
the phrases found are counted, and only the occurrences of frequent ones are stored for
the next length. A phrase can't be more frequent than the phrases inside it, so nothing
is lost.

A phrase is known by two ids, those of the phrases without its last and without its
first word, so texts are compared only for single words. Frequent phrases are sent to all
tasks while their measured size is small; beyond that, occurrences are shuffled to them.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window, functions as F

from martforge.llm.scratch import Scratch
from martforge.operators.joins import sized_side

PIECE_ENDS = r"[.,;:!?\n\x0B\f\r]"
BLANKS = " \t"


def pieces(docs: DataFrame) -> DataFrame:
    """``lang`` and the lower-cased words of every piece of text that has any; a null ``lang`` is ``und``."""
    text = F.translate("text", ascii_uppercase, ascii_lowercase)
    cut = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(F.split(text, PIECE_ENDS)).alias("piece"))
    filled = cut.select("lang", F.trim("piece", F.lit(BLANKS)).alias("piece")).where("piece <> ''")
    return filled.select("lang", F.split("piece", f"[{BLANKS}]+").alias("words"))


def _pairs_of_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Where two frequent words stand side by side: ``piece``, ``pos`` and the ids ``first`` and ``last``."""
    places = pieces(docs).select("lang", F.monotonically_increasing_id().alias("piece"), "words")
    places = places.select("lang", "piece", "words", F.posexplode("words").alias("pos", "left"))
    beside = places.select("lang", "piece", "pos", "left", F.get("words", F.col("pos") + 1).alias("right")).where("right IS NOT NULL")
    for side, name in (("left", "first"), ("right", "last")):
        beside = beside.join(sized_side(words.select("lang", F.col("phrase").alias(side), F.col("id").alias(name))), ["lang", side])
    return beside.select("piece", "pos", "first", "last")


def _longer(places: DataFrame) -> DataFrame:
    """Merge-join of an occurrence relation with itself: phrases that begin at adjacent positions of a piece."""
    after = places.select("piece", (F.col("pos") - 1).alias("pos"), F.col("id").alias("last"))
    return places.withColumnRenamed("id", "first").hint("merge").join(after, ["piece", "pos"])


def frequent_phrases(docs: DataFrame, least: int, longest: int, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words found ``least`` times or more in a language, and its number of words.

    The phrases have ``lang``, ``size`` (words), ``id``, ``phrase``, ``ending`` (last
    word), ``count``, and the ids ``first`` and ``last`` of the phrases one word shorter.
    """
    counts = pieces(docs).select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count()
    # Rare words are only needed for the total: one row for each language holds them all.
    kept = counts.groupBy("lang", F.when(F.col("count") >= least, F.col("word")).alias("phrase")).agg(F.sum("count").alias("count"))
    words = scratch.store("words", kept.withColumn("id", F.monotonically_increasing_id()))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    none = F.lit(None).cast("long")
    found = words.where("phrase IS NOT NULL").select(
        "lang", F.lit(1).alias("size"), "id", "phrase", F.col("phrase").alias("ending"), "count", none.alias("first"), none.alias("last")
    )
    levels, places = [found], None
    for size in range(2, longest + 1):
        pairs = scratch.store(f"pairs-{size}", _pairs_of_words(docs, found) if places is None else _longer(places))
        if places is not None:
            scratch.drop(f"places-{size - 1}")
        often = pairs.groupBy("first", "last").count().where(F.col("count") >= least)
        heads = found.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("head"))
        tails = found.select(F.col("id").alias("last"), "ending")
        named = often.join(heads, "first").join(tails, "last").select(
            "lang", F.lit(size).alias("size"), F.monotonically_increasing_id().alias("id"),
            F.concat_ws(" ", "head", "ending").alias("phrase"), "ending", "count", "first", "last",
        )
        found = scratch.store(f"phrases-{size}", named)
        levels.append(found)
        if size < longest:
            frequent = pairs.join(sized_side(found.select("first", "last", "id")), ["first", "last"])
            places = scratch.store(f"places-{size}", frequent.select("piece", "pos", "id"))
        scratch.drop(f"pairs-{size}")
    return reduce(DataFrame.unionByName, levels), totals


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase has 2 to ``longest`` words within one piece of text and occurs ``a`` times,
    ``least`` or more. It can be cut in two after any word; with ``l`` and ``r`` the
    counts of both parts and ``n`` the number of words of the language, the cut scores
    ``1000 * a * n / (l * r)``, rounded down, and the lowest score is the phrase's. A
    phrase that only occurs inside one longer phrase is left out. Equal scores are ordered
    by ``a`` (largest first) and by the phrase's bytes. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A null text counts as empty and a null ``lang`` as ``und``. Repeated rows count again.
    Other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, least, longest, Scratch(docs.sparkSession, "phrases"))
    # Whatever contains a phrase and is as frequent contains one that is a single word longer and as frequent, too.
    inside = phrases.select(F.explode(F.array("first", "last")).alias("id"), "size", "count").where("id IS NOT NULL")
    inside = inside.select("id", (F.col("size") - 1).alias("size"), "count").distinct()
    candidates = phrases.where("size > 1").join(inside, ["id", "size", "count"], "left_anti")

    word = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", F.col("count").alias("a"), word.alias("words"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    scores = cuts.join(sized_side(totals), "lang").withColumns({c: _exact(c) for c in ("a", "l", "r", "n")})
    scores = scores.withColumn("score", F.expr("1000 * a * n DIV (l * r)"))
    lowest = scores.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("of"))
    numbers = [F.col(f"of.{c}").cast("long").alias(c) for c in ("a", "l", "r", "n", "score")]
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", *numbers).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
