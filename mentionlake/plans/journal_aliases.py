"""Journal names that probably mean the same journal, found without comparing all pairs.

Names within few edits of each other: if a name is cut into one piece more than edits
are allowed, the edits leave at least one piece whole. So names meet on equal pieces at
nearly equal places, and only those that meet are compared.

Abbreviated names: words that begin with each other have the same first letter, so
names meet on the initials of their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.functions.text import clean_uncut
from mentionlake.plans.quality import both_sources
from mentionlake.storage import ensure_shared_root

LETTERS_PER_EDIT = 10  # of the longer name
SMALL_WORDS = ("of", "the", "and", "in", "for", "de")


def journal_names(rows: DataFrame) -> DataFrame:
    """(name, rows): journal names of ``rows`` in lower case, with one space for all else than letters and digits."""
    per_spelling = rows.groupBy("journal").agg(F.count(F.lit(1)).alias("rows"))
    name = F.trim(F.regexp_replace(F.lower(clean_uncut(F.col("journal"))), r"[^\p{L}\p{Nd}]+", " "))
    return per_spelling.select(name.alias("name"), "rows").where("name != ''").groupBy("name").agg(F.sum("rows").alias("rows"))


def _piece_start(length: Column, pieces: Column, piece: Column) -> Column:
    return F.floor(length * piece / pieces).cast("int")


def close_pairs(names: DataFrame) -> DataFrame:
    """(a, b) for all names that one edit for each LETTERS_PER_EDIT letters of the longer one can turn into each other."""
    sized = names.select("name", F.length("name").alias("n"))
    # The shorter name offers its pieces, for each number of edits that a longer one may allow.
    most = F.floor(F.col("n") / (LETTERS_PER_EDIT - 1)).cast("int")
    offered = sized.select("name", "n", F.explode(F.sequence(F.floor(F.col("n") / LETTERS_PER_EDIT).cast("int"), most)).alias("edits")).where("edits > 0")
    offered = offered.select("name", "n", "edits", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("piece"))
    start, end = (_piece_start(F.col("n"), F.col("edits") + 1, F.col("piece") + step) for step in (0, 1))
    offered = offered.select(F.col("name").alias("a"), "n", "edits", "piece", F.substring("name", start + 1, end - start).alias("text"))
    # The longer one looks for them, up to the allowed edits away from their place.
    edits = F.floor(F.length("name") / LETTERS_PER_EDIT).cast("int")
    wanted = sized.select("name", edits.alias("edits"), F.explode(F.sequence(F.col("n") - edits, F.col("n"))).alias("n")).where("edits > 0")
    wanted = wanted.select("*", F.explode(F.sequence(F.lit(0), F.col("edits"))).alias("piece"))
    wanted = wanted.select("*", F.explode(F.sequence(-F.col("edits"), F.col("edits"))).alias("shift")).withColumn("at", start + F.col("shift"))
    wanted = wanted.where("at >= 0").select(F.col("name").alias("b"), "n", "edits", "piece", F.substring("name", F.col("at") + 1, end - start).alias("text"))
    met = offered.join(wanted, ["n", "edits", "piece", "text"]).where("a != b")
    pairs = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return pairs.where(F.levenshtein("a", "b") * LETTERS_PER_EDIT <= F.greatest(F.length("a"), F.length("b")))


def abbreviated_pairs(names: DataFrame) -> DataFrame:
    """(a, b) for all names of equally many words, small ones aside, where of each two words one begins with the other."""
    words = F.filter(F.split("name", " "), lambda word: ~word.isin(*SMALL_WORDS))
    initials = F.array_join(F.transform("words", lambda word: F.left(word, F.lit(1))), "")
    split = names.select("name", words.alias("words")).where(F.size("words") >= 2).withColumn("initials", initials)
    left = split.select("initials", F.col("name").alias("a"), F.col("words").alias("words_a"))
    right = split.select("initials", F.col("name").alias("b"), F.col("words").alias("words_b"))
    begins = F.zip_with("words_a", "words_b", lambda x, y: x.startswith(y) | y.startswith(x))
    return left.join(right, "initials").where((F.col("a") < F.col("b")) & F.forall(begins, lambda fits: fits)).select("a", "b")


def alias_candidates(rows: DataFrame) -> DataFrame:
    """One row per pair of journal names in ``rows`` that are spelled closely or abbreviate each other."""
    ensure_shared_root(rows.sparkSession)
    names = journal_names(rows).checkpoint()
    close = close_pairs(names).withColumn("close", F.lit(True))
    abbreviated = abbreviated_pairs(names).withColumn("short", F.lit(True))
    pairs = close.join(abbreviated, ["a", "b"], "full_outer")
    for side in "ab":
        pairs = pairs.join(names.select(F.col("name").alias(side), F.col("rows").alias(f"rows_{side}")), side)
    return pairs.select(
        F.col("a").alias("name_a"), F.col("b").alias("name_b"), F.levenshtein("a", "b").alias("edit_distance"),
        F.coalesce("close", F.lit(False)).alias("close_spelling"), F.coalesce("short", F.lit(False)).alias("abbreviation"), "rows_a", "rows_b",
    )


def journal_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of journal names to review before they extend the alias rules."""
    return alias_candidates(both_sources(spark, data_dir, "journal"))
