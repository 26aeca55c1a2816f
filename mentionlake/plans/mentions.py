"""Drug mentions: which dictionary names occur in which publication titles.

A mention is one pair (drug dictionary row, publication row) where the cleaned,
lower-cased drug name occurs in the cleaned, lower-cased title, read as literal
text with no word boundaries ('ETHANOL' matches 'methanol'; an empty name
matches every title). Repeated rows on either side give repeated mentions, and a
name occurring twice in one title gives one mention.

The flat mention table (atccode, source, journal, date, title) is the centre of
every report; the nested graph is an export of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.functions.dates import with_parsed_date
from mentionlake.functions.text import clean
from mentionlake.operators.substring_join import sampled, substring_join
from mentionlake.sources.tables import read_table, spread

PUBMED = "pubmed"
CLINICAL_TRIALS = "clinical_trials"

MENTION_COLUMNS = ("atccode", "source", "journal", "date", "title")


def prepare_drugs(drug_terms: DataFrame) -> DataFrame:
    """Cleaned dictionary rows with the lower-cased name used for matching."""
    return drug_terms.select(
        clean(F.col("atccode")).alias("atccode"),
        clean(F.col("drug")).alias("drug"),
    ).withColumn("_drug_key", F.lower("drug"))


def prepare_titles(raw: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw article or trial rows ready for matching, with only their titles cleaned.

    Columns: source, journal and date (both raw), title (cleaned, case kept),
    ``_title_key`` (lower-cased title), plus ``keep``.
    """
    titles = spread(raw).select(F.lit(source).alias("source"), "journal", "date", clean(F.col("title")).alias("title"), *keep)
    return titles.withColumn("_title_key", F.lower("title"))


def with_clean_journal_and_date(rows: DataFrame) -> DataFrame:
    """``rows`` with the raw journal cleaned and in lower case, and the raw date parsed."""
    return with_parsed_date(rows.withColumns({"journal": F.lower(clean(F.col("journal"))), "date": clean(F.col("date"))}))


def prepare_publications(raw: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw article or trial rows as cleaned publications ready for matching: ``prepare_titles`` with all columns cleaned."""
    return with_clean_journal_and_date(prepare_titles(raw, source, keep))


def sampled_titles(*raw: DataFrame) -> DataFrame | None:
    """Some titles of raw tables, ready for matching; None for streams. Only the sampled ones are cleaned."""
    if any(rows.isStreaming for rows in raw):
        return None
    return reduce(DataFrame.unionByName, [sampled(rows.select("title")) for rows in raw]).select(F.lower(clean(F.col("title"))).alias("_title_key"))


def match_publications(
    drugs: DataFrame, titles: DataFrame, strategy: str = "auto", keep: tuple[str, ...] = (), sample: DataFrame | None = None
) -> DataFrame:
    """Mentions of prepared drugs in prepared titles; ``sample`` is as for ``substring_join``.

    Most titles mention no drug, so journals and dates are cleaned after the match.
    """
    pairs = substring_join(titles, "_title_key", drugs, "_drug_key", strategy=strategy, sample=sample)
    return with_clean_journal_and_date(pairs.select(*MENTION_COLUMNS, *keep))


def mentions_of(
    drug_terms: DataFrame,
    publications_raw: DataFrame,
    source: str,
    strategy: str = "auto",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    return match_publications(
        prepare_drugs(drug_terms), prepare_titles(publications_raw, source, keep), strategy, keep, sampled_titles(publications_raw)
    )


def all_mentions(
    drug_terms: DataFrame,
    articles: DataFrame,
    trials: DataFrame,
    strategy: str = "auto",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Article and trial mentions together, matched in one join.

    Both sources are prepared, unioned and matched against the dictionary once,
    so the dictionary side is planned and broadcast a single time.
    """
    titles = prepare_titles(articles, PUBMED, keep).unionByName(prepare_titles(trials, CLINICAL_TRIALS, keep))
    return match_publications(prepare_drugs(drug_terms), titles, strategy, keep, sampled_titles(articles, trials))


# Entry points over a data folder -------------------------------------------------


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def article_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug named in every article title."""
    drugs, articles = _tables(spark, data_dir, "drug_terms", "articles")
    return mentions_of(drugs, articles, PUBMED)


def trial_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug named in every clinical trial's scientific title."""
    drugs, trials = _tables(spark, data_dir, "drug_terms", "trials")
    return mentions_of(drugs, trials, CLINICAL_TRIALS)


def mentions(spark: SparkSession, data_dir: str, strategy: str = "auto") -> DataFrame:
    """Article and trial mentions of a data folder, as one flat table."""
    drugs, articles, trials = _tables(spark, data_dir, "drug_terms", "articles", "trials")
    return all_mentions(drugs, articles, trials, strategy)


def large_dictionary_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article and trial mentions through the gram-signature join.

    Its cost grows with total title length and with the matches found, not with
    the number of dictionary names or how many of them share a prefix.
    """
    return mentions(spark, data_dir, strategy="grams")


def mentions_without_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions whose publication date could not be read."""
    return mentions(spark, data_dir).where(F.col("date").isNull()).select("atccode", "source", "journal", "title")
