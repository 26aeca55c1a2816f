"""Data-quality reports over the raw article, trial and dictionary tables.

Repeats, re-sends, unreadable dates, dictionary synonyms and journal spelling
variants, each as one grouped aggregation or join with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlake.functions.dates import parse_cleaned_publication_date, publication_date_format
from mentionlake.functions.text import clean, fold_ascii
from mentionlake.plans.mentions import CLINICAL_TRIALS, PUBMED
from mentionlake.plans.staging import stage_publications
from mentionlake.sources.tables import read_table

PUBLICATION_COLUMNS = ("id", "title", "date", "journal", "file_name", "arrived_at")


def both_sources(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Raw article and trial rows together, tagged with ``source``."""
    return (
        read_table(spark, data_dir, "articles")
        .select(F.lit(PUBMED).alias("source"), *cols)
        .unionByName(read_table(spark, data_dir, "trials").select(F.lit(CLINICAL_TRIALS).alias("source"), *cols))
    )


def _greatest_non_empty(col: str) -> Column:
    return F.coalesce(F.max(F.when(F.col(col) != "", F.col(col))), F.lit(""))


def dedupe_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged articles merged per (title, date), ids and journals filled from the copies."""
    staged = stage_publications(read_table(spark, data_dir, "articles")).where(F.col("title") != "")
    return staged.groupBy("title", "date").agg(
        _greatest_non_empty("id").alias("id"),
        _greatest_non_empty("journal").alias("journal"),
        F.count(F.lit(1)).alias("copies"),
    )


def _title_counts(raw: DataFrame, name: str) -> DataFrame:
    key = F.lower(clean(F.col("title")))
    return raw.select(key.alias("title")).where(F.col("title") != "").groupBy("title").agg(
        F.count(F.lit(1)).alias(name)
    )


def cross_source_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, lower-cased titles found both among articles and among trials."""
    articles = _title_counts(read_table(spark, data_dir, "articles"), "article_rows")
    trials = _title_counts(read_table(spark, data_dir, "trials"), "trial_rows")
    return articles.join(trials, "title")


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many dates of each source use each known format, are empty or unreadable."""
    counts = (
        both_sources(spark, data_dir, "date")
        .groupBy("source", publication_date_format(F.col("date")).alias("format"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # At most two sources times five formats: the window sees a handful of rows.
    per_source = Window.partitionBy("source")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(per_source))


def unparseable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty raw date texts no known format reads, with their counts."""
    rows = both_sources(spark, data_dir, "date")
    cleaned = clean(F.col("date"))
    unread = rows.where((cleaned != "") & parse_cleaned_publication_date(cleaned).isNull())
    return unread.groupBy("source", F.col("date").alias("raw_date")).agg(F.count(F.lit(1)).alias("rows"))


def late_resent_rows(spark: SparkSession, data_dir: str, hours: float = 24.0) -> DataFrame:
    """Article rows arriving more than ``hours`` after their id first arrived."""
    rows = read_table(spark, data_dir, "articles").withColumn("cid", clean(F.col("id"))).where(F.col("cid") != "")
    first = rows.groupBy(F.col("cid").alias("_cid")).agg(F.min("arrived_at").alias("first_arrival"))
    with_first = rows.join(first, F.col("cid") == F.col("_cid")).drop("_cid")
    originals = (
        with_first.where(F.col("arrived_at") == F.col("first_arrival"))
        .select(F.col("cid").alias("_cid"), F.col("title").alias("_t"), F.col("journal").alias("_j"))
        .distinct()
        .withColumn("_seen", F.lit(True))
    )
    lag_hours = (F.unix_micros("arrived_at") - F.unix_micros("first_arrival")) / F.lit(3_600_000_000.0)
    late = with_first.withColumn("lag_hours", lag_hours).where(F.col("lag_hours") > hours)
    matched = late.join(
        originals,
        (F.col("cid") == F.col("_cid")) & F.col("title").eqNullSafe(F.col("_t")) & F.col("journal").eqNullSafe(F.col("_j")),
        "left",
    )
    return matched.select(
        F.col("cid").alias("id"), "arrived_at", "first_arrival", "lag_hours", F.col("_seen").isNull().alias("changed")
    )


def _dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "drug_terms")
    return raw.select(clean(F.col("atccode")).alias("code"), F.lower(clean(F.col("drug"))).alias("name"))


def drug_codes_with_several_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary codes carrying at least two distinct (lower-cased, cleaned) names."""
    per_code = _dictionary(spark, data_dir).groupBy(F.col("code").alias("atccode")).agg(
        F.array_sort(F.collect_set("name")).alias("names"), F.count(F.lit(1)).alias("rows")
    )
    return per_code.where(F.size("names") >= 2)


def drug_names_with_several_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary names listed under at least two distinct codes."""
    per_name = _dictionary(spark, data_dir).groupBy("name").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    return per_name.where(F.size("codes") >= 2)


def repeated_publication_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw article and trial rows that occur more than once, identical in every column."""
    rows = both_sources(spark, data_dir, *PUBLICATION_COLUMNS)
    return (
        rows.groupBy("source", *PUBLICATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def latest_article_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently arrived version of each cleaned article id.

    Ties on arrival go to the greatest raw title, then date, then journal, nulls
    lowest; the struct maximum orders fields exactly that way.
    """
    rows = read_table(spark, data_dir, "articles").withColumn("cid", clean(F.col("id"))).where(F.col("cid") != "")
    latest = rows.groupBy("cid").agg(F.max(F.struct("arrived_at", "title", "date", "journal")).alias("v"))
    return latest.select(
        F.col("cid").alias("id"),
        clean(F.col("v.title")).alias("title"),
        parse_cleaned_publication_date(clean(F.col("v.date"))).alias("date"),
        clean(F.col("v.journal")).alias("journal"),
        F.col("v.arrived_at").alias("arrived_at"),
    )


def journal_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each normalised journal name, its raw spellings and how many rows use each."""
    rows = both_sources(spark, data_dir, "journal")
    return rows.groupBy(F.lower(clean(F.col("journal"))).alias("journal"), F.col("journal").alias("raw_journal")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# Common abbreviations in journal names and their full words.
JOURNAL_ABBREVIATIONS = {
    "j": "journal", "jour": "journal", "ann": "annals", "clin": "clinical", "med": "medicine",
    "pharmacol": "pharmacology", "int": "international", "rev": "review", "res": "research",
    "am": "american", "eur": "european", "br": "british", "sci": "science", "dis": "disease",
}


def _utf8_escapes_read(text: Column) -> Column:
    """Replace each run of ``\\xNN`` escapes by the UTF-8 text it spells, or a space if it spells none."""
    parts = F.regexp_extract_all(text, F.lit(r"(?:\\x[0-9A-Fa-f]{2})+|[^\\]+|\\"), 0)
    spelled = lambda part: F.try_validate_utf8(F.unhex(F.regexp_replace(part, r"\\x", "")).cast("string"))
    return F.array_join(F.transform(parts, lambda part: F.when(part.startswith("\\x"), F.coalesce(spelled(part), F.lit(" "))).otherwise(part)), "")


def journal_alias_key(raw: Column) -> Column:
    """A spelling-insensitive key: case, accents, literal escapes, punctuation, a
    series suffix (``. Series B, ...``), a leading 'the' and common abbreviations
    do not change it. Letters of every script count."""
    text = F.lower(fold_ascii(_utf8_escapes_read(F.coalesce(raw, F.lit("")))))
    text = F.regexp_replace(text, r"\\(?:u[0-9a-f]{4}|.)", " ")
    text = F.regexp_replace(text, r"(?s)\.\s*series\s.*\z", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " ")
    words = F.split(F.trim(text), " ")
    abbreviations = F.create_map(*[F.lit(x) for kv in JOURNAL_ABBREVIATIONS.items() for x in kv])
    words = F.transform(words, lambda w: F.coalesce(abbreviations[w], w))
    key = F.array_join(words, " ")
    return F.regexp_replace(key, r"^the ", "")


def resolve_journal_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every raw journal spelling to one canonical journal name.

    Spellings sharing an alias key form one journal; its canonical name is the
    cleaned spelling used by most rows (ties to the smallest by code point).
    Columns: raw_journal, alias_key, journal (canonical), rows.
    """
    rows = both_sources(spark, data_dir, "journal")
    per_raw = rows.groupBy(F.col("journal").alias("raw_journal")).agg(F.count(F.lit(1)).alias("rows"))
    per_raw = per_raw.withColumn("alias_key", journal_alias_key(F.col("raw_journal"))).withColumn(
        "cleaned", clean(F.col("raw_journal"))
    )
    spelled = per_raw.groupBy("alias_key", "cleaned").agg(F.sum("rows").alias("n"))
    canonical = spelled.groupBy("alias_key").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("cleaned").alias("name"))).alias("best")
    ).select("alias_key", F.col("best.name").alias("journal"))
    return per_raw.join(canonical, "alias_key").select("raw_journal", "alias_key", "journal", "rows")
