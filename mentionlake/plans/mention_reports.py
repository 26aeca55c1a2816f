"""Reports over the flat mention table.

Every report reads the mentions of articles and trials together (see
:mod:`mentionlake.plans.mentions`) and aggregates them with map-side partial
aggregation, so a very common drug or a journal holding a large share of all
rows costs a partial aggregate per task rather than one oversized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mentionlake.functions.text import clean
from mentionlake.operators.ranking import rows_at_maximum, top_per_group_with_ties, top_with_ties
from mentionlake.operators.substring_join import substring_join
from mentionlake.plans.mentions import (
    CLINICAL_TRIALS,
    PUBMED,
    mentions,
    mentions_of,
    prepare_drugs,
)
from mentionlake.sources.tables import read_table, spread
from mentionlake.storage import ensure_shared_root

# Aggregations over a mention DataFrame -------------------------------------------


def distinct_drugs_per_journal(m: DataFrame) -> DataFrame:
    return m.groupBy("journal").agg(F.count_distinct("atccode").alias("distinct_drug_count"))


def top_journals(m: DataFrame) -> DataFrame:
    """All journals tied at the largest number of distinct drug codes."""
    return rows_at_maximum(distinct_drugs_per_journal(m), "distinct_drug_count")


def mention_counts_per_code(drugs: DataFrame, m: DataFrame) -> DataFrame:
    codes = drugs.select("atccode").distinct()
    per_code = m.groupBy("atccode").agg(
        F.count(F.when(F.col("source") == PUBMED, 1)).alias("pubmed_mentions"),
        F.count(F.when(F.col("source") == CLINICAL_TRIALS, 1)).alias("trial_mentions"),
        F.count_distinct("journal").alias("distinct_journals"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return codes.join(per_code, "atccode", "left").select(
        "atccode",
        F.coalesce("pubmed_mentions", F.lit(0)).alias("pubmed_mentions"),
        F.coalesce("trial_mentions", F.lit(0)).alias("trial_mentions"),
        F.coalesce("distinct_journals", F.lit(0)).alias("distinct_journals"),
        "first_date",
        "last_date",
    )


def growth_by_month(m: DataFrame) -> DataFrame:
    """Per code and month: mentions, change since the month before, and the rank of that change among the month's codes.

    A month's counts are also handed to the next month, so a code whose mentions
    stop has a row for the fall, too. Mentions without a date are left out.
    """
    ensure_shared_root(m.sparkSession)
    counts = m.where("date is not null").groupBy("atccode", F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    last = counts.agg(F.max("month")).scalar()
    now = counts.select("atccode", "month", F.col("n").alias("now"), F.lit(0).alias("before"))
    later = counts.select("atccode", F.add_months("month", 1).alias("month"), F.lit(0).alias("now"), F.col("n").alias("before")).where(F.col("month") <= last)
    months = now.unionByName(later).groupBy("atccode", "month").agg(F.sum("now").alias("mentions"), F.sum("before").alias("previous_mentions"))
    change = F.col("mentions") - F.col("previous_mentions")
    by_change = Window.partitionBy("month").orderBy(F.desc("change"))
    return months.withColumn("change", change).select(
        "*", F.try_divide("change", "previous_mentions").alias("growth"), F.rank().over(by_change).alias("rise_rank")
    )


def pairs_of_sorted(codes: str) -> F.Column:
    """Every (a, b) with a before b in a sorted array of distinct values."""
    arr = F.col(codes)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(arr) - 1, F.lit(1))),
            lambda i: F.transform(
                F.slice(arr, i + 1, F.size(arr)), lambda b: F.struct(F.element_at(arr, i).alias("a"), b.alias("b"))
            ),
        )
    )


def first_mentions(m: DataFrame) -> DataFrame:
    """The distinct mentions of each code on its first date.

    Mentions are read once: Spark ranks them in each task first, and shuffles only
    those of a code's first date there.
    """
    by_date = Window.partitionBy("atccode").orderBy("date")
    ranked = m.where(F.col("date").isNotNull()).withColumn("_rank", F.rank().over(by_date)).where("_rank = 1")
    return ranked.select("atccode", F.col("date").alias("first_date"), "source", "journal", "title").distinct()


# Entry points over a data folder -------------------------------------------------


def _drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_drugs(read_table(spark, data_dir, "drug_terms"))


def distinct_drugs_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drug codes mentioned per journal, over articles and trials."""
    return distinct_drugs_per_journal(mentions(spark, data_dir))


def max_distinct_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest number of distinct drug codes any one journal mentions."""
    counts = distinct_drugs_per_journal(mentions(spark, data_dir))
    return counts.agg(F.max("distinct_drug_count").alias("max_distinct_drug_count"))


def top_journals_by_distinct_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journals mentioning the most distinct drug codes, every tie returned."""
    return top_journals(mentions(spark, data_dir))


def mention_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mention as its graph entry: {journal: (date text, title)}."""
    m = mentions(spark, data_dir)
    value = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("title").alias("title"))
    return m.select("atccode", "source", F.create_map(F.col("journal"), value).alias("payload"))


def mention_counts_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug code: mentions per source, distinct journals, first and last dates."""
    return mention_counts_per_code(_drugs(spark, data_dir), mentions(spark, data_dir))


def unmentioned_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug codes no title mentions, with their distinct cleaned names."""
    drugs = _drugs(spark, data_dir)
    mentioned = mentions(spark, data_dir).select("atccode").distinct()
    names = drugs.groupBy("atccode").agg(F.array_sort(F.collect_set("drug")).alias("names"))
    return names.join(mentioned, "atccode", "left_anti")


def drug_mentions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and distinct titles per drug code, source and publication month."""
    return (
        mentions(spark, data_dir)
        .groupBy("atccode", "source", F.trunc("date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("title").alias("distinct_titles"))
    )


def drug_mention_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each drug code's mentions change from month to month, each month's steepest rises ranked first."""
    return growth_by_month(mentions(spark, data_dir))


def top_journals_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each drug code, the three journals mentioning it most, ties included."""
    counts = mentions(spark, data_dir).groupBy("atccode", "journal").agg(F.count(F.lit(1)).alias("mentions"))
    return top_per_group_with_ties(counts, ["atccode"], "mentions", 3).select("atccode", "journal", "mentions", "rank")


def drug_first_mention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each drug code was first mentioned; ties all appear."""
    return first_mentions(mentions(spark, data_dir))


def co_mentioned_drug_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many publication rows mention both codes of each pair of drug codes.

    The codes a row mentions depend only on its cleaned title, so rows are first
    counted per distinct title, titles are matched once, and each title's pairs
    are weighted by its row count. A title's code set is bounded by the names
    that fit inside it.
    """
    titles = (
        spread(read_table(spark, data_dir, "articles").select("title"))
        .unionByName(spread(read_table(spark, data_dir, "trials").select("title")))
        .select(F.lower(clean(F.col("title"))).alias("_title_key"))
        .groupBy("_title_key")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    matched = substring_join(titles, "_title_key", _drugs(spark, data_dir), "_drug_key")
    per_title = matched.groupBy("_title_key", "_rows").agg(F.array_sort(F.collect_set("atccode")).alias("_codes"))
    pairs = per_title.where(F.size("_codes") >= 2).select("_rows", F.explode(pairs_of_sorted("_codes")).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("code_a"), F.col("p.b").alias("code_b")).agg(
        F.sum("_rows").alias("publications")
    )


def drug_journal_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug-to-journal edges with mention counts per source and the last date."""
    return mentions(spark, data_dir).groupBy("atccode", "journal").agg(
        F.count(F.when(F.col("source") == PUBMED, 1)).alias("pubmed_mentions"),
        F.count(F.when(F.col("source") == CLINICAL_TRIALS, 1)).alias("trial_mentions"),
        F.max("date").alias("last_date"),
    )


def ranked_drugs_by_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most mentioned drug codes, ties at the cut included."""
    counts = mentions(spark, data_dir).groupBy("atccode").agg(F.count(F.lit(1)).alias("mentions"))
    return top_with_ties(counts, "mentions", 20).select("atccode", "mentions", "rank")


def journal_distinct_drugs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drug codes per journal and year, marking each year's leaders."""
    counts = (
        mentions(spark, data_dir)
        .where(F.col("date").isNotNull())
        .groupBy("journal", F.year("date").alias("year"))
        .agg(F.count_distinct("atccode").alias("distinct_drug_count"))
    )
    # One row per year: at most 9,999 rows, whatever the data size.
    leaders = counts.groupBy("year").agg(F.max("distinct_drug_count").alias("_best"))
    return counts.join(F.broadcast(leaders), "year").select(
        "journal", "year", "distinct_drug_count", (F.col("distinct_drug_count") == F.col("_best")).alias("is_top")
    )


# Estimates ---------------------------------------------------------------------

# Base-2 logarithm of a sketch's buckets: an error of about 0.8%, and small
# counts are exact but for rare collisions.
SKETCH_LG_BUCKETS = 14


def approx_distinct_drugs_by_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drug codes per journal, estimated with a HyperLogLog sketch."""
    return (
        mentions(spark, data_dir)
        .groupBy("journal")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("atccode", SKETCH_LG_BUCKETS)).cast("double").alias("distinct_drugs_estimate"))
    )


def approx_heavy_journals(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Journals carrying at least ``share`` of all mentions, with their counts.

    Counting per journal is one map-side-combined aggregation whose output has
    one row per journal, so the counts are exact at the cost of a sketch. They
    are stored, since both the total and the result need them.
    """
    ensure_shared_root(spark)
    counts = mentions(spark, data_dir).groupBy("journal").agg(F.count(F.lit(1)).alias("mentions_estimate")).checkpoint()
    total = counts.agg(F.sum("mentions_estimate")).scalar()
    return counts.where(F.col("mentions_estimate") >= F.lit(share) * total)


def approx_mention_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile and maximum of mentions per drug code."""
    per_code = mention_counts_per_code(_drugs(spark, data_dir), mentions(spark, data_dir)).select(
        (F.col("pubmed_mentions") + F.col("trial_mentions")).alias("v")
    )
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], 10000)
    return per_code.agg(q.alias("q"), F.max("v").alias("max_mentions")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_mentions").cast("bigint").alias("max_mentions"),
    )


def sampled_mention_shares(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 20240101
) -> DataFrame:
    """Each code's share of article titles, estimated from a Bernoulli sample.

    Each article row is kept independently with probability ``fraction``; a row
    counts once per code however many of the code's names it holds.
    """
    sample = read_table(spark, data_dir, "articles").sample(fraction=fraction, seed=seed)
    sample = sample.withColumn("_row", F.monotonically_increasing_id())
    kept = sample.agg(F.count(F.lit(1))).scalar()
    m = mentions_of(read_table(spark, data_dir, "drug_terms"), sample, PUBMED, keep=("_row",))
    return (
        m.select("atccode", "_row")
        .distinct()
        .groupBy("atccode")
        .agg((F.count(F.lit(1)) / kept).alias("share_estimate"))
    )
