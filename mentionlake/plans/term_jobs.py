"""Jobs about the dictionary's names: how well they match, and what new ones add."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.functions.text import clean_uncut
from mentionlake.operators.substring_join import substring_join
from mentionlake.plans.ingest import DRUGS, IngestionPlan
from mentionlake.plans.mentions import CLINICAL_TRIALS, MENTION_COLUMNS, PUBMED, prepare_drugs, prepare_publications
from mentionlake.plans.quality import both_sources
from mentionlake.plans.staging import stage_drug_terms, staged_dir
from mentionlake.sources.tables import read_table, spread
from mentionlake.storage import ensure_shared_root, input_path
from mentionlake.versions import new_version, published_versions, read_current, replace_table, version_dir

WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def audit_matches(drug_terms: DataFrame, titles: DataFrame) -> DataFrame:
    """Per dictionary name: codes, mentions, those only inside longer words, and those missed after a title's first period.

    ``titles`` has the raw column title. Rows are counted, however often a name
    occurs in one. Equal titles are searched once.
    """
    ensure_shared_root(titles.sparkSession)
    drugs = prepare_drugs(drug_terms).where("_drug_key != ''")
    names = drugs.groupBy(F.col("_drug_key").alias("name")).agg(F.array_sort(F.collect_set("atccode")).alias("codes")).checkpoint()
    raw = spread(titles.where("title is not null").groupBy("title").agg(F.count(F.lit(1)).alias("rows")))
    # One lower case for both, so that the searched title is always a prefix of the full one.
    keyed = raw.select("rows", F.lower(clean_uncut(F.col("title"))).alias("full"))
    found = substring_join(keyed, "full", names.select("name"), "name").withColumn("cut", F.substring_index("full", ".", 1))
    literal = F.concat(F.lit(r"\Q"), F.replace("name", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(f"(?<!{WORD_CHARACTER})"), literal, F.lit(f"(?!{WORD_CHARACTER})"))
    searched = F.col("cut").contains(F.col("name"))
    total = lambda condition: F.sum(F.when(condition, F.col("rows")).otherwise(0))
    counts = found.groupBy("name").agg(
        total(searched).alias("mentions"),
        total(searched & ~F.regexp_like("cut", alone)).alias("inside_word_only"),
        total(~searched).alias("missed_after_period"),
    )
    return names.join(counts, "name", "left").na.fill(0).select("name", "codes", "mentions", "inside_word_only", "missed_after_period")


def mention_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the matching rule can be trusted for each dictionary name."""
    return audit_matches(read_table(spark, data_dir, "drug_terms"), both_sources(spark, data_dir, "title"))


def new_terms(landed: DataFrame, drug_terms: DataFrame) -> DataFrame:
    """(atccode, drug) of landed, already clean terms whose code and name the dictionary doesn't have together; each once."""
    known = prepare_drugs(drug_terms).select("atccode", "_drug_key")
    keyed = landed.withColumn("_drug_key", F.lower("drug"))
    return keyed.join(known, ["atccode", "_drug_key"], "left_anti").groupBy("atccode", "_drug_key").agg(F.min("drug").alias("drug"))


def backfill(terms: DataFrame, publications: DataFrame, out_dir: str) -> DataFrame:
    """Store the mentions of those ``terms`` (see ``new_terms``) that were not backfilled before; return all of ``terms``' stored mentions.

    Terms and their mentions are published together. So a run that stops adds neither,
    and one that is repeated finds its terms there and adds nothing.
    """
    spark = terms.sparkSession
    ensure_shared_root(spark)

    def stored(part: str, schema: str) -> DataFrame:
        folders = [f"{version_dir(out_dir, version)}/{part}" for version in published_versions(spark, out_dir)]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    term_schema = "atccode string, _drug_key string, drug string"
    terms = terms.checkpoint()
    fresh = terms.join(stored("terms", term_schema), ["atccode", "_drug_key"], "left_anti").checkpoint()
    if not fresh.isEmpty():
        found = substring_join(publications, "_title_key", fresh, "_drug_key").select(*MENTION_COLUMNS, "_drug_key")
        with new_version(spark, out_dir) as folder:
            fresh.select("atccode", "_drug_key", "drug").write.parquet(f"{folder}/terms")
            found.write.parquet(f"{folder}/mentions")
    mentions = stored("mentions", "atccode string, source string, journal string, date date, title string, _drug_key string")
    return mentions.join(terms, ["atccode", "_drug_key"], "left_semi").select(*MENTION_COLUMNS)


def add_terms(staged: DataFrame, terms: DataFrame, table_dir: str) -> None:
    """Publish the staged drugs with those ``terms`` that they lack; change nothing if they lack none."""
    known = staged.select("atccode", F.lower("drug").alias("_drug_key"))
    missing = terms.join(known, ["atccode", "_drug_key"], "left_anti").select("atccode", "drug")
    if not missing.isEmpty():
        replace_table(staged.select("atccode", "drug").unionByName(missing), table_dir)


def backfill_new_drug_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, in everything published so far, of drug names that landed files bring and the dictionary lacks."""
    landing = read_table(spark, data_dir, "landing_lines").where(F.element_at(F.split("file_path", "/"), -1).startswith(f"{DRUGS}_"))
    terms = new_terms(IngestionPlan(landing).drugs(), read_table(spark, data_dir, "drug_terms"))
    publications = prepare_publications(read_table(spark, data_dir, "articles"), PUBMED).unionByName(
        prepare_publications(read_table(spark, data_dir, "trials"), CLINICAL_TRIALS)
    )
    added = backfill(terms, publications, input_path(spark, data_dir, "facts", "backfilled"))
    drugs_dir = staged_dir(spark, data_dir, "drugs")
    staged = read_current(spark, drugs_dir)
    add_terms(stage_drug_terms(spark, data_dir) if staged is None else staged, terms, drugs_dir)
    return added
