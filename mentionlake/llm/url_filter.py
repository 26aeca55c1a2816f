"""Filtering web pages by a list of URL rules.

A rule names a host and the beginning of a path; it covers the host's
subdomains too. Every URL has a few addresses at which a rule for it could be
listed: its host or a parent domain, with a beginning of its path. A blocked
Bloom filter of all listed addresses, small enough to travel with the query,
tells which of them may be listed. Only those go on to an exact join with the
rules, which removes the filter's false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES_PER_BLOCK = 6  # for each 64-bit block of the Bloom filter
MOST_BLOCKS = 1 << 20  # 8 MB travel to every task at most; more rules than fit let more pages through to the exact join
PROBES = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES_SQL = """
SELECT * FROM VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block')
AS rules(host, path, verdict)
"""


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with the URL's host (ASCII lower case) and path; both empty for null or without ``://``."""
    start = F.instr(url_col, "://")
    rest = F.when(start > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    return pages.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def filter_blocks(n_rules: int) -> int:
    """How many blocks a filter of so many rules needs."""
    return min(MOST_BLOCKS, max(1, -(-n_rules // RULES_PER_BLOCK)))


def _block(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks))


def _mask(address: Column) -> Column:
    """The bits of an address within its block."""
    other = F.xxhash64(address, F.lit(1))
    places = [F.shiftrightunsigned(other, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(PROBES)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return reduce(Column.bitwiseOR, bits)


def bloom_filter(rules: DataFrame, n_blocks: int) -> DataFrame:
    """One row with the filter of column ``rule``: an array of ``n_blocks`` 64-bit blocks."""
    words = rules.groupBy(_block(F.col("rule"), n_blocks).alias("id")).agg(F.bit_or(_mask(F.col("rule"))).alias("word"))
    blocks = rules.sparkSession.range(n_blocks).join(words, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))))
    return blocks.agg(ordered["word"].alias("blocks"))


def judge(pages: DataFrame, rules: DataFrame, key_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has columns host, path and verdict (``allow`` or ``block``). The
    longest rule that fits decides; of equal ones, ``block``. A URL on no rule is
    not listed, so it is allowed and its ``rule`` is null. Repeated rows stay.
    """
    listed = rules.select(F.concat("host", "path").alias("rule"), F.length("path").alias("size"), "verdict").where("rule IS NOT NULL")
    counts = dict(listed.groupBy("size").agg(F.count(F.lit(1))).collect())  # no more sizes than the longest path has letters
    n_blocks = filter_blocks(sum(counts.values()))
    parsed = with_host_and_path(pages.select(key_col, url_col), url_col).select(key_col, "host", "path", F.monotonically_increasing_id().alias("row"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in counts]), F.isnotnull)
    addresses = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))
    # Each page keeps its possible hits, and one row in any case.
    rows = parsed.select("*", F.posexplode_outer(addresses).alias("place", "address"))
    block = F.get(bloom_filter(listed, n_blocks).scalar(), _block(F.col("address"), n_blocks).cast("int"))
    possible = F.coalesce(block.bitwiseAND(_mask(F.col("address"))) == _mask(F.col("address")), F.lit(False))
    rows = rows.withColumn("rule", F.when(possible, F.col("address"))).where("rule IS NOT NULL OR coalesce(place, 0) = 0")
    hits = rows.join(listed, "rule", "left")
    best = F.max(F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("n"), F.col("verdict"), F.col("rule"))))
    judged = hits.groupBy("row").agg(*[F.first(c).alias(c) for c in (key_col, "host", "path")], best.alias("best"))
    return judged.select(key_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the built-in rules on every page's URL."""
    return judge(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), spark.sql(RULES_SQL))
