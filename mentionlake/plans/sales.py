"""Retail sales reports over purchase lines and the product nomenclature.

A line's sale day is its date text read strictly as ``d/m/yyyy``; any other
form, or an impossible day, gives no day. Amounts are ``prod_price * prod_qty``
summed as decimals; a null price or quantity adds nothing and a sum of only
nulls is null. Joins to the nomenclature are inner equi-joins on the product
id: a product listed twice pairs twice, an unlisted one drops out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionlake.functions.dates import parse_day_first
from mentionlake.operators.ranking import top_with_ties
from mentionlake.sources.tables import read_table

AMOUNT_TYPE = "decimal(38,2)"


def sale_day(date_text: Column) -> Column:
    return parse_day_first(date_text)


def amount() -> Column:
    return (F.col("prod_price") * F.col("prod_qty")).cast(AMOUNT_TYPE)


def total_amount(name: str = "ventes") -> Column:
    return F.sum(amount()).cast(AMOUNT_TYPE).alias(name)


def in_date_range(purchases: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Purchase lines whose sale day lies in [first, last], with ``sale_day``."""
    with_day = purchases.withColumn("sale_day", sale_day(F.col("date")))
    return with_day.where(F.col("sale_day").between(F.lit(first), F.lit(last)))


def with_product_type(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines paired with every nomenclature row of their product."""
    listed = products.select(F.col("product_id").alias("prod_id"), "product_type")
    return purchases.join(listed, "prod_id")


def _year(y: int) -> tuple[dt.date, dt.date]:
    return dt.date(y, 1, 1), dt.date(y, 12, 31)


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_nomenclature")


PURCHASE_COLUMNS = ("date", "client_id", "prod_id", "prod_price", "prod_qty")


def bought_lines(purchases: DataFrame) -> DataFrame:
    """Purchase lines with a readable day and a positive quantity, with ``sale_day``: no returns."""
    return purchases.withColumn("sale_day", sale_day(F.col("date"))).where("sale_day is not null and prod_qty > 0")


def retention(purchases: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of these clients buy again.

    Months run to the last one in which any client buys, those without purchases included.
    """
    active = bought_lines(purchases).select("client_id", F.trunc("sale_day", "month").alias("month")).distinct()
    # A client's months are at most the calendar's, so each client is one small row.
    clients = active.groupBy("client_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    seen = clients.select("cohort", F.explode("months").alias("month")).groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active_clients"))
    cohorts = clients.groupBy("cohort").agg(F.count(F.lit(1)).alias("clients"))
    last = active.agg(F.max("month")).scalar()
    months = F.explode(F.sequence(F.lit(0), F.months_between(last, "cohort").cast("int"))).alias("months_since")
    joined = cohorts.select("cohort", months, "clients").join(seen, ["cohort", "months_since"], "left").na.fill(0, ["active_clients"])
    return joined.select("cohort", "months_since", "clients", "active_clients", (F.col("active_clients") / F.col("clients")).alias("retention"))


def product_pairs(purchases: DataFrame, one_in: int = 2000) -> DataFrame:
    """Pairs of products bought by one client on one day, in at least one of every ``one_in`` such baskets.

    A pair is never more frequent than either product, so only products that are
    frequent themselves are paired. There are at most ``one_in`` times a basket's mean
    size of these, however large the table is.
    """
    items = bought_lines(purchases).select("client_id", "sale_day", "prod_id").distinct()
    total = items.select("client_id", "sale_day").distinct().agg(F.count(F.lit(1))).scalar()
    often = lambda n: F.col(n) * one_in >= total
    products = items.groupBy("prod_id").agg(F.count(F.lit(1)).alias("n")).where(often("n"))
    frequent = items.join(products.select("prod_id"), "prod_id", "left_semi")
    first, second = (frequent.select("client_id", "sale_day", F.col("prod_id").alias(name)) for name in ("prod_a", "prod_b"))
    together = first.join(second, ["client_id", "sale_day"]).where("prod_a < prod_b")
    pairs = together.groupBy("prod_a", "prod_b").agg(F.count(F.lit(1)).alias("baskets")).where(often("baskets"))
    for name in ("prod_a", "prod_b"):
        pairs = pairs.join(products.select(F.col("prod_id").alias(name), (F.col("n") / total).alias(f"{name}_share")), name)
    share = F.col("baskets") / total
    return pairs.select("prod_a", "prod_b", "baskets", share.alias("share"), (share / (F.col("prod_a_share") * F.col("prod_b_share"))).alias("lift"))


# Entry points over a data folder -------------------------------------------------


def purchases_in_date_range(
    spark: SparkSession, data_dir: str, first: dt.date = dt.date(2019, 1, 1), last: dt.date = dt.date(2019, 12, 31)
) -> DataFrame:
    """Purchase lines dated in an inclusive range (default: 2019)."""
    return in_date_range(_purchases(spark, data_dir), first, last).select(*PURCHASE_COLUMNS, "sale_day")


def purchases_with_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines with the type of their listed product."""
    return with_product_type(_purchases(spark, data_dir), _products(spark, data_dir)).select(
        *PURCHASE_COLUMNS, "product_type"
    )


def daily_sales_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar day of 2019, in date order."""
    lines = in_date_range(_purchases(spark, data_dir), *_year(2019))
    return lines.groupBy(F.col("sale_day").alias("date")).agg(total_amount()).orderBy("date")


def client_meuble_deco_sales_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, 2020 sales of furniture ('MEUBLE') and decoration ('DECO')."""
    pairs = with_product_type(in_date_range(_purchases(spark, data_dir), *_year(2020)), _products(spark, data_dir))

    def of_type(t: str) -> Column:
        return F.sum(F.when(F.col("product_type") == t, amount()).otherwise(F.lit(0).cast(AMOUNT_TYPE))).cast(
            AMOUNT_TYPE
        )

    return pairs.groupBy("client_id").agg(of_type("MEUBLE").alias("ventes_meuble"), of_type("DECO").alias("ventes_deco"))


def daily_sales_by_type_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """2019 daily sales broken down by product type as listed."""
    pairs = with_product_type(in_date_range(_purchases(spark, data_dir), *_year(2019)), _products(spark, data_dir))
    return pairs.groupBy(F.col("sale_day").alias("date"), "product_type").agg(
        total_amount(), F.count(F.lit(1)).alias("lines")
    )


def client_sales_by_type_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020 sales per client and product type as listed."""
    pairs = with_product_type(in_date_range(_purchases(spark, data_dir), *_year(2020)), _products(spark, data_dir))
    return pairs.groupBy("client_id", "product_type").agg(total_amount())


def monthly_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per month, per year and in total, over all readable sale days."""
    lines = _purchases(spark, data_dir).withColumn("sale_day", sale_day(F.col("date"))).where(
        F.col("sale_day").isNotNull()
    )
    return lines.rollup(F.year("sale_day").alias("year"), F.month("sale_day").alias("month")).agg(
        total_amount(), F.count(F.lit(1)).alias("lines")
    )


def top_clients_2020(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten clients with the largest 2020 amounts, ties at the cut included."""
    lines = in_date_range(_purchases(spark, data_dir), *_year(2020))
    per_client = lines.groupBy("client_id").agg(total_amount())
    return top_with_ties(per_client, "ventes", 10).select("client_id", "ventes", "rank")


def orphan_purchase_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold products missing from the nomenclature, with their lines and amounts."""
    listed = _products(spark, data_dir).select(F.col("product_id").alias("prod_id"))
    orphans = _purchases(spark, data_dir).join(listed, "prod_id", "left_anti")
    return orphans.groupBy("prod_id").agg(F.count(F.lit(1)).alias("lines"), total_amount())


def product_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products the nomenclature classifies in more than one way."""
    per_product = _products(spark, data_dir).groupBy("product_id").agg(
        F.array_sort(F.collect_set("product_type")).alias("types"),
        F.max(F.col("product_type").isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("listings"),
    )
    distinct_values = F.size("types") + F.col("has_null").cast("int")
    return per_product.where(distinct_values >= 2).select("product_id", "types", "has_null", "listings")


def repeated_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines recorded more than once, identical in every column."""
    return (
        _purchases(spark, data_dir)
        .groupBy(*PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def approx_daily_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying clients per sale day, estimated with a HyperLogLog sketch."""
    lines = _purchases(spark, data_dir).withColumn("sale_day", sale_day(F.col("date"))).where(
        F.col("sale_day").isNotNull()
    )
    return lines.groupBy(F.col("sale_day").alias("date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", 14)).cast("double").alias("clients_estimate")
    )


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clients of each first-purchase month buy again in each later month."""
    return retention(_purchases(spark, data_dir))


def frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that clients often buy on the same day, and how much more often than by chance."""
    return product_pairs(_purchases(spark, data_dir))
