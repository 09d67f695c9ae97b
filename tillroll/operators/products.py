"""One name for each product, and what changes its revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.stats import MONEY_SUM_TYPE
from tillroll.functions.text import normalize_identifier, strip_spaces
from tillroll.operators.cleaning import valid_line
from tillroll.session import cut_lineage


def code_spellings(lines: DataFrame) -> DataFrame:
    """Every spelling of a stock code with its product: codes that differ only in letter case are one."""
    code = normalize_identifier(F.col("stock_code")).alias("stock_code")
    return lines.select(code).where("stock_code is not null").distinct().withColumn("product_code", F.upper("stock_code"))


def product_master(lines: DataFrame) -> DataFrame:
    """One row per product with the name that most of its sale lines bear.

    lines: raw lines without repeats. Ties between names go to the one sold last, then to
    the first in code-point order. ``same_name`` counts other products of that name.
    """
    name = F.regexp_replace(strip_spaces(F.col("description")), r"(?U)[\s\x{1c}-\x{1f}]+", " ")
    sold = F.when(valid_line(), F.col("invoice_ts"))
    lines = lines.select(normalize_identifier(F.col("stock_code")).alias("code"), F.nullif(name, F.lit("")).alias("name"), sold.alias("sold"))
    # Counted before the shuffle; what is left has a row for each spelling and name.
    names = lines.where("code is not null").groupBy(F.upper("code").alias("product_code"), "code", "name").agg(F.count("sold").alias("sales"), F.min("sold").alias("first"), F.max("sold").alias("last"))
    names = cut_lineage(names, "names")
    products = names.groupBy("product_code").agg(F.count_distinct("code").alias("spellings"), F.to_date(F.min("first")).alias("first_sold"), F.to_date(F.max("last")).alias("last_sold"))
    named = names.where("name is not null and sales > 0").groupBy("product_code", "name").agg(F.sum("sales").alias("sales"), F.max("last").alias("last"))
    product = Window.partitionBy("product_code")
    place = F.row_number().over(product.orderBy(F.desc("sales"), F.desc("last"), "name"))
    best = named.select("product_code", "name", place.alias("place"), F.count("*").over(product).alias("names")).where("place = 1")
    best = best.withColumn("same_name", F.count("*").over(Window.partitionBy("name")) - 1)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("names", "same_name")]
    return products.join(best, "product_code", "left").select("product_code", "name", "spellings", *counts, "first_sold", "last_sold")


def revenue_bridge(clean: DataFrame) -> DataFrame:
    """Each month's change in revenue against the month before, by product and cause.

    For products sold in both months the change is split into units sold, at the earlier
    mean price, and prices, at the later units. For others all of it comes from the range.
    """
    month = F.to_date(F.trunc(F.to_date("invoice_ts"), "month")).alias("month")
    sums = [F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).cast("double").alias("revenue"), F.sum("quantity").alias("units")]
    months = cut_lineage(clean.groupBy(month, normalize_identifier(F.col("stock_code")).alias("stock_code")).agg(*sums), "months")
    first, last = months.agg(F.min("month"), F.max("month")).first()
    before = months.select(F.add_months("month", 1).alias("month"), "stock_code", F.col("revenue").alias("r0"), F.col("units").alias("u0"))
    both = months.toDF("month", "stock_code", "r1", "u1").unionByName(before, allowMissingColumns=True)
    both = both.where((F.col("month") > F.lit(first)) & (F.col("month") <= F.lit(last)))
    both = both.groupBy("month", "stock_code").agg(*[F.max(c).alias(c) for c in ("r0", "u0", "r1", "u1")])
    r0, r1 = F.coalesce("r0", F.lit(0.0)), F.coalesce("r1", F.lit(0.0))
    stayed = F.col("u0").isNotNull() & F.col("u1").isNotNull()
    expected = F.col("r0") / F.col("u0") * F.col("u1")

    def effect(kept, other):
        return F.round(F.when(stayed, kept).otherwise(other), 6)

    return both.select(
        "month",
        "stock_code",
        r0.alias("previous_revenue"),
        r1.alias("revenue"),
        effect(expected - F.col("r0"), F.lit(0.0)).alias("volume_effect"),
        effect(F.col("r1") - expected, F.lit(0.0)).alias("price_effect"),
        effect(F.lit(0.0), r1 - r0).alias("range_effect"),
    )
