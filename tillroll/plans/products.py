"""Product jobs: one name for each product, and what changes its revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, products
from tillroll.plans.inputs import clean_lines, raw_lines
from tillroll.session import write_tables


def product_master_job(spark: SparkSession, root: str) -> DataFrame:
    """Products with their names; the table that maps every spelling of a code is written beside them."""
    lines = cleaning.drop_exact_duplicates(raw_lines(spark, root))
    write_tables({"spellings": products.code_spellings(lines)}, "products")
    return products.product_master(lines)


def revenue_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return products.revenue_bridge(clean_lines(spark, root))
