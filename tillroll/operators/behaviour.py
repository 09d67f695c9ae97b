"""How customers behave: whether they come back, what they buy together, and
which purchases they reverse."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.stats import MONEY_SUM_TYPE, safe_ratio
from tillroll.functions.text import is_cancellation, normalize_identifier
from tillroll.operators import stats
from tillroll.operators.cleaning import normalize_identifiers
from tillroll.session import cut_lineage


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, with how many of them
    buy in each later month and what they spend.  Months without a purchase
    are included."""
    month = F.trunc(F.to_date("invoice_ts"), "month").alias("month")
    spent = clean.groupBy("customer_id", month).agg(F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("spent"))
    # A customer has at most one row per month here.
    spent = spent.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    seen = spent.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("spent").alias("revenue"))
    seen = cut_lineage(seen, "cohorts")
    sizes = seen.where("cohort = month").select("cohort", F.col("active").alias("customers"))
    months = F.explode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("month")
    grid = sizes.crossJoin(seen.agg(F.max("month").alias("last"))).select("cohort", months, "customers")
    active = F.coalesce("active", F.lit(0))
    return grid.join(seen, ["cohort", "month"], "left").select(
        "cohort",
        "month",
        "customers",
        active.alias("active"),
        (100.0 * active / F.col("customers")).alias("retention_pct"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with support, confidence
    in both directions and lift.  An order's codes, at most the catalogue,
    are one row, so pairs need no join and are counted before the shuffle."""
    lines = normalize_identifiers(clean).where("invoice is not null and stock_code is not null")
    baskets = lines.groupBy("invoice").agg(F.array_sort(F.collect_set("stock_code")).alias("codes"))
    baskets = cut_lineage(baskets.select("codes"), "baskets")
    buyers = baskets.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select("codes", F.posexplode("codes").alias("at", "code_a"))
        .select("code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    joined = (
        pairs.join(buyers.toDF("code_a", "n_a"), "code_a")
        .join(buyers.toDF("code_b", "n_b"), "code_b")
        .crossJoin(baskets.agg(F.count(F.lit(1)).alias("n")))
    )
    support = F.col("baskets") / F.col("n")
    return joined.select(
        "code_a",
        "code_b",
        "baskets",
        support.alias("support"),
        (F.col("baskets") / F.col("n_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("n_b")).alias("confidence_ba"),
        safe_ratio(support, (F.col("n_a") / F.col("n")) * (F.col("n_b") / F.col("n"))).alias("lift"),
    )


_MATCHED = pa.schema(
    [
        ("customer_id", pa.int64()),
        ("stock_code", pa.string()),
        ("price", pa.float64()),
        ("cancel_invoice", pa.string()),
        ("cancel_ts", pa.timestamp("us")),
        ("sale_invoice", pa.string()),
        ("sale_ts", pa.timestamp("us")),
        ("quantity", pa.int64()),
    ]
)


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Matches each cancelled unit to the latest-bought unit of the same
    customer, product and price that is not reversed yet.

    Units without a purchase keep null sale columns.  Lines without a
    customer or product code are left out; repeats have to be removed before.
    """
    key = ["customer_id", "stock_code", "price"]
    cancels = is_cancellation(F.col("invoice"))
    events = (
        lines.withColumns({"stock_code": normalize_identifier(F.col("stock_code")), "cancels": cancels})
        .where("customer_id is not null and stock_code is not null")
        .where("if(cancels, quantity < 0, quantity > 0 and price > 0)")
        .groupBy(*key, "invoice_ts", "cancels", "invoice")
        .agg(F.sum(F.abs("quantity")).alias("units"))
    )
    reversed_at_all = F.max("cancels").over(Window.partitionBy(*key))
    events = events.withColumn("reversed", reversed_at_all).where("reversed").drop("reversed")
    ordered = events.repartition(*key).sortWithinPartitions(*key, "invoice_ts", "cancels", "invoice")

    # Defined here, so that executors need PyArrow but not this package.
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sales go on a stack, and cancellations take units from its top.  Only
        the open sales of one customer, product and price are held."""
        key, open_sales = None, []
        for batch in batches:
            rows = []
            for *own, ts, cancels, invoice, units in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own != key:
                    key, open_sales = own, []
                if not cancels:
                    open_sales.append((invoice, ts, units))
                    continue
                while units and open_sales:
                    sale_invoice, sale_ts, bought = open_sales.pop()
                    taken = min(units, bought)
                    rows.append((*own, invoice, ts, sale_invoice, sale_ts, taken))
                    units -= taken
                    if bought > taken:
                        open_sales.append((sale_invoice, sale_ts, bought - taken))
                if units:
                    rows.append((*own, invoice, ts, None, None, units))
            columns = zip(*rows, strict=True) if rows else [[]] * len(_MATCHED)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MATCHED, strict=True)], schema=_MATCHED)

    schema = (
        "customer_id bigint, stock_code string, price double, cancel_invoice string, cancel_ts timestamp_ntz, "
        "sale_invoice string, sale_ts timestamp_ntz, quantity bigint"
    )
    return ordered.mapInArrow(match, schema).withColumn("amount", F.col("quantity") * F.col("price"))


def rfm_histograms(rfm: DataFrame, bins: int = 40) -> DataFrame:
    """Customers by recency, frequency and spend, in equal-width bins."""
    rfm = cut_lineage(rfm.select("recency", "frequency", "monetary"), "rfm")
    first, *others = [
        stats.histogram(rfm, measure, bins).select(F.lit(measure).alias("measure"), "bin", "lo", "hi", "count", "mean")
        for measure in rfm.columns
    ]
    for other in others:
        first = first.unionByName(other)
    return first
