"""Where two exports of the same days disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema as S
from tillroll.functions.stats import money_sum


def shared_days(legacy: DataFrame, current: DataFrame) -> DataFrame:
    """The raw lines of both extracts from the current one's first day to the legacy one's last."""
    day = F.to_date("invoice_ts")
    first, last = current.agg(F.min(day)).first()[0], legacy.agg(F.max(day)).first()[0]
    return legacy.unionByName(current).where(day.between(F.lit(first), F.lit(last)))


def compare_extracts(lines: DataFrame) -> DataFrame:
    """Every distinct line of which the extracts hold different numbers of copies.

    lines: what shared_days gives. Where just one line of each extract is left for an
    invoice and a product, both rows name the columns in which they differ.
    """
    copies = [F.count_if(F.col("source") == table).alias(name) for table, name in ((S.LEGACY_TABLE, "legacy_copies"), (S.CURRENT_TABLE, "current_copies"))]
    unequal = lines.groupBy(*S.LINE_COLUMNS).agg(*copies).where("legacy_copies != current_copies")
    pair = Window.partitionBy("invoice", "stock_code")
    side = F.signum(F.col("legacy_copies") - F.col("current_copies"))
    line = F.struct(*S.LINE_COLUMNS)
    both = unequal.withColumns({"_matched": (F.count("*").over(pair) == 2) & (F.sum(side).over(pair) == 0), "_a": F.min(line).over(pair), "_b": F.max(line).over(pair)})
    differing = F.concat_ws(",", *[F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in S.LINE_COLUMNS])
    return both.select(*S.LINE_COLUMNS, "legacy_copies", "current_copies", F.when(F.col("_matched"), differing).alias("differs_in"))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue of each day in each extract."""
    return lines.groupBy(F.to_date("invoice_ts").alias("day"), "source").agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), money_sum(F.col("quantity") * F.col("price")).alias("revenue"))
