"""How likely each customer is to buy again soon."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.stats import MONEY_SUM_TYPE
from tillroll.session import cut_lineage

#: Earlier dates that a model learns from, each one horizon before the next.
LEARNT_DATES = 3
_YEAR = 12  # horizons of 30 days
_INPUTS = {
    "log_recency": "log1p(recency)",
    "log_frequency": "log1p(frequency)",
    "log_monetary": "log1p(monetary)",
    "log_age": "log1p(age)",
    "pace": "log1p(frequency * 30 / (age + 30))",
    "log_latest": "log1p(latest)",
    "log_quarter": "log1p(quarter)",
    "log_year_ago": "log1p(year_ago)",
}


@dataclass
class RepurchaseForecast:
    """table: a row for each customer and date; log_loss: how well the known outcomes were foretold."""

    table: DataFrame
    log_loss: DataFrame


def purchase_history(clean: DataFrame, dates: int, horizon: int = 30) -> DataFrame:
    """What was known of each customer at the latest date of all lines, and at ``dates`` earlier ones.

    The dates lie ``horizon`` days apart; ``back`` numbers them from the latest, 0.
    ``bought`` tells if the customer bought in the ``horizon`` days after the date; it is
    null for the latest. Lines are first summed up for each customer and horizon.
    """
    last = clean.agg(F.max(F.to_date("invoice_ts"))).first()[0]
    if last is None:
        last = F.lit(None).cast("date")
    day = F.to_date("invoice_ts").alias("day")
    # An invoice counts from its first day on.
    invoices = clean.groupBy("customer_id", "invoice").agg(F.min(day).alias("day"), F.lit(None).cast(MONEY_SUM_TYPE).alias("spent"), F.count("invoice").cast("boolean").cast("int").alias("orders"))
    sales = clean.groupBy("customer_id", day).agg(F.sum(F.col("revenue").cast(MONEY_SUM_TYPE)).alias("spent"))
    events = invoices.select("customer_id", "day", "spent", "orders").unionByName(sales.withColumn("orders", F.lit(0)))
    period = F.floor(F.datediff(F.lit(last), "day") / horizon).cast("int").alias("period")
    periods = events.groupBy("customer_id", period).agg(F.min("day").alias("first"), F.max("day").alias("last"), F.sum("orders").alias("orders"), F.sum("spent").alias("spent"))
    # A period is history for its own and later dates, and the outcome of the date before it.
    seen = periods.withColumn("back", F.explode(F.sequence(F.lit(0), F.least(F.col("period") + 1, F.lit(dates)))))
    ago = F.col("period") - F.col("back")

    def orders(when: Column) -> Column:
        return F.sum(F.when(when, F.col("orders")).otherwise(0))

    table = seen.groupBy("customer_id", "back").agg(
        F.max(F.when(ago >= 0, F.col("last"))).alias("last"),
        F.min(F.when(ago >= 0, F.col("first"))).alias("first"),
        orders(ago >= 0).alias("frequency"),
        F.sum(F.when(ago >= 0, F.col("spent"))).cast("double").alias("monetary"),
        orders(ago == 0).alias("latest"),
        orders(ago.between(0, 2)).alias("quarter"),
        orders(ago == _YEAR - 1).alias("year_ago"),
        F.max(ago == -1).alias("bought"),
    )
    as_of = F.date_sub(F.lit(last), F.col("back") * horizon)
    return table.where("last is not null").select(
        "customer_id",
        "back",
        as_of.alias("as_of"),
        F.datediff(as_of, "last").cast("bigint").alias("recency"),
        F.datediff(as_of, "first").alias("age"),
        "frequency",
        "monetary",
        "latest",
        "quarter",
        "year_ago",
        F.when(F.col("back") > 0, F.col("bought")).alias("bought"),
    )


def _with_probability(history: DataFrame, back: int) -> DataFrame:
    """Adds the probability for one date, learnt from outcomes known by then, and the share of buyers last seen."""
    known = history.where(F.col("back").between(back + 1, back + LEARNT_DATES))
    bought = F.col("bought").cast("double")
    latest = F.col("back") == back + 1
    rows, buyers, seen, returned = known.agg(F.count("*"), F.sum(bought), F.count_if(latest), F.sum(F.when(latest, bought))).first()
    at_date = history.where(F.col("back") == back)
    share = F.lit((returned or 0) / seen if seen else 0.5)
    if not rows or buyers in (0, rows):
        # Without both outcomes there is nothing to tell customers apart by.
        return at_date.withColumns({"probability": F.lit(((buyers or 0) + 0.5) / (rows + 1)), "share": share})
    inputs = {name: F.expr(formula) for name, formula in _INPUTS.items()}
    vectors = VectorAssembler(inputCols=list(inputs), outputCol="inputs")
    model = LogisticRegression(featuresCol="inputs", labelCol="label", probabilityCol="chances", regParam=0.01)
    fitted = model.fit(vectors.transform(known.withColumns(inputs | {"label": bought})))
    scored = fitted.transform(vectors.transform(at_date.withColumns(inputs)))
    return scored.select(*history.columns, vector_to_array("chances")[1].alias("probability"), share.alias("share"))


def repurchase_forecast(clean: DataFrame, horizon: int = 30) -> RepurchaseForecast:
    """For each customer, the probability of a purchase within ``horizon`` days of the latest date, and of one horizon earlier.

    The earlier date's outcomes are known and serve as a test: its model learns only from
    what was known on that date. The log loss is given for the model and for the share of
    customers who bought in the horizon before.
    """
    history = cut_lineage(purchase_history(clean, 1 + LEARNT_DATES, horizon), "history")
    scored = cut_lineage(_with_probability(history, 0).unionByName(_with_probability(history, 1)), "repurchase")

    def loss(chance: str) -> Column:
        p = F.least(F.greatest(F.col(chance), F.lit(1e-15)), F.lit(1 - 1e-15))
        return F.avg(-F.log(F.when(F.col("bought"), p).otherwise(1 - p)))

    losses = scored.where("bought is not null").groupBy("as_of").agg(F.count("*").alias("customers"), loss("probability").alias("model"), loss("share").alias("constant_share"))
    return RepurchaseForecast(scored.select("customer_id", "as_of", "recency", "frequency", "monetary", "bought", "probability"), losses)
