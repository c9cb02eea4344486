"""What each customer will spend in a coming period, learned from past ones.

For a day in the past, what customers had spent in the year before it and what
they spent in the period after it are both known. Customers are grouped by how
often they had bought. In each group, the median ratio of later to earlier
spending is learned, as the median gives the smallest mean absolute error. A
customer's forecast is their last year's spending times the ratio of their
group.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import day_prefix, is_calendar_date
from ledgerline.plans.pairs import order_amounts

CUTOFF = "2023-07-01"
END = "2024-01-01"
YEAR = datetime.timedelta(days=365)


def customer_spending(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and revenue of each known customer per valid order day."""
    rows = orders.filter(F.col("order_customer_id").isNotNull() & is_calendar_date(day_prefix("order_date"))).select(
        "order_id", F.col("order_customer_id").alias("customer_id"), F.to_date(day_prefix("order_date")).alias("day")
    )
    spent = rows.join(order_amounts(items).select("order_id", "amount"), "order_id", "left")
    return spent.groupBy("customer_id", "day").agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))


def _within(start: datetime.date, end: datetime.date) -> Column:
    return (F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))


def spending_around(spending: DataFrame, cutoff: datetime.date, end: datetime.date) -> DataFrame:
    """Each customer seen before ``cutoff``: a measure of how often they bought
    in the year before it (``often``), what they spent then (``before``), and
    what they spent from ``cutoff`` to ``end`` (``after``)."""
    last_year = _within(cutoff - YEAR, cutoff)
    per_customer = spending.filter(F.col("day") < F.lit(end)).groupBy("customer_id").agg(
        F.min("day").alias("first"),
        F.sum(F.when(last_year, F.col("orders")).otherwise(0)).alias("orders"),
        F.sum(F.when(last_year, F.col("revenue")).otherwise(0.0)).alias("before"),
        F.sum(F.when(_within(cutoff, end), F.col("revenue")).otherwise(0.0)).alias("after"),
    )
    often = F.round(2 * F.log2(F.col("orders") + 1)).cast("int")
    return per_customer.filter(F.col("first") < F.lit(cutoff)).select("customer_id", often.alias("often"), "before", "after")


def customer_value_forecast(orders: DataFrame, items: DataFrame, cutoff: str = CUTOFF, end: str = END) -> DataFrame:
    """Expected revenue from ``cutoff`` to ``end`` of every customer with an
    order before it. Orders from ``cutoff`` on have no influence.

    Ratios are learned from the period just before ``cutoff`` and from the one
    a year earlier, which covers the same season. A group seen in neither is
    forecast to spend nothing."""
    start, stop = datetime.date.fromisoformat(cutoff), datetime.date.fromisoformat(end)
    length = stop - start
    spending = customer_spending(orders, items).filter(F.col("day") < F.lit(start))
    seen = [spending_around(spending, day, day + length) for day in (start - length, start - max(YEAR, length))]
    known = seen[0].unionByName(seen[1]).filter("before > 0")
    ratios = known.groupBy("often").agg(F.percentile_approx(F.col("after") / F.col("before"), 0.5).alias("ratio"))
    now = spending_around(spending, start, stop)
    # a group is a rounded logarithm of a count, so there are few of them
    expected = F.coalesce(F.col("before") * F.greatest("ratio", F.lit(0.0)), F.lit(0.0))
    return now.join(F.broadcast(ratios), "often", "left").select("customer_id", F.greatest(expected, F.lit(0.0)).alias("predicted_revenue"))


def forecast_error(forecast: DataFrame, orders: DataFrame, items: DataFrame, cutoff: str = CUTOFF, end: str = END) -> DataFrame:
    """One row: the forecast's mean absolute error on what was spent from
    ``cutoff`` to ``end``, and that of the best single amount for all."""
    spent = customer_spending(orders, items).filter(_within(datetime.date.fromisoformat(cutoff), datetime.date.fromisoformat(end)))
    true = spent.groupBy("customer_id").agg(F.sum("revenue").alias("spent"))
    both = forecast.join(true, "customer_id", "left").na.fill(0.0, ["spent"])
    middle = both.agg(F.percentile_approx("spent", 0.5, 1_000_000)).first()[0]
    return both.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.abs(F.col("predicted_revenue") - F.col("spent"))).alias("mean_absolute_error"),
        F.avg(F.abs(F.lit(middle) - F.col("spent"))).alias("single_amount_error"),
    )
