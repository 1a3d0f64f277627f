"""What holding metal would have meant: falls from a record price, and returns of monthly savings.

Both work on segments, the quoted days with the days that carry their price, so no row per calendar day
is made. Their windows run over one symbol's quoted days, which the calendar bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.operators.calendar import by_symbol

MONTHLY_SAR = 100.0
# Newton steps for the yearly factor; from the fourth on they change nothing for usual prices.
_STEPS = 16


def drawdown_episodes(segments: DataFrame, as_of: dt.date, price: str = "sar_24k") -> DataFrame:
    """Every fall below a symbol's highest price so far, until the price was reached again.

    ``segments`` has ``symbol, date, until`` and ``price``, without holes.
    A day with the highest price so far is a record, also when it only equals
    it; the days between two records are one fall. ``recovery_date`` is
    NULL when the fall lasts through ``as_of``.
    """
    highest = F.max(price).over(by_symbol())
    marked = segments.select("symbol", "date", "until", F.col(price).alias("price"), highest.alias("peak"))
    is_record = F.col("price") == F.col("peak")
    falls = marked.withColumn("fall", F.sum(is_record.cast("long")).over(by_symbol())).where(~is_record)
    trough = F.min(F.struct("price", "date"))
    found = falls.groupBy("symbol", "fall").agg(
        F.min("date").alias("first"), F.max("until").alias("last"), F.max("peak").alias("peak_price"), trough.alias("trough"))
    return found.select(
        "symbol", F.date_sub("first", 1).alias("peak_date"), "peak_price", F.col("trough.date").alias("trough_date"),
        F.col("trough.price").alias("trough_price"), F.when(F.col("last") < F.lit(as_of), F.date_add("last", 1)).alias("recovery_date"),
        (F.datediff("last", "first") + 1).cast("long").alias("n_days"),
        F.try_divide(F.col("trough.price") - F.col("peak_price"), F.col("peak_price")).alias("depth"))


def _yearly_factor(years: Column, growth: Column) -> Column:
    """The x for which the sum of ``x ** t`` over the array ``years`` equals ``growth``.

    Newton's method on the logarithm of the sum as a function of ln x: it
    rises and is convex, so the steps converge from anywhere.
    """
    def step(rate: Column, _: Column) -> Column:
        sums = F.aggregate(years, F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("slope")), lambda a, t: F.struct(
            (a["total"] + F.exp(rate * t)).alias("total"), (a["slope"] + t * F.exp(rate * t)).alias("slope")))
        return F.transform(F.array(sums), lambda s: rate - F.try_divide((F.log(s["total"]) - F.log(growth)) * s["total"], s["slope"]))[0]

    return F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), F.lit(0.0), step))


def savings_plan_returns(segments: DataFrame, as_of: dt.date, price: str = "sar_24k", payment: float = MONTHLY_SAR) -> DataFrame:
    """What buying metal for ``payment`` on the first day of every month has returned by ``as_of``.

    One row per symbol and year with a purchase, over all purchases from that
    year on. ``yearly_factor`` is the yearly growth at which the payments
    would have become ``value_sar``; NULL when that is zero, or when all
    payments were made on ``as_of`` itself. Months whose first day has no price
    above zero are skipped.
    """
    month = F.trunc("date", "month")
    first = F.when(F.col("date") == month, month).otherwise(F.add_months(month, 1))
    days = F.when(first <= F.col("until"), F.sequence(first, F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH")))
    bought = segments.where(F.col(price) > 0).select("symbol", F.explode(days).alias("day"), F.col(price).alias("price"))
    years = bought.groupBy("symbol", F.year("day").alias("start_year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.lit(payment) / F.col("price")).alias("grams"),
        F.collect_list(F.datediff(F.lit(as_of), "day") / F.lit(365.0)).alias("years"))
    onwards = Window.partitionBy("symbol").orderBy(F.desc("start_year"))
    last = segments.where(F.col("until") == F.lit(as_of)).select("symbol", F.col(price).alias("last_price"))
    plans = years.select("symbol", "start_year", F.sum("n").over(onwards).alias("n_payments"), F.sum("grams").over(onwards).alias("grams"),
                         F.flatten(F.collect_list("years").over(onwards)).alias("years")).join(last, "symbol")
    value = F.col("grams") * F.col("last_price")
    return plans.select(
        "symbol", "start_year", "n_payments", (F.col("n_payments") * F.lit(payment)).alias("paid_sar"), "grams", value.alias("value_sar"),
        F.when(value > 0, _yearly_factor(F.col("years"), value / F.lit(payment))).alias("yearly_factor"))
