"""Price periods in an RDF dump of price histories: checks, the price in force
in each release month, and lasting price levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType
from pyspark.sql.window import Window

from officina.functions.amounts import parse_plain_decimal
from officina.functions.dates import parse_date
from officina.operators import rdf as rdf_ops
from officina.operators.relational import where_computed
from officina.operators.segments import lasting_levels
from officina.plans import fulllists, spec
from officina.sources.files import table
from officina.sources.ntriples import parse_ntriples
from officina.workspace import materialize


def price_periods(statements: DataFrame) -> DataFrame:
    """(cip13, entry, effective_date, end, rank, amount) of the entries with a
    first day."""
    value = F.col("object")
    rank = F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast(LongType()))
    periods = rdf_ops.linked_properties(statements, spec.PRED_PRICE_HISTORY, {
        "effective_date": (spec.PRED_EFFECTIVE_DATE, parse_date(value, "yyyy-MM-dd")),
        "end": (spec.PRED_END_DATE, parse_date(value, "yyyy-MM-dd")),
        "rank": (spec.PRED_RANK, rank),
        "amount": (spec.PRED_AMOUNT, parse_plain_decimal(value, DecimalType(18, 2)))})
    return periods.where(F.col("effective_date").isNotNull())


def inconsistent_histories(periods: DataFrame) -> DataFrame:
    """Packages with entries that share a day with another one (``overlaps``)
    or take effect before an entry of smaller rank (``out_of_order``). An entry
    without an end never ends; one that ends before it starts covers no day.

    Entries are first reduced to one row per package and first day, so the
    windows hold days, not entries, however many a package has."""
    periods = materialize(periods)
    start, end = F.col("effective_date"), F.coalesce("end", F.lit("9999-12-31").cast("date"))
    covers = end >= start
    days = periods.groupBy("cip13", "effective_date").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(covers).alias("covering"),
        F.max(F.when(covers, end)).alias("last"), F.min("rank").alias("rank"))
    by_day = Window.partitionBy("cip13").orderBy("effective_date")
    earlier, later = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    next_start = F.min(F.when(F.col("covering") > 0, start)).over(later)
    meets = (F.col("covering") > 1) | (F.max("last").over(earlier) >= start) | (next_start <= F.col("last"))
    days = days.select("cip13", "effective_date", "entries", F.when(meets, F.col("covering")).otherwise(0).alias("overlaps"),
                       F.min("rank").over(later).alias("_rank_later"))
    late = periods.where(F.col("rank").isNotNull()).join(days.where(F.col("_rank_later").isNotNull()), ["cip13", "effective_date"]) \
        .where(F.col("rank") > F.col("_rank_later")).groupBy("cip13").agg(F.count(F.lit(1)).alias("out_of_order"))
    totals = days.groupBy("cip13").agg(F.sum("entries").alias("entries"), F.sum("overlaps").alias("overlaps"))
    out_of_order = F.coalesce("out_of_order", F.lit(0))
    return totals.join(late, "cip13", "left").where((F.col("overlaps") > 0) | (out_of_order > 0)).select(
        "cip13", "entries", F.col("overlaps").cast("long"), out_of_order.cast("long").alias("out_of_order"))


def price_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages whose price periods overlap or are out of order."""
    return inconsistent_histories(price_periods(parse_ntriples(table(spark, data_dir, "price_period_lines"))))


def in_force(periods: DataFrame, listed: DataFrame) -> DataFrame:
    """For each ``listed`` (release, cip13) with a price in force on the first
    day of the release's month, that price and how many entries were in force.
    The newest entry counts, then the one decided last, then the cheapest.

    Each period is dealt to the months whose first day it covers, within the
    span of the releases, so the join is one on equal months and packages."""
    listed = listed.distinct().withColumn("month", parse_date(F.concat("release", F.lit("-01")), "yyyy-MM-dd"))
    span = listed.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    start = F.greatest("effective_date", F.lit(span["first"]))
    first = F.when(F.dayofmonth(start) == 1, start).otherwise(F.add_months(F.trunc(start, "month"), 1))
    last = F.least("end", F.lit(span["last"]))
    months = periods.where(first <= last).withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    entry = F.struct("effective_date", "rank", (-F.col("amount")).alias("less"))  # NULL is the smallest
    best = months.groupBy("cip13", "month").agg(F.count(F.lit(1)).alias("in_force"), F.max(entry).alias("best"))
    return listed.join(best, ["cip13", "month"]).select(
        "release", "cip13", (-F.col("best.less")).cast(DecimalType(18, 2)).alias("amount"), F.col("best.effective_date").alias("effective_date"), "in_force")


def price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decided price in force for each listed package in each release."""
    rows = fulllists.typed_scan(spark, data_dir).select("release", "cip13")
    periods = price_periods(parse_ntriples(table(spark, data_dir, "price_period_lines")))
    return in_force(periods, where_computed(rows, F.col("cip13").isNotNull()))


def lasting_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's price history cut into lasting levels. A new level costs
    5 % of the package's median price, so brief or slight changes start none."""
    periods = price_periods(parse_ntriples(table(spark, data_dir, "price_period_lines"))).where("amount is not null")
    cents = periods.select("cip13", "effective_date", "rank", (F.col("amount") * 100).cast("long").alias("cents"))
    levels = lasting_levels(cents, "cip13", ["effective_date", "rank", "cents"], "cents", 5)
    return levels.select("cip13", "level_no", F.col("effective_date").alias("from_date"),
                         (F.col("level").cast("decimal(18,0)") / 100).cast(DecimalType(18, 2)).alias("level"), "entries")
