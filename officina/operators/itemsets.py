"""Items that often occur together, and rules between them."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def combination_rules(baskets: DataFrame, items: str, least_baskets: int, least_share: float) -> DataFrame:
    """One row per frequent set of two or more items and item in it, the
    ``consequent``; the others form the ``antecedent`` (an ordered array).

    A set is frequent if at least ``least_baskets`` baskets and ``least_share``
    of all contain it: ``baskets`` counts them and ``support`` is their share.
    ``confidence`` is the share of the antecedent's baskets that hold the
    consequent, ``lift`` that share over the consequent's among all baskets.
    ``items`` holds the distinct items of each basket, at least one."""
    total = baskets.count()
    least = max(least_baskets, -int(-least_share * total // 1))
    # Half a basket less, so that no rounding of the share moves the limit.
    model = FPGrowth(itemsCol=items, minSupport=min(1.0, (least - 0.5) / max(total, 1)))
    sets = model.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")).checkpoint()

    def share(of: Column) -> Column:
        return of / F.lit(float(max(total, 1)))

    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("_with"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("_alone"))
    confidence = F.col("baskets") / F.col("_with")
    return rules.join(antecedents, "antecedent").join(singles, "consequent").select(
        "antecedent", "consequent", "baskets", share(F.col("baskets")).alias("support"), confidence.alias("confidence"),
        (confidence / share(F.col("_alone"))).alias("lift"))
