"""Joining the RDF package attributes with the price list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.functions.amounts import AMOUNT_TYPE, parse_plain_decimal
from officina.operators import rdf as rdf_ops
from officina.plans import catalogue, pricelist, rdf, spec


def package_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active catalogue rows with the RDF label, holder, ephMRA class and unit
    id; a row without RDF attributes is kept once with NULLs."""
    active = pricelist.active(spark, data_dir)
    ents = rdf.entities(rdf.statements(spark, data_dir))
    joined = active.join(ents, "cip13", "left")
    return joined.select("file", "line_no", "cip13", "cip7", "libelle", "prix_final", "nom", "labo", "ephMRA",
                         "ucd13")


def holder_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder: active packages, how many carry a price, and their mean
    price (each package priced by its largest final price)."""
    holders = rdf_ops.select_predicate(rdf.statements(spark, data_dir), spec.PRED_HOLDER, "labo").distinct()
    prices = pricelist.active(spark, data_dir).groupBy("cip13").agg(F.max("prix_final").alias("price"))
    per = holders.join(prices, "cip13")
    return per.groupBy("labo").agg(F.count(F.lit(1)).alias("packages"), F.count("price").alias("priced"),
                                   F.avg("price").alias("avg_price"))


def price_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each package's smallest RDF base price against the current price-list
    base price; 'equal' when they agree to the cent."""
    value = parse_plain_decimal("object", AMOUNT_TYPE)
    rdf_prices = rdf_ops.with_key(rdf.statements(spark, data_dir).where(F.col("predicate") == spec.PRED_PRICE)) \
        .groupBy("cip13").agg(F.min(value).alias("rdf_dec"))
    current = catalogue.current_catalogue(catalogue.clean_with_release(pricelist.price_lines(spark, data_dir)))
    listed = current.select("cip13", F.col("prix_de_base").alias("list_price"))
    both = rdf_prices.join(listed, "cip13").where(F.col("rdf_dec").isNotNull() & F.col("list_price").isNotNull())
    list_dec = F.col("list_price").try_cast(AMOUNT_TYPE)
    same = F.round(list_dec, 2) == F.round(F.col("rdf_dec"), 2)
    return both.select("cip13", F.col("rdf_dec").cast("double").alias("rdf_price"), "list_price",
                       (F.col("list_price") - F.col("rdf_dec").cast("double")).alias("difference"),
                       F.when(same, "equal").otherwise("different").alias("status"))


def substance_price_summary(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per active substance: the active packages whose product contains it,
    how many carry a price, and the smallest, approximate median and largest
    price (a package priced by its largest final price). Both aggregation
    levels combine map-side; substances shared by many products are spread
    over the (substance, package) grouping first."""
    from officina.plans import training

    active = pricelist.active(spark, data_dir).select(F.col("cis").cast("long").alias("cis"), "cip13", "prix_final")
    subs = training.compositions(spark, data_dir).where(F.col("nature") == spec.ACTIVE_SUBSTANCE) \
        .select("cis", "codeSub").distinct()
    per_pkg = subs.join(active, "cis").groupBy("codeSub", "cip13").agg(F.max("prix_final").alias("price"))
    return per_pkg.groupBy("codeSub").agg(
        F.count(F.lit(1)).alias("packages"), F.count("price").alias("priced"), F.min("price").alias("min_price"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"), F.max("price").alias("max_price"))
