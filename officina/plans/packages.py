"""Reports and predictions about the packages of the current catalogue that
join it with holders, classes, packaging and substances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from officina.functions.ids import digits_fitting
from officina.operators import profiling
from officina.operators import rdf as rdf_ops
from officina.operators.itemsets import combination_rules
from officina.operators.relational import filter_equals
from officina.operators.similarity import similar_texts
from officina.plans import catalogue, pricelist, rdf, spec, training
from officina.sources.files import table
from officina.workspace import materialize


def active_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue's active, marketed packages, one row per cip13."""
    current = catalogue.current_catalogue(catalogue.clean_with_release(pricelist.price_lines(spark, data_dir)))
    return filter_equals(current, spec.ACTIVE_STATUS)


def class_mix(packages: DataFrame, holders: DataFrame, classes: DataFrame) -> DataFrame:
    """Packages per holder and class, and their share of the holder's
    packages that have a class. A package with several classes counts in each;
    for the holder's total it counts at its smallest class only."""
    smallest = F.min("idclass").over(Window.partitionBy("cip7"))  # the distinct classes of one package
    pairs = classes.select("cip7", "idclass").distinct().withColumn("_first", F.col("idclass") == smallest)
    counted = packages.select("cip13", F.col("cip7").cast("long").alias("cip7")).join(pairs, "cip7") \
        .join(holders.select("cip13", "labo").distinct(), "cip13") \
        .groupBy("labo", "idclass").agg(F.count(F.lit(1)).alias("packages"), F.count_if("_first").alias("_firsts"))
    total = F.sum("_firsts").over(Window.partitionBy("labo"))  # one row per class of the holder
    return counted.select("labo", "idclass", "packages", (F.col("packages") / total).alias("share"))


def holder_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The therapeutic classes of each holder's active packages."""
    holders = rdf_ops.select_predicate(rdf.statements(spark, data_dir), spec.PRED_HOLDER, "labo")
    return class_mix(active_packages(spark, data_dir), holders, training.complete_classes(training.class_rows(spark, data_dir)))


def composition_keys(compositions: DataFrame) -> DataFrame:
    """(cis, composition): equal for products with the same set of active
    substances, doses and forms. Products with an unknown dose or form are
    left out. The set is reduced to its size and a 128-bit digest that doesn't
    depend on order, so it combines map-side and is never gathered."""
    parts = compositions.where(F.col("nature") == spec.ACTIVE_SUBSTANCE).select(
        "cis", "codeSub", *[F.lower(F.trim(c)).alias(c) for c in ("dosage", "forme")]).distinct()
    part = ["codeSub", "dosage", "forme"]
    known = F.col("dosage").isNotNull() & F.col("forme").isNotNull()
    sets = parts.groupBy("cis").agg(
        F.bool_and(known).alias("_known"),
        F.struct(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64(*part)).alias("a"),
                 F.bit_xor(F.xxhash64(F.lit("second"), *part)).alias("b")).alias("composition"))
    return sets.where("_known").select("cis", "composition")


def cheapest_alternatives(packages: DataFrame, units: DataFrame, compositions: DataFrame) -> DataFrame:
    """Per package, how many packages have the same composition, the cheapest
    of them per unit and what it saves. Prices per unit are rounded half-up to
    four decimals; ties go to the smallest cip13."""
    price = F.round(F.col("prix_final") / F.col("units"), 4)
    priced = materialize(
        packages.where(F.col("prix_final").isNotNull()).select("cip13", F.col("cis").cast("long").alias("cis"), "prix_final")
        .join(units, "cip13").join(composition_keys(compositions), "cis")
        .select("cip13", "units", price.alias("unit_price"), "composition"))
    groups = priced.groupBy("composition").agg(F.count(F.lit(1)).alias("equivalents"),
                                               F.min(F.struct("unit_price", "cip13")).alias("best"))
    return priced.join(groups, "composition").select(
        "cip13", "units", "unit_price", "equivalents", F.col("best.cip13").alias("cheapest_cip13"),
        F.round(F.col("unit_price") - F.col("best.unit_price"), 4).alias("saving"))


def package_units(statements: DataFrame) -> DataFrame:
    """(cip13, units): the smallest positive quantity of a package's packaging."""
    quantities = rdf_ops.two_hop(statements, spec.PRED_PACKAGING, spec.PRED_QUANTITY)
    units = quantities.select("cip13", digits_fitting("target", LongType()).alias("units"))
    return units.groupBy("cip13").agg(F.min(F.when(F.col("units") > 0, F.col("units"))).alias("units")) \
        .where(F.col("units").isNotNull())


def generic_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest equivalent of each active package."""
    return cheapest_alternatives(active_packages(spark, data_dir), package_units(rdf.statements(spark, data_dir)),
                                 training.compositions(spark, data_dir))


def predict_missing_classes(packages: DataFrame, compositions: DataFrame, products: DataFrame,
                            classes: DataFrame) -> DataFrame:
    """Predicts a class for each active package (cip7) without one, from the
    packages that have one. Of its substances, the one most often tied to a
    single class decides; a package with unknown substances only gets the
    commonest class. Without any classed package there is nothing to predict
    from, and no row comes back."""
    rows = training.join_training(compositions, products, packages, training.complete_classes(classes))
    counts = materialize(profiling.pair_counts(rows, "codeSub", "idclass"))
    commonest = counts.groupBy("idclass").agg(F.sum("rows").alias("n")) \
        .agg(F.max_by("idclass", F.struct("n", -F.col("idclass")))).scalar()
    decided = counts.groupBy("codeSub").agg(F.sum("rows").alias("rows"), F.max(F.struct("rows", (-F.col("idclass")).alias("neg"))).alias("top"))
    votes = decided.select("codeSub", F.struct((F.col("top.rows") / F.col("rows")).alias("share"), "rows", (-F.col("top.neg")).alias("idclass")).alias("vote"))
    classed = classes.where(F.col("idclass").isNotNull()).select("cip7").distinct()
    missing = packages.select(F.col("cip7").cast("long").alias("cip7"), F.col("cis").cast("long").alias("cis")).distinct() \
        .join(classed, "cip7", "left_anti")
    best = missing.join(compositions.select("cis", "codeSub").distinct(), "cis").join(votes, "codeSub", "left") \
        .groupBy("cip7").agg(F.max("vote").alias("vote"))
    return best.select("cip7", F.coalesce(F.col("vote.idclass"), commonest).alias("predicted_class")) \
        .where(F.col("predicted_class").isNotNull())


def missing_class_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted class for every active package that the class file leaves out."""
    packages = materialize(training.active_current(active_packages(spark, data_dir)))
    return predict_missing_classes(packages, training.route_filtered(training.compositions(spark, data_dir)),
                                   table(spark, data_dir, "products"), training.class_rows(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with different ids but nearly the same name."""
    return similar_texts(table(spark, data_dir, "products"), "cis", "product", 0.8)


def substance_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active substances that products often combine, with their rules."""
    active = training.compositions(spark, data_dir).where(F.col("nature") == spec.ACTIVE_SUBSTANCE)
    baskets = active.groupBy("cis").agg(F.collect_set("codeSub").alias("codes"))
    return combination_rules(materialize(baskets), "codes", 2, 0.001).select(
        F.array_join("antecedent", ",").alias("antecedent"), "consequent", F.col("baskets").alias("products"), "support", "confidence", "lift")
