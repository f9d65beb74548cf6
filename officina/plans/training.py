"""The join job: filtered compositions, products, the current active catalogue
and package classes joined into the class-prediction training table, with
its audits and profiles.

No side is forced into a broadcast. Adaptive execution converts a join to a
broadcast only when a side's measured size is under the broadcast threshold,
and splits skewed partitions otherwise (a few substances and products cover
large shares of the composition rows).
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from officina.functions.amounts import strip_percent
from officina.functions.hashing import split_bucket
from officina.operators import profiling
from officina.operators.relational import contains_any, exclude_keywords, filter_equals, filter_members, where_computed
from officina.plans import catalogue, pricelist, spec
from officina.workspace import run_dir
from officina.sources.files import table, write_json_lines, write_parquet
from officina.sources.jsonlines import parse_id_lines

# DuckDB statements of the composition queries, over views named after the
# tables; they state each result in plain SQL and serve as its test oracle.
_ROUTE_TESTS = " OR ".join(f"contains({c}, '{k}')" for c in ("ref", "forme")
                           for k in ("inject", "perf", "seringue", "stylo", "vaccin"))
ROUTE_FILTER_SQL = f"""
SELECT cis, forme, codeSub, substance, dosage, ref, nature, link_no
FROM compositions
WHERE NOT ({_ROUTE_TESTS}) AND nature = 'SA'
"""
DUPLICATE_ROWS_SQL = """
SELECT cis, forme, codeSub, substance, dosage, ref, nature, link_no, count(*) AS copies
FROM compositions
GROUP BY ALL
HAVING count(*) >= 2
"""
SUBSTANCE_TOP_SQL = """
WITH per AS (
  SELECT codeSub, count(DISTINCT cis) AS products, count(*) AS rows, min(substance) AS substance
  FROM compositions WHERE nature = 'SA' GROUP BY codeSub)
SELECT CAST(row_number() OVER (ORDER BY products DESC, rows DESC, codeSub) AS INTEGER) AS rank,
       codeSub, substance, products, rows
FROM per ORDER BY rank LIMIT 20
"""
HEAVY_SUBSTANCES_SQL = """
SELECT codeSub, count(*) AS approx_rows, (SELECT count(*) FROM compositions) AS total_rows
FROM compositions
GROUP BY codeSub
HAVING count(*) >= 0.01 * (SELECT count(*) FROM compositions)
"""
CLASS_LINES_SQL = """
WITH objects AS (
  SELECT line AS j FROM class_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT')
SELECT
  CASE WHEN json_type(j, '$.cip') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.cip') AS BIGINT)
       WHEN json_type(j, '$.cip') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cip'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.cip') AS BIGINT) END AS cip7,
  CASE WHEN json_type(j, '$.idclass') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.idclass') AS BIGINT)
       WHEN json_type(j, '$.idclass') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.idclass'), '[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.idclass') AS BIGINT) END AS idclass
FROM objects
"""
CLASS_CONFLICTS_SQL = f"""
WITH parsed AS ({CLASS_LINES_SQL}),
complete AS (SELECT * FROM parsed WHERE cip7 IS NOT NULL AND idclass IS NOT NULL)
SELECT cip7, count(DISTINCT idclass) AS classes, count(*) AS lines, min(idclass) AS smallest_class,
       max(idclass) AS largest_class
FROM complete GROUP BY cip7 HAVING count(DISTINCT idclass) >= 2
"""

TRAINING_COLUMNS = ["cis", "cip7", "cip13", "idclass", "codeSub", "forme", "ref", "nature", "substance", "dosage",
                    "product", "libelle", "statut_admin", "amm", "prix_final", "taux_de_remboursement"]


# -- inputs -------------------------------------------------------------------

def compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "compositions")


def route_filtered(comps: DataFrame) -> DataFrame:
    """Compositions not given by injection, infusion, syringe, pen or vaccine
    (a NULL route column fails), limited to active substances."""
    kept = exclude_keywords(comps, spec.ROUTE_COLUMNS, spec.ROUTE_KEYWORDS)
    return kept.where(F.col("nature") == spec.ACTIVE_SUBSTANCE)


def class_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed class lines (cip7, idclass), repeats kept."""
    return parse_id_lines(table(spark, data_dir, "class_lines"), {"cip": "cip7", "idclass": "idclass"})


def complete_classes(classes: DataFrame) -> DataFrame:
    return where_computed(classes, F.col("cip7").isNotNull() & F.col("idclass").isNotNull())


def active_current(current: DataFrame) -> DataFrame:
    """The current catalogue's active, marketed rows with '%' removed."""
    active = filter_equals(current, spec.ACTIVE_STATUS)
    return active.withColumn("taux_de_remboursement", strip_percent("taux_de_remboursement"))


def join_training(comps: DataFrame, products: DataFrame, active: DataFrame, classes: DataFrame) -> DataFrame:
    """compositions ⋈ products on cis ⋈ active catalogue on cis ⋈ classes on
    cip7; nothing is deduplicated, so repeats on any side multiply."""
    cat = active.select(F.col("cis").cast("long").alias("cis"), F.col("cip7").cast("long").alias("cip7"),
                        "cip13", "libelle", "statut_admin", "amm", "prix_final", "taux_de_remboursement")
    joined = comps.join(products, "cis").join(cat, "cis").join(classes, "cip7")
    return joined.select(*TRAINING_COLUMNS)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table computed without intermediate writes."""
    current = catalogue.current_catalogue(catalogue.clean_with_release(pricelist.price_lines(spark, data_dir)))
    return join_training(route_filtered(compositions(spark, data_dir)), table(spark, data_dir, "products"),
                         active_current(current), complete_classes(class_rows(spark, data_dir)))


# -- the whole job -------------------------------------------------------------

def build_training_table(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Whole join job: cleans the price list (reject log as JSON
    Lines), merges the files into the current catalogue, reads
    the class lines, joins and writes the training table as Parquet, failing
    if it exists. Returns the training table's path."""
    lines = pricelist.price_lines(spark, data_dir)
    tagged = pricelist.tagged_lines(lines, keep=("file", "line_no", "release", "text"))
    from officina.operators.quality import FAILED_RULE, FAILED_STEP
    from officina.operators.cleaning import amounts_as_double

    write_json_lines(where_computed(tagged, F.col(FAILED_STEP).isNotNull()).select(
        "file", "line_no", F.col(FAILED_RULE).alias("rule"), F.col("text").alias("record")), f"{out_dir}/rejects")
    clean = amounts_as_double(where_computed(tagged, F.col(FAILED_STEP).isNull()), pricelist.AMOUNT_COLUMNS)
    current = spark.read.parquet(catalogue.merge_files(spark, clean, f"{out_dir}/catalogue"))
    rows = join_training(route_filtered(compositions(spark, data_dir)), table(spark, data_dir, "products"),
                         active_current(current), complete_classes(class_rows(spark, data_dir)))
    path = f"{out_dir}/training"
    write_parquet(rows, path, mode="error")
    return path


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(build_training_table(spark, data_dir, run_dir(spark, "training-table")))


# -- audits ----------------------------------------------------------------------

def route_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_filtered(compositions(spark, data_dir))


def class_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_rows(spark, data_dir)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts after each stage of the join job. Rows are counted by key on
    each side and the counts multiplied, so no join is carried out row by row
    and the price list and compositions are read once."""
    one = F.count(F.lit(1))
    route_ok = ~F.coalesce(contains_any(spec.ROUTE_COLUMNS, spec.ROUTE_KEYWORDS), F.lit(True))
    comps = compositions(spark, data_dir).groupBy("cis").agg(
        one.alias("read"), F.count_if(route_ok).alias("route"),
        F.count_if(route_ok & (F.col("nature") == spec.ACTIVE_SUBSTANCE)).alias("active"))
    products = table(spark, data_dir, "products").groupBy("cis").agg(one.alias("products"))
    classes = class_rows(spark, data_dir)
    of_package = complete_classes(classes).groupBy("cip7").agg(one.alias("classes"))
    current = catalogue.current_catalogue(catalogue.clean_with_release(pricelist.price_lines(spark, data_dir)))
    packages = active_current(current).select(F.col("cis").cast("long").alias("cis"), F.col("cip7").cast("long").alias("cip7"))
    of_product = packages.join(of_package, "cip7", "left").groupBy("cis").agg(one.alias("packages"), F.sum("classes").alias("classes"))

    def total(*factors: str) -> Column:
        return F.coalesce(F.sum(reduce(mul, map(F.col, factors))), F.lit(0)).cast("long")

    joined = comps.join(products, "cis", "left").join(of_product, "cis", "left").agg(
        total("read").alias("s1"), total("route").alias("s2"), total("active").alias("s3"), total("active", "products").alias("s4"),
        total("active", "products", "packages").alias("s5"), total("active", "products", "classes").alias("s8"))
    class_counts = classes.agg(one.alias("s6"), F.count_if(F.col("cip7").isNotNull() & F.col("idclass").isNotNull()).alias("s7"))
    names = "stage_no, stage, rows"
    stages = joined.selectExpr(f"stack(6, 1, 'compositions', s1, 2, 'route_filter', s2, 3, 'nature_sa', s3, 4, 'with_product', s4, "
                               f"5, 'with_catalogue', s5, 8, 'training', s8) as ({names})")
    return stages.unionByName(class_counts.selectExpr(f"stack(2, 6, 'classes_read', s6, 7, 'classes_complete', s7) as ({names})")).orderBy("stage_no")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys without a partner across the sources, one anti join per check on
    distinct keys."""
    comps = compositions(spark, data_dir).select("cis").distinct()
    products = table(spark, data_dir, "products").select("cis").distinct()
    scan = pricelist.typed_scan(spark, data_dir)
    scan_cis = scan.select(F.col("cis").cast("long").alias("cis")).where(F.col("cis").isNotNull()).distinct()
    scan_cip7 = scan.select(F.col("cip7").cast("long").alias("cip7")).where(F.col("cip7").isNotNull()).distinct()
    classes = class_rows(spark, data_dir)
    class_cip7 = classes.select("cip7").where(F.col("cip7").isNotNull()).distinct()
    complete_cip7 = complete_classes(classes).select("cip7").distinct()
    checks = [
        ("composition_without_product", comps.join(products, "cis", "left_anti").select(F.col("cis").alias("id"))),
        ("product_without_package", products.join(scan_cis, "cis", "left_anti").select(F.col("cis").alias("id"))),
        ("class_without_package", class_cip7.join(scan_cip7, "cip7", "left_anti").select(F.col("cip7").alias("id"))),
        ("package_without_class", scan_cip7.join(complete_cip7, "cip7", "left_anti").select(F.col("cip7").alias("id"))),
    ]
    out = None
    for name, frame in checks:
        rows = frame.select(F.lit(name).alias("check"), F.col("id").cast("long"))
        out = rows if out is None else out.unionByName(rows)
    return out


def class_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    per_pair = complete_classes(class_rows(spark, data_dir)).groupBy("cip7", "idclass").agg(
        F.count(F.lit(1)).alias("n"))
    per_pkg = per_pair.groupBy("cip7").agg(F.count(F.lit(1)).alias("classes"), F.sum("n").alias("lines"),
                                           F.min("idclass").alias("smallest_class"),
                                           F.max("idclass").alias("largest_class"))
    return per_pkg.where(F.col("classes") >= 2)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How packages and training rows spread over the classes. The total is
    summed over one row per class."""
    per = training_rows(spark, data_dir).groupBy("idclass").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("cip7").alias("packages"), F.count_distinct("codeSub").alias("substances"))
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_pairs(training_rows(spark, data_dir), "codeSub", "idclass")


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.pair_counts(training_rows(spark, data_dir), "codeSub", "idclass", entity="cip7")


def ambiguous_substances(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.ambiguous_features(training_rows(spark, data_dir), "codeSub", "idclass")


def safe_candidates(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    classes, substances = spec.EXPERIMENTS[question]
    return profiling.safe_candidates(training_rows(spark, data_dir), "codeSub", "idclass", substances, classes)


def substance_product_top(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    active = compositions(spark, data_dir).where(F.col("nature") == spec.ACTIVE_SUBSTANCE)
    per_product = active.groupBy("codeSub", "cis").agg(F.count(F.lit(1)).alias("n"), F.min("substance").alias("s"))
    per_code = per_product.groupBy("codeSub").agg(F.count(F.lit(1)).alias("products"), F.sum("n").alias("rows"),
                                                  F.min("s").alias("substance"))
    order = [F.col("products").desc(), F.col("rows").desc(), F.col("codeSub").asc()]
    top = per_code.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "codeSub", "substance",
                      "products", "rows")


def heavy_substances(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Substance codes making up at least ``share`` of composition rows.
    Counts per code combine map-side, so the shuffle carries one partial
    count per code and partition; the total is a scalar subquery."""
    comps = compositions(spark, data_dir)
    total = comps.agg(F.count(F.lit(1))).scalar()
    counts = comps.groupBy("codeSub").agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= total * share).select(
        "codeSub", "approx_rows", total.cast("long").alias("total_rows"))


def duplicate_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    from officina.operators.quality import duplicate_rows

    return duplicate_rows(compositions(spark, data_dir))


# -- experiment rows -------------------------------------------------------------

def experiment_rows(rows: DataFrame, question: int) -> DataFrame:
    classes, substances = spec.EXPERIMENTS[question]
    return filter_members(rows, {"idclass": classes, "codeSub": substances}).select("cip7", "codeSub", "idclass")


def with_split(rows: DataFrame) -> DataFrame:
    """Adds the hash bucket of the package and the 70/30 side."""
    bucket = split_bucket("cip7", spec.SPLIT_SEED, 100)
    return rows.withColumn("bucket", bucket).withColumn("is_train", F.col("bucket") < spec.TRAIN_PERCENT)


def experiment_subset(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    return experiment_rows(training_rows(spark, data_dir), question)


def split_rows(spark: SparkSession, data_dir: str, question: int = 9) -> DataFrame:
    return with_split(experiment_subset(spark, data_dir, question))
