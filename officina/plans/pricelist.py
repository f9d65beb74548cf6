"""Second job: the monthly price list, from raw Windows-1252 lines to an
audited clean table, the active catalogue and its reports.

Every function taking ``(spark, data_dir)`` reads the project tables in
``data_dir`` and returns a DataFrame; the others are the reusable steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.functions.amounts import parse_decimal_comma, strip_percent
from officina.operators import cleaning, quality
from officina.operators.relational import preview, where_computed
from officina.plans import spec
from officina.workspace import run_dir
from officina.sources import delimited
from officina.sources.files import table, write_json_lines, write_parquet

TYPED_COLUMNS = [f.column for f in spec.PRICE_LIST_LAYOUT]
AMOUNT_COLUMNS = [c for _, c in spec.PRICE_AMOUNT_RULES]
RULES = cleaning.rule_names(spec.PRICE_KEY_RULES, spec.PRICE_AMOUNT_RULES)


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "presentation_lines")


def typed_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Permissive typed scan of the price list (bad fields become NULL)."""
    return delimited.typed_scan(lines, spec.PRICE_LIST_LAYOUT, sep=spec.PRICE_LIST_SEPARATOR, keep=keep,
                                encoding=spec.PRICE_LIST_ENCODING)


def tagged_lines(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Typed rows tagged with the first audited rule they fail."""
    return cleaning.audit_tagged(typed_lines(lines, keep), spec.PRICE_KEY_RULES, spec.PRICE_AMOUNT_RULES)


def audited_clean(lines: DataFrame, keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Clean rows of the audited policy, in the typed layout with parsed
    amounts as doubles."""
    clean, _ = cleaning.clean_audited(typed_lines(lines, keep), spec.PRICE_KEY_RULES, spec.PRICE_AMOUNT_RULES)
    return clean


def active_rows(clean: DataFrame) -> DataFrame:
    return cleaning.active_catalogue(clean, spec.ACTIVE_STATUS)


# -- scans ------------------------------------------------------------------

def transcoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line, header and empty lines included, as UTF-8 text."""
    lines = delimited.decode_lines(price_lines(spark, data_dir), encoding=spec.PRICE_LIST_ENCODING)
    return lines.select("file", "line_no", "text")


def typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_lines(price_lines(spark, data_dir))


def scan_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.drop_malformed(price_lines(spark, data_dir), spec.PRICE_LIST_LAYOUT,
                                    sep=spec.PRICE_LIST_SEPARATOR, encoding=spec.PRICE_LIST_ENCODING)


def quarantine_lines(lines: DataFrame, log_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes the lines violating the layout to a JSON Lines reject log at
    ``log_dir`` (file, line_no, reason, record) and returns (good typed rows,
    the written rejects read back)."""
    good, bad = delimited.quarantine(lines, spec.PRICE_LIST_LAYOUT, sep=spec.PRICE_LIST_SEPARATOR,
                                     encoding=spec.PRICE_LIST_ENCODING)
    write_json_lines(bad, log_dir)
    spark = lines.sparkSession
    from officina.sources.files import read_rejects

    return good, read_rejects(spark, log_dir).select("file", "line_no", "reason", "record")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with a stable reason; the log is written to a fresh
    folder of the shared work area."""
    _, rejects = quarantine_lines(price_lines(spark, data_dir), f"{run_dir(spark, 'price-quarantine')}/rejects")
    return rejects


# -- audited cleaning -------------------------------------------------------

def clean_and_log(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Whole audited job: writes clean rows as Parquet at ``<out>/clean`` and
    rejected lines as JSON Lines at ``<out>/rejects`` (file, line_no, rule,
    record). Returns the two paths. Both writes rescan the lines instead of
    caching them, which stays cheap because parsing is pure expressions."""
    tagged = tagged_lines(lines, keep=("file", "line_no", "text"))
    clean = cleaning.amounts_as_double(where_computed(tagged, F.col(quality.FAILED_STEP).isNull()), AMOUNT_COLUMNS)
    clean_path, reject_path = f"{out_dir}/clean", f"{out_dir}/rejects"
    write_parquet(clean.select("file", "line_no", *TYPED_COLUMNS), clean_path)
    rejects = where_computed(tagged, F.col(quality.FAILED_STEP).isNotNull()).select(
        "file", "line_no", F.col(quality.FAILED_RULE).alias("rule"), F.col("text").alias("record"))
    write_json_lines(rejects, reject_path)
    return clean_path, reject_path


def clean_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    clean_path, _ = clean_and_log(price_lines(spark, data_dir), run_dir(spark, "price-clean"))
    return spark.read.parquet(clean_path)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.filter_funnel(tagged_lines(price_lines(spark, data_dir)), RULES)


def rejected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rejected_keys(tagged_lines(price_lines(spark, data_dir)), ["cis", "cip7", "cip13"], RULES)


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_strict(scan_drop_malformed(spark, data_dir))


def strict_lost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole rows (data columns only) that strict cleaning removed
    or changed, in their form before cleaning."""
    scanned = scan_drop_malformed(spark, data_dir)
    before = cleaning.amounts_as_double(cleaning.strict_amounts(scanned, recompute=False), AMOUNT_COLUMNS)
    after = cleaning.clean_strict(scanned)
    return quality.row_difference(before.select(*TYPED_COLUMNS), after.select(*TYPED_COLUMNS))


# -- active catalogue and reports ---------------------------------------------

def active(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_rows(audited_clean(price_lines(spark, data_dir)))


def catalogue_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    top = preview(active(spark, data_dir), n, order_by=["cip13", "file", "line_no"], rank_col="rank")
    return top.select("rank", "cip13", "cis", "cip7", "libelle", "prix_final", "taux_de_remboursement")


def rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reimbursement-rate values among active packages, with the value
    the '%' removal would give and each value's share of rows."""
    raw = audited_clean(price_lines(spark, data_dir)).where(_active_predicate())
    counts = raw.groupBy(F.col("taux_de_remboursement").alias("raw_rate")).agg(F.count(F.lit(1)).alias("packages"))
    total = F.sum("packages").over(_whole())
    return counts.select("raw_rate", strip_percent("raw_rate").alias("stripped_rate"), "packages",
                         (F.col("packages") / total).alias("share"))


def _active_predicate():
    pred = None
    for c, v in spec.ACTIVE_STATUS.items():
        p = F.col(c) == F.lit(v)
        pred = p if pred is None else pred & p
    return pred


def _whole():
    from pyspark.sql.window import Window

    # Used only over aggregated frames holding one row per distinct value.
    return Window.partitionBy()


def price_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles of the final price per
    reimbursement rate; ``percentile_approx`` returns values of the group
    with rank error about 1/accuracy, combining sketches map-side."""
    rows = active(spark, data_dir).where(F.col("prix_final").isNotNull())
    q = F.percentile_approx("prix_final", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("taux_de_remboursement").agg(F.count(F.lit(1)).alias("packages"), q.alias("q"))
    return agg.select("taux_de_remboursement", "packages", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


QUALITY_FIELDS = ["CIS", "CIP7", "Date", "CIP13", "Prix_de_base", "Prix_final", "Taxe"]


def field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed or amount field: data lines, empty, invalid and negative
    counts, all from one aggregation over the split lines."""
    layout = {f.source: (i, f) for i, f in enumerate(spec.PRICE_LIST_LAYOUT)}
    lines = delimited.with_fields(delimited.data_lines(delimited.decode_lines(
        price_lines(spark, data_dir), encoding=spec.PRICE_LIST_ENCODING)), spec.PRICE_LIST_SEPARATOR)
    aggs = [F.count(F.lit(1)).alias("lines")]
    for name in QUALITY_FIELDS:
        i, field = layout[name]
        raw = delimited.raw_field(i)
        if field.typed:
            value, negative = delimited.typed_value(field, raw), F.lit(False)
        else:
            value = parse_decimal_comma(raw)
            negative = value < 0
        aggs += [F.count_if(raw.isNull()).alias(f"{name}_empty"),
                 F.count_if(raw.isNotNull() & value.isNull()).alias(f"{name}_invalid"),
                 F.count_if(F.coalesce(negative, F.lit(False))).alias(f"{name}_negative")]
    counts = lines.agg(*aggs)
    stack = ", ".join(f"'{n}', lines, {n}_empty, {n}_invalid, {n}_negative" for n in QUALITY_FIELDS)
    return counts.selectExpr(f"stack({len(QUALITY_FIELDS)}, {stack}) as (field, lines, empty, invalid, negative)")


def duplicate_package_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packages listed on several data lines of one release, with the number
    of distinct line texts among them."""
    typed = delimited.with_fields(delimited.data_lines(delimited.decode_lines(
        price_lines(spark, data_dir), encoding=spec.PRICE_LIST_ENCODING)), spec.PRICE_LIST_SEPARATOR)
    cip13 = [i for i, f in enumerate(spec.PRICE_LIST_LAYOUT) if f.column == "cip13"][0]
    keyed = typed.select("release", delimited.typed_value(spec.PRICE_LIST_LAYOUT[cip13],
                                                          delimited.raw_field(cip13)).alias("cip13"), "text")
    grouped = where_computed(keyed, F.col("cip13").isNotNull()).groupBy("release", "cip13").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("text").alias("distinct_records"))
    return grouped.where(F.col("lines") >= 2)


def approx_packages_per_release(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact data lines and HyperLogLog++ distinct packages per release."""
    typed = typed_lines(price_lines(spark, data_dir), keep=("release",))
    return typed.groupBy("release").agg(F.count(F.lit(1)).alias("lines"),
                                        F.approx_count_distinct("cip13", rsd).alias("approx_packages"))


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files received after a file of a newer release. The window runs over
    one row per arrival time, so it stays small whatever the line count."""
    from pyspark.sql.window import Window

    files = price_lines(spark, data_dir).groupBy("file").agg(
        F.max("release").alias("release"), F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"))
    strictly_before = Window.orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    per_time = files.groupBy("received_at").agg(F.max("release").alias("_newest")).select(
        "received_at", F.max("_newest").over(strictly_before).alias("newest_release_before"))
    return files.join(per_time, "received_at").where(F.col("newest_release_before") > F.col("release")).select(
        "file", "release", "received_at", "newest_release_before", "lines")


def reject_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantines each release in its own run (one reject-log folder per
    run, as monthly runs write them), then reads every folder back with the
    fixed log schema and counts rejected lines per reason and source file."""
    from officina.sources.files import read_rejects

    lines = price_lines(spark, data_dir)
    releases = [r.release for r in lines.select("release").distinct().orderBy("release").collect()]
    base = run_dir(spark, "reject-logs")
    folders = []
    for release in releases:
        folder = f"{base}/release={release}"
        quarantine_lines(lines.where(F.col("release") == release), folder)
        folders.append(folder)
    return summarize_rejects(read_rejects(spark, *folders))


def summarize_rejects(logs: DataFrame) -> DataFrame:
    return logs.groupBy("reason", "file").agg(F.count(F.lit(1)).alias("rejected"),
                                              F.count_distinct("record").alias("distinct_records"))
