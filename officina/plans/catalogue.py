"""The current catalogue across monthly releases: merging files
into a target table, point-in-time views and versioned price history.

Ordering rule everywhere: a row replaces another of the same package only if
its (release, file, line_no) is greater, so a late file of an older release
never overwrites a newer one and re-merging a file changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officina.operators.versions import changes, latest_per_key, version_ranges
from officina.plans import pricelist
from officina.sources.files import write_parquet
from officina.workspace import path_exists, run_dir, run_path

ORDER = ["release", "file", "line_no"]
CATALOGUE_COLUMNS = ["cip13", "release", "file", "line_no", "cis", "cip7", "libelle", "statut_admin", "amm", "date",
                     "prix_de_base", "prix_final", "taxe", "taux_de_remboursement", "collectivites", "info"]


def clean_with_release(lines: DataFrame) -> DataFrame:
    """Audited clean rows tagged with their file's release."""
    return pricelist.audited_clean(lines, keep=("file", "line_no", "release"))


def current_catalogue(clean: DataFrame) -> DataFrame:
    """One row per package: its clean row with the greatest (release, file,
    line_no). Equal to merging every file in any order."""
    return latest_per_key(clean.select(*CATALOGUE_COLUMNS), ["cip13"], ORDER)


def merge_files(spark: SparkSession, clean: DataFrame, target: str) -> str:
    """Merges clean rows into the catalogue at ``target`` and returns the path
    of its current version.

    Each file's newest row per package is written once, as the file's own part
    of the table; the parts are then reduced to one row per package. Files
    listed in ``_merged`` are skipped, so a restart goes on where a run ended.
    A file whose part was written but not listed is merged again and replaces
    only that part."""
    parts, merged = f"{target}/parts", f"{target}/_merged"
    rows = clean.select(*CATALOGUE_COLUMNS)
    done = spark.read.schema("file string").parquet(merged) if path_exists(spark, merged) else None
    new = rows if done is None else rows.join(done, "file", "left_anti").select(*CATALOGUE_COLUMNS)
    latest_per_key(new, ["file", "cip13"], ["release", "line_no"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("file").parquet(parts)
    written = spark.read.schema(rows.schema).parquet(parts)
    files = written.select("file").distinct()
    write_parquet(files if done is None else files.join(done, "file", "left_anti"), merged, mode="append")
    current = run_path(target, "current")
    write_parquet(current_catalogue(written), current)
    return current


def files_by_arrival(lines: DataFrame) -> list[str]:
    """File names in arrival order, ties by name: one row per file."""
    files = lines.groupBy("file").agg(F.min("received_at").alias("received_at")).orderBy("received_at", "file")
    return [r.file for r in files.collect()]


def release_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the price list, merges its files into a fresh target table and
    returns the current catalogue."""
    clean = clean_with_release(pricelist.price_lines(spark, data_dir))
    return spark.read.parquet(merge_files(spark, clean, run_dir(spark, "catalogue-upsert"))).select(*CATALOGUE_COLUMNS)


AS_OF_COLUMNS = ["cip13", "release", "file", "line_no", "cis", "cip7", "statut_admin", "amm", "prix_final",
                 "taux_de_remboursement"]


def as_of_release(spark: SparkSession, data_dir: str, release: str = "2023-01") -> DataFrame:
    """The catalogue as it stood after ``release``, ignoring later releases."""
    lines = pricelist.price_lines(spark, data_dir).where(F.col("release") <= release)
    clean = clean_with_release(lines)
    return current_catalogue(clean).select(*AS_OF_COLUMNS)


def release_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per package and release in which it has a clean row: the
    release's row with the greatest (file, line_no)."""
    clean = clean_with_release(pricelist.price_lines(spark, data_dir))
    cols = ["cip13", "release", "file", "line_no", "prix_final", "statut_admin", "amm", "taux_de_remboursement"]
    return latest_per_key(clean.select(*cols), ["cip13", "release"], ["file", "line_no"])


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    ranged = version_ranges(release_versions(spark, data_dir), "cip13", "release")
    return ranged.select("cip13", "valid_from", "valid_to", "is_current", "prix_final", "statut_admin", "amm",
                         "taux_de_remboursement")


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes(release_versions(spark, data_dir), "cip13", "release", "prix_final")
