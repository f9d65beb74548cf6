"""Table scans and sinks: project tables, Parquet, JSON Lines and reject logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

# Fixed schema of the reject logs the price-list jobs write.
REJECT_LOG_SCHEMA = StructType([
    StructField("file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("reason", StringType()),
    StructField("rule", StringType()),
    StructField("record", StringType()),
])


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The project table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Parquet sink; by default fails if ``path`` already exists."""
    df.write.mode(mode).parquet(path)


def read_json(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines scan; a fixed schema avoids the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "error") -> None:
    df.write.mode(mode).json(path)


def read_rejects(spark: SparkSession, *paths: str) -> DataFrame:
    """Reads reject logs written by several runs into several folders with
    one fixed schema. Each folder is listed once, so no log is read twice."""
    unique = list(dict.fromkeys(p.rstrip("/") for p in paths))
    return spark.read.schema(REJECT_LOG_SCHEMA).json(unique)
