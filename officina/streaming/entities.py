"""Maintaining the wide package table as N-Triples lines stream in.

Every micro-batch counts its statements as (key, column, value) -> number and
writes the counts under the batch id (overwrite per batch, so a replayed batch
replaces its own output). Added up over the batches they give the wide rows of
the keys that the batch touched, which are written anew. Counts are filed by a
hash of the key, so that only the files that can hold these keys are read. A
statement that arrives before the other predicates of its key stays in the
counts and contributes once they arrive. The current table is, per key, the
rows written by the latest batch that touched it.

A micro-batch takes files up to a total size, not a number of files. So many
small files don't each rebuild the rows of their keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from officina.operators.rdf import KEY, count_values, pivot_counts
from officina.sources.ntriples import parse_ntriples
from officina.workspace import materialize, path_exists

BUCKETS = 64  # folders that each batch's counts are spread over


def _sink(output_dir: str, predicates: Mapping[str, str], id_columns: Sequence[str], key: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        written = f"{output_dir}/counts/batch={epoch_id}"
        filed = count_values(parse_ntriples(batch), predicates, key).withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int"))
        filed.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(written)
        # From here on the batch is read from its files: using it again would compute it again.
        touched = spark.read.schema(filed.schema).parquet(written).select(key, "bucket").distinct()
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        stored = StructType([*filed.schema.fields, StructField("batch", LongType())])
        counts = spark.read.schema(stored).parquet(f"{output_dir}/counts").where((F.col("batch") <= epoch_id) & F.col("bucket").isin(buckets))
        current = materialize(counts.join(touched.select(key), key, "left_semi").groupBy(key, "_column", "_value").agg(F.sum("_n").alias("_n")))
        rows = pivot_counts(current, predicates, id_columns, key)
        rows.write.mode("overwrite").parquet(f"{output_dir}/entities/batch={epoch_id}")

    return write


def start_entities(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                   predicates: Mapping[str, str], id_columns: Sequence[str] = (), key: str = KEY,
                   available_now: bool = True, batch_bytes: int = 1 << 30) -> StreamingQuery:
    """Starts the continuous pivot over Parquet files of N-Triples lines
    (column ``line``) landing in ``landing_dir``. A micro-batch reads files of
    up to ``batch_bytes`` in all, or a single larger one."""
    lines = spark.readStream.schema("line string").option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)
    writer = lines.writeStream.foreachBatch(_sink(output_dir, predicates, id_columns, key)) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def entity_table(spark: SparkSession, output_dir: str, predicates: Sequence[str], key: str = KEY) -> DataFrame:
    """The current wide table: per key, the rows of the latest batch that
    rebuilt it."""
    path = f"{output_dir}/entities"
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    rows = spark.read.parquet(path)
    newest = rows.groupBy(key).agg(F.max("batch").alias("batch"))
    return rows.join(newest, [key, "batch"]).select(key, *predicates)
